"""Queries that run the corpus operators with production settings on the tables in an input folder.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Constants ending in ``_SQL`` are DuckDB reference
queries over the same tables. Each reproduces a query's result, or the part expressible in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from hirelake.llm import (
    decontamination,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    site_templates,
    surrogates,
    token_files,
)
from hirelake.sources.scratch import ScratchFolder

EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# Spark redacts settings whose names contain "secret" when listing the configuration.
SURROGATE_KEY_SETTING = "spark.hirelake.surrogates.secret"
_DEMO_SURROGATE_KEY = "for trials only: anyone can recompute these surrogates"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = decontamination.find_benchmark_leaks(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, leaks)
    return flagged.select(
        "doc_id", "contaminated", "leaked_items", "coverage", "item_id"
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key from the session configuration."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY).encode()
    pseudonymized = surrogates.replace_personal_data(
        read_table(spark, sf_dir, "documents"), key
    )
    return pseudonymized.select("doc_id", "text", "n_replaced")


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write packed token files, read them back, and return each document's offset, token count and checksum."""
    path = f"{ScratchFolder(spark).path}/tokens"
    tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), path, tokenizer_file, EOS_TOKEN_ID
    )
    stored_tokens = token_files.read_token_files(spark, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train on the labels outside the holdout set and return an expression that scores the ``text`` column."""
    return quality.fit_quality_model(docs, labels.filter(~is_held_out())).score(
        col("text")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_score(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated = repeats.remove_repeated_passages(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot so that shards are roughly equal in bytes."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sharded = sharding.assign_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", checksum),
        SHARDS,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


SHARD_ASSIGNMENTS_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
cut AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * {SHARDS} // (2 * sum(size) OVER ()) AS shard FROM sized)
SELECT doc_id, size, shard::INT AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""


def weighted_mix_plan(docs: DataFrame) -> DataFrame:
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.build_mix_plan(
        docs, weights, budget=MIX_BUDGET, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = mixing.copies_per_row(
        weighted_mix_plan(read_table(spark, sf_dir, "documents"))
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate component."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = site_templates.extract_main_text(
        pages, site_templates.detect_site_templates(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
