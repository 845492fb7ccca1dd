"""Full-text search over the postings in the serving table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    expr,
    length,
    lit,
    ln,
    lower,
    octet_length,
)

from hirelake.functions.stemming import portuguese_stem
from hirelake.functions.text import normalize_nfc, words
from hirelake.operators.relational import null_safe_join, with_costly_column
from hirelake.sources.scratch import materialize

# Maximum number of stems pushed down to the scan as a filter. The join returns the same matches either way.
_MAX_FILTER_STEMS = 1000
# Count and length limits for broadcasting the most frequent words. All other words get their stems via a shuffle join.
_COMMON_WORDS, _COMMON_WORD_LENGTH = 200_000, 64
# Sorting the index entries for this much text takes about 200 MB.
_SEGMENT_BYTES = 16 << 20


def _get_portuguese_stop_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.filter("lang = 'pt'").selectExpr("lower(word) AS word")


def _remove_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    return null_safe_join(
        rows, _get_portuguese_stop_words(stop_words), ["word"], "left_anti"
    )


def partition_into_segments(postings: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition postings by ``order_cols`` and ID so that each task can sort its tokens in memory."""
    text_bytes = (
        postings.agg(
            F.sum(octet_length(concat_ws(" ", "title", "clean_description")))
        ).first()[0]
        or 0
    )
    num_partitions = max(
        text_bytes // _SEGMENT_BYTES + 1,
        postings.sparkSession.sparkContext.defaultParallelism,
    )
    return postings.repartitionByRange(num_partitions, *order_cols, "posting_id")


def tokenize_postings(postings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Tokenize each posting's title and description into ``words``, keeping its ID and the ``carry`` columns."""
    return postings.select(
        "posting_id",
        *carry,
        words(concat_ws(" ", "title", "clean_description")).alias("words"),
    )


def _explode_words(postings: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per word with a 1-based ``position``, dropping postings without words."""
    # With a non-outer generator, Catalyst adds a non-empty check that tokenizes every text a second time.
    exploded = postings.selectExpr(
        "* EXCEPT (words)", "posexplode_outer(words) AS (position, word)"
    )
    return exploded.filter("word IS NOT NULL").withColumn(
        "position", col("position") + 1
    )


def build_index_entries(occurrences: DataFrame, term: str) -> DataFrame:
    """Compute term frequency and first position per posting. ``term`` names the column, "word" or "stem"."""
    return occurrences.groupBy(term, "posting_id").agg(
        expr("int(count(*)) AS occurrences"), expr("min(position) AS first_position")
    )


def build_word_index(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build an inverted index of all words except Portuguese stop words."""
    return build_index_entries(
        _remove_stop_words(_explode_words(tokenize_postings(postings)), stop_words),
        "word",
    )


def look_up_word(index: DataFrame, word: str) -> DataFrame:
    """Return the index entries for a word. Only a few row groups are read if the index is sorted by word."""
    return index.filter(col("word") == lower(lit(word)))


def build_stemmed_vocabulary(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each distinct ``word`` from ``tokenize_postings`` with its ``uses`` and ``stem`` (null for stop words)."""
    word_counts = (
        _explode_words(postings).groupBy("word").agg(F.count("*").alias("uses"))
    )
    flagged = word_counts.join(
        _get_portuguese_stop_words(stop_words).distinct().withColumn("stop", lit(True)),
        "word",
        "left",
    )
    stemmed = with_costly_column(flagged, "stem", portuguese_stem("word"))
    return stemmed.selectExpr("word", "uses", "IF(stop, NULL, stem) AS stem")


def stem_index(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a positional index with one row per occurrence of a word that has a stem in the vocabulary.

    Aggregation is deferred until a search has selected its few stems, which avoids shuffling all words twice.
    """
    short_words = vocabulary.filter(length("word") <= _COMMON_WORD_LENGTH)
    common_words = broadcast(
        short_words.orderBy(desc("uses"), "word").limit(_COMMON_WORDS)
    )
    rare_words = vocabulary.join(common_words, "word", "left_anti")
    occurrences = _explode_words(postings)
    entries = null_safe_join(occurrences, common_words, ["word"])
    if not rare_words.isEmpty():
        entries = entries.unionByName(
            null_safe_join(
                occurrences.join(common_words, "word", "left_anti"),
                rare_words,
                ["word"],
            )
        )
    return entries.filter("stem IS NOT NULL").drop("uses")


def stemmed_search(
    index: DataFrame, stop_words: DataFrame, searches: DataFrame
) -> DataFrame:
    """For each ``search_id``, return the postings that match every stem in its ``search_text``.

    ``score`` grows with the logarithm of each stem's frequency. A query with only stop words and
    punctuation returns no results. The stem index is scanned once, skipping data that cannot contain the stems.
    """
    query_stems = materialize(
        searches.select(
            "search_id", explode(words(normalize_nfc(col("search_text")))).alias("word")
        )
        .transform(_remove_stop_words, stop_words)
        .transform(with_costly_column, "stem", portuguese_stem("word"))
        .groupBy("search_id")
        .agg(collect_set("stem").alias("stems"))
        .selectExpr(
            "search_id", "size(stems) AS stems_wanted", "explode(stems) AS stem"
        )
    )
    stems = [
        row.stem
        for row in query_stems.select("stem").distinct().take(_MAX_FILTER_STEMS + 1)
    ]
    if len(stems) <= _MAX_FILTER_STEMS:
        index = index.filter(col("stem").isin(stems))
    term_frequencies = expr(
        "transform(array_distinct(hits), stem -> size(hits) - size(array_remove(hits, stem)))"
    )
    score = aggregate(
        term_frequencies, lit(0.0), lambda acc, count: acc + 1 + ln(count)
    )
    return (
        null_safe_join(index, query_stems, ["stem"])
        .groupBy("search_id", "stems_wanted", "posting_id")
        .agg(
            expr("sort_array(collect_list(stem)) AS hits"),
            expr("sort_array(collect_set(word)) AS matched_words"),
        )
        .filter("size(array_distinct(hits)) = stems_wanted")
        .select(
            "search_id", "posting_id", "matched_words", F.round(score, 9).alias("score")
        )
    )
