"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the session, the previous stage's output and the input directory. Its output is
checkpointed as Parquet in the shared checkpoint directory and read back by the next stage, so an
executor failure only reruns tasks of the current stage. Nulls, empty texts, duplicate rows and
empty tables are handled as documented by each operator, and extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import decontamination, mixing, queries, sharding, simhash
from hirelake.llm.frames import frugally
from hirelake.sources.scratch import ScratchFolder, freeing_intermediates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by quality score. Null is scored as empty text; all rows are kept if there are no labels."""
    score = queries.quality_score(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    leaks = decontamination.find_benchmark_leaks(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target source mix. Copies keep their id; null counts as its own source."""
    return mixing.apply_mix(docs, queries.weighted_mix_plan(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` pair to every row, including duplicates."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Once a stage is checkpointed, its intermediates and the previous checkpoint are released, so
    the shared directory never holds the output of more than two stages.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with freeing_intermediates(spark), frugally(spark):
            docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
