"""Queries that replay an input table through a streaming job and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries.setting import RUN_TIME, create_scratch_lake, read
from hirelake.schemas import RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.streaming import feed, monitors, postings
from hirelake.streaming.runner import replay_table


def _read_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return replay_table(Inputs(spark, sf_dir), table_name)


def stream_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the valid records of all landed responses into the raw table and return it."""
    lake = create_scratch_lake(spark)
    feed.ingest_responses(
        _read_stream(spark, sf_dir, "feed_pages"), Inputs(spark, sf_dir), lake
    ).awaitTermination()
    return lake.raw.read()


def stream_feed_to_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all landed responses through the raw and clean layers and return the posting dimension."""
    lake = create_scratch_lake(spark)
    pages_stream = _read_stream(spark, sf_dir, "feed_pages")
    query = feed.feed_to_dimension(
        pages_stream, Inputs(spark, sf_dir), lake, interval=None, clock=lambda: RUN_TIME
    )
    query.awaitTermination()
    return lake.posting_dimension.read()


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the raw stream to one row per publication and load date."""
    lake = create_scratch_lake(spark)
    postings.record_publications(
        _read_stream(spark, sf_dir, "raw_postings"), lake
    ).awaitTermination()
    return lake.publications.read().select(*postings.PUBLICATION_KEY)


def stream_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each posting in the raw stream."""
    lake = create_scratch_lake(spark)
    postings.keep_latest(
        _read_stream(spark, sf_dir, "raw_postings"), lake
    ).awaitTermination()
    return lake.latest_raw.read().select(*RAW_POSTINGS)


def stream_serving_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the clean layer into the serving table and return the updated table."""
    lake = create_scratch_lake(spark, serving=read(spark, sf_dir, "served_postings"))
    postings.keep_serving(
        _read_stream(spark, sf_dir, "clean_postings"), lake
    ).awaitTermination()
    return lake.serving.read()


def stream_high_water_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts and high-water marks for each source in the raw stream."""
    lake = create_scratch_lake(spark)
    monitors.keep_high_water_marks(
        _read_stream(spark, sf_dir, "raw_postings"), lake
    ).awaitTermination()
    return lake.high_water_marks.read()


def stream_ingest_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total rows and rows missing an id or text per 30-minute window of the raw stream."""
    lake = create_scratch_lake(spark)
    monitors.keep_ingest_volume(
        _read_stream(spark, sf_dir, "raw_postings"), lake
    ).awaitTermination()
    return lake.ingest_volume.read().drop("window_month")


def stream_market_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the market trends table from a stream of the clean layer and return it."""
    lake = create_scratch_lake(spark)
    monitors.keep_market_trends(
        _read_stream(spark, sf_dir, "clean_postings"), lake
    ).awaitTermination()
    return lake.market_trends.read()


def stream_skills_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a live skills monitor from the raw stream, counting each posting once."""
    lake = create_scratch_lake(spark)
    raw_stream = _read_stream(spark, sf_dir, "raw_postings")
    monitors.keep_skills_monitor(
        raw_stream, Inputs(spark, sf_dir), lake
    ).awaitTermination()
    return lake.live_skills_monitor.read()
