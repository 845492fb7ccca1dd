"""Queries on feed responses, loads and the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import backlog, feeds, loads
from hirelake.plans.ingest import ingest
from hirelake.queries.setting import create_scratch_lake, read
from hirelake.schemas import POSTING_FIELDS, RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.scratch import materialize


def _read_dated_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.parse_responses(
        read(spark, sf_dir, "feed_pages"), ["posting_id", "published_date"]
    )


def _read_enabled_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loads.filter_enabled_loads(
        read(spark, sf_dir, "feed_loads"), read(spark, sf_dir, "feed_sources")
    )


def feed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all records from usable responses using the declared schema."""
    records = feeds.explode_records(
        feeds.parse_responses(read(spark, sf_dir, "feed_pages"))
    )
    return records.select(
        "page_id", "record_pos", "load_id", "page_offset", "fetched_at", *POSTING_FIELDS
    )


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records rejected for a missing or unparseable publication date."""
    rejected_df = feeds.rejected_records(
        feeds.explode_records(_read_dated_responses(spark, sf_dir))
    )
    return rejected_df.select(
        "page_id", "record_pos", "load_id", "posting_id", "published_date", "reason"
    )


def feed_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in the feeds to detect schema drift."""
    return feeds.detect_schema_drift(read(spark, sf_dir, "feed_pages"))


def feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each source's timeouts, HTTP errors and malformed payloads, which loads silently skip."""
    return feeds.response_health(
        read(spark, sf_dir, "feed_pages"), read(spark, sf_dir, "feed_loads")
    )


def load_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each load's mode (full or incremental), high-water mark and page limit."""
    return loads.resolve_load_modes(read(spark, sf_dir, "feed_loads")).drop(
        "started_at"
    )


def feed_pages_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages each load can read, accounting for retries, gaps, empty pages and its page limit."""
    return loads.build_page_report(
        read(spark, sf_dir, "feed_loads"), read(spark, sf_dir, "feed_pages")
    )


def kept_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each load's records newer than its high-water mark, stopping after 10 consecutive stale records."""
    classified_df = loads.classify_records(
        load_modes(spark, sf_dir), _read_dated_responses(spark, sf_dir)
    )
    position_cols = ("load_id", "page_offset", "record_pos")
    metadata_cols = ("ingested_at", "source_name", "load_mode", "load_date")
    return loads.kept_records(classified_df).select(
        *position_cols, "posting_id", "published_at", *metadata_cols
    )


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each load's record counts, stop position and latest publication time seen."""
    resolved_loads = load_modes(spark, sf_dir)
    return loads.summarize_loads(
        resolved_loads,
        loads.classify_records(resolved_loads, _read_dated_responses(spark, sf_dir)),
    )


def load_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save each enabled source's checkpoint after its loads and read it back."""
    resolved_loads = loads.resolve_load_modes(_read_enabled_loads(spark, sf_dir))
    checkpoint_store = create_scratch_lake(spark).checkpoints
    checkpoint_store.record(
        loads.summarize_loads(
            resolved_loads,
            loads.classify_records(
                resolved_loads, _read_dated_responses(spark, sf_dir)
            ),
        )
    )
    return checkpoint_store.read().drop("checkpoint_json")


def missed_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find postings delivered but not ingested due to a high-water mark, early stopping or a page limit."""
    pages = read(spark, sf_dir, "feed_pages")
    return loads.find_missed_postings(
        read(spark, sf_dir, "feed_loads"), pages, read(spark, sf_dir, "raw_postings")
    )


def raw_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all enabled sources and return the raw layer."""
    lake = create_scratch_lake(spark, raw=read(spark, sf_dir, "raw_postings"))
    ingest(lake, Inputs(spark, sf_dir))
    return lake.raw.read().select(*RAW_POSTINGS)


def scheduled_load_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the backlog of loads, resuming each from the previous load's checkpoint."""
    load_results = materialize(
        backlog.replay_loads(
            _read_enabled_loads(spark, sf_dir), _read_dated_responses(spark, sf_dir)
        )
    )
    create_scratch_lake(spark).checkpoints.record(
        load_results.withColumnRenamed("saved_mark", "newest_seen")
    )
    return load_results.drop("started_at")
