"""Streaming aggregations over postings. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc, window
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import analytics
from hirelake.operators.cleaning import SOURCE_POSTING_KEY
from hirelake.operators.feeds import with_published_at
from hirelake.operators.relational import null_safe_join, latest_per_key
from hirelake.operators.tagging import tag
from hirelake.operators.terms import Dictionary
from hirelake.plans.lake import Lake
from hirelake.sources.inputs import Inputs
from hirelake.sources.merges import (
    increment_counts,
    merge_rows,
    refresh_changed_partitions,
    upsert,
)
from hirelake.sources.scratch import materialize
from hirelake.sources.table import CommitMarkers
from hirelake.streaming.runner import RUN_INTERVAL_SECONDS, for_each_batch

_TAG_COLUMNS = (
    *SOURCE_POSTING_KEY,
    "ingested_at",
    "load_date",
    "main_area",
    "seniority",
    "skills_tech",
    "skills_soft",
)


def high_water_marks(raw: DataFrame) -> DataFrame:
    """Return each job board's row count, count of rows without a parseable publication date, and latest timestamps."""
    return (
        with_published_at(raw)
        .groupBy("source_name")
        .agg(
            expr("count(*) AS seen_rows"),
            expr("count_if(published_at IS NULL) AS undated_rows"),
            expr("max(published_at) AS last_published"),
            expr("max(ingested_at) AS last_ingested_at"),
        )
    )


def ingest_volume(
    raw: DataFrame, window_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Count ingested rows, and rows missing an ID or text, per time window and load mode."""
    return (
        raw.groupBy(window("ingested_at", f"{window_seconds} seconds"), "load_mode")
        .agg(
            expr("count(*) AS loaded_rows"),
            expr("count_if(posting_id IS NULL) AS without_id"),
            expr("count_if(title IS NULL OR description IS NULL) AS without_text"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def keep_high_water_marks(
    raw: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Overwrite the high-water marks table after each batch; it has only one row per job board."""
    checkpoint = lake.stream_checkpoint("high_water_marks")
    return for_each_batch(
        high_water_marks(raw),
        lake.high_water_marks.overwrite,
        checkpoint,
        interval,
        "complete",
    )


def keep_ingest_volume(
    raw: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Add each batch's counts to the stored window counts in the affected months.

    Windows never close, so Spark's state store would grow without bound. All state lives in the table instead.
    """
    month = trunc(col("window_start").cast("date"), "month")

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        deltas = materialize(ingest_volume(batch_df).withColumn("window_month", month))
        increment_counts(
            lake.ingest_volume,
            deltas,
            "loaded_rows",
            markers,
            thereof=("without_id", "without_text"),
        )

    raw = raw.select("ingested_at", "load_mode", "posting_id", "title", "description")
    return for_each_batch(
        raw, process_batch, lake.stream_checkpoint("ingest_volume"), interval
    )


def keep_market_trends(
    clean: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Maintain exact market trends by incrementing per-company counts and recomputing the changed months."""
    clean = clean.select(*analytics.MARKET_GROUP, "company")

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        increment_counts(
            lake.postings_per_company,
            analytics.postings_per_company(batch_df),
            "new_postings",
            markers,
        )
        refresh_changed_partitions(
            lake.market_trends, lake.postings_per_company, analytics.trends_of_companies
        )

    return for_each_batch(
        clean, process_batch, lake.stream_checkpoint("market_trends"), interval
    )


def keep_skills_monitor(
    raw: DataFrame, inputs: Inputs, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Maintain skill counts, counting each posting once: a newer version retracts the previous version's counts."""
    dictionary = Dictionary.from_table(inputs.read("term_lists"))
    raw = raw.select(
        *SOURCE_POSTING_KEY, "ingested_at", "load_date", "title", "description"
    )

    def build_skill_deltas(postings: DataFrame, sign: int) -> DataFrame:
        return analytics.explode_skills(postings).selectExpr(
            *analytics.SKILL_GROUP, f"{sign}L AS total_postings"
        )

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        latest_postings = latest_per_key(batch_df, SOURCE_POSTING_KEY, ["ingested_at"])
        incoming_tags = materialize(
            tag(latest_postings, dictionary).select(*_TAG_COLUMNS)
        )
        stored_tags = lake.latest_tags.read_or_empty(dict(incoming_tags.dtypes))
        previous_tags = null_safe_join(
            stored_tags, incoming_tags, SOURCE_POSTING_KEY, "left_semi"
        )
        merged_tags = merge_rows(
            previous_tags, incoming_tags, SOURCE_POSTING_KEY, ["ingested_at"]
        )
        # Update the counts before the upsert: the deltas can only be computed while the old tags are still stored.
        deltas = build_skill_deltas(merged_tags, 1).union(
            build_skill_deltas(previous_tags, -1)
        )
        increment_counts(lake.live_skills_monitor, deltas, "total_postings", markers)
        upsert(lake.latest_tags, incoming_tags, SOURCE_POSTING_KEY, ["ingested_at"])

    return for_each_batch(
        raw, process_batch, lake.stream_checkpoint("skills_monitor"), interval
    )
