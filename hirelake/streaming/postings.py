"""Streaming jobs that maintain keyed tables of postings.

Rows can arrive arbitrarily late, so no watermark could safely evict state. The target table holds the
state instead.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.analytics import CLEAN_VERSION
from hirelake.operators.cleaning import SOURCE_POSTING_KEY
from hirelake.operators.relational import null_safe_join
from hirelake.operators.serving import meets_constraints, select_serving_columns
from hirelake.plans.lake import Lake
from hirelake.sources.merges import upsert
from hirelake.sources.table import CommitMarkers
from hirelake.streaming.runner import for_each_batch

log = logging.getLogger(__name__)

PUBLICATION_KEY = ("source_name", "posting_id", "published_date", "load_date")


def deduplicate_within_watermark(raw: DataFrame, delay: str) -> DataFrame:
    """Drop duplicate publications that arrive within ``delay`` of each other, for sinks outside the lake.

    The watermark bounds the state, at the cost of dropping rows that are more than ``delay`` late.
    """
    events = raw.withColumn("_event_time", col("ingested_at").cast("timestamp"))
    return (
        events.withWatermark("_event_time", delay)
        .dropDuplicatesWithinWatermark(PUBLICATION_KEY)
        .drop("_event_time")
    )


def record_publications(
    raw: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Append each publication once per load date, no matter how late a duplicate arrives."""

    def process_batch(batch_df: DataFrame, _: CommitMarkers) -> None:
        existing_df = lake.publications.read_or_empty(
            dict(batch_df.dtypes), lake.publications.partitions_of(batch_df)
        )
        lake.publications.append(
            null_safe_join(
                batch_df.distinct(), existing_df, PUBLICATION_KEY, "left_anti"
            )
        )

    return for_each_batch(
        raw.select(*PUBLICATION_KEY),
        process_batch,
        lake.stream_checkpoint("record_publications"),
        interval,
    )


def keep_latest(
    raw: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Upsert the latest raw version of each posting per job board."""

    def process_batch(batch_df: DataFrame, _: CommitMarkers) -> None:
        upsert(lake.latest_raw, batch_df, SOURCE_POSTING_KEY, ["ingested_at"])

    return for_each_batch(
        raw, process_batch, lake.stream_checkpoint("keep_latest"), interval
    )


def keep_serving(
    clean: DataFrame, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Upsert clean postings into the serving table, which tracks versions so late rows never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        serving_df = select_serving_columns(batch_df, carry=CLEAN_VERSION)
        if not lake.set_aside.has_applied(markers):
            lake.set_aside.append(serving_df.filter(~meets_constraints()), markers)
        lake.serving.upsert(serving_df.filter(meets_constraints()), CLEAN_VERSION)
        log.info(
            "rows set aside so far in %s: %d",
            lake.set_aside.path,
            lake.set_aside.read().count(),
        )

    return for_each_batch(
        clean, process_batch, lake.stream_checkpoint("keep_serving"), interval
    )
