"""Streaming ingestion of feed responses from the landing directory."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.jobs import run_concurrently
from hirelake.operators import feeds
from hirelake.operators.cleaning import standard_processor
from hirelake.operators.relational import null_safe_join, latest_per_key
from hirelake.operators.terms import Dictionary
from hirelake.plans.lake import Lake
from hirelake.schemas import CLEAN_POSTINGS, DIMENSION, RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.merges import refresh_changed_partitions, upsert
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.table import CommitMarkers
from hirelake.streaming.runner import RUN_INTERVAL_SECONDS, for_each_batch

# Streaming ingests every response, so rows reference their source response and have no load mode.
STREAMED_RAW_SCHEMA = {
    "page_id": "bigint",
    "record_pos": "int",
    **{name: dtype for name, dtype in RAW_POSTINGS.items() if name != "load_mode"},
}
_ARRIVAL_ORDER = ("ingested_at", "page_id", "record_pos")


def extract_valid_records(responses: DataFrame, loads: DataFrame) -> DataFrame:
    """Extract valid records from parsed responses, adding the ingestion time and, if known, the source name."""
    responses = null_safe_join(
        responses, loads.select("load_id", "source_name"), ["load_id"], "left"
    )
    records = feeds.with_published_at(feeds.explode_records(responses)).filter(
        "published_at IS NOT NULL"
    )
    return feeds.with_ingestion_time(records).select(*STREAMED_RAW_SCHEMA)


def ingest_responses(
    pages: DataFrame, inputs: Inputs, lake: Lake, interval: int | None = None
) -> StreamingQuery:
    """Append the valid records of each incoming response to the raw table exactly once.

    ``feed_loads`` is re-read for every micro-batch because new loads also keep arriving.
    """

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        if not lake.raw.has_applied(markers):
            lake.raw.append(
                extract_valid_records(batch_df, inputs.read("feed_loads")), markers
            )

    return for_each_batch(
        feeds.parse_responses(pages),
        process_batch,
        lake.stream_checkpoint("ingest_responses"),
        interval,
    )


def feed_to_dimension(
    pages: DataFrame,
    inputs: Inputs,
    lake: Lake,
    interval: int | None = RUN_INTERVAL_SECONDS,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Stream incoming responses through the raw and clean layers into the posting dimension."""
    dictionary = Dictionary.from_table(inputs.read("term_lists"))

    def append_raw(records: DataFrame, markers: CommitMarkers) -> None:
        if not lake.raw.has_applied(markers):
            lake.raw.append(records, markers)

    def upsert_clean(records: DataFrame) -> None:
        cleaned_df = (
            standard_processor(
                latest_per_key(records, ["posting_id"], _ARRIVAL_ORDER), dictionary
            )
            .withColumn("processed_at", timestamp_ntz_literal(clock()))
            .select(*CLEAN_POSTINGS, "page_id", "record_pos")
        )
        upsert(lake.clean, cleaned_df, ["posting_id"], _ARRIVAL_ORDER)

    def process_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        with scratch_folder(lake.spark) as scratch:
            records = scratch.keep(
                extract_valid_records(batch_df, inputs.read("feed_loads"))
            )
            run_concurrently(
                lake.spark,
                partial(append_raw, records, markers),
                partial(upsert_clean, records),
            )
        refresh_changed_partitions(
            lake.posting_dimension, lake.clean, lambda df: df.select(*DIMENSION)
        )

    return for_each_batch(
        feeds.parse_responses(pages),
        process_batch,
        lake.stream_checkpoint("feed_to_dimension"),
        interval,
    )
