"""Load rules: full or incremental mode, pagination and stop conditions.

All loads are processed in one batch. Windows are partitioned by load, which is safe because duplicate
responses and pages beyond the limit are dropped before the first of these windows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    row_number,
    size,
)

from hirelake.functions import documents
from hirelake.functions.dates import parse_instant
from hirelake.operators import feeds
from hirelake.operators.relational import first_per_key, null_safe_join, union_all
from hirelake.sources.scratch import materialize

LOAD_MODES = ("auto", "full", "incremental")


@dataclass(frozen=True)
class FeedLimits:
    """Pagination limits for a source's feed, and the number of consecutive stale records that stops a load."""

    page_size: int = 100
    full_pages: int = 99
    incremental_pages: int = 50
    max_offset: int = 9900
    stale_run: int = 10


def filter_enabled_loads(loads: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the loads whose source is explicitly enabled."""
    return null_safe_join(
        loads, sources.filter("enabled"), ["source_name"], "left_semi"
    )


def with_requested_mode(loads: DataFrame, mode: str) -> DataFrame:
    """Override every load's ``requested_mode`` with ``mode``, unless ``mode`` is ``auto``."""
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}")
    return loads if mode == "auto" else loads.withColumn("requested_mode", lit(mode))


def with_checkpoint(loads: DataFrame) -> DataFrame:
    """Parse ``checkpoint_json`` into ``document``, ``has_checkpoint`` and ``last_published``.

    Null, malformed and empty documents count as no checkpoint. A checkpoint may have no watermark.
    """
    documents.allow_duplicate_keys(loads.sparkSession)
    return loads.withColumn(
        "document", documents.parse_document("checkpoint_json")
    ).withColumns(
        {
            "has_checkpoint": coalesce(
                array_size(documents.get_field_names("document")), lit(0)
            )
            > 0,
            "last_published": parse_instant(
                documents.get_field("document", ".last_published", "string")
            ),
        }
    )


def resolve_load_modes(
    loads: DataFrame, limits: FeedLimits = FeedLimits()
) -> DataFrame:
    """Resolve each load's mode, watermark and page limit. A load is full if requested or without a checkpoint."""
    is_incremental = "has_checkpoint AND requested_mode IS DISTINCT FROM 'full'"
    return with_checkpoint(loads).selectExpr(
        "load_id",
        "source_name",
        "started_at",
        f"IF({is_incremental}, 'incremental', 'full') AS load_mode",
        f"IF({is_incremental}, last_published, NULL) AS old_mark",
        f"IF({is_incremental}, {limits.incremental_pages}, {limits.full_pages}) AS page_cap",
    )


def select_pages_to_read(
    load_modes: DataFrame, responses: DataFrame, limits: FeedLimits = FeedLimits()
) -> DataFrame:
    """Select the first valid response per offset, up to the load's page limit or first missing or empty page."""
    valid_responses = responses.filter(
        f"page_offset BETWEEN 0 AND {limits.max_offset} AND page_offset % {limits.page_size} = 0"
    ).filter("records IS NOT NULL")
    page_number = row_number().over(
        Window.partitionBy("load_id").orderBy("page_offset")
    )
    return (
        first_per_key(
            valid_responses, ["load_id", "page_offset"], ["fetched_at", "page_id"]
        )
        .filter("size(records) > 0")
        .join(load_modes, "load_id")
        .withColumn("page_number", page_number)
        .filter(
            f"page_offset = (page_number - 1) * {limits.page_size} AND page_number <= page_cap"
        )
        .drop("page_number", "page_cap")
    )


def build_page_report(
    loads: DataFrame, pages: DataFrame, limits: FeedLimits = FeedLimits()
) -> DataFrame:
    """Report the record count and the number of prior failed attempts for each page read."""
    page_key = ["load_id", "page_offset"]
    responses = materialize(feeds.parse_responses(pages, ["published_date"]))
    selected_pages = select_pages_to_read(
        resolve_load_modes(loads, limits), responses, limits
    )
    attempts = responses.selectExpr(
        *page_key, "IF(records IS NULL, struct(fetched_at, page_id), NULL) AS failure"
    )
    return (
        null_safe_join(
            attempts,
            selected_pages.withColumn("page_records", size("records")),
            page_key,
        )
        .groupBy(*page_key, "page_id", "page_records")
        .agg(expr("count_if(failure < struct(fetched_at, page_id)) AS failed_attempts"))
    )


def feed_order_window() -> WindowSpec:
    return Window.partitionBy("load_id").orderBy("page_offset", "record_pos")


def classify_records(
    load_modes: DataFrame, responses: DataFrame, limits: FeedLimits = FeedLimits()
) -> DataFrame:
    """Return the records each load reads, with ingestion time and a ``verdict``: kept, stale or rejected.

    Feeds are roughly newest first, so a long run of stale records implies the rest was already ingested.
    The load ends at the record that completes the run, flagged ``stops``. Rejected records neither
    extend nor reset a run.
    """
    running_window = feed_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = feed_order_window().rowsBetween(Window.unboundedPreceding, -1)
    verdict_sql = """CASE WHEN published_at IS NULL THEN 'rejected'
                      WHEN published_at <= old_mark THEN 'stale'
                      ELSE 'kept' END"""
    records = feeds.with_ingestion_time(
        feeds.explode_records(select_pages_to_read(load_modes, responses, limits))
    )
    return (
        feeds.with_published_at(records)
        .withColumn("verdict", expr(verdict_sql))
        .withColumn(
            "stale_so_far", expr("count_if(verdict = 'stale')").over(running_window)
        )
        .withColumn(
            "stale_before_run",
            expr("max(IF(verdict = 'kept', stale_so_far, 0))").over(running_window),
        )
        .withColumn(
            "stops", expr(f"stale_so_far - stale_before_run = {limits.stale_run}")
        )
        .withColumn("earlier_stops", count_if("stops").over(preceding_window))
        .filter("earlier_stops = 0")
        .drop("stale_so_far", "stale_before_run", "earlier_stops")
    )


def kept_records(classified_records: DataFrame) -> DataFrame:
    return classified_records.filter("verdict = 'kept'")


def summarize_loads(load_modes: DataFrame, classified_records: DataFrame) -> DataFrame:
    """Return each load's record counts by verdict, stop position and latest publication timestamp."""
    verdicts = ["kept", "stale", "rejected"]
    load_stats = classified_records.groupBy("load_id").agg(
        *(
            expr(f"count_if(verdict = '{verdict}') AS {verdict}")
            for verdict in verdicts
        ),
        expr("max(IF(stops, page_offset, NULL)) AS stop_offset"),
        expr("max(IF(stops, record_pos, NULL)) AS stop_pos"),
        expr("max(published_at) AS newest_seen"),
    )
    return (
        load_modes.drop("old_mark", "page_cap")
        .join(load_stats, "load_id", "left")
        .fillna(0, verdicts)
    )


def filter_complete_loads(
    load_modes: DataFrame,
    classified_records: DataFrame,
    responses: DataFrame,
    limits: FeedLimits,
) -> DataFrame:
    """Return the IDs of complete loads that have no earlier incomplete load for the same source.

    A load is complete once it stops on stale records, reaches its page limit or finds an empty page,
    because no missing response can then change its result.
    """
    progress = classified_records.groupBy("load_id").agg(
        expr(f"max(page_offset) + {limits.page_size} AS page_offset"),
        expr("bool_or(stops) AS stopped"),
    )
    empty_pages = (
        responses.filter("size(records) = 0")
        .selectExpr("load_id", "page_offset", "true AS ended")
        .distinct()
    )
    is_complete = expr(
        f"(stopped OR ended OR page_offset >= page_cap * {limits.page_size}) IS TRUE"
    )
    loads_with_progress = load_modes.join(progress, "load_id", "left").fillna(
        0, "page_offset"
    )
    load_status = loads_with_progress.join(
        empty_pages, ["load_id", "page_offset"], "left"
    )
    first_incomplete = (
        load_status.filter(~is_complete)
        .groupBy("source_name")
        .agg(expr("min(struct(started_at, load_id)) AS open"))
    )
    loads_with_cutoff = null_safe_join(
        load_modes, first_incomplete, ["source_name"], "left"
    )
    return loads_with_cutoff.filter(
        "open IS NULL OR struct(started_at, load_id) < open"
    ).select("load_id")


def get_latest_full_loads(load_summary: DataFrame) -> DataFrame:
    """Return each source's latest full load that kept records, as a ``reload`` struct of start time and ID."""
    full_loads = load_summary.filter("load_mode = 'full' AND kept > 0")
    return full_loads.groupBy("source_name").agg(
        expr("max(struct(started_at, load_id)) AS reload")
    )


def filter_records_to_write(
    classified_records: DataFrame, latest_full_loads: DataFrame
) -> DataFrame:
    """Return the kept records not superseded by a later full load, so all loads can be applied in one write."""
    records = null_safe_join(
        kept_records(classified_records), latest_full_loads, ["source_name"], "left"
    )
    return records.filter(
        "reload IS NULL OR struct(started_at, load_id) >= reload"
    ).drop("reload")


def find_missed_postings(
    loads: DataFrame,
    pages: DataFrame,
    raw: DataFrame,
    limits: FeedLimits = FeedLimits(),
) -> DataFrame:
    """Find valid postings on any fetched page that no load kept and that are missing from ``raw``."""
    posting_key = ["source_name", "posting_id"]
    responses = materialize(
        feeds.parse_responses(pages, ["posting_id", "published_date"])
    )
    accepted_records = kept_records(
        classify_records(resolve_load_modes(loads, limits), responses, limits)
    )
    source_responses = null_safe_join(
        responses, loads.select("load_id", "source_name"), ["load_id"]
    )
    valid_records = feeds.with_published_at(
        feeds.explode_records(source_responses)
    ).filter("published_at IS NOT NULL")
    loaded_keys = (
        accepted_records.select(*posting_key)
        .union(raw.select(*posting_key))
        .withColumn("loaded", lit(True))
    )
    return (
        union_all(
            [
                valid_records.select(*posting_key, "fetched_at", "published_at"),
                loaded_keys,
            ]
        )
        .filter("posting_id IS NOT NULL")
        .groupBy(*posting_key)
        .agg(
            count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("published_at").alias("newest_published"),
            count("loaded").alias("times_loaded"),
        )
        .filter("times_loaded = 0")
        .drop("times_loaded")
    )
