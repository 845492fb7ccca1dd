"""Ingest landed feed responses into the raw layer."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.operators import backlog, feeds, loads
from hirelake.operators.loads import FeedLimits
from hirelake.operators.relational import null_safe_join
from hirelake.plans.lake import Lake
from hirelake.schemas import LOAD_SUMMARY, RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.merges import replace_matching
from hirelake.sources.scratch import materialize, scratch_folder
from hirelake.sources.table import create_empty_df

log = logging.getLogger(__name__)


def ingest(
    lake: Lake,
    inputs: Inputs,
    mode: str = "auto",
    chained: bool = False,
    limits: FeedLimits = FeedLimits(),
    *,
    resume: bool = False,
    started_before: datetime | None = None,
) -> DataFrame:
    """Ingest the enabled boards' pending loads (all loads in ``full`` mode) and return a summary of each.

    By default, a load resumes from its checkpoint at fetch time. With ``chained``, it resumes from the
    checkpoint left by the previous pending load. With ``resume``, that chain starts from the lake's
    stored checkpoint, so a board whose checkpoint was cleared gets a full load.

    Failures are isolated per board, regardless of the response: a failed board's rows and checkpoint are
    unchanged, and the other boards are loaded. Unreadable landed files are recorded in ``unreadable_files``.
    The remaining files are ingested, but loads that may have had responses in an unreadable file stay pending.

    Rows are written before checkpoints and include their ``load_id``. A run interrupted between the two
    writes is safe to retry and replaces the rows that it already wrote.
    """

    def select_loads(feed_loads: DataFrame) -> DataFrame:
        if started_before:
            feed_loads = feed_loads.filter(
                col("started_at") < timestamp_ntz_literal(started_before)
            )
        enabled_loads = loads.with_requested_mode(
            loads.filter_enabled_loads(feed_loads, inputs.read("feed_sources")), mode
        )
        selected_loads = (
            enabled_loads if mode == "full" else lake.checkpoints.pending(enabled_loads)
        )
        return scratch.keep(
            lake.checkpoints.attach(selected_loads) if resume else selected_loads
        )

    def parse_pages(pages: DataFrame) -> DataFrame:
        # The ID range filter is pushed down to the scan, which skips files from older, completed loads.
        pages_in_range = pages.filter(col("load_id").between(min_load_id, max_load_id))
        return scratch.keep(feeds.parse_responses(pages_in_range), compact=True)

    with scratch_folder(lake.spark) as scratch:
        pending, unreadable_load_files = inputs.read_sound("feed_loads", select_loads)
        pending_count, min_load_id, max_load_id = pending.agg(
            count("*"), F.min("load_id"), F.max("load_id")
        ).first()
        log.info("pending loads: %d", pending_count)
        if not pending_count:
            _report_unreadable_files(lake, unreadable_load_files)
            return create_empty_df(lake.spark, LOAD_SUMMARY)
        responses, unreadable_page_files = inputs.read_sound("feed_pages", parse_pages)
        _report_unreadable_files(lake, unreadable_load_files + unreadable_page_files)

        # Records are selected by date alone. Text is read back only for the selected pages.
        record_dates = feeds.select_record_dates(responses)
        is_chained = chained or resume
        load_modes = (
            backlog.decide_chained_modes(pending, record_dates, limits)
            if is_chained
            else loads.resolve_load_modes(pending, limits)
        )
        classified = scratch.keep(
            loads.classify_records(load_modes, record_dates, limits)
        )
        completed_loads = summary = materialize(
            loads.summarize_loads(load_modes, classified)
        )
        full_loads = loads.get_latest_full_loads(summary)
        records_to_write = loads.filter_records_to_write(classified, full_loads).select(
            "page_id", "record_pos", "source_name", "load_mode"
        )
        raw_df = feeds.with_ingestion_time(
            feeds.select_records(responses, records_to_write)
        ).select(*RAW_POSTINGS, "load_id")
        load_keys = (
            feeds.with_ingestion_time(responses)
            .select("load_date", "load_id")
            .distinct()
        )
        keys_to_replace = null_safe_join(load_keys, pending, ["load_id"], "left_semi")
        replace_matching(
            lake.raw,
            raw_df,
            full_loads.select("source_name"),
            keys_to_replace,
            direct=True,
        )
        if unreadable_page_files:
            completed_loads = summary.join(
                loads.filter_complete_loads(
                    load_modes, classified, record_dates, limits
                ),
                "load_id",
            )
        lake.checkpoints.record(completed_loads)
    return summary


def _report_unreadable_files(lake: Lake, files: list[str]) -> None:
    for file in files:
        log.error("landed file is unreadable: %s", file)
    if files or lake.unreadable_files.is_stored():
        file_col = explode(lit(files).cast("array<string>")).alias("file")
        lake.unreadable_files.overwrite(
            lake.spark.range(1, numPartitions=1).select(file_col)
        )
