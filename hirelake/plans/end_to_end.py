"""End-to-end pipeline: feed responses, raw layer, clean layer, analytic tables, serving table."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.operators.cleaning import PROCESSORS, Processor
from hirelake.plans.analytic import build_analytic_tables
from hirelake.plans.clean import clean_day, rebuild_clean
from hirelake.plans.ingest import ingest
from hirelake.plans.lake import Lake
from hirelake.plans.sync import sync_lake
from hirelake.schemas import RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.scratch import freeing_intermediates
from hirelake.sources.targets import ServingTarget

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutcome:
    """Result of a pipeline stage: succeeded, failed, skipped (on request) or aborted (after an upstream failure)."""

    stage: str
    status: str
    seconds: float = 0.0
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    stages: list[StageOutcome]

    @property
    def exit_code(self) -> int:
        return int(any(outcome.error for outcome in self.stages))

    def raise_on_failure(self) -> None:
        for outcome in self.stages:
            if outcome.error:
                raise outcome.error


def run_end_to_end(
    lake: Lake,
    inputs: Inputs,
    run_time: datetime,
    mode: str = "auto",
    target: ServingTarget | None = None,
    skip_sync: bool = False,
    processors: Mapping[str, Processor] | None = None,
    resume: bool = False,
) -> RunReport:
    """Run the four stages, each reading the previous stage's output. Mode ``full`` also rebuilds the clean layer.

    A stage failure aborts the run and leaves upstream tables in place. Every stage is safe to rerun,
    so an interrupted run is resumed by restarting it. ``processors`` are available to boards in addition
    to the standard one, and ``resume`` is forwarded to ``ingest``. Per-board failures do not abort the run;
    they are recorded in the ``clean_report`` and ``unreadable_files`` tables.
    """
    processors = {**PROCESSORS, **(processors or {})}

    def run_clean() -> None:
        if mode == "full":
            rebuild_clean(lake, inputs, run_time, processors=processors)
        else:
            clean_day(lake, inputs, run_time.date(), run_time, processors)

    def run_sync() -> None:
        if target is None:
            raise ValueError("no serving target is configured")
        sync_lake(lake, inputs, target)

    stages = {
        "ingest": lambda: ingest(lake, inputs, mode, resume=resume),
        "clean": run_clean,
        "analytic": lambda: build_analytic_tables(lake, run_time.date()),
        "sync": None if skip_sync else run_sync,
    }
    report = RunReport([])
    for stage, stage_fn in stages.items():
        if stage_fn is None or report.exit_code:
            outcome = StageOutcome(stage, "aborted" if stage_fn else "skipped")
        else:
            with freeing_intermediates(lake.spark):
                outcome = _run_stage(stage, stage_fn)
        log.info("stage %s %s after %.1f s", stage, outcome.status, outcome.seconds)
        report.stages.append(outcome)
    return report


def summarize_board_outcomes(lake: Lake, run_time: datetime) -> DataFrame:
    """Return each board's raw row count, cleaning status for the run date, and description characters added."""
    is_run_date = col("load_date") == run_time.date()
    raw_counts = (
        lake.raw.read_or_empty(RAW_POSTINGS)
        .groupBy("source_name")
        .agg(count("*").alias("raw_rows"))
    )
    appended = lake.clean.read().filter(
        is_run_date & (col("processed_at") == timestamp_ntz_literal(run_time))
    )
    char_counts = appended.groupBy("source_name").agg(
        F.sum(length("clean_description")).alias("description_chars")
    )
    report = lake.clean_report.read().filter(is_run_date)
    outcomes = report.join(raw_counts, "source_name", "left").join(
        char_counts, "source_name", "left"
    )
    columns = (
        "source_name",
        "raw_rows",
        "status",
        "reason",
        "processed_postings",
        "description_chars",
    )
    return outcomes.select(*columns).fillna(0)


def _run_stage(stage: str, stage_fn: Callable[[], object]) -> StageOutcome:
    start_time = perf_counter()
    try:
        stage_fn()
    except Exception as error:
        log.exception("stage %s raised an error", stage)
        return StageOutcome(stage, "failed", perf_counter() - start_time, error)
    return StageOutcome(stage, "succeeded", perf_counter() - start_time)
