"""Load the clean layer from the raw layer by daily append, full rebuild or upsert.

Each job returns a status report for every board and day that it covers, and writes that report to
the ``clean_report`` table.
"""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sequence, xxhash64

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.operators import cleaning
from hirelake.operators.cleaning import SOURCE_POSTING_KEY, PROCESSORS, Processor
from hirelake.operators.relational import (
    conform_to_schema,
    null_safe_join,
    latest_per_key,
    row_hash,
    union_all,
)
from hirelake.operators.terms import Dictionary
from hirelake.plans.lake import Lake
from hirelake.schemas import CLEAN_POSTINGS, RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.merges import merge_rows, replace_matching, upsert
from hirelake.sources.scratch import ScratchFolder, scratch_folder
from hirelake.sources.table import create_empty_df

log = logging.getLogger(__name__)

FIRST_LOAD_DAY = date(2025, 11, 1)

_FETCH_KEY = (*SOURCE_POSTING_KEY, "ingested_at")
# The recipe column is a fingerprint of a clean row's inputs: the raw row, the processor and the term lists.
_RECIPES_SCHEMA = {
    "source_name": "string",
    "posting_id": "string",
    "recipe": "bigint",
    "load_date": "date",
}


class CleaningResult(NamedTuple):
    rows: DataFrame
    recipes: DataFrame
    report: DataFrame


def _run_processors_isolated(
    cleaner: cleaning.Cleaner, candidates: DataFrame, scratch: ScratchFolder
) -> tuple[list[DataFrame], list[str]]:
    """Stage each processor's output separately, and return the staged DataFrames and the boards that failed.

    When a processor raises, its boards are recursively bisected and retried to isolate the failing ones.
    """
    staged_dfs, failed_boards = [], []

    def try_process(name: str, df: DataFrame) -> bool:
        try:
            staged_dfs.append(scratch.keep(cleaner.process(df, name), compact=True))
        except Exception as error:
            log.error(
                "processor %s raised %s: %.300s", name, type(error).__name__, error
            )
            return False
        return True

    def bisect_failures(name: str, boards: list[str]) -> None:
        if len(boards) < 2:
            failed_boards.extend(boards)
            return
        for half in (boards[::2], boards[1::2]):
            if not try_process(name, candidates.filter(col("source_name").isin(half))):
                bisect_failures(name, half)

    for name in cleaner.processors:
        if not try_process(name, candidates):
            boards_df = (
                candidates.filter(col("processor") == name)
                .select("source_name")
                .distinct()
            )
            boards = [row.source_name for row in boards_df.collect()]
            if try_process(name, candidates.limit(0)):
                bisect_failures(name, boards)
            else:
                failed_boards.extend(boards)
    return staged_dfs, failed_boards


def clean_days(
    lake: Lake,
    inputs: Inputs,
    scratch: ScratchFolder,
    date_range: tuple[date, date],
    run_time: datetime,
    processors: Mapping[str, Processor] = PROCESSORS,
    processed_fingerprints: DataFrame | None = None,
) -> CleaningResult:
    """Clean the load dates in ``date_range`` (inclusive) into ``scratch``, reading only those partitions.

    Postings in ``processed_fingerprints`` are skipped before tagging. If a board's processor raises
    at any step, the board produces no rows and is reported; other boards are unaffected.
    """
    raw_df = lake.raw.read_or_empty(RAW_POSTINGS).filter(
        col("load_date").between(*date_range)
    )
    sources = inputs.read("feed_sources")
    dictionary = Dictionary.from_table(inputs.read("term_lists"))
    batches = scratch.keep(cleaning.check_batches(raw_df))
    cleaner = cleaning.Cleaner(sources, dictionary, run_time, processors)
    candidates = cleaner.candidates(raw_df, batches)
    candidates = candidates.withColumn(
        "recipe", xxhash64(row_hash(candidates.columns), lit(dictionary.digest()))
    )
    if processed_fingerprints is not None:
        candidates = null_safe_join(
            candidates, processed_fingerprints, list(_RECIPES_SCHEMA), "left_anti"
        )
    candidates = scratch.keep(candidates, compact=True)
    staged_dfs, failed_boards = _run_processors_isolated(cleaner, candidates, scratch)
    processor_failed = col("source_name").isin(failed_boards)
    batches = batches.withColumn("fails", col("fails") | processor_failed)
    report = cleaning.batch_status(
        batches, sources, sequence(*map(lit, date_range)), processors
    )
    clean_df = union_all(staged_dfs or [create_empty_df(lake.spark, CLEAN_POSTINGS)])
    return CleaningResult(
        clean_df, candidates.filter(~processor_failed).select(*_RECIPES_SCHEMA), report
    )


def _filter_new_or_changed(
    df: DataFrame, existing: DataFrame, run_time: datetime, scratch: ScratchFolder
) -> DataFrame:
    """Drop rows that duplicate their fetch's latest stored result or a result stored with this run time.

    Duplicates are detected by hash, so text is shuffled only if there are too many of them to broadcast.
    """
    content_hash = row_hash(name for name in CLEAN_POSTINGS if name != "processed_at")
    existing_hashes = conform_to_schema(existing, CLEAN_POSTINGS).select(
        *_FETCH_KEY, "processed_at", content_hash.alias("_result")
    )
    current_run_hashes = existing_hashes.filter(
        col("processed_at") == timestamp_ntz_literal(run_time)
    )
    known_hashes = latest_per_key(existing_hashes, _FETCH_KEY, ["processed_at"]).union(
        current_run_hashes
    )
    join_keys = [*_FETCH_KEY, "_result"]
    hashed_df = df.withColumn("_result", content_hash)
    duplicate_keys = scratch.keep(
        null_safe_join(
            hashed_df.select(*join_keys), known_hashes, join_keys, "left_semi"
        )
    )
    return null_safe_join(hashed_df, duplicate_keys, join_keys, "left_anti").drop(
        "_result"
    )


def clean_day(
    lake: Lake,
    inputs: Inputs,
    load_date: date,
    run_time: datetime,
    processors: Mapping[str, Processor] = PROCESSORS,
) -> DataFrame:
    """Append the clean rows for one load date. Half-hourly reruns add only new or differently tagged rows.

    ``clean_recipes`` caches input fingerprints so that unchanged postings are not tagged again. The
    cache is valid only if nothing else has written to the clean table. Processors are identified
    by name, so after changing one, rename it or rebuild.
    """
    clean_table = lake.clean
    cache = lake.clean_recipes
    is_cache_valid = (
        cache.version().marks.get(clean_table.path) == clean_table.version().number
    )
    processed_fingerprints = (
        cache.read({(load_date.isoformat(),)}) if is_cache_valid else None
    )
    with scratch_folder(lake.spark) as scratch:
        clean_df, fingerprints, report = clean_days(
            lake,
            inputs,
            scratch,
            (load_date, load_date),
            run_time,
            processors,
            processed_fingerprints,
        )
        if not (is_cache_valid and fingerprints.isEmpty()):
            existing = clean_table.read_or_empty(
                CLEAN_POSTINGS, clean_table.partitions_of(clean_df)
            ).filter(col("load_date") == load_date)
            clean_table.append(
                _filter_new_or_changed(clean_df, existing, run_time, scratch),
                direct=True,
            )
            cache.replace(
                set() if is_cache_valid else None,
                fingerprints,
                {clean_table.path: clean_table.version().number},
            )
        return _write_report(lake, report)


def rebuild_clean(
    lake: Lake,
    inputs: Inputs,
    run_time: datetime,
    start_date: date = FIRST_LOAD_DAY,
    processors: Mapping[str, Processor] = PROCESSORS,
) -> DataFrame:
    """Replace each board's clean rows with the latest version of its postings since ``start_date``.

    Failed batches are skipped, and a board that produces no rows keeps its existing ones.
    """
    with scratch_folder(lake.spark) as scratch:
        clean_df, _, report = clean_days(
            lake, inputs, scratch, (start_date, run_time.date()), run_time, processors
        )
        rebuilt_boards = scratch.keep(clean_df.select("source_name").distinct())
        existing = lake.clean.read_or_empty(CLEAN_POSTINGS)
        if dict(existing.dtypes) == dict(clean_df.dtypes):
            replace_matching(lake.clean, clean_df, rebuilt_boards)
        else:
            # Columns from an older schema are retained only while some board has not been rebuilt.
            retained_df = null_safe_join(
                existing, rebuilt_boards, ["source_name"], "left_anti"
            )
            lake.clean.overwrite(
                clean_df
                if retained_df.isEmpty()
                else union_all([clean_df, retained_df])
            )
        return _write_report(lake, report)


def merge_clean(
    lake: Lake,
    inputs: Inputs,
    run_time: datetime,
    start_date: date = FIRST_LOAD_DAY,
    processors: Mapping[str, Processor] = PROCESSORS,
) -> DataFrame:
    """Upsert the latest versions since ``start_date``, leaving one row per board and posting in the whole layer.

    Postings appended more than once are deduplicated to their latest row, even if this run does not update them.
    """
    order_cols = ["ingested_at"], ["processed_at"]
    with scratch_folder(lake.spark) as scratch:
        clean_df, _, report = clean_days(
            lake, inputs, scratch, (start_date, run_time.date()), run_time, processors
        )
        existing = lake.clean.read_or_empty(CLEAN_POSTINGS)
        duplicate_keys = scratch.keep(
            existing.groupBy(*SOURCE_POSTING_KEY).count().filter("count > 1")
        )
        duplicates = null_safe_join(
            existing, duplicate_keys, SOURCE_POSTING_KEY, "left_semi"
        )
        upsert(
            lake.clean,
            merge_rows(duplicates, clean_df, SOURCE_POSTING_KEY, *order_cols),
            SOURCE_POSTING_KEY,
            *order_cols
        )
        return _write_report(lake, report)


def _write_report(lake: Lake, report: DataFrame) -> DataFrame:
    lake.clean_report.overwrite(report)
    return lake.clean_report.read()
