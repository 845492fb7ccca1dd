"""Sync the posting dimension to the serving table."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from hirelake.jobs import run_concurrently
from hirelake.operators.relational import conform_to_schema
from hirelake.operators.search import (
    partition_into_segments,
    tokenize_postings,
    stem_index,
    build_stemmed_vocabulary,
    build_word_index,
)
from hirelake.operators.serving import meets_constraints, select_serving_columns
from hirelake.plans.lake import Lake
from hirelake.schemas import SERVED_POSTINGS
from hirelake.sources.inputs import Inputs
from hirelake.sources.merges import refresh_changed_partitions
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.table import Table
from hirelake.sources.targets import SERVING_PARTITION, ServingTarget

log = logging.getLogger(__name__)


def sync_serving(
    dimension: DataFrame,
    target: ServingTarget,
    quarantine_table: Table,
    *,
    is_stored: bool = False
) -> int:
    """Upsert the postings into the target and return the number of quarantined rows.

    Postings missing an id, title or description would violate the target's constraints, so they are
    written to ``quarantine_table`` instead. An interrupted sync can be completed by rerunning it. The
    dimension is read several times, so it is staged first unless ``is_stored`` is true.
    """
    with scratch_folder(dimension.sparkSession) as scratch:
        serving_df = (
            select_serving_columns(dimension)
            if is_stored
            else scratch.keep(select_serving_columns(dimension))
        )
        valid_df = serving_df.filter(meets_constraints())
        invalid_df = serving_df.filter(~meets_constraints())
        writes = partial(quarantine_table.overwrite, invalid_df), partial(
            target.upsert, valid_df
        )
        quarantined_count, *_ = run_concurrently(
            serving_df.sparkSession, invalid_df.count, *writes
        )
    log.info("postings set aside in %s: %d", quarantine_table.path, quarantined_count)
    return quarantined_count


def refresh_stem_index(lake: Lake, inputs: Inputs) -> None:
    """Reindex the serving table's month partitions that changed since the last refresh, or all on the first run.

    Each file holds one segment's entries sorted by stem, so whole documents are shuffled rather than tokens.
    """
    with scratch_folder(lake.spark) as scratch:

        def build_index(serving_df: DataFrame) -> DataFrame:
            serving_df = conform_to_schema(
                serving_df, {**SERVED_POSTINGS, SERVING_PARTITION: "date"}
            )
            vocabulary = scratch.keep(
                build_stemmed_vocabulary(
                    tokenize_postings(serving_df), inputs.read_optional("stop_words")
                )
            )
            return stem_index(
                tokenize_postings(
                    partition_into_segments(serving_df, SERVING_PARTITION),
                    [SERVING_PARTITION],
                ),
                vocabulary,
            )

        refresh_changed_partitions(
            lake.stem_index, lake.serving.table, build_index, direct=True
        )


def sync_lake(lake: Lake, inputs: Inputs, target: ServingTarget) -> int:
    """Sync the posting dimension, then refresh the stem index if the target is the lake's own serving table."""
    dimension = lake.posting_dimension
    quarantined_count = sync_serving(
        dimension.read(), target, lake.set_aside, is_stored=dimension.is_stored()
    )
    if target is lake.serving:
        refresh_stem_index(lake, inputs)
    return quarantined_count


def build_search_index(lake: Lake, inputs: Inputs) -> None:
    """Overwrite the word index of the lake's serving table."""
    lake.search_index.overwrite(
        build_word_index(lake.serving.read(), inputs.read("stop_words"))
    )
