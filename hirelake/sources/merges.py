"""Upserts and other row-level table updates that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, lit, struct

from hirelake.operators.relational import (
    conform_to_schema,
    first_per_key,
    null_safe_join,
    row_hash,
    union_all,
)
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.table import CommitMarkers, Table


def merge_rows(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one complete row per key, preferring the update unless the existing row has a higher version.

    Duplicates of a key and version within one input are resolved by the highest ``tiebreak_cols``.
    """
    combined_df = union_all(
        [
            existing_df.selectExpr("*", "false AS _update"),
            updates_df.selectExpr("*", "true AS _update"),
        ]
    )
    return first_per_key(
        combined_df,
        key_cols,
        [desc(name) for name in (*version_cols, "_update", *tiebreak_cols)],
    ).drop("_update")


def _read_matching_rows(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the rows matching ``keys_df``, pruning partitions if it includes all partition columns."""
    partitions = (
        table.partitions_of(keys_df)
        if set(table.partition_by) <= set(keys_df.columns)
        else None
    )
    return null_safe_join(
        table.read_or_empty(dict(keys_df.dtypes), partitions),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def _key_range_predicate(keys_df: DataFrame, key_col: str) -> Column:
    """Build a min/max filter so that predicate pushdown can skip row groups outside the key range."""
    min_key, max_key, has_null = keys_df.agg(
        F.min(key_col), F.max(key_col), bool_or(isnull(key_col))
    ).first()
    return col(key_col).between(min_key, max_key) | (
        isnull(key_col) & lit(bool(has_null))
    )


def upsert(
    table: Table,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    tiebreak_cols: Sequence[str] = (),
    *,
    direct: bool = False,
) -> None:
    """Insert or replace rows by key, as in ``merge_rows``. Rows with other keys are unchanged.

    Only keys and versions determine which updates apply. Only partitions containing a replaced row are
    rewritten, so a row whose partition values change is removed from its old partition. If no update applies,
    nothing is written. With ``direct``, updates are shuffled by key only and not again for the write.
    """
    latest_updates = first_per_key(
        updates_df,
        key_cols,
        [desc(name) for name in (*version_cols, *tiebreak_cols)] or [lit(0)],
    )
    if table.initial is None and not table.is_stored():
        table.overwrite(latest_updates, direct=direct)
        return
    column_types = dict(updates_df.dtypes)
    with scratch_folder(table.spark) as scratch:
        updates_to_apply = latest_updates = scratch.keep(latest_updates, compact=True)
        lookup_schema = {
            name: column_types[name]
            for name in (*key_cols, *version_cols, *table.partition_by)
        }
        existing_df = conform_to_schema(table.read(), lookup_schema).filter(
            _key_range_predicate(latest_updates, key_cols[-1])
        )
        if version_cols:
            incoming_versions = latest_updates.select(
                *key_cols, struct(*version_cols).alias("_offered")
            )
            newer_existing_df = null_safe_join(
                existing_df, incoming_versions, key_cols
            ).filter(struct(*version_cols) > col("_offered"))
            updates_to_apply = null_safe_join(
                latest_updates,
                scratch.keep(newer_existing_df.select(*key_cols)),
                key_cols,
                "left_anti",
            )
        if table.is_stored() and updates_to_apply.isEmpty():
            return
        affected_partitions = table.partitions_of(
            null_safe_join(existing_df, updates_to_apply, key_cols, "left_semi")
        )
        unchanged_df = null_safe_join(
            table.read(affected_partitions),
            updates_to_apply.select(*key_cols),
            key_cols,
            "left_anti",
        )
        table.replace(
            affected_partitions, updates_to_apply, carried=unchanged_df, direct=direct
        )


def filter_changed_rows(
    df: DataFrame, existing_hashes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return new or changed rows by comparing each key's ``row_hash`` with its ``digest`` in ``existing_hashes``."""
    hashed_df = df.withColumn("digest", row_hash(df.columns))
    return null_safe_join(
        hashed_df,
        existing_hashes.select(*key_cols, "digest"),
        [*key_cols, "digest"],
        "left_anti",
    ).drop("digest")


def replace_matching(
    table: Table, df: DataFrame, *delete_keys: DataFrame, direct: bool = False
) -> None:
    """Delete the rows that match any ``delete_keys`` DataFrame on all of its columns, and insert ``df``."""
    existing_cols = set(table.read_or_empty(dict(df.dtypes)).columns)
    delete_keys = [
        keys_df for keys_df in delete_keys if set(keys_df.columns) <= existing_cols
    ]
    affected_partitions = table.partitions_of(
        *(_read_matching_rows(table, keys_df) for keys_df in delete_keys)
    )
    unchanged_df = table.read_or_empty(dict(df.dtypes), affected_partitions)
    for keys_df in delete_keys:
        unchanged_df = null_safe_join(
            unchanged_df, keys_df, keys_df.columns, "left_anti"
        )
    table.replace(affected_partitions, df, carried=unchanged_df, direct=direct)


def increment_counts(
    table: Table,
    deltas_df: DataFrame,
    count_col: str,
    markers: CommitMarkers,
    thereof: Sequence[str] = (),
) -> None:
    """Add ``deltas_df`` to ``count_col`` and its subtotal columns ``thereof``, grouping by all other columns.

    Idempotent: the update is skipped if ``markers`` have already been committed.
    """
    if table.has_applied(markers):
        return
    measure_cols = (count_col, *thereof)
    key_cols = [name for name in deltas_df.columns if name not in measure_cols]
    affected_partitions = table.partitions_of(deltas_df)
    existing_df = table.read_or_empty(dict(deltas_df.dtypes), affected_partitions)
    totals_df = (
        existing_df.unionByName(deltas_df)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    table.replace(affected_partitions, totals_df.filter(f"{count_col} <> 0"), markers)


def refresh_changed_partitions(
    target: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    *,
    direct: bool = False,
) -> None:
    """Recompute the ``target`` partitions that changed in ``source``. Both must have the same partitioning."""
    applied_version = target.version().marks.get(source.path)
    latest_version = source.version().number
    if applied_version != latest_version:
        changed_partitions = (
            source.partitions_changed_since(applied_version)
            if applied_version
            else None
        )
        target.replace(
            changed_partitions,
            transform(source.read(changed_partitions)),
            {source.path: latest_version},
            direct=direct,
        )
