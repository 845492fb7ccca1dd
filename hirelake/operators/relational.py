"""General-purpose DataFrame operators that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hirelake.schemas import Columns

# Number of 64-bit words in the bitmap. With two million keys, the false positive rate is about 1 in 17.
_BITMAP_FILTER_BITS = 1 << 19


def top_per_group(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(f"{rank_column} <= {k}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is treated as a regular key value."""
    return top_per_group(rows, key, order_by, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest version for each key. A null version counts as the latest."""
    return first_per_key(
        rows, key, [desc_nulls_first(column) for column in version_columns]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns.

    Spark broadcasts ``right`` only if its size statistics are small enough. Otherwise a null-safe join
    gets its own shuffles, which no adjacent aggregation or window reuses. This allows adaptive query
    execution (AQE) to split skewed partitions.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Prune wide rows before a join, keeping those whose ``name`` value is in ``keys`` plus some false positives.

    Only a bitmap of the key hashes is broadcast, so its size is bounded regardless of the number of keys.
    """
    slot = pmod(shiftright(xxhash64(name), 6), lit(_BITMAP_FILTER_BITS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{name}`) & 63))")
    bitmap = keys.groupBy(slot.alias("_slot")).agg(bit_or(bit_mask).alias("_bits"))
    return rows.join(
        broadcast(bitmap),
        (slot == col("_slot")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)
    column_sql = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return rows.selectExpr(
        *(
            f"CAST({column_sql[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def move_columns_to_front(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, ignoring any that are missing."""
    columns = rows.columns
    return rows.select(
        *dict.fromkeys([*(name for name in names if name in columns), *columns])
    )


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream steps filter on it.

    Catalyst pushes a predicate through a projection by inlining the column's expression, but never
    pushes it through the generator that produces the column.
    """
    return rows.withColumn(name, explode(array(value)))


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``, to compare rows with the same key without shuffling their values."""
    # Spark's hash ignores nulls and array lengths, so hash each column separately and include a null flag.
    return xxhash64(
        *(expr(f"struct(`{name}` IS NULL, xxhash64(`{name}`))") for name in columns)
    )
