"""Assign contiguous, size-balanced shards using a global prefix sum, without a global sort.

Rows are range-partitioned by id. A row's offset is the total size of all preceding partitions plus a
running sum within its own, so rows are shuffled once and only partition totals are collected on the
driver. Assignments depend only on row values, so they are deterministic across task retries.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
)

from hirelake.llm.frames import (
    column,
    content_hash,
    bisect_bounds,
    array_literal,
    compute_range_bounds,
    reliable_checkpoint,
    unique_name,
)

RANGE_BYTES = 128 << 20
# Caps the range metadata embedded in the query plan. Past the cap, ranges get larger instead.
MAX_RANGES = 200_000
_TIE_BREAKER_RANGE = 1 << 30


def _range_partition_id(entry: Column, bounds: list[int]) -> Column:
    """Return a row's range partition. An id spanning several ranges is split across them in tie-breaker order."""
    first = bisect_bounds(bounds, lambda bound: bound < entry["id"])
    last = bisect_bounds(bounds, lambda bound: bound <= entry["id"])
    return first + floor(entry["tie"] * (last - first + 1) / _TIE_BREAKER_RANGE).cast(
        "int"
    )


def _place(
    entry: Column, partition_id: Column, byte_offsets: list[int], row_offsets: list[int]
) -> Column:
    """Return a struct with the row's global byte offset and zero-based row index."""
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy(entry)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = (
        get(array_literal(byte_offsets), partition_id)
        + F.sum(entry["size"]).over(running_window)
        - entry["size"]
    )
    row_idx = (
        get(array_literal(row_offsets), partition_id)
        + row_number().over(running_window)
        - 1
    )
    return struct(offset.alias("offset"), row_idx.alias("row"))


def assign_shards(
    docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    A row's size is the UTF-8 length of its text plus one separator byte; null text counts as empty.
    Rows are ordered by id and split into equal byte ranges, and each row is assigned to the shard
    containing its midpoint. A shard therefore deviates from its target size by at most the longest
    text, and a text longer than the target may leave a shard empty. Null ids sort first. Duplicate
    rows and rows that share an id each get their own slot, in an order determined by their content.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_cols = entry_col, partition_col, position_col = [
        unique_name(prefix) for prefix in ("entry", "part", "place")
    ]
    entry, partition_id, position = map(col, temp_cols)
    sort_key_and_size = struct(
        coalesce(column(id_col).cast("bigint"), lit(-(1 << 63))).alias("id"),
        pmod(content_hash(docs), lit(_TIE_BREAKER_RANGE)).alias("tie"),
        (coalesce(octet_length(column(text_col)), lit(0)).cast("bigint") + 1).alias(
            "size"
        ),
    )
    docs = docs.withColumn(entry_col, sort_key_and_size)
    entries = reliable_checkpoint(docs.select(entry))
    total_bytes = entries.agg(F.sum(entry["size"])).first()[0] or 1
    target_ranges = max(
        ceil(total_bytes / RANGE_BYTES),
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bounds = compute_range_bounds(entries, entry["id"], min(target_ranges, MAX_RANGES))

    sizes = [0] * (len(bounds) + 1)
    counts = [0] * (len(bounds) + 1)
    partition_totals = entries.groupBy(_range_partition_id(entry, bounds)).agg(
        F.sum(entry["size"]), F.count("*")
    )
    for idx, size, count in partition_totals.collect():
        sizes[idx], counts[idx] = size, count
    offsets = list(accumulate(sizes, initial=0)), list(accumulate(counts, initial=0))

    def add_positions(df: DataFrame) -> DataFrame:
        return df.withColumn(
            partition_col, _range_partition_id(entry, bounds)
        ).withColumn(position_col, _place(entry, partition_id, *offsets))

    doubled_midpoint = (2 * position["offset"] + entry["size"]).cast("decimal(20, 0)")
    shard = call_function(
        "div", doubled_midpoint * n_shards, lit(2 * total_bytes)
    ).cast("int")
    shard_starts = dict(
        add_positions(entries).groupBy(shard).agg(F.min(position["row"])).collect()
    )
    slot = position["row"] - get(
        array_literal([shard_starts.get(shard_id, 0) for shard_id in range(n_shards)]),
        shard,
    )
    output_columns = {
        "size": entry["size"],
        "byte_offset": position["offset"],
        "shard": shard,
        "slot": slot,
    }
    return add_positions(docs).withColumns(output_columns).drop(*temp_cols)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
