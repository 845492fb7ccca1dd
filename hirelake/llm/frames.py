"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    explode,
    from_json,
    get,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirelake.llm.arrays import iter_text_slices
from hirelake.sources.scratch import materialize

# Results are keyed by id and text hash, so rows with duplicate or null ids still get their own results.
DOCUMENT_KEY = ("doc_id", "text_hash")
_COPIES_PER_BLOCK = 1024
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(f"`{name.replace('`', '``')}`")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex[:12]}"


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    return dict(
        zip(DOCUMENT_KEY, [column(id_col).cast("bigint"), xxhash64(column(text_col))])
    )


def content_hash(rows: DataFrame) -> Column:
    """Hash all hashable columns into a tie-breaker that is deterministic across task retries."""
    return xxhash64(
        *(
            column(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def project(rows: DataFrame, **columns: Column) -> DataFrame:
    return rows.select(*(expr.alias(name) for name, expr in columns.items()))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the document key and ``text``."""
    return project(docs, **document_key(id_col, text_col), text=column(text_col))


def join_results(
    rows: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` and add columns derived from the result struct, which is null for unmatched rows.

    The join's shuffle is not shared with any other operator, so adaptive query execution (AQE) can
    split skewed keys, and broadcasts the results only if runtime statistics show they are small.
    """
    result_col = unique_name("finding")
    key_aliases = {key: unique_name(key) for key in join_keys}
    result = col(result_col)
    # Compute the join keys first so Spark can prune the text before the shuffle if it isn't needed downstream.
    keyed = rows.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    join_conditions = [
        col(key_aliases[key]).eqNullSafe(result[key]) for key in join_keys
    ]
    joined = keyed.join(
        results.select(struct("*").alias(result_col)), join_conditions, "left"
    )
    return joined.withColumns(columns(result)).drop(result_col, *key_aliases.values())


def replicate_rows(
    rows: DataFrame, count: Column, index_col: str, key: Iterable[Column | str]
) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based index, spreading a key's copies across tasks in blocks."""
    block_start = col(index_col)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_starts = sequence(lit(0), count - 1, lit(_COPIES_PER_BLOCK))
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    blocks = (
        rows.filter(count > 0)
        .withColumn(index_col, explode(block_starts))
        .repartition(num_partitions, *key, block_start)
    )
    return blocks.withColumn(
        index_col,
        explode(
            sequence(block_start, least(block_start + _COPIES_PER_BLOCK, count) - 1)
        ),
    )


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its inputs, sized by the text in the first argument."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = list(iter_text_slices(arrays[0])) or [slice(0)]
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files as soon as each job finishes."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so it survives executor loss."""
    with frugally(rows.sparkSession):
        return materialize(rows)


def choose_group_count(rows: DataFrame, num_items: int, items_per_group: int) -> int:
    """Return the number of groups needed to fit all items and use all cores."""
    return max(
        ceil(num_items / items_per_group),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def array_literal(values: Sequence[int]) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def compute_range_bounds(rows: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return at most ``num_ranges`` ascending bounds that split the keys into ranges with similar row counts."""
    quantiles = from_json(
        lit(json.dumps([(i + 1) / num_ranges for i in range(num_ranges)])),
        "array<double>",
    )
    return (
        rows.agg(percentile_approx(key, quantiles, max(1000, 4 * num_ranges))).first()[
            0
        ]
        or []
    )[:-1]


def bisect_bounds(
    bounds: Sequence[int], predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading bounds that satisfy ``predicate`` using binary search."""
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")
    values = array_literal(bounds)

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(values, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)
