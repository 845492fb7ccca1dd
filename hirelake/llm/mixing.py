"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's sampling rate (target / size) is the expected number of copies of each of its documents.
The fractional part is resolved by dependent rounding: two documents at a time exchange probability
mass until one reaches 0 or 1, preserving both their expected values and their total word count.
Each bounded-size group leaves one unresolved document, and these are combined in a tree reduction.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from hirelake.llm.arrays import Words
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    column,
    content_hash,
    document_key,
    replicate_rows,
    project,
    reliable_checkpoint,
    batched_text_udf,
    unique_name,
    join_results,
)
from hirelake.operators.relational import first_per_key, null_safe_join, union_all

GROUP_SIZE = 4096
_TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return batched_text_udf(
        lambda texts: pa.array(Words.of(texts).count_of_text), "bigint"
    )(text)


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = project(docs, source=column(source_col)).distinct()
    return sources.withColumn(
        "weight",
        get(lit([float(weight) for weight in weights]), source_index % len(weights)),
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``weight`` and ``source_size``.

    Allocates ``budget`` times the total size in proportion to weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed (water-filling). Sources saturate
    in order of cap / weight, so the final words per unit weight is the maximum, over all prefixes
    of that order, of remaining words / remaining weight.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    capacity = when(weight > 0, cap).otherwise(0.0)
    window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_words = (
        F.sum("source_size").over(full_window) * float(budget)
        - F.sum(capacity).over(running_window)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level",
        when(weight > 0, try_divide(remaining_words, remaining_weight)).otherwise(0.0),
    )
    return levels.withColumn(
        "target", least(capacity, weight * F.max("level").over(full_window))
    ).drop("level")


def pivotal_sample(
    sizes: Sequence[float], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving expected values and the size-weighted sum."""
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not sizes[current]:
            probs[current] = float(draw < probs[current])
            continue
        pair = [current] if pivot is None else [pivot, current]
        if pivot is not None:
            gain = min(
                (1 - probs[pivot]) * sizes[pivot], probs[current] * sizes[current]
            )
            loss = min(
                probs[pivot] * sizes[pivot], (1 - probs[current]) * sizes[current]
            )
            delta = gain if draw * (gain + loss) < loss else -loss
            probs[pivot] += delta / sizes[pivot]
            probs[current] -= delta / sizes[current]
        pivot = None
        for index in pair:
            if _TOLERANCE < probs[index] < 1 - _TOLERANCE:
                pivot = index
            else:
                probs[index] = float(round(probs[index]))
    return probs


def _sample_node(group: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node, longest documents first so the unresolved one tends to be short."""
    group = group.sort_by(
        [("size", "descending"), ("doc_id", "ascending"), ("text_hash", "ascending")]
    )
    probs = pivotal_sample(
        *(group[name].to_numpy().tolist() for name in ("size", "chance", "draw"))
    )
    return group.drop_columns("chance").append_column(
        "chance", pa.array(np.array(probs))
    )


def _sample_hierarchically(
    units: DataFrame, max_source_docs: int, seed: int, group_size: int
) -> DataFrame:
    """Run pivotal sampling over one reduction tree per source, sized by the source's document count."""
    num_leaves = ceil(col("documents") / group_size)
    pending = units.withColumn(
        "node", pmod(xxhash64(lit(seed), "doc_id", "text_hash"), num_leaves)
    )
    resolved, level = [], 0
    while group_size**level < max_source_docs or not level:
        level += 1
        draw = shiftrightunsigned(
            xxhash64(lit(seed), lit(level), "doc_id", "text_hash"), 11
        ) / float(1 << 53)
        candidates = pending.withColumn("draw", draw)
        rounded = reliable_checkpoint(
            candidates.groupBy("source", "node").applyInArrow(
                _sample_node, candidates.schema
            )
        )
        resolved.append(rounded.filter("chance IN (0, 1)"))
        pending = rounded.filter("chance NOT IN (0, 1)").withColumn(
            "node", floor(col("node") / group_size)
        )
    return union_all([*resolved, pending.withColumn("chance", F.round("chance"))])


def _sampling_unit_key(
    id_col: str, text_col: str, source_col: str
) -> dict[str, Column]:
    return {**document_key(id_col, text_col), "source": column(source_col)}


def build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    group_size: int = GROUP_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute copy counts per document so each source gets its share of ``budget`` times the total word count.

    ``weights`` has ``source`` and ``weight`` columns; sources without a weight are excluded from the mix.
    The plan has ``doc_id``, ``text_hash``, ``source``, ``rows``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``rounded_up``. Each source's last unresolved probability is rounded to
    the nearest integer, so the sampled word count is within half a document of the target. The plan is
    deterministic for a given seed and input, regardless of partitioning.

    Null sources and ids are treated as regular values, and a null or empty text has size 0. Rows with
    the same id, text and source share one plan entry: each of these ``rows`` is emitted ``copies`` times,
    and ``rounded_up`` of them (never all) get one extra copy. Empty input produces an empty plan.
    """
    if group_size < 2:
        raise ValueError("a group must hold two documents at least")
    key = _sampling_unit_key(id_col, text_col, source_col)
    doc_sizes = project(docs, **key, size=word_count(column(text_col)))
    units = reliable_checkpoint(
        doc_sizes.groupBy(*key, "size").agg(count("*").alias("rows"))
    )
    sources = units.groupBy("source").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("documents")
    )
    weighted = null_safe_join(
        sources,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    targets = reliable_checkpoint(
        compute_source_targets(weighted, budget, max_repeats).drop("weight")
    )
    expected_copies = col("rows") * coalesce(
        try_divide("target", "source_size"), lit(0.0)
    )
    unit_probs = null_safe_join(units, targets, ["source"]).withColumns(
        {"certain": floor(expected_copies), "chance": expected_copies % 1}
    )
    rounded = _sample_hierarchically(
        unit_probs, targets.agg(F.max("documents")).first()[0] or 0, seed, group_size
    )
    return rounded.withColumn("total", expr("certain + bigint(chance)")).selectExpr(
        *key,
        "rows",
        "size",
        "source_size",
        "target",
        "int(total DIV rows) AS copies",
        "total % rows AS rounded_up",
    )


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand the plan to one entry per input row, including duplicates, each with its own ``copies``."""
    expanded = replicate_rows(plan, col("rows"), "row", DOCUMENT_KEY)
    return expanded.withColumn("copies", expr("copies + int(row < rounded_up)")).drop(
        "rows", "row", "rounded_up"
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row, unchanged, according to the plan. Rows missing from the plan are dropped.

    When only some rows with the same id, text and source are rounded up, one representative supplies the extra copies.
    """
    key = _sampling_unit_key(id_col, text_col, source_col)
    copy_col = unique_name("copy")
    extra_col = unique_name("more")

    def explode_copies(entry: Column) -> dict[str, Column]:
        return {copy_col: explode(array_repeat(lit(0), entry["copies"]))}

    remainders = reliable_checkpoint(
        plan.filter("rounded_up > 0").select(*key, "rounded_up")
    )
    duplicates = join_results(
        docs, remainders, key, lambda entry: {extra_col: entry}
    ).filter(isnotnull(extra_col))
    representatives = first_per_key(duplicates, [extra_col], [content_hash(docs)])
    extra_copies = replicate_rows(
        representatives, col(extra_col)["rounded_up"], copy_col, [extra_col]
    ).drop(extra_col, copy_col)
    return (
        join_results(docs, plan.select(*key, "copies"), key, explode_copies)
        .drop(copy_col)
        .union(extra_copies)
    )
