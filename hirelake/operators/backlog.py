"""Replay a backlog of loads, each resuming from the previous load's checkpoint.

A source's loads form a dependency chain, but they are not run sequentially. A source's state is a
single number, its watermark in microseconds, and a record is kept if and only if the state is below
a threshold that depends only on its load. Each load therefore reduces to a state transition: a short
list of rules of the form "if state < ``below``, set it to ``saves``". Consecutive transitions compose
into another such list, so a parallel prefix scan over bounded-size blocks resolves chains of any length.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    get,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from hirelake.operators import feeds
from hirelake.operators.loads import (
    FeedLimits,
    feed_order_window,
    select_pages_to_read,
    with_checkpoint,
)
from hirelake.operators.relational import first_per_key
from hirelake.sources.scratch import materialize

# Sentinel states sort before all timestamps; the unbounded threshold is greater than every state.
_NO_CHECKPOINT = -(2**62) - 1
_NO_MARK = -(2**62)
_UNBOUNDED_THRESHOLD = 2**62

_NO_RULES = "CAST(array() AS ARRAY<STRUCT<below: BIGINT, saves: BIGINT>>)"


def replay_loads(
    loads: DataFrame,
    responses: DataFrame,
    limits: FeedLimits = FeedLimits(),
    block_size: int = 1000,
) -> DataFrame:
    """Return each load's mode, starting watermark, kept record count and saved watermark.

    Only a source's first load uses its own ``checkpoint_json``.
    """
    if block_size < 4:
        raise ValueError("blocks of fewer than 4 loads may not shorten a chain")
    loads = loads.withColumn("turn", struct("started_at", "load_id"))
    initial_states = with_checkpoint(
        first_per_key(loads, ["source_name"], ["turn"])
    ).selectExpr(
        "source_name",
        f"IF(has_checkpoint, coalesce(unix_micros(last_published), {_NO_MARK}), {_NO_CHECKPOINT}) AS state",
    )
    transitions = materialize(
        _with_rules(loads.drop("checkpoint_json"), responses, limits)
    )
    prior_states = _compute_prior_states(
        transitions.select("source_name", "turn", "rules"), initial_states, block_size
    )
    is_incremental = (
        f"state <> {_NO_CHECKPOINT} AND requested_mode IS DISTINCT FROM 'full'"
    )
    return (
        transitions.join(prior_states, ["source_name", "turn"])
        .withColumn(
            "kept", expr("bigint(size(filter(thresholds, below -> state < below)))")
        )
        .withColumn("saved", _apply_rules(col("rules"), col("state")))
        .selectExpr(
            "load_id",
            "source_name",
            "started_at",
            f"IF({is_incremental}, 'incremental', 'full') AS load_mode",
            f"IF({is_incremental}, timestamp_micros(nullif(state, {_NO_MARK})), NULL) AS old_mark",
            "kept",
            "IF(kept > 0, timestamp_micros(saved), NULL) AS saved_mark",
        )
    )


def decide_chained_modes(
    loads: DataFrame, responses: DataFrame, limits: FeedLimits = FeedLimits()
) -> DataFrame:
    """Resolve modes like ``resolve_load_modes``, but using the state left by each load's predecessor."""
    page_cap = expr(
        f"IF(load_mode = 'full', {limits.full_pages}, {limits.incremental_pages})"
    )
    return materialize(
        replay_loads(loads, responses, limits)
        .drop("kept", "saved_mark")
        .withColumn("page_cap", page_cap)
    )


def _with_rules(
    loads: DataFrame, responses: DataFrame, limits: FeedLimits
) -> DataFrame:
    """Add ``thresholds`` (one per valid record) and ``rules`` (sorted by ``below``, ascending)."""
    loads_with_full_cap = loads.select(
        "load_id", "requested_mode", lit(limits.full_pages).alias("page_cap")
    )
    pages = select_pages_to_read(loads_with_full_cap, responses, limits)
    # A run of consecutive records is stale, and stops the load, if none is newer than the watermark.
    run_window = feed_order_window().rowsBetween(
        1 - limits.stale_run, Window.currentRow
    )
    preceding_window = feed_order_window().rowsBetween(Window.unboundedPreceding, -1)
    threshold = f"""CASE WHEN requested_mode = 'full' THEN {_UNBOUNDED_THRESHOLD}
                         WHEN page_offset >= {limits.incremental_pages * limits.page_size} THEN {_NO_MARK}
                         ELSE least(saves, unseen_from) END"""
    # The latest kept record sets the watermark, so a record yields a rule only if its threshold
    # exceeds that of every newer record.
    recency_window = Window.partitionBy("load_id").orderBy(desc("saves"), desc("below"))
    rules_per_load = (
        feeds.with_published_at(feeds.explode_records(pages))
        .filter("published_at IS NOT NULL")
        .withColumn("saves", unix_micros("published_at"))
        .withColumn(
            "stops_from",
            when(
                count("*").over(run_window) == limits.stale_run,
                F.max("saves").over(run_window),
            ),
        )
        .withColumn("unseen_from", F.min("stops_from").over(preceding_window))
        .withColumn("below", expr(threshold))
        .withColumn(
            "outlasted_to",
            F.max("below").over(
                recency_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("load_id")
        .agg(
            expr("collect_list(below) AS thresholds"),
            expr(
                "sort_array(collect_list(IF(below <= outlasted_to, NULL, struct(below, saves)))) AS rules"
            ),
        )
    )
    return loads.join(rules_per_load, "load_id", "left").withColumns(
        {name: coalesce(name, array()) for name in ("thresholds", "rules")}
    )


def _apply_rules(rules: Column, state: Column) -> Column:
    """Return the state set by the first matching rule, or ``state`` if no rule matches."""
    return coalesce(
        get(F.filter(rules, lambda rule: state < rule.below), 0).saves, state
    )


def _compose_rules(first: Column, second: Column) -> Column:
    """Return the rules equivalent to applying ``first`` and then ``second``."""
    composed = transform(
        first, lambda rule: rule.withField("saves", _apply_rules(second, rule.saves))
    )
    max_threshold = coalesce(array_max(first.below), lit(_NO_CHECKPOINT))
    return concat(composed, F.filter(second, lambda rule: rule.below > max_threshold))


def _compact_rules(rules: Column) -> Column:
    """Drop redundant rules that set the same state as the next rule."""
    return F.filter(
        rules, lambda rule, index: ~rule.saves.eqNullSafe(get(rules, index + 1).saves)
    )


def _collect_transitions(transitions: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per block, with its sorted transitions and its minimum sort key (``turn``)."""
    return transitions.groupBy(*key_cols).agg(
        F.min("turn").alias("turn"),
        expr("sort_array(collect_list(struct(turn, rules))) AS moves"),
    )


def _compute_prior_states(
    transitions: DataFrame, initial_states: DataFrame, block_size: int
) -> DataFrame:
    """Compute the state before each transition, collecting at most ``block_size`` transitions per group."""
    max_chain_length, total = (
        transitions.groupBy("source_name")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if not total or max_chain_length <= block_size:
        blocks = _collect_transitions(transitions, "source_name").join(
            initial_states, "source_name"
        )
    else:
        with_block_ids = (
            transitions.repartitionByRange(
                ceil(total / block_size**2), "source_name", "turn"
            )
            .sortWithinPartitions("source_name", "turn")
            .withColumn(
                "block", expr(f"monotonically_increasing_id() DIV {block_size}")
            )
        )
        blocks = materialize(
            _collect_transitions(with_block_ids, "source_name", "block")
        )
        rules = aggregate(
            "moves",
            expr(_NO_RULES),
            lambda acc, step: _compose_rules(_compact_rules(acc), step.rules),
            _compact_rules,
        )
        block_rules = blocks.select("source_name", "turn", rules.alias("rules"))
        blocks = blocks.join(
            _compute_prior_states(block_rules, initial_states, block_size),
            ["source_name", "turn"],
        )
    states = aggregate(
        "moves",
        array("state"),
        lambda acc, step: array_append(
            acc, _apply_rules(step.rules, element_at(acc, -1))
        ),
    )
    return blocks.withColumn("states", states).selectExpr(
        "source_name",
        "inline(arrays_zip(moves.turn, slice(states, 1, size(moves)))) AS (turn, state)",
    )
