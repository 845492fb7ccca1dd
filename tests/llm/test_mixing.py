import random
from collections import Counter

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.mixing import (
    apply_mix,
    copies_per_row,
    cyclic_weights,
    build_mix_plan,
    pivotal_sample,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_redistributed_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        limits = {source: max_repeats * sizes[source] for source in targets}
        newly_capped = {
            source: limit for source, limit in limits.items() if targets[source] > limit
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    rng = random.Random(1)
    sizes = [9, 5, 5, 3, 1, 0, 2, 4]
    probs = [0.2, 0.5, 0.9, 0.3, 0.6, 0.4, 0.0, 1.0]
    outcomes = np.array(
        [
            pivotal_sample(sizes, probs, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probs))
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.015)


@pytest.mark.parametrize("budget", [0.1, 1.5, 1.99, 3.0])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(2)
    sizes = {f"s{i}": rng.choice([0, 10, 10, 300, 5000]) for i in range(20)}
    weights = {source: rng.choice([5.0, 2.0, 1.0]) for source in sizes}
    sources = make_df(
        spark,
        f"{WEIGHTS_SCHEMA}, source_size bigint",
        [(name, weights[name], sizes[name]) for name in sizes],
    )
    targets = dict(
        collect_tuples(compute_source_targets(sources, budget, 2), "source", "target")
    )
    assert targets == pytest.approx(
        reference_redistributed_targets(sizes, weights, budget, 2)
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [(i, prose(i, 1 + i % 40), "hot" if i % 4 else "cold") for i in range(900)]
    weights = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("cold", 1.0)])
    plan, repartitioned_plan = (
        build_mix_plan(
            make_df(spark, DOCS_SCHEMA, rows).repartition(n),
            weights,
            budget=0.8,
            group_size=12,
        )
        for n in (1, 5)
    )
    assert_rows(
        repartitioned_plan, "doc_id copies", collect_tuples(plan, "doc_id", "copies")
    )
    for source, copies in (("hot", {0, 1}), ("cold", {1, 2})):
        source_rows = [row for row in records(plan) if row["source"] == source]
        assert {row["copies"] for row in source_rows} == copies
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 20
        )


def test_mix_plan_applies_to_edge_case_rows(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, "no weight", "unlisted"),
        (2, None, "blank"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    mixed = apply_mix(
        docs,
        build_mix_plan(
            docs,
            make_df(spark, WEIGHTS_SCHEMA, [(None, 1.0), ("blank", 1.0)]),
            budget=5,
        ),
    )
    assert mixed.columns == docs.columns
    assert_rows(mixed, "doc_id text", EDGE_CASE_ROWS * 2)
    assert_conflicting_columns_preserved(records(mixed))


@pytest.mark.parametrize("budget", [0.6, 1.45])
def test_meets_target_with_heavily_duplicated_row(spark, budget):
    rows = [(7, prose(7, 10), "web")] * 3000 + [
        (i, prose(i, 10), "web") for i in range(10, 60)
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows).repartition(4))
    plan = build_mix_plan(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]), budget=budget
    )
    planned = records(copies_per_row(plan))
    mixed = records(apply_mix(docs, plan))
    assert len(planned) == len(rows) and {row["copies"] for row in planned} == {
        int(budget),
        int(budget) + 1,
    }
    assert abs(len(mixed) - budget * len(rows)) <= 0.5
    expected = Counter(row["doc_id"] for row in planned for _ in range(row["copies"]))
    assert Counter(row["doc_id"] for row in mixed) == expected
    assert_conflicting_columns_preserved(mixed)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, "", source) for source in (None, "é", "a", "Z", "a")]
    )
    assert_rows(
        cyclic_weights(docs, [5, 2, 1]),
        "*",
        [("Z", 5.0), ("a", 2.0), ("é", 1.0), (None, 5.0)],
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, DOCS_SCHEMA, [])
    assert apply_mix(docs, queries.weighted_mix_plan(docs)).isEmpty()


def test_query_meets_each_source_target(spark, medium_tables):
    docs = {
        row["doc_id"]: row
        for row in records(queries.read_table(spark, medium_tables, "documents"))
    }
    mix = records(queries.source_mix(spark, medium_tables))
    sizes = Counter()
    sampled = Counter()
    max_sizes = Counter()
    assert sorted(row["doc_id"] for row in mix) == sorted(docs)
    for row in mix:
        source, size = docs[row["doc_id"]]["source"], len(
            docs[row["doc_id"]]["text"].split()
        )
        assert row["size"] == size and row["taken"] in (0, size, 2 * size)
        sizes[source] += size
        sampled[source] += row["taken"]
        max_sizes[source] = max(max_sizes[source], size)
    targets = reference_redistributed_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), 1.5, 2
    )
    assert {
        docs[row["doc_id"]]["source"]: row["target"] for row in mix
    } == pytest.approx(targets)
    assert all(
        abs(sampled[source] - target) <= max_sizes[source] / 2
        for source, target in targets.items()
    )
