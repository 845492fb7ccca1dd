"""Distributed connected components using randomized graph contraction."""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from hirelake.operators.relational import null_safe_join
from hirelake.sources.scratch import materialize

EDGES_PER_TASK = 2_000_000

# Pickle this module by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which every node points directly to its tree's smallest node."""
    left, right = roots[left], roots[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _compute_local_labels(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label``: the id of a node in the same component.

    Each task runs union-find on its partition of the edges. Labels are the minimum nodes under a
    random ordering determined by ``seed``, so a constant fraction of the nodes is expected to merge
    in every iteration, regardless of graph topology (Bögeholz et al., 2020).
    """

    def label_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.concatenate(
            [
                np.empty((0, 2), np.int64),
                *(batch.to_numpy(np.int64) for batch in batches),
            ]
        )
        mask = np.random.default_rng(seed).integers(2**63)
        ranks, first_indices, endpoints = np.unique(
            pd.util.hash_array(pairs.ravel() ^ mask).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = pairs.ravel()[first_indices]
        roots = union_edges(np.arange(len(ranks)), *endpoints.reshape(-1, 2).T)
        yield pd.DataFrame({"node": nodes, "label": nodes[roots], "rank": ranks[roots]})

    candidates = edges.repartition(num_tasks, "a", "b").mapInPandas(
        label_nodes, "node bigint, label bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("label", "rank").alias("label"))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = null_safe_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component ``label`` of each ``node`` connected to another by an edge (``a``, ``b``).

    The graph is contracted until its edges fit in one task, which takes a logarithmic number of
    iterations. Edges are partitioned by both endpoints to avoid skew from high-degree nodes.
    """
    label_history = []
    while True:
        edges = materialize(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_tasks = max(1, ceil(edges.count() / edges_per_task))
        labels = materialize(
            _compute_local_labels(edges, num_tasks, seed=len(label_history))
        )
        if num_tasks == 1:
            break
        label_history.append(labels)
        edges = relabel(relabel(edges, "a", labels), "b", labels)
    for previous_labels in reversed(label_history):
        labels = materialize(relabel(previous_labels, "label", labels))
    return labels
