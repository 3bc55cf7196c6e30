"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020), with a
map-side combine that merges the connected nodes in each batch of edges before the shuffle.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from wakeline.operators.joins import Lookup
from wakeline.storage.scratch import LoopState

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, identified by the smallest node ID in it.

    Edges are undirected, between numeric IDs `a` and `b`. Each iteration merges every node into the
    lowest-hash node it is known to reach. This removes a constant fraction of the nodes for any
    topology, so even a long chain takes O(log n) iterations. High-degree nodes are only aggregated
    or looked up, so their edges are never collected into a single task.
    """
    remaining = LoopState(_normalize_edges(edges))
    merges = []
    while not remaining.rows.isEmpty():
        merges.append(LoopState(_choose_targets(remaining.rows, seed=len(merges))))
        remaining.advance(
            _normalize_edges(
                _contract_edges(remaining.rows, Lookup(merges[-1].rows, "node"))
            )
        )
    if not merges:
        return remaining.rows.toDF("node", "component")

    labels = merges.pop()
    for merge in reversed(merges):
        resolved = Lookup(labels.rows.toDF("target", "final"), "target").join_to(
            merge.rows, "left"
        )
        labels.advance(resolved.selectExpr("node", "coalesce(final, target) AS target"))
        merge.release()
    component_ids = labels.rows.groupBy("target").agg(F.min("node").alias("component"))
    return (
        Lookup(component_ids, "target").join_to(labels.rows).select("node", "component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.withColumns(
            {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .sortWithinPartitions("a")
        .mapInPandas(_find_leaders_per_batch, "node long, leader long, rank long")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("target"))
    )


def _find_leaders_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-rank node it is connected to within its batch."""
    for edges in batches:
        ranks, first_indices, endpoints = np.unique(
            edges[["rank_a", "rank_b"]], return_index=True, return_inverse=True
        )
        nodes = edges[["a", "b"]].to_numpy().ravel()[first_indices]
        endpoints = endpoints.reshape(-1, 2)
        leaders = np.arange(len(nodes))
        previous_leaders = None
        while not np.array_equal(leaders, previous_leaders):
            previous_leaders = leaders.copy()
            endpoint_leaders = leaders[endpoints]
            np.minimum.at(
                leaders, endpoint_leaders.max(axis=1), endpoint_leaders.min(axis=1)
            )
            leaders = leaders[leaders]
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[leaders], "rank": ranks[leaders]}
        )


def _contract_edges(edges: DataFrame, targets: Lookup) -> DataFrame:
    for endpoint in "ab":
        edges = (
            targets.join_to(edges.withColumnRenamed(endpoint, "node"))
            .drop("node")
            .withColumnRenamed("target", endpoint)
        )
    return edges
