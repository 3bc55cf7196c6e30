"""Shortest paths from multiple origins over a graph partitioned by region."""

import sys
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, when

from wakeline.storage.scratch import LoopState, materialize
from wakeline.storage.table import get_partition_values

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of hash buckets used to spread the origins that have reached a region across tasks.
ORIGIN_BUCKETS = 8

_LABEL_SCHEMA = "origin long, node long, region long, distance double, is_new boolean"

# Equal-length paths can differ by floating-point error, which should not propagate as an improvement.
_EPSILON = 1e-10


def shortest_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `origin` to every reachable `node`.

    `edges` are directed: `node`, `region`, `to_node`, `to_region`, `length`. `origins` have `node`
    and `region`. The number of regions and nodes per region must be bounded, as with map tiles. Each
    iteration propagates updated distances throughout their regions, then shuffles them to adjacent
    regions. The iteration count therefore depends on the region boundaries a path crosses, not its
    edge count. Each iteration reads and writes only regions with updated distances and their neighbours.
    """
    edges = materialize(edges)
    neighbours = defaultdict(set)
    for region, to_region in edges.select("region", "to_region").distinct().collect():
        neighbours[region].add(to_region)
    edges = edges.withColumn(
        "bucket", explode(sequence(lit(0), lit(ORIGIN_BUCKETS - 1)))
    )
    labels = _RegionalLabels(
        origins.distinct().selectExpr(
            "node AS origin", "node", "region", "0D AS distance", "true AS is_new"
        )
    )
    while active_regions := _get_regions(labels.latest.where("is_new")):
        affected_regions = active_regions.union(
            *(neighbours[region] for region in active_regions)
        )
        candidates = (
            labels.of(active_regions)
            .withColumn("bucket", pmod(F.hash("origin"), ORIGIN_BUCKETS))
            .groupBy("region", "bucket")
            .cogroup(
                edges.where(col("region").isin(active_regions)).groupBy(
                    "region", "bucket"
                )
            )
            .applyInPandas(_cross_region, _LABEL_SCHEMA)
        )
        labels.replace(
            affected_regions,
            _merge_best_labels(labels.of(affected_regions), candidates),
        )
    return labels.of(None).select("origin", "node", "distance")


class _RegionalLabels:
    """Tracks which materialized table holds each region's current labels and releases fully superseded tables."""

    def __init__(self, labels: DataFrame):
        initial = LoopState(labels)
        self.latest = initial.rows
        self._tables = [(initial, _get_regions(initial.rows))]

    def of(self, regions: set[int] | None) -> DataFrame:
        """Return the labels for `regions`, or for all regions if `None`."""
        selected = [
            (table, owned if regions is None else owned & regions)
            for table, owned in self._tables
        ]
        return reduce(
            DataFrame.unionByName,
            (table.rows.where(col("region").isin(owned)) for table, owned in selected),
        )

    def replace(self, regions: set[int], labels: DataFrame) -> None:
        """Overwrite the labels for `regions` with `labels`."""
        table = LoopState(labels)
        old_tables = self._tables
        self.latest, self._tables = table.rows, [(table, regions)]
        for old_table, owned in old_tables:
            if owned - regions:
                self._tables.append((old_table, owned - regions))
            else:
                old_table.release()


def _get_regions(labels: DataFrame) -> set[int]:
    return set(map(int, get_partition_values(labels, "region")))


def _merge_best_labels(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the minimum distance per origin and node, flagged `is_new` if not yet propagated within its region."""
    propagated_distance = F.min(when(~col("is_new"), col("distance")))
    return (
        existing.withColumn("is_new", lit(False))
        .unionByName(candidates)
        .groupBy("origin", "node", "region")
        .agg(
            F.min("distance").alias("distance"),
            coalesce(
                F.min("distance") < propagated_distance - _EPSILON, lit(True)
            ).alias("is_new"),
        )
    )


def _cross_region(labels: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Propagate updated distances through one region and return the labels that improved."""
    if labels.empty or edges.empty:
        return labels.iloc[:0].drop(columns="bucket")
    region = labels["region"].iloc[0]
    nodes = np.unique(np.concatenate([labels["node"], edges["node"], edges["to_node"]]))
    sources = nodes.searchsorted(edges["node"])
    targets = nodes.searchsorted(edges["to_node"])
    lengths = edges["length"].to_numpy()
    regions = np.full(len(nodes), region)
    regions[targets] = edges["to_region"]

    improvements = []
    for origin, origin_labels in labels.groupby("origin"):
        indices = nodes.searchsorted(origin_labels["node"])
        distances = np.full(len(nodes), np.inf)
        frontier = np.zeros(len(nodes), dtype=bool)
        distances[indices], frontier[indices] = (
            origin_labels["distance"],
            origin_labels["is_new"],
        )
        relaxed = _relax(distances, frontier, sources, targets, lengths)
        new_labels = {
            "origin": origin,
            "node": nodes,
            "region": regions,
            "distance": relaxed,
            "is_new": regions != region,
        }
        improvements.append(pd.DataFrame(new_labels)[relaxed < distances])
    return pd.concat(improvements)


def _relax(
    distances: np.ndarray,
    frontier: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Run Bellman-Ford relaxation from the `frontier` nodes until the distances converge."""
    while frontier.any():
        out_edges = np.flatnonzero(frontier[sources])
        relaxed = distances.copy()
        np.minimum.at(
            relaxed,
            targets[out_edges],
            distances[sources[out_edges]] + lengths[out_edges],
        )
        distances, frontier = relaxed, relaxed < distances - _EPSILON
    return distances
