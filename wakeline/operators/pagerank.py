"""Weighted PageRank for graphs with a bounded number of nodes, such as the port network."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.operators.joins import Lookup
from wakeline.storage.scratch import LoopState


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-14
) -> DataFrame:
    """Compute a `score` per `node` from directed `edges` with `source`, `target` and a positive `weight`.

    Dangling nodes distribute their score uniformly, as teleportation does. Both only scale the
    solution, so it is enough to iterate `score = 1 + damping * incoming_score` and normalise.

    One iteration is stored as a transition matrix, where rows with a null source hold the constant
    term. Each self-join squares the matrix, so eight joins are equivalent to 256 iterations. The matrix
    can grow to one row per pair of connected nodes.
    """
    out_weights = Lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing")), "source"
    )
    transition_prob = col("weight") * damping / col("outgoing")
    teleports = edges.selectExpr(
        "NULL AS source", "explode(array(source, target)) AS target", "1D AS share"
    ).distinct()
    transitions = LoopState(
        out_weights.join_to(edges)
        .select("source", "target", transition_prob.alias("share"))
        .union(teleports)
    )
    for _ in range(math.ceil(math.log2(math.log(tolerance, damping)))):
        transitions.advance(_square_transition_matrix(transitions.rows))
    scores = transitions.rows.filter("source IS NULL")
    (total,) = scores.agg(F.sum("share")).first()
    return scores.select(
        col("target").alias("node"), (col("share") / total).alias("score")
    )


def _square_transition_matrix(transitions: DataFrame) -> DataFrame:
    next_hops = Lookup(
        transitions.selectExpr("source AS via", "target", "share AS onward_share"),
        "via",
    )
    return (
        next_hops.join_to(transitions.withColumnRenamed("target", "via"))
        .selectExpr("source", "target", "share * onward_share AS share")
        .union(transitions.filter("source IS NULL"))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
