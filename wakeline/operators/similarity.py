"""Approximate nearest neighbour search by Jaccard similarity that scales linearly with the number of sets.

Candidates come from an LSH forest (Bawa, Condie and Ganesan, 2005). In each tree, a set's label is
its smallest item hashes in sorted order, so more similar sets share longer label prefixes. Sorting
by label places each set next to its best match in that tree. Comparing only adjacent sets avoids
the all-pairs comparisons of banded LSH, whose buckets grow large when many sets are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wakeline.operators.joins import Lookup, hint_shuffle_join
from wakeline.operators.ranking import number_rows
from wakeline.storage.scratch import materialize

N_TREES = 48
LABEL_LENGTH = 24


def find_most_similar(
    chunks: DataFrame, min_size: int, min_similarity: float, n_trees: int = N_TREES
) -> DataFrame:
    """Return each matched `set_id` with its size (`n_items`), best match found (`partner`) and exact `similarity`.

    Sets are supplied in bounded-size chunks: `set_id`, `chunk` and an array of distinct `items`. A given
    item must map to the same chunk in every set. This avoids holding an entire set in one row.
    """
    chunks = materialize(chunks)
    sizes = chunks.groupBy("set_id").agg(F.sum(size("items")).alias("n_items"))
    sizes = sizes.filter(col("n_items") >= min_size)
    pairs = _find_candidate_pairs(
        _repartition_chunks(Lookup(materialize(sizes), "set_id").join_to(chunks)),
        n_trees,
    ).filter(
        least("a.n_items", "b.n_items")
        >= greatest("a.n_items", "b.n_items") * min_similarity
    )
    symmetric_pairs = expr(
        "inline(array(struct(a AS own, b AS other), struct(b AS own, a AS other)))"
    )
    return (
        _with_similarity(pairs, chunks)
        .filter(col("similarity") >= min_similarity)
        .select("similarity", symmetric_pairs)
        .groupBy("own")
        .agg(
            F.max(struct("similarity", col("other.set_id").alias("partner"))).alias(
                "best"
            )
        )
        .select("own.*", "best.partner", "best.similarity")
    )


def _repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Set an explicit partition count to prevent AQE coalescing, since labelling is CPU-heavy on small inputs."""
    return chunks.repartition(
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "set_id",
        "chunk",
    )


def _find_candidate_pairs(chunks: DataFrame, n_trees: int) -> DataFrame:
    def take_smallest(hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, LABEL_LENGTH)

    labels = (
        chunks.withColumn("tree", explode(sequence(lit(1), lit(n_trees))))
        .withColumn(
            "hashes",
            take_smallest(transform("items", lambda item: F.hash("tree", item))),
        )
        .groupBy("set_id", "n_items", "tree")
        .agg(take_smallest(flatten(collect_list("hashes"))).alias("label"))
    )
    ranked = number_rows(labels, ["tree", "label", "set_id"], "place")
    current_sets = ranked.selectExpr("tree", "place", "struct(set_id, n_items) AS this")
    next_sets = ranked.selectExpr(
        "tree", "place - 1 AS place", "struct(set_id, n_items) AS following"
    )
    pairs = current_sets.join(hint_shuffle_join(next_sets), ["tree", "place"])
    return pairs.selectExpr(
        "least(this, following) AS a", "greatest(this, following) AS b"
    ).distinct()


def _with_similarity(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    chunks_a = chunks.selectExpr("set_id AS id_a", "chunk", "items AS items_a")
    chunks_b = chunks.selectExpr("set_id AS id_b", "chunk", "items AS items_b")
    return (
        pairs.selectExpr("*", "a.set_id AS id_a", "b.set_id AS id_b")
        .join(hint_shuffle_join(chunks_a), "id_a")
        .join(hint_shuffle_join(chunks_b), ["id_b", "chunk"])
        .groupBy("a", "b")
        .agg(F.sum(size(array_intersect("items_a", "items_b"))).alias("n_shared"))
        .withColumn("similarity", expr("n_shared / (a.n_items + b.n_items - n_shared)"))
    )
