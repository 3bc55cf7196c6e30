"""Exact top-k search by inner product in a pivot-distance index (after Jagadish et al., 2005).

Vectors are sorted by nearest pivot and distance to it, then split into segments whose size is bounded
regardless of pivot skew. Queries are grouped into blocks the same way. Each block first searches its
nearest segment. The k-th score found there bounds the distance to any better vector, and the triangle
inequality turns that bound into a distance range around each pivot. Only segments overlapping those
ranges are searched, and within them only the matching annuli (see `annuli`).

Unclustered vectors allow little pruning, so the search degrades to a brute-force blocked matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.llm.annuli import (
    Floors,
    Segment,
    distance_ranges,
    pivot_distances,
    search_radii,
    search_segment,
    squared_norms,
)
from wakeline.llm.arrays import run_indices, positions_in_runs, run_starts
from wakeline.llm.columns import bounded_sample
from wakeline.operators.joins import salted_join, hint_shuffle_join
from wakeline.storage.scratch import materialize

VECTORS_PER_PIVOT = 2048
SAMPLE_PER_PIVOT = 32
VECTORS_PER_SEGMENT = 8192
QUERIES_PER_BLOCK = 512
BLOCKS_PER_TASK = 1000

Batches = Iterator[pa.RecordBatch]

# The maximum long value, minus a safety margin for rounding error in a product of norms.
_MAX_SCORE = 2.0**63 * (1 - 1e-9)
_LLOYD_STEPS = 5
_ROWS_PER_PRODUCT = 1024
_SEGMENT_SCHEMA = "pivot long, inner double, outer double, max_norm double, data binary"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each `embedding` component to `floor(scale * x)`.

    Drops rows with a null id or embedding, or with a null or non-finite component. In the remaining
    rows, a quantized value that overflows a long raises an error.
    """

    def is_finite(component):
        return F.abs(component.cast("double")) < math.inf

    def quantize(component):
        value = component.cast("double") * scale
        overflow = raise_error(
            lit("A component would overflow a long; use a smaller scale")
        )
        return when(F.abs(value) < 2.0**63, floor(value)).otherwise(overflow)

    valid = embeddings.filter(isnotnull("vec_id") & forall("embedding", is_finite))
    vectors = valid.select(
        col("vec_id").cast("long"), pushdown_barrier(transform("embedding", quantize))
    )
    return vectors.toDF("vec_id", "vector")


@dataclass(frozen=True)
class PivotIndex:
    """A vector index holding the pivots, a table with one row per segment, and the two largest norms by id."""

    pivots: np.ndarray
    segments: DataFrame
    largest_norms: dict[int, float]

    @classmethod
    def build(cls, vectors: DataFrame, max_pivots: int = 1024) -> "PivotIndex":
        """Index every row of `vectors`, as returned by `quantize_embeddings`. Shorter vectors are zero-padded.

        The pivots are k-means centroids of a hash-based sample of at most `SAMPLE_PER_PIVOT * max_pivots`
        rows. They affect how much a search can prune, but never its results.
        """
        vectors = materialize(vectors.select("vec_id", "vector"))
        pivots = _choose_pivots(vectors, max_pivots)
        return cls(
            pivots,
            _build_segments(vectors, pivots, VECTORS_PER_SEGMENT),
            _get_largest_norms(vectors),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` matches by inner product for each query: `query_id`, `rank`, `vec_id` and `score`.

        Ties go to the smaller id, and rows with the query's own id are excluded. If fewer than `k` rows
        remain, all are returned, so an empty index returns no rows. Neither indexed rows nor queries are
        deduplicated. Raises `OverflowError` if the norms of a query and a row with a different id are so
        large that their score could overflow a long.
        """
        if k < 1:
            raise ValueError("k must be positive")
        pairs = product(_get_largest_norms(queries).items(), self.largest_norms.items())
        for (query_id, query_norm), (vec_id, norm) in pairs:
            if query_id != vec_id and query_norm * norm > _MAX_SCORE:
                raise OverflowError(
                    f"The score of {query_id} and {vec_id} could overflow a long; use a smaller scale"
                )
        blocks = _build_segments(
            queries.select("vec_id", "vector"), self.pivots, QUERIES_PER_BLOCK
        )
        midpoint = ((col("inner") + col("outer")) / 2).alias("middle")
        seed_segments = self._with_segments(
            blocks.select(col("segment_id").alias("block_id"), "pivot", midpoint)
        )
        gap = greatest(col("inner") - col("middle"), col("middle") - col("outer"))
        seed_segments = seed_segments.groupBy("block_id").agg(
            min_by("segment_id", gap).alias("segment_id")
        )
        blocks = blocks.selectExpr("segment_id AS block_id", "data AS queries")
        probed = materialize(
            self._with_data(
                blocks.join(hint_shuffle_join(seed_segments), "block_id", "left"),
                "left",
            ).mapInArrow(
                partial(_find_score_lower_bounds, self.pivots, k),
                "block_id long, queries binary, floor_scores array<long>, floor_ids array<long>",
            )
        )

        max_norms = np.full(len(self.pivots), -np.inf)
        for pivot, max_norm in (
            self.segments.groupBy("pivot").agg(F.max("max_norm")).collect()
        ):
            max_norms[pivot] = max_norm
        ranges = probed.mapInArrow(
            partial(_find_search_ranges, self.pivots, max_norms),
            "block_id long, pivot long, nearest double, farthest double",
        )
        candidates = self._with_segments(materialize(ranges)).filter(
            "nearest <= outer AND farthest >= inner"
        )
        candidates = materialize(candidates.select("block_id", "segment_id")).join(
            hint_shuffle_join(probed), "block_id"
        )
        matches = self._with_data(candidates, "inner").mapInArrow(
            partial(_find_top_k_matches, self.pivots, k),
            "row_id long, query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("row_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def _with_segments(self, blocks: DataFrame) -> DataFrame:
        extents = self.segments.select("segment_id", "pivot", "inner", "outer")
        return salted_join(blocks, extents, ["pivot"], BLOCKS_PER_TASK)

    def _with_data(self, candidates: DataFrame, how: str) -> DataFrame:
        data = self.segments.select("segment_id", "pivot", "data")
        return salted_join(candidates, data, ["segment_id"], BLOCKS_PER_TASK, how)


def _get_largest_norms(vectors: DataFrame) -> dict[int, float]:
    """Return the two largest norms by id. Two suffice because at least one differs from any given id."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norms = vectors.groupBy("vec_id").agg(F.max(sqrt(squared_norm)).alias("norm"))
    return dict(norms.orderBy(desc("norm"), "vec_id").limit(2).collect())


def _choose_pivots(vectors: DataFrame, max_pivots: int) -> np.ndarray:
    n_rows, width = vectors.agg(count("*"), F.max(size("vector"))).first()
    n_pivots = min(math.ceil(n_rows / VECTORS_PER_PIVOT), max_pivots)
    sample = bounded_sample(
        vectors, n_rows, n_pivots * SAMPLE_PER_PIVOT, "vec_id", "vector"
    ).toArrow()
    sample = _to_matrix(sample["vector"].combine_chunks(), width or 0).astype(
        np.float64
    )
    if not len(sample):
        return np.zeros((1, width or 0))
    pivots = sample[:n_pivots].copy()
    for _ in range(_LLOYD_STEPS):
        nearest = _find_nearest_pivots(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _build_segments(
    vectors: DataFrame, pivots: np.ndarray, max_vectors: int
) -> DataFrame:
    keyed = vectors.mapInArrow(
        partial(_assign_pivots, pivots),
        "vec_id long, vector array<long>, pivot long, distance double",
    )
    # The row id spreads identical rows across range partitions to avoid skew.
    keyed = materialize(keyed.withColumn("row_id", monotonically_increasing_id()))
    sort_keys = ["pivot", "distance"]
    ordered = keyed.repartitionByRange(*sort_keys, "row_id").sortWithinPartitions(
        *sort_keys
    )
    segments = ordered.mapInArrow(
        partial(_split_into_segments, pivots.shape[1], max_vectors), _SEGMENT_SCHEMA
    )
    return materialize(segments.withColumn("segment_id", monotonically_increasing_id()))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert `vectors` to a matrix, zero-padding or truncating each to `width`.

    Truncation does not affect scores because indexed vectors are implicitly zero beyond `width`.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = run_indices(lengths)
    columns = positions_in_runs(lengths)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_PRODUCT + 1)
    return np.concatenate(
        [pivot_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )


def _assign_pivots(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        nearest = _find_nearest_pivots(vectors, pivots)
        distances = np.sqrt(squared_norms(vectors - pivots[nearest]))
        yield batch.append_column("pivot", pa.array(nearest)).append_column(
            "distance", pa.array(distances)
        )


def _split_into_segments(width: int, max_vectors: int, batches: Batches) -> Batches:
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        keys = [batch[name].to_numpy() for name in ("row_id", "vec_id", "distance")]
        batch_segment = Segment(*keys, _to_matrix(batch["vector"], width))
        offsets = positions_in_runs(np.diff(run_starts(pivots), append=len(pivots)))
        starts = np.flatnonzero(offsets % max_vectors == 0)
        for start, end in zip(starts, [*starts[1:], len(pivots)]):
            segment = Segment(*(values[start:end] for values in batch_segment))
            extent = {
                "pivot": pivots[start],
                "inner": segment.distances[0],
                "outer": segment.distances[-1],
            }
            payload = {
                "max_norm": squared_norms(segment.vectors).max(),
                "data": segment.to_bytes(),
            }
            yield pa.RecordBatch.from_pylist([extent | payload])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _find_score_lower_bounds(pivots: np.ndarray, k: int, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        queries = Segment.from_bytes(row["queries"])
        lower_bounds = Floors.none(len(queries.ids))
        if row["data"] is not None:
            search_segment(
                queries,
                lower_bounds,
                Segment.from_bytes(row["data"]),
                pivots[row["pivot"]],
                k,
            )
        block = {"block_id": row["block_id"], "queries": row["queries"]}
        yield pa.RecordBatch.from_pylist(
            [
                block
                | {"floor_scores": lower_bounds.scores, "floor_ids": lower_bounds.ids}
            ]
        )


def _find_search_ranges(
    pivots: np.ndarray, max_norms: np.ndarray, batches: Batches
) -> Batches:
    for block in _iter_rows(batches):
        vectors = Segment.from_bytes(block["queries"]).vectors
        radii = search_radii(
            squared_norms(vectors)[:, None],
            max_norms,
            np.array(block["floor_scores"])[:, None],
        )
        nearest, farthest = distance_ranges(pivot_distances(vectors, pivots), radii)
        keys = {
            "block_id": np.full(len(pivots), block["block_id"]),
            "pivot": np.arange(len(pivots)),
        }
        yield pa.record_batch(
            keys | {"nearest": nearest.min(axis=0), "farthest": farthest.max(axis=0)}
        )


def _find_top_k_matches(pivots: np.ndarray, k: int, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        queries = Segment.from_bytes(row["queries"])
        segment = Segment.from_bytes(row["data"])
        lower_bounds = Floors(np.array(row["floor_scores"]), np.array(row["floor_ids"]))
        query_indices, vec_ids, scores = search_segment(
            queries, lower_bounds, segment, pivots[row["pivot"]], k
        )
        columns = [
            queries.row_ids[query_indices],
            queries.ids[query_indices],
            vec_ids,
            scores,
        ]
        yield pa.record_batch(columns, ["row_id", "query_id", "vec_id", "score"])
