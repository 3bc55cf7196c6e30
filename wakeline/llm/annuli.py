"""Maximum inner product search over the vectors assigned to one pivot, one annulus at a time."""

import io
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import positions_in_runs, run_starts

VECTORS_PER_ANNULUS = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Relative tolerance for pruning bounds. It far exceeds rounding error, so valid results are never pruned.
_EPSILON = 1e-6


class Segment(NamedTuple):
    """Integer vectors that share the same nearest pivot, sorted by distance from it."""

    row_ids: np.ndarray
    ids: np.ndarray
    distances: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Deserialize a segment written by `to_bytes`."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the segment, downcasting its vectors to the smallest dtype that fits."""
        min_dtype = np.min_scalar_type(-int(np.abs(self.vectors).max(initial=0)) - 1)
        stream = io.BytesIO()
        for values in self._replace(vectors=self.vectors.astype(min_dtype)):
            np.save(stream, values)
        return stream.getvalue()


class Floors(NamedTuple):
    """The score and id of each query's current k-th best result. Lower-ranked candidates are pruned."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, n_queries: int) -> "Floors":
        """Return thresholds that accept any candidate, for queries with fewer than k results."""
        return cls(np.full(n_queries, LOWEST), np.full(n_queries, HIGHEST))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.sqrt(
        (
            squared_norms(vectors)[:, None]
            + squared_norms(pivots)
            - 2 * (vectors @ pivots.T)
        ).clip(min=0)
    )


def search_radii(
    query_sq_norms: np.ndarray, max_sq_norms: np.ndarray | float, min_scores: np.ndarray
) -> np.ndarray:
    """Return the maximum distance from each query at which a vector can still reach `min_scores`.

    A negative radius means no vector can qualify.
    The bound follows from `|q - x|² = |q|² + |x|² - 2 q·x`.
    """
    sq_radii = (query_sq_norms + max_sq_norms) * (1 + _EPSILON) + 1 - 2.0 * min_scores
    return np.where(sq_radii < 0, -np.inf, np.sqrt(sq_radii.clip(min=0)))


def distance_ranges(
    pivot_dists: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max pivot distance of vectors within `radii` of each query, by the triangle inequality."""
    return pivot_dists * (1 - _EPSILON) - radii, pivot_dists * (1 + _EPSILON) + radii


def search_segment(
    queries: Segment, floors: Floors, segment: Segment, pivot: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` results in `segment` that meet its threshold, as query indices, ids and scores.

    Annuli closest to the queries' median pivot distance are searched first, and the thresholds in `floors`
    are raised in place as results are found. Each query skips annuli outside its current search radius.
    """
    sq_norms = squared_norms(queries.vectors)
    pivot_dists = np.sqrt(squared_norms(queries.vectors - pivot))
    starts = np.arange(0, len(segment.ids), VECTORS_PER_ANNULUS)
    top_k = np.zeros((3, 0), np.int64)
    for start in starts[
        np.argsort(np.abs(segment.distances[starts] - np.median(pivot_dists)))
    ]:
        annulus = Segment(
            *(values[start : start + VECTORS_PER_ANNULUS] for values in segment)
        )
        max_sq_norm = squared_norms(annulus.vectors).max()
        min_dists, max_dists = distance_ranges(
            pivot_dists, search_radii(sq_norms, max_sq_norm, floors.scores)
        )
        active = np.flatnonzero(
            (min_dists <= annulus.distances[-1]) & (max_dists >= annulus.distances[0])
        )
        if not len(active):
            continue
        # float64 is much faster than int64, and exact as long as no sum can exceed 2 ** 53.
        exact_type = np.float64 if sq_norms.max() * max_sq_norm < 2.0**104 else np.int64
        scores = (
            queries.vectors[active].astype(exact_type)
            @ annulus.vectors.T.astype(exact_type)
        ).astype(np.int64)
        rows, columns = np.nonzero(scores >= floors.scores[active, None])
        query_idx = active[rows]
        ids = annulus.ids[columns]
        scores = scores[rows, columns]
        mask = (ids != queries.ids[query_idx]) & (
            (scores > floors.scores[query_idx]) | (ids <= floors.ids[query_idx])
        )
        top_k = _keep_best(
            np.concatenate(
                [top_k, np.stack([query_idx, ids, scores])[:, mask]], axis=1
            ),
            floors,
            k,
        )
    return tuple(top_k)


def _keep_best(answers: np.ndarray, floors: Floors, k: int) -> np.ndarray:
    query_idx, ids, scores = answers
    answers = answers[:, np.lexsort((ids, -scores, query_idx))]
    ranks = positions_in_runs(np.diff(run_starts(answers[0]), append=answers.shape[1]))
    query_idx, ids, scores = answers[:, ranks == k - 1]
    floors.scores[query_idx], floors.ids[query_idx] = scores, ids
    return answers[:, ranks < k]
