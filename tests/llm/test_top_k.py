"""Tests that top-k search exactly matches a brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.made_up import EMBEDDINGS_SCHEMA, table, with_conflicting_columns
from wakeline.llm import annuli, top_k
from wakeline.llm.annuli import Floors, Segment, search_segment
from wakeline.llm.top_k import PivotIndex, quantize_embeddings

RNG = np.random.default_rng(1)
VECTORS = {
    "clusters": RNG.integers(-200, 200, (12, 8))[RNG.integers(0, 12, 900)]
    + RNG.integers(-9, 9, (900, 8)),
    "ties and a crowd": np.concatenate(
        [RNG.integers(-2, 3, (600, 3)), np.full((300, 3), 2)]
    ),
    "all lengths": RNG.integers(-9, 9, (900, 4)) * 2 ** RNG.integers(0, 26, (900, 1)),
}


def search(spark, rows, query_filter: str, k: int) -> list[tuple]:
    vectors_df = quantize_embeddings(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA)), scale=1
    )
    return sorted(
        map(
            tuple,
            PivotIndex.build(vectors_df)
            .search(vectors_df.filter(query_filter), k)
            .collect(),
        )
    )


@pytest.mark.parametrize("kind", VECTORS)
def test_search_matches_brute_force(spark, monkeypatch, kind):
    size_overrides = {
        "VECTORS_PER_PIVOT": 80,
        "VECTORS_PER_SEGMENT": 50,
        "QUERIES_PER_BLOCK": 7,
        "BLOCKS_PER_TASK": 4,
    }
    for name, size in size_overrides.items():
        monkeypatch.setattr(top_k, name, size)
    vectors, expected = VECTORS[kind], []
    for query_id in range(0, len(vectors), 10):
        neighbors = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    assert (
        search(spark, enumerate(vectors.astype(float).tolist()), "vec_id % 10 = 0", 5)
        == expected
    )


def test_prunes_annuli_beyond_bound(monkeypatch):
    angles = np.linspace(0, math.pi, 50 * annuli.VECTORS_PER_ANNULUS)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    pivot = vectors[0].astype(float)
    segment = Segment(ids, ids, np.linalg.norm(vectors - pivot, axis=1), vectors)
    calls, original_keep_best = [], annuli._keep_best
    monkeypatch.setattr(
        annuli, "_keep_best", lambda *args: calls.append(1) or original_keep_best(*args)
    )
    _, neighbor_ids, _ = search_segment(
        Segment(*(values[[5_000]] for values in segment)),
        Floors.none(1),
        segment,
        pivot,
        3,
    )
    assert (
        list(neighbor_ids)
        == [
            vec_id
            for vec_id in np.lexsort((ids, -vectors @ vectors[5_000]))
            if vec_id != 5_000
        ][:3]
    )
    assert len(calls) <= 3


def test_supports_large_norm_vector_as_query_and_neighbor(spark):
    rows = [(0, [2.0**60, 1.0]), (1, [3.0, 1.0]), (2, [-2.0, 5.0])]
    high_score = 3 * 2**60 + 1
    low_score = -(2**61) + 5
    expected = [
        (0, 1, 1, high_score),
        (0, 2, 2, low_score),
        (1, 1, 0, high_score),
        (1, 2, 2, -1),
        (2, 1, 1, -1),
        (2, 2, 0, low_score),
    ]
    assert search(spark, rows, "true", 2) == expected


@pytest.mark.parametrize("component", [2.0**32, 1e30])
def test_raises_if_scores_could_overflow(spark, component):
    with pytest.raises(Exception, match="overflow a long"):
        search(spark, [(0, [component]), (1, [2.0**31])], "true", 1)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (0, None),
        (1, [1.0, None]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (None, [9.0]),
    ]
    invalid_rows += [(4, [1e30, math.nan])]
    rows = [
        *invalid_rows,
        (10, [2.9, -0.1]),
        (10, [2.9, -0.1]),
        (11, [3.0]),
        (12, []),
        (13, [1.0, 2.0]),
        (13, [1.0, 2.0]),
    ]
    expected = [(10, 1, 11, 6), (10, 2, 12, 0), (10, 3, 13, 0), (10, 4, 13, 0)]
    assert search(spark, rows, "vec_id % 10 = 0", 5) == sorted(expected * 2)
