"""Tests that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    generate_words,
    apply_random_edits,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm import jaccard_join
from wakeline.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_documents,
    find_similar_pairs,
)
from wakeline.llm.set_families import build_families, count_overlaps
from wakeline.llm.shingles import SimilarityConfig
from wakeline.llm.skip_lists import find_matching_entries
from wakeline.operators import joins


def make_near_duplicate_texts() -> list[str]:
    """Generate near duplicates of varying similarity, an edit chain, exact duplicates, and texts sharing a passage."""
    rng = random.Random(2)
    texts = [generate_words(rng, n_words) for n_words in (1, 2, 5, 9, 30, 30, 80, 200)]
    texts += [
        apply_random_edits(rng, words, rng.randint(0, len(words) // 15))
        for words in texts[4:]
        for _ in range(15)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    shared_passage = generate_words(rng, 40)
    texts += (
        [generate_words(rng, rng.randint(0, 9)) + shared_passage for _ in range(40)]
        + texts[:12]
        + [[], []]
    )
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def brute_force_similar_pairs(
    texts: list[str], similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    def build_shingles(words: list[str]) -> set[tuple]:
        starts = range(
            max(len(words) - similarity.shingle_words + 1, 1) if words else 0
        )
        return {
            tuple(words[start : start + similarity.shingle_words]) for start in starts
        }

    pairs = combinations(enumerate(build_shingles(text.split()) for text in texts), 2)
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the chunk sizes so that a few dozen documents are enough to split families, posting lists and joins."""
    for name, size in {"FAMILY_SETS": 4, "LIST_PIECE": 3, "PAIRS_PER_TASK": 2}.items():
        monkeypatch.setattr(jaccard_join, name, size)


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 9), st.integers(0, 12)), max_size=30
    )
)
def test_skip_lists_find_all_matching_pairs(entries):
    actual = zip(*find_matching_entries(*np.array(entries, np.int64).reshape(-1, 3).T))
    pairs = combinations(enumerate(entries), 2)
    expected = [
        [i, j]
        for (i, a), (j, b) in pairs
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]
    assert sorted(map(sorted, actual)) == expected


@given(st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12))
def test_family_overlap_counts_match_set_intersections(sets):
    set_ids = np.arange(len(sets))
    similarity = SimilarityConfig(percent=60)
    families = list(
        build_families(
            set_ids,
            set_ids,
            [np.array(sorted(elements)) for elements in sets],
            similarity,
        )
    )
    assert sorted(np.concatenate([family.set_ids for family in families])) == list(
        set_ids
    )
    for a in families:
        for b in families:
            assert count_overlaps(a, b).tolist() == [
                [len(sets[i] & sets[j]) for j in b.set_ids] for i in a.set_ids
            ]
            if (
                np.array_equal(a.leader, b.leader)
                and a.closeness(similarity).any()
                and b.closeness(similarity).any()
            ):
                assert similarity.links(
                    count_overlaps(a, b), a.sizes[:, None], b.sizes
                ).all()


@pytest.mark.parametrize(
    ("similarity", "is_split"),
    [(SimilarityConfig(4, 85), False), (SimilarityConfig(5, 80), True)],
)
def test_components_and_link_counts_match_brute_force(
    spark, request, similarity, is_split
):
    if is_split:
        request.getfixturevalue("tiny_pieces")
    texts = make_near_duplicate_texts()
    similar_pairs = brute_force_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    for _ in texts:
        for i, j in similar_pairs:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    clusters_df = cluster_documents(table(spark, enumerate(texts)), similarity).select(
        "doc_id", "component_id", "n_links"
    )
    assert sorted(clusters_df.collect()) == [
        (i, component_ids[i], sum(i in pair for pair in similar_pairs))
        for i in range(len(texts))
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_pieces):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(3, 70)
    similar_pairs = brute_force_similar_pairs(texts, similarity)
    duplicate_ids = {j for (_, j), jaccard in similar_pairs.items() if jaccard == 1}
    expected = [
        (*pair, jaccard)
        for pair, jaccard in similar_pairs.items()
        if duplicate_ids.isdisjoint(pair)
    ]
    assert (
        sorted(find_similar_pairs(table(spark, enumerate(texts)), similarity).collect())
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text_words = [str(i) for i in range(400_000)]
    letters = list("abcdefghijklmnopqrstuvw")
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Just three words"),
        (5, "just\tTHREE words "),
        (6, "just three"),
    ]
    rows += [
        (7, "Ä"),
        (7, "Ä"),
        (8, "ä"),
        (None, "ä"),
        (9, " ".join(long_text_words)),
        (10, " ".join(long_text_words[9:])),
    ]
    rows += [
        (11, " ".join(letters)),
        (12, " ".join(letters[:20])),
        (13, " ".join(letters[4:])),
    ]
    clusters_df = cluster_documents(
        with_conflicting_columns(table(spark, rows)), SimilarityConfig(4, 85)
    ).fillna({"doc_id": 0})
    assert sorted(clusters_df.collect()) == [
        (0, 1, 8, 1, 8),
        *[(doc_id, 0, doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        *[
            (4, 1, 4, 1, 4),
            (5, 1, 4, 1, 4),
            (6, 1, 6, 0, 6),
            (7, 1, 7, 1, 7),
            (7, 1, 7, 1, 7),
            (8, 1, 8, 1, 8),
        ],
        *[(9, 399_997, 9, 1, 9), (10, 399_988, 9, 1, 10)],
        *[(11, 20, 11, 1, 11), (12, 17, 11, 1, 12), (13, 16, 13, 0, 13)],
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_deduplication_keeps_one_document_per_cluster(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(joins, "LOOKUPS_PER_TASK", 10)
    text = " ".join(generate_words(random.Random(3), 100))
    rows = [
        (5, text),
        *[(3, f"{text} too")] * 40,
        (None, text),
        (6, "alone"),
        (7, None),
        (8, None),
    ]
    deduplicated_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated_rows) == [
        rows[1],
        *rows[-3:],
    ]


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    for name, size in {"FAMILY_SETS": 50, "LIST_PIECE": 8}.items():
        monkeypatch.setattr(jaccard_join, name, size)
    text = " ".join(generate_words(random.Random(4), 120))
    n_duplicates = 3_000
    documents_df = table(
        spark, ((doc_id, f"{text} {doc_id}") for doc_id in range(n_duplicates))
    )
    _, _, families_df = jaccard_join._prepare_join_inputs(
        documents_df, SimilarityConfig()
    )
    assert (
        jaccard_join._find_candidate_pairs(families_df, SimilarityConfig()).count()
        < 3 * families_df.count()
        < n_duplicates / 10
    )
    assert cluster_documents(documents_df).select(
        "component_id", "n_links"
    ).distinct().collect() == [(0, n_duplicates - 1)]
