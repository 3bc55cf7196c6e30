"""Tests for exact detection and redaction of benchmark overlaps."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    BENCHMARK_SCHEMA,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.decontamination import (
    REDACTION_MARKER,
    OverlapThresholds,
    find_overlaps,
    remove_overlaps,
)
from wakeline.llm.suffix_automaton import SuffixAutomaton

# This benchmark item and all documents in this module are synthetic.
QUESTION = "Which river runs through the old town of Zürich on its way north?"


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, text):
    lengths = [
        length
        for _, length in SuffixAutomaton(
            sequence.encode() for sequence in sequences
        ).stream(text.encode())
    ]
    suffixes_by_end = (
        [text[start:end] for start in range(end + 1)] for end in range(1, len(text) + 1)
    )
    assert lengths == [
        max(len(suffix) for suffix in suffixes if suffix in "|".join(sequences))
        for suffixes in suffixes_by_end
    ]


@pytest.mark.parametrize(
    "limits",
    [
        OverlapThresholds(6),
        OverlapThresholds(7, coverage=0.6),
        OverlapThresholds(6, automaton_bytes=200),
    ],
)
def test_overlaps_match_brute_force(spark, limits):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(4, 16)) for _ in range(25)] + [["e"], []]
    texts = [
        rng.choices("abcdef", [9, 9, 9, 9, 0.2, 1], k=rng.randint(0, 60))
        for _ in range(150)
    ]
    documents_df = table(spark, enumerate(map(" ".join, texts)))
    results = find_overlaps(
        documents_df,
        table(spark, enumerate(map(", ".join, items)), BENCHMARK_SCHEMA),
        limits,
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        words, matched_positions, matched_item_ids = texts[row.doc_id], set(), set()
        for item_id, item in enumerate(items[:-1]):
            length = limits.window_length(len(item))
            windows = [
                item[start : start + length] for start in range(len(item) - length + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + length] in windows
            ):
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )


def test_handles_edge_case_rows(spark):
    benchmark_df = table(
        spark,
        [(7, QUESTION), (7, QUESTION), (None, "no name"), (8, None), (9, "?!")],
        BENCHMARK_SCHEMA,
    )
    long_text = "word " * 700_000 + QUESTION.replace("W", "w").replace(" ", " -\n")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "No"),
        (4, "name"),
        (None, "No name."),
        (None, "No name."),
    ]
    results = check_and_drop_conflicting_columns(
        find_overlaps(with_conflicting_columns(table(spark, rows)), benchmark_df)
    )
    summary = [
        (
            row["doc_id"] or 0,
            *map(row.get, ["n_words", "n_hit", "longest_match", "item_ids"]),
        )
        for row in results
    ]
    assert sorted(summary) == [
        *[(0, 2, 2, 2, [])] * 2,
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 700_013, 13, 13, ["7"]),
        *[(4, 1, 0, 0, [])] * 2,
    ]


def test_empty_benchmark_yields_no_overlaps(spark):
    (row,) = find_overlaps(
        table(spark, [(1, QUESTION)]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit) == (13, 0)


def test_redacts_spans_without_creating_new_overlaps(spark):
    benchmark_df = table(
        spark, [(1, QUESTION), (2, "red green blue")], BENCHMARK_SCHEMA
    )
    filler = "Öl und Wasser. " * 6
    rows = [
        (1, f"{filler}Red green {QUESTION} blue"),
        (2, f"Quiz: {QUESTION}"),
        (3, filler),
        (4, None),
    ]
    cleaned_df = remove_overlaps(
        with_conflicting_columns(table(spark, rows)), benchmark_df
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in check_and_drop_conflicting_columns(cleaned_df)
    }
    assert texts == {
        1: f"{filler}Red green {REDACTION_MARKER}? blue",
        3: filler,
        4: None,
    }
    assert find_overlaps(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()
