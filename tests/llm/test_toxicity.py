"""Tests for fuzzy matching of toxic terms and down-weighting of quoted text. The insults are synthetic."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import (
    LABELS_SCHEMA,
    generate_words,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.fuzzy_trie import FuzzyTrie
from wakeline.llm.lexicon import Lexicon
from wakeline.llm.lexicon_learning import learn_lexicon
from wakeline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

MODEL = ToxicityModel(
    Lexicon(
        {"nitwit": (1, 0.9), "blockhead": (1, 0.9, 0.6), "dölt": (1, 0.9)},
        harmless=["bölt"],
    )
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def score_texts(*texts: str) -> list[dict]:
    return MODEL.score(pa.array(texts)).to_pylist()


@given(
    max_edits=st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2)
    ),
    words=st.lists(st.text("abéz", max_size=8)),
)
def test_fuzzy_trie_matches_brute_force_edit_distance(max_edits, words):
    expected = [
        (word_index, term_index, edit_distance(word, term))
        for word_index, word in enumerate(words)
        for term_index, (term, max_distance) in enumerate(max_edits.items())
        if edit_distance(word, term) <= max_distance
    ]
    assert sorted(zip(*FuzzyTrie(max_edits).matches(words))) == expected


def test_matches_max_length_terms():
    words = ["a" * length for length in (26, 27, 31, 32, 500)]
    assert sorted(zip(*FuzzyTrie({"a" * 29: 2}).matches(words))) == [
        (1, 0, 2),
        (2, 0, 2),
    ]


def test_matches_misspellings_but_not_similar_harmless_words():
    results = score_texts("NITWIT!", "n1twit", "nit*it", "a blokhed—truly", "DÖLLT")
    assert [row["terms"] for row in results] == [["nitwit"]] * 3 + [
        ["blockhead"],
        ["dölt"],
    ]
    assert not any(
        row["n_hits"] for row in score_texts("bölt", "knitwear", "block head")
    )


def test_quoted_terms_score_lower_than_direct_abuse():
    (
        direct_abuse,
        plain,
        reported,
        quoted,
        reported_and_quoted,
        unclosed_quote,
        unopened_quote,
    ) = (
        row["score"]
        for row in score_texts(
            "You nitwit, what a blockhead.",
            "Oh nitwit, what a blockhead.",
            "Sam said nitwit and blockhead.",
            "Oh « nitwit », what a „blockhead“.",
            'Sam wrote "you nitwit blockhead".',
            '"Oh nitwit, what a blockhead.',
            'Oh nitwit, what a blockhead".',
        )
    )
    assert direct_abuse > plain > 0.7 > reported > quoted > reported_and_quoted
    assert unclosed_quote == unopened_quote == plain


def test_learned_lexicon_matches_unseen_misspellings_and_ignores_duplicate_text(spark):
    rng = random.Random(1)
    insults = ["grumblewart", "snivelpest", "dunderfop"]

    def make_text(*extra_words: str) -> str:
        words = generate_words(rng, 60) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    toxic_texts = [make_text(*rng.choices(insults, k=3)) for _ in range(40)] + [
        make_text("xylophone", *insults)
    ] * 30
    texts = toxic_texts + [make_text() for _ in range(300)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(None, 1), (1, None), (999, 1)]
    model = fit_toxicity_model(
        table(spark, enumerate(texts)),
        table(spark, labels, LABELS_SCHEMA),
        max_rows_per_label=200,
    )
    assert sorted(model.lexicon.weights) == sorted(insults)
    held_out = pa.array(
        [
            make_text("grumb1ewart", "snivellpest", "DUNDERFOP"),
            make_text("xylophone", "xylophone"),
            make_text(),
        ]
    )
    assert [row["score"] >= 0.7 for row in model.score(held_out).to_pylist()] == [
        True,
        False,
        False,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "kind words"),
        (4, "word " * 700_000 + "nitwit"),
        *[(None, "you nitwit")] * 2,
    ]
    results = check_and_drop_conflicting_columns(
        score_toxicity(with_conflicting_columns(table(spark, rows)), MODEL)
    )
    scores = {row["doc_id"]: row["score"] for row in results}
    assert len(results) == len(rows)
    assert 0 < scores[1] == scores[2] == scores[3] < scores[4] < scores[None] < 1


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0)], 0, 0.1), ([(1, 0), (1, 1)], 0.9, 1)],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, low, high):
    documents_df = table(spark, [(1, "some words"), (2, "you nitwit")])
    model = fit_toxicity_model(documents_df, table(spark, labels, LABELS_SCHEMA))
    ((score,),) = (
        score_toxicity(documents_df, model).select("score").distinct().collect()
    )
    assert low <= score <= high


def test_learns_all_high_confidence_terms_and_harmless_neighbors(spark):
    # These terms and their edit-distance neighbors are synthetic.
    rng = random.Random(5)
    terms = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(1_100)]
    neighbors = [
        term + letter for term in terms for letter in string.ascii_lowercase[:19]
    ]
    rows = [(" ".join(f"{term} {i}" for i in range(20)), True) for term in terms]
    rows += [(f" {i} ".join(neighbors), False) for i in range(3)]
    model = ToxicityModel(
        learn_lexicon(spark.createDataFrame(rows, "text string, toxic boolean"))
    )
    toxic_result, harmless_result = model.score(
        pa.array([" ".join(terms), " ".join(neighbors)])
    ).to_pylist()
    assert (toxic_result["terms"], harmless_result["terms"]) == (sorted(terms), [])
