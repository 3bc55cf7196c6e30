"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    generate_words,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.language import (
    UNDETERMINED,
    SpectrumFeaturizer,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ak ol im en us at",
    "cc": "жи ша ру до ве ны",
    "dd": "ka lo rü ßt ne sh",
}


def sample(n_per_language: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = enumerate([*SYLLABLES] * n_per_language)
    return [
        (i, " ".join(generate_words(rng, rng.randint(8, 300), SYLLABLES[lang])), lang)
        for i, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, "no label", None),
        *[(3, "kalo mine", "aa")] * 3_000,
    ]
    return fit_language_model(
        table(spark, sample(60, seed=1) + edge_case_rows),
        max_passages=4_000,
        n_landmarks=48,
    )


def test_kernel_counts_distinct_shared_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"   {text}   "
        return {
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in (1, 2, 3)
        }

    ((_, _, presence_matrix),) = SpectrumFeaturizer(max_order=3, bits=20).presence(
        ["Banana,  BAND", "an änd"]
    )
    a = extract_ngrams("banana band")
    b = extract_ngrams("an änd")
    assert (presence_matrix @ presence_matrix.T).tolist() == [
        [len(a), len(a & b)],
        [len(a & b), len(b)],
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = identify_languages(table(spark, sample(50, seed=2)), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert (
        np.mean(
            [row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions]
        )
        >= 0.99
    )


def test_batch_predictions_match_individual_predictions(model):
    texts = [text for _, text, _ in sample(10, seed=3)] + ["", "k"]
    assert model.predict(pa.array(texts)).to_pylist() == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    misleading_prefix_text = " ".join(
        generate_words(rng, 3_000, SYLLABLES["cc"])
        + generate_words(rng, 400_000, SYLLABLES["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (4, misleading_prefix_text),
        *[(None, "ЖИША РУДО ВЕНЫ")] * 2,
        (5, "中文的句子"),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    predictions = {
        row["doc_id"]: row
        for row in check_and_drop_conflicting_columns(
            identify_languages(documents_df, model)
        )
    }
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in (1, 2, 3)
    ] == [(UNDETERMINED, 0)] * 3
    assert (predictions[4]["lang_pred"], predictions[None]["lang_pred"]) == ("bb", "cc")
    filtered_rows = check_and_drop_conflicting_columns(
        filter_by_language_score(documents_df, model, min_score=0.5)
    )
    assert sorted(row["doc_id"] or 0 for row in filtered_rows) == [0, 0, 4]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    documents_df = table(spark, [(1, "some words"), (2, "123")])
    model = fit_language_model(documents_df)
    assert (
        identify_languages(documents_df, model).select("lang_pred", "score").collect()
        == [(UNDETERMINED, 0)] * 2
    )
    assert filter_by_language_score(documents_df, model, min_score=0.5).select(
        "doc_id"
    ).collect() == [(1,)]
