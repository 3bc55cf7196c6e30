"""Tests that full-table queries match their SQL definitions, where defined, and are accurate on held-out data."""

import pandas as pd
import pytest

from tests.comparison import assert_same_rows, run_sql_definition, to_pandas
from wakeline.llm import queries

ROW_PRESERVING_QUERIES = {
    "toxicity_scores": "documents",
    "page_texts": "pages",
    "shard_assignment": "documents",
    "source_mix": "documents",
    "license_findings": "documents",
    "language_predictions": "documents",
}


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "nearest_vectors"]
)
def test_query_matches_sql_definition(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_sql_definition(name, data_dir)
    )


@pytest.mark.parametrize("dataset", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", ROW_PRESERVING_QUERIES)
def test_query_preserves_row_count_on_edge_case_data(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = getattr(queries, name)(spark, data_dir).collect()
    assert len(rows) == len(
        pd.read_parquet(f"{data_dir}/{ROW_PRESERVING_QUERIES[name]}.parquet")
    )


def test_language_prediction_accuracy_on_held_out_data(spark, small_data):
    predictions = to_pandas(queries.language_predictions(spark, small_data))
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{small_data}/documents.parquet")
    )
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, large_data):
    predictions = to_pandas(queries.toxicity_scores(spark, large_data))
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.005
