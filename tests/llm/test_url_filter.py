"""Tests that URL filtering applies matching rules and otherwise falls back to the model. All sites are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    PAGES_SCHEMA,
    generate_words,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.logistic import SparseRows, fit_logistic
from wakeline.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, fit_url_model

LABELLED_URLS_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.5])
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < 1 / (
        1 + np.exp(-features @ true_weights[:2] - true_weights[2])
    )
    assert fit_logistic(
        SparseRows.of(features), labels, np.ones(len(features)), 0.01
    ) == pytest.approx(true_weights, abs=0.08)


def test_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(1)

    def make_example() -> tuple[str, bool]:
        (name, page), category = generate_words(rng, 2), rng.choice(
            ["bad host", "bad path", "good", "good"]
        )
        topic = rng.choice(
            ["casino", "pills"]
            if category == "bad host"
            else ["garden", "library", "crack"]
        )
        path_segment = rng.choice(
            ["keygen", "crack"]
            if category == "bad path"
            else ["news", "about", "casino"]
        )
        return f"https://{name}{topic}.test/{path_segment}/{page}", category != "good"

    model = fit_url_model(
        table(
            spark,
            [make_example() for _ in range(600)] + [(None, True), ("x", None)],
            LABELLED_URLS_SCHEMA,
        ),
        400,
    )
    results = filter_urls(
        table(spark, [make_example() for _ in range(300)], LABELLED_URLS_SCHEMA), model
    ).collect()
    assert np.mean([(row.verdict == BLOCK) == row.blocked for row in results]) >= 0.98


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    rules = [
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "example.org", "/es/"),
        Rule(ALLOW, "tie"),
        Rule(BLOCK, "tie"),
    ]
    expected = {
        "http://A.Example.ORG/es/X?q=/1#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?to=http://b.org/es/": ("example.org", "", None, ALLOW),
        "x://Ü.org:80/a\nb": ("Ü.org:80", "/a\nb", None, ALLOW),
        "://tie": ("tie", "", "tie", BLOCK),
        "s://h/" + "p" * 500_000: ("h", "/" + "p" * 500_000, None, ALLOW),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, ALLOW)),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(1, url) for url in expected] * 2, PAGES_SCHEMA)
    )
    results = check_and_drop_conflicting_columns(
        filter_urls(
            pages_df, fit_url_model(table(spark, [], LABELLED_URLS_SCHEMA)), rules
        )
    )
    assert len(results) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in results
    } == expected
    assert {row["block_score"] for row in results} == {0.5}
