"""Corpus dataset fixtures and Hypothesis settings."""

import math
import random

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.made_up import generate_words, write_corpus

# Disable timing checks because the runtime of an example depends on machine load.
settings.register_profile(
    "unhurried", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("unhurried")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """A synthetic corpus with nulls in every column and every row duplicated."""
    text = " ".join(generate_words(random.Random(1), 80))
    tables = {
        "documents": [
            (1, text, "aa", "s"),
            (2, f"{text} ta", None, "s"),
            (3, None, "aa"),
            (4, ""),
            (None, "É a"),
            (),
        ],
        "benchmark": [(10, text[:150]), (9, text[60:200]), (None, "É a"), (3, None)],
        "labels": [(1, 1), (2, 0), (3, 1), (4, None), (None, 0)],
        "pages": [(1, "http://a.test/", "<main>text"), (2, None, ""), ()],
        "embeddings": [
            (0, [0.5, -0.25]),
            (1, [0.5, 0.5]),
            (50, [math.nan, 1.0]),
            (2, [None, 1.0]),
            (3, None),
            (),
        ],
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        **{name: rows * 2 for name, rows in tables.items()},
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """A corpus in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
