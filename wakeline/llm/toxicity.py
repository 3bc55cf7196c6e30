"""Toxicity scoring based on fuzzy matching of abusive terms.

Terms are matched by Levenshtein automata over a trie (`fuzzy_trie`) and weighted by context, with quoted
terms down-weighted (`lexicon`). Logistic regression turns a text's total weight into a probability.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wakeline.llm.arrays import struct_array
from wakeline.llm.columns import bounded_sample, sanitize_text, with_struct_fields
from wakeline.llm.lexicon import TermMatches, Lexicon, split_words
from wakeline.llm.lexicon_learning import learn_lexicon
from wakeline.llm.logistic import SparseRows, fit_logistic, predict_proba
from wakeline.llm.text_udf import apply_text_udf
from wakeline.llm.words import Words
from wakeline.operators.joins import Lookup
from wakeline.storage.scratch import materialized

# Density is measured per this many words. The same number is added to the word count as smoothing,
# so that a single term does not flag a short text as toxic.
DENSITY_WORDS = 100

_SCORE_SCHEMA = (
    "struct<score: double, n_hits: long, n_quoted: long, terms: array<string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients, ordered as total hit weight, hit density and intercept."""

    lexicon: Lexicon
    coefficients: tuple[float, float, float] = (2.0, 6.0, -4.0)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity score, hit counts and matched terms."""
        words = split_words(texts)
        hits = self.lexicon.find(words)
        vocabulary = list(self.lexicon.weights)
        terms = [set() for _ in range(len(texts))]
        for text_index, term_index in zip(hits.texts.tolist(), hits.terms.tolist()):
            terms[text_index].add(vocabulary[term_index])
        return struct_array(
            score=predict_proba(
                SparseRows.of(_compute_hit_features(words, hits)),
                np.array(self.coefficients),
            ),
            n_hits=np.bincount(hits.texts, minlength=len(texts)),
            n_quoted=np.bincount(hits.texts[hits.is_quoted], minlength=len(texts)),
            terms=pa.array(map(sorted, terms), pa.list_(pa.string())),
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows_per_label: int = 4000
) -> ToxicityModel:
    """Fit a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, and `toxic` as 0 or 1).

    Samples at most `max_rows_per_label` ids per label by hash and reweights them to the original class
    proportions. Label rows containing a null and ids without a text are dropped. An id with multiple
    labels is toxic if any of them is, and an id with multiple texts uses the first in code point order.
    With no valid rows, every score is 0.5.
    """
    labels = (
        labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("toxic")).dropna()
    )
    label_counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    non_toxic, toxic = (
        bounded_sample(
            labels.filter(col("toxic") == label),
            label_counts[label],
            max_rows_per_label,
            "doc_id",
        )
        for label in (False, True)
    )
    texts = documents.filter(isnotnull("text")).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    with materialized(non_toxic.union(toxic)) as sample:
        examples = (
            Lookup(sample, "doc_id")
            .join_to(texts)
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
        )
        with materialized(examples) as examples:
            lexicon = learn_lexicon(examples)
            features = apply_text_udf(
                partial(_extract_features, lexicon),
                "struct<amount: double, density: double>",
                col("text"),
            )
            rows = sorted(
                with_struct_fields(examples, features)
                .select("amount", "density", "toxic")
                .collect()
            )
    matrix = np.array(rows, np.float64).reshape(-1, 3)
    sample_weights = np.array(
        [max(label_counts[row.toxic] / max_rows_per_label, 1) for row in rows]
    )
    coefficients = fit_logistic(
        SparseRows.of(matrix[:, :2]),
        matrix[:, 2],
        sample_weights,
        penalty=2e-4 * sample_weights.sum(),
    )
    return ToxicityModel(lexicon, tuple(coefficients))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 to each row of `documents`, based only on its full `text`.

    Also adds or replaces `n_hits`, `n_quoted` and the distinct matched `terms`. A null or empty text
    scores the same as a text with no hits. Rows are scored independently without a shuffle, so
    duplicates are preserved and empty input produces empty output.
    """
    return with_struct_fields(
        documents, apply_text_udf(model.score, _SCORE_SCHEMA, sanitize_text("text"))
    )


def _compute_hit_features(words: Words, hits: TermMatches) -> np.ndarray:
    n_words = np.diff(words.bounds)
    total_weights = np.bincount(hits.texts, hits.weights, len(n_words))
    return np.log1p(
        np.column_stack(
            [total_weights, total_weights * DENSITY_WORDS / (n_words + DENSITY_WORDS)]
        )
    )


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    amount, density = _compute_hit_features(words, lexicon.find(words)).T
    return struct_array(amount=amount, density=density)
