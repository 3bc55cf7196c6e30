"""Language identification using string kernels.

Passage similarity is measured by shared character n-grams of every length up to a limit, using the
normalised blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014). The classifier is
one-vs-rest kernel ridge regression over Nyström landmarks (Williams and Seeger, 2001).

Presence features saturate on long texts, so each text is split into passages and their outputs are averaged.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.names import unique_column_name
from wakeline.llm.arrays import (
    lengths_to_offsets,
    code_points,
    run_indices,
    positions_in_runs,
    struct_array,
)
from wakeline.llm.columns import hash_fraction, sanitize_text, with_struct_fields
from wakeline.llm.text_udf import apply_text_udf

UNDETERMINED = "und"

# Inverse softmax temperature for the regression outputs, which are near 1 for the correct language and near 0 otherwise.
SOFTMAX_SHARPNESS = 8.0

_PASSAGES_PER_MATMUL = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """Hashes n-grams of up to `max_order` characters into `2 ** bits` binary kernel features."""

    max_order: int = 4
    bits: int = 15
    passage_length: int = 1024

    def presence(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passages as (source text indices, passage lengths, n-gram presence matrix)."""
        characters, lengths = self._normalised(texts)
        n_passages = -(-lengths // self.passage_length)
        text_indices = run_indices(n_passages)
        passage_lengths = (
            lengths[text_indices] + positions_in_runs(n_passages)
        ) // n_passages[text_indices]
        offsets = lengths_to_offsets(passage_lengths) + self.max_order
        for batch_start in range(0, len(text_indices), _PASSAGES_PER_MATMUL):
            batch = slice(
                batch_start, min(batch_start + _PASSAGES_PER_MATMUL, len(text_indices))
            )
            start = offsets[batch.start]
            end = offsets[batch.stop]
            row_starts = run_indices(passage_lengths[batch]) << self.bits
            features = np.zeros((batch.stop - batch.start, 1 << self.bits), np.float32)
            ngram_hashes = np.ones(end - start, np.uint32)
            for lag in range(self.max_order):
                ngram_hashes = (
                    ngram_hashes
                    ^ (ngram_hashes >> 15)
                    ^ characters[start - lag : end - lag]
                ) * _HASH_MULTIPLIER
                features.ravel()[row_starts + (ngram_hashes >> (32 - self.bits))] = 1
            yield text_indices[batch], passage_lengths[batch], features

    def _normalised(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase code points with 0 between words, and each text's length including its trailing padding."""
        padding = " " * self.max_order
        codes = code_points(padding.join(["", *texts, ""]))
        lowercase_table = np.bincount(codes).astype(np.uint32)
        for code in np.flatnonzero(lowercase_table).tolist():
            lowercase_table[code] = (
                ord(chr(code).lower()[0])
                if unicodedata.category(chr(code))[0] in "LM"
                else 0
            )
        characters = lowercase_table[codes]
        keep_mask = characters > 0
        keep_mask[1:] |= characters[:-1] > 0
        # Keep the padding so that n-grams never cross text boundaries.
        starts = (
            lengths_to_offsets([len(text) + self.max_order for text in texts])
            + self.max_order
        )
        keep_mask[starts[:, None] - np.arange(1, self.max_order + 1)] = True
        keep_indices = np.flatnonzero(keep_mask)
        return characters[keep_indices], np.diff(np.searchsorted(keep_indices, starts))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the product of the landmark features and their dual coefficients, with one column per
    language. Precomputing it lets one small matrix multiplication score a passage against all landmarks.
    """

    spectrum: SpectrumFeaturizer
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its softmax score."""
        texts = texts.to_pylist()
        outputs = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros((len(texts), 1))
        # Append a column of ones to count each passage's n-grams in the same multiplication.
        weights = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        for text_indices, passage_lengths, features in self.spectrum.presence(texts):
            products = (features @ weights).astype(np.float64)
            np.add.at(
                outputs,
                text_indices,
                products[:, :-1] / np.sqrt(products[:, -1:]) * passage_lengths[:, None],
            )
            np.add.at(lengths, text_indices, passage_lengths[:, None])
        is_classifiable = np.array(
            [bool(self.languages) and any(map(str.isalpha, text)) for text in texts]
        )
        exp_scores = np.column_stack(
            [
                ~is_classifiable,
                np.exp(SOFTMAX_SHARPNESS * outputs / lengths)
                * is_classifiable[:, None],
            ]
        )
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                exp_scores.argmax(axis=1)
            ),
            score=exp_scores.max(axis=1) / exp_scores.sum(axis=1) * is_classifiable,
        )


def fit_language_model(
    labelled: DataFrame,
    max_passages: int = 8000,
    n_landmarks: int = 384,
    ridge: float = 0.1,
    spectrum: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Fit a model on the rows of `labelled` (`doc_id`, `text`, `lang`) with a label and at least one letter.

    Training uses at most `max_passages` distinct passages, sampled by hash with an equal quota per
    language. The first `n_landmarks`, taken round-robin across languages, are the landmarks. Allow a
    few dozen landmarks per language. If there are no usable rows, the model has no languages.
    """
    sample = _sample_passages(
        labelled, max_passages, spectrum.passage_length - spectrum.max_order
    )
    passages = [row.passage for row in sample]
    labels = [row.lang for row in sample]
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel(
            spectrum, [], np.zeros((1 << spectrum.bits, 0), np.float32)
        )

    def featurize(texts: list[str]) -> np.ndarray:
        features = np.concatenate([rows for _, _, rows in spectrum.presence(texts)])
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features

    landmarks = featurize(passages[:n_landmarks])
    batch_size = 8 * _PASSAGES_PER_MATMUL
    kernel = [
        featurize(passages[start : start + batch_size]) @ landmarks.T
        for start in range(0, len(passages), batch_size)
    ]
    kernel = np.concatenate(kernel, dtype=np.float64)
    targets = np.array(labels)[:, None] == np.array(languages)
    # Diagonal jitter keeps the system non-singular when two landmarks have the same n-grams.
    penalty = ridge * kernel[: len(landmarks)] + 1e-6 * np.eye(len(landmarks))
    dual_coef = np.linalg.solve(kernel.T @ kernel + penalty, kernel.T @ targets)
    # Quantize the weights so that their sums are exact and scores are reproducible across batches and machines.
    weights = np.round(landmarks.T @ dual_coef.astype(np.float32) * 4096) / 4096
    return LanguageModel(spectrum, languages, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns of `documents`.

    Only `text` is read, without truncation. Texts that are null or have no letters get `UNDETERMINED` and
    a score of 0, as do all texts if the model has no languages. Ties are broken alphabetically by language.
    Rows are scored independently, so duplicates are preserved and empty input produces empty output.
    """
    return with_struct_fields(
        documents,
        apply_text_udf(model.predict, _PREDICTION_SCHEMA, sanitize_text("text")),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the rows of `documents`, unchanged, whose language is identified with a score of at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(documents, "prediction")
    predicted = documents.withColumn(
        prediction_col,
        pushdown_barrier(
            apply_text_udf(model.predict, _PREDICTION_SCHEMA, sanitize_text("text"))
        ),
    )
    return predicted.filter(
        (col(prediction_col)["lang_pred"] != UNDETERMINED)
        & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _sample_passages(
    labelled: DataFrame, max_passages: int, passage_length: int
) -> list[Row]:
    language = col("lang").cast("string")
    labelled = labelled.filter(isnotnull(language)).select(
        "doc_id", sanitize_text("text").alias("text"), language
    )
    counts = dict(labelled.groupBy("lang").count().limit(max_passages + 1).collect())
    if len(counts) > max_passages:
        raise ValueError("There are more languages than max_passages")
    if not counts:
        return []
    quota = max_passages // len(counts)
    # Sampling twice the quota of documents gives enough passages and avoids splitting every document.
    sample_rates = map_from_arrays(
        lit(list(counts)), lit([2 * quota / count for count in counts.values()])
    )
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{passage_length}}}"), 0)
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    )
    sample = (
        labelled.filter(hash_fraction("doc_id", "text") < sample_rates[col("lang")])
        .select("lang", passage.alias("passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= quota)
    )
    return sorted(sample.collect(), key=lambda row: (row.place, row.lang))
