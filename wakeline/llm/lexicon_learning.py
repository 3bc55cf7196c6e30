"""Learn a lexicon of abusive terms from document-level labels.

Words are counted by their distinct *contexts* (pairs of neighbouring words), separately for toxic and clean texts.
Duplicate texts and repeated lines add no new contexts, so they cannot make an ordinary word look abusive.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log,
    sequence,
    when,
)

from wakeline.llm.arrays import run_indices, slice_texts
from wakeline.llm.fuzzy_trie import MAX_TERM_LENGTH, FuzzyTrie
from wakeline.llm.lexicon import Lexicon, split_words, max_edits_for_term
from wakeline.llm.words import hash_ngrams
from wakeline.storage.scratch import materialized

# Minimum ratio of a term's relative frequency in toxic text to that in clean text.
MIN_LIFT = 10.0

# Prior weights for matches at edit distances 0, 1 and 2.
PRIOR_WEIGHTS = (1.0, 0.9, 0.6)

# Misspellings with an estimated weight below this are mostly unrelated words, so they are not matched.
MIN_WEIGHT = 0.3


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn a lexicon that separates toxic from clean `examples` (`text`, boolean `toxic`; both non-null).

    Every repeated word with enough lift in toxic texts is a candidate. It becomes a term if its context counts,
    pooled with its variants, are statistically significant given the vocabulary size. Candidates are collected to
    the driver, so `examples` should be a bounded sample. The lexicon is empty unless both labels are present.
    """
    occurrences = (
        examples.select("text", "toxic")
        .mapInArrow(
            _extract_word_occurrences, "word string, toxic boolean, neighbours long"
        )
        .distinct()
    )
    counts = occurrences.groupBy("word").agg(
        expr("count_if(toxic) AS n_toxic"), expr("count_if(NOT toxic) AS n_clean")
    )
    with materialized(counts) as vocabulary:
        n_words, n_toxic, n_clean = vocabulary.agg(
            count("*"), F.sum("n_toxic"), F.sum("n_clean")
        ).first()
        if not (n_toxic and n_clean):
            return Lexicon({})
        prior_odds = n_toxic / n_clean
        has_min_lift = col("n_toxic") >= MIN_LIFT * prior_odds * col("n_clean")
        candidates = vocabulary.filter(
            has_min_lift & (col("n_toxic") > 1) & (length("word") <= MAX_TERM_LENGTH)
        )
        trie = FuzzyTrie(
            {row.word: max_edits_for_term(row.word) for row in candidates.collect()}
        )
        schema = "word string, n_toxic long, n_clean long, term string, edits long"
        with materialized(
            vocabulary.mapInArrow(partial(_match_variants, trie), schema)
        ) as variants:
            is_harmless = ~has_min_lift & (col("n_clean") > 2)
            terms = _select_significant_terms(
                variants.filter(~is_harmless),
                has_min_lift & (_log_likelihood_ratio(prior_odds) >= math.log(n_words)),
            )
            variants = variants.filter(col("term").isin(terms))
            harmless = variants.filter(is_harmless).select("word").distinct()
            is_other_term = (col("edits") > 0) & col("word").isin(terms)
            weights = _estimate_weights(
                variants.filter(~is_harmless & ~is_other_term), terms, prior_odds
            )
            return Lexicon(weights, sorted(row.word for row in harmless.collect()))


def _log_likelihood_ratio(prior_odds: float) -> Column:
    """Return the log-likelihood ratio of a row's label distribution against the overall label distribution."""

    def label_contribution(count_col: str, expected_fraction: float) -> Column:
        observed_fraction = col(count_col) / (col("n_toxic") + col("n_clean"))
        return when(
            col(count_col) > 0,
            col(count_col) * log(observed_fraction / expected_fraction),
        ).otherwise(0)

    return label_contribution(
        "n_toxic", prior_odds / (1 + prior_odds)
    ) + label_contribution("n_clean", 1 / (1 + prior_odds))


def _select_significant_terms(variants: DataFrame, is_significant: Column) -> list[str]:
    """Return the candidates that are significant alone or pooled with their variants up to some edit distance."""
    max_edits = explode(sequence("edits", lit(len(PRIOR_WEIGHTS) - 1)))
    pooled = (
        variants.withColumn("limit", max_edits)
        .groupBy("term", "limit")
        .agg(*_sum_label_counts())
    )
    return sorted({row.term for row in pooled.filter(is_significant).collect()})


def _estimate_weights(
    variants: DataFrame, terms: list[str], prior_odds: float
) -> dict[str, list[float]]:
    """Estimate the toxic fraction of contexts per term and edit distance, assuming a base rate of 1 / `MIN_LIFT`."""
    pooled = variants.groupBy("term", "edits").agg(*_sum_label_counts()).collect()
    counts = {(row.term, row.edits): (row.n_toxic, row.n_clean) for row in pooled}
    weights = {term: [] for term in terms}
    for term, term_weights in weights.items():
        for edits in range(max_edits_for_term(term) + 1):
            n_toxic, n_clean = counts.get((term, edits), (0, 0))
            weight = (n_toxic + PRIOR_WEIGHTS[edits]) / (
                n_toxic + 1 + (MIN_LIFT - 1) * prior_odds * n_clean
            )
            if weight < MIN_WEIGHT:
                break
            term_weights.append(weight)
    return weights


def _sum_label_counts() -> list[Column]:
    return [F.sum(count_col).alias(count_col) for count_col in ("n_toxic", "n_clean")]


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            words = split_words(batch["text"][row_slice])
            text_indices = run_indices(np.diff(words.bounds))
            # Pad with a zero between texts so that contexts never cross text boundaries.
            positions = np.arange(len(text_indices)) + text_indices
            padded_hashes = np.zeros(
                len(text_indices) + len(words.bounds) + 1, np.uint64
            )
            padded_hashes[positions + 1] = words.hashes()
            context_hashes = hash_ngrams(padded_hashes, 3)[positions].view(np.int64)
            columns = [
                words.values.cast(pa.string()),
                batch["toxic"][row_slice].take(text_indices),
                context_hashes,
            ]
            yield pa.record_batch(columns, ["word", "toxic", "neighbours"])


def _match_variants(
    trie: FuzzyTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, term_ids, edits = trie.matches(batch["word"].to_pylist())
        matches = batch.take(word_indices).append_column(
            "term", pa.array(trie.terms, pa.string()).take(term_ids)
        )
        yield matches.append_column("edits", pa.array(edits))
