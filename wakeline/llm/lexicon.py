"""A lexicon of abusive terms with fuzzy matching for misspellings and context-dependent weights."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import find_sorted, run_starts
from wakeline.llm.fuzzy_trie import MAX_EDITS, FuzzyTrie
from wakeline.llm.words import WordRule, Words

WORD_RULE = WordRule(rb"[0-9a-z\x80-\xFF]")

# Context window size in words on each side of a term, and the weight multipliers for cues in that window.
CONTEXT_WORDS = 8
QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.4
SECOND_PERSON_FACTOR = 1.5

# English, German, French and Spanish cues for reported speech or word mentions, and for second-person address.
REPORTING_WORDS = [
    *(
        "said",
        "says",
        "wrote",
        "called",
        "shouted",
        "quoted",
        "word",
        "words",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "wort", "begriff"),
    *("dit", "écrit", "traité", "mot", "terme"),
    *("dijo", "escribió", "llamó", "palabra", "término"),
]
SECOND_PERSON_WORDS = [
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "dein",
    "toi",
    "vous",
    "tú",
    "eres",
]


class TermMatches(NamedTuple):
    """Parallel arrays with one entry per match: text index, term index, context-adjusted weight and quoted flag."""

    texts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    is_quoted: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. A symbol masking a letter, as in `f*ol`, does not split the word."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[“”„]|«\pZ?|\pZ?»", '"')
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return WORD_RULE.split(
        pc.replace_substring_regex(texts, r"([a-z])[*@$!#]([a-z])", r"\10\2")
    )


def max_edits_for_term(term: str) -> int:
    """Return the maximum edit distance allowed for a term of this length."""
    return 0 if len(term) < 4 else 1 if len(term) < 7 else MAX_EDITS


class Lexicon:
    """Lowercase terms, each with one weight per allowed edit distance, starting at distance 0.

    `harmless` is an allowlist of ordinary words that resemble a term but must not match as misspellings.
    """

    def __init__(
        self, weights: Mapping[str, Sequence[float]], harmless: Iterable[str] = ()
    ):
        self.weights = dict(weights)
        self.harmless = sorted(harmless)
        self._trie = FuzzyTrie(
            {term: len(term_weights) - 1 for term, term_weights in weights.items()}
        )
        self._table = np.zeros((len(weights), MAX_EDITS + 1))
        for row, term_weights in zip(self._table, weights.values()):
            row[: len(term_weights)] = term_weights

    def find(self, words: Words) -> TermMatches:
        """Find terms in `words`. A word matches the closest term by edit distance, with ties going to the highest weight."""
        encoded = words.values.cast(pa.large_string()).dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()

        def vocabulary_mask(word_list: list[str]) -> np.ndarray:
            return pc.is_in(
                vocabulary, pa.array(word_list, pa.large_string())
            ).to_numpy(zero_copy_only=False)

        matched_word_ids, term_ids, distances = self._trie.matches(
            vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        weights = self._table[term_ids, distances]
        order = np.lexsort((term_ids, -weights, distances, matched_word_ids))
        best = order[run_starts(matched_word_ids[order])]
        best = best[
            (weights[best] > 0)
            & ~vocabulary_mask(self.harmless)[matched_word_ids[best]]
        ]
        match_by_word_id = np.full(len(vocabulary), -1)
        match_by_word_id[matched_word_ids[best]] = best

        positions = np.flatnonzero(match_by_word_id[word_ids] >= 0)
        matches = match_by_word_id[word_ids[positions]]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        window_starts = np.maximum(
            positions - CONTEXT_WORDS, words.bounds[text_indices]
        )
        window_ends = np.minimum(
            positions + CONTEXT_WORDS + 1, words.bounds[text_indices + 1]
        )

        def context_factor(cue_words: list[str], multiplier: float) -> np.ndarray:
            cue_positions = np.flatnonzero(vocabulary_mask(cue_words)[word_ids])
            return np.where(
                np.searchsorted(cue_positions, window_starts)
                < np.searchsorted(cue_positions, window_ends),
                multiplier,
                1,
            )

        is_quoted = _is_quoted(
            words,
            positions,
            window_starts,
            window_ends,
            words.text_starts[text_indices + 1],
        )
        directness_factor = np.where(
            is_quoted,
            QUOTED_FACTOR,
            context_factor(SECOND_PERSON_WORDS, SECOND_PERSON_FACTOR),
        )
        adjusted_weights = (
            weights[matches]
            * directness_factor
            * context_factor(REPORTING_WORDS, REPORTED_FACTOR)
        )
        return TermMatches(text_indices, term_ids[matches], adjusted_weights, is_quoted)


def _is_quoted(
    words: Words,
    positions: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each word at `positions` is inside quotes that open and close within its context window."""
    quote_offsets = np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord('"'))
    quote_offsets = np.concatenate([[-2], quote_offsets, [len(words.joined)]])
    is_opening = find_sorted(quote_offsets + 1, words.starts) >= 0
    next_words = np.searchsorted(words.starts, quote_offsets)
    next_quote = np.searchsorted(quote_offsets, words.starts[positions])
    has_opening_quote = is_opening[next_quote - 1] & (
        next_words[next_quote - 1] >= window_starts
    )
    return (
        has_opening_quote
        & ~is_opening[next_quote]
        & (next_words[next_quote] <= window_ends)
        & (quote_offsets[next_quote] < text_ends)
    )
