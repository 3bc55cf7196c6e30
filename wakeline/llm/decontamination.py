"""Detect and remove passages in training documents that overlap with test items.

Test items are indexed in a generalised suffix automaton, and documents are streamed through it
map-side, so the corpus is never shuffled. Words are runs of digits, letters and non-ASCII
characters, with A-Z lowercased, so punctuation and formatting do not affect matching.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.functions.evaluation import pushdown_barrier
from wakeline.functions.names import unique_column_name
from wakeline.llm.arrays import find_sorted, run_indices, run_starts
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.suffix_automaton import ROOT, SuffixAutomaton
from wakeline.llm.text_udf import apply_text_udf
from wakeline.llm.words import WordRule, Words
from wakeline.storage.scratch import materialize

WORD_RULE = WordRule(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Replaces each removed span. It is tokenized as a word, so the surrounding words cannot form a new match.
REDACTION_MARKER = "[…]"

# Schema of a document's scan result. `remainder` is the redacted text, or null if there are no spans.
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds at which overlap with a test item counts as contamination.

    A match counts once it reaches `length` words or the fraction `coverage` of its item, whichever
    is shorter. An item's n-grams of exactly that length are its *windows*.

    Each automaton indexes about `automaton_bytes` of item text, and needs roughly 100x that much memory
    to build and 15x once built. Larger item sets are sharded across automata, with one scan per shard.
    """

    length: int = 10
    coverage: float = 1.0
    automaton_bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if self.length < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "length must be positive, and coverage above 0 and at most 1"
            )

    def window_length(self, n_words: int) -> int:
        """Return the window length for an item with `n_words` words."""
        return min(self.length, math.ceil(round(self.coverage * n_words, 9)))


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Annotate each row of `docs` (`text`) with its overlap with `items` (`item_id`, `text`).

    Adds or replaces these columns:

    * `n_words` and `n_hit`: the total word count and the number of words inside a matched window;
    * `spans`: the runs of matched words, as word positions from `start` (inclusive) to `end` (exclusive);
    * `longest_match`: the largest number of consecutive words in a span that occur in a single item;
    * `item_ids`: the distinct ids of items with a matched window, as sorted strings.

    Null or empty text has no words, and an item without words has no windows. Items with a null id still
    match but are not listed. Items are deduplicated; duplicate documents are preserved. Text is never
    truncated. Empty `docs` produces no rows, and empty `items` produces no matches.
    """
    overlap_col = unique_column_name(docs, "findings")
    scanned_df = _scan_overlaps(docs, items, thresholds, overlap_col)
    return with_struct_fields(
        scanned_df, col(overlap_col).dropFields("remainder")
    ).drop(overlap_col)


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace every span that `find_overlaps` reports in `docs` with `REDACTION_MARKER`.

    A document is dropped if its fraction of matched words exceeds `max_hit_ratio`. Documents without
    matches, including those with null text, and all other columns are left unchanged.
    """
    overlap_col = unique_column_name(docs, "findings")
    overlap = col(overlap_col)
    return (
        _scan_overlaps(docs, items, thresholds, overlap_col)
        .where(overlap["n_hit"] <= max_hit_ratio * overlap["n_words"])
        .withColumn("text", coalesce(overlap["remainder"].cast("string"), "text"))
        .drop(overlap_col)
    )


def _scan_overlaps(
    docs: DataFrame, items: DataFrame, thresholds: OverlapThresholds, output_col: str
) -> DataFrame:
    items = (
        items.select(col("item_id").cast("string"), col("text").cast("string"))
        .where("text <> ''")
        .distinct()
    )
    item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(item_bytes / thresholds.automaton_bytes)
    overlap_type = from_arrow_type(_OVERLAP_TYPE).simpleString()
    scanned_df = docs.withColumn(output_col, lit(None).cast(overlap_type))
    for shard in range(n_shards):
        index = _ItemIndex(
            items.where(pmod(xxhash64("item_id", "text"), n_shards) == shard).toArrow(),
            thresholds,
        )
        result = apply_text_udf(
            index.scan, overlap_type, col("text").cast("string"), col(output_col)
        )
        scanned_df = (materialize(scanned_df) if shard else scanned_df).withColumn(
            output_col, pushdown_barrier(result)
        )
    return scanned_df


class _ItemIndex:
    """A suffix automaton over one shard of test items, with a mapping from each state to its windows."""

    def __init__(self, items: pa.Table, thresholds: OverlapThresholds):
        words = WORD_RULE.split(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy()
        lengths = np.diff(words.bounds)
        sequences = [
            tokens[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        window_lengths = [
            thresholds.window_length(len(sequence)) for sequence in sequences
        ]

        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.unique(self._pair_codes(tokens[:-1], tokens[1:]))
        # Length of the shortest window containing each token. The last entry is for out-of-vocabulary words.
        self._shortest_window = np.full(
            len(self._vocabulary) + 1, np.iinfo(np.int32).max
        )
        np.minimum.at(
            self._shortest_window,
            tokens,
            np.array(window_lengths, np.int64)[run_indices(lengths)],
        )
        self._place_windows(sequences, window_lengths)

    def _place_windows(
        self, sequences: list[list[int]], window_lengths: list[int]
    ) -> None:
        links = self._automaton.link
        max_lengths = self._automaton.longest
        entries = []
        for item_idx, (sequence, window_length) in enumerate(
            zip(sequences, window_lengths)
        ):
            for start in range(len(sequence) - window_length + 1 if sequence else 0):
                *_, (state, _) = self._automaton.stream(
                    sequence[start : start + window_length]
                )
                entries.append((state, window_length, item_idx))
        states, lengths, self._window_items = np.unique(
            np.array(entries, np.int32).reshape(-1, 3), axis=0
        ).T
        window_starts = run_starts(states, lengths)
        self._window_lengths, self._first_item = lengths[window_starts], np.append(
            window_starts, len(states)
        )
        self._first_window = np.searchsorted(
            states[window_starts], np.arange(len(links) + 1)
        )
        # Precompute each state's nearest suffix-link ancestor with windows, so matching can skip the others.
        has_windows, self._next_with_windows = np.diff(self._first_window) > 0, np.full(
            len(links), ROOT, np.int32
        )
        for state in np.argsort(max_lengths, kind="stable")[1:].tolist():
            parent = links[state]
            self._next_with_windows[state] = (
                parent if has_windows[parent] else self._next_with_windows[parent]
            )

    def scan(self, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        """Find overlaps in `texts` and merge them with `previous_results` from earlier shards."""
        words = WORD_RULE.split(texts)
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        results = [
            previous
            or {
                "n_words": n_words,
                "n_hit": 0,
                "longest_match": 0,
                "item_ids": [],
                "spans": [],
            }
            for previous, n_words in zip(
                previous_results.to_pylist(), np.diff(words.bounds).tolist()
            )
        ]
        windows_by_text: dict[int, set[int]] = {}
        for start, end in self._promising_runs(tokens, words.bounds):
            text_idx = int(np.searchsorted(words.bounds, start, "right")) - 1
            result, matches = results[text_idx], self._automaton.stream(
                tokens[start:end].tolist()
            )
            for match_end, (state, length) in enumerate(
                matches, start - words.bounds[text_idx] + 1
            ):
                for window in self._windows_ending(state, length):
                    windows_by_text.setdefault(text_idx, set()).add(window)
                    _add_span(
                        result["spans"],
                        match_end - self._window_lengths[window],
                        match_end,
                    )
                    result["longest_match"] = max(result["longest_match"], length)
        for text_idx, windows in windows_by_text.items():
            result = results[text_idx]
            result["spans"] = _merge_spans(result["spans"])
            result["n_hit"] = sum(
                span["end"] - span["start"] for span in result["spans"]
            )
            result["item_ids"] = sorted(
                {*result["item_ids"], *self._ids_of(windows)} - {None}
            )
            result["remainder"] = _redact_spans(
                result["spans"],
                texts[text_idx].as_buffer().to_pybytes(),
                words,
                text_idx,
            )
        return pa.array(results, _OVERLAP_TYPE)

    def _promising_runs(
        self, tokens: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the start and end of each candidate token run that is long enough to contain a window.

        Runs are split at text boundaries and at bigrams that do not occur in any item.
        """
        bigram_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigrams = self._pair_codes(tokens[bigram_starts], tokens[bigram_starts + 1])
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[bigram_starts + 1] = find_sorted(bigrams, self._pairs) >= 0
        continues_run[text_offsets] = False
        run_offsets = np.flatnonzero(~continues_run)
        starts, ends = run_offsets[:-1], run_offsets[1:]
        is_candidate = ends - starts >= np.minimum.reduceat(
            self._shortest_window[tokens], starts
        )
        return zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())

    def _windows_ending(self, state: int, length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of a match of `length` words ending in `state`."""
        while state != ROOT:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self._window_lengths[window] <= length:
                    yield window
            state = self._next_with_windows[state]

    def _ids_of(self, windows: set[int]) -> Iterator[str | None]:
        for window in windows:
            for item_idx in self._window_items[
                self._first_item[window] : self._first_item[window + 1]
            ]:
                yield self._item_ids[item_idx]

    def _pair_codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second


def _add_span(spans: list[dict], start: int, end: int) -> None:
    """Append a span, or merge it into the last one if they overlap or are adjacent."""
    if spans and start <= spans[-1]["end"] and end >= spans[-1]["start"]:
        spans[-1] = {
            "start": min(start, spans[-1]["start"]),
            "end": max(end, spans[-1]["end"]),
        }
    else:
        spans.append({"start": start, "end": end})


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        _add_span(merged, **span)
    return merged


def _redact_spans(
    spans: list[dict], original: bytes, words: Words, text_idx: int
) -> bytes:
    word_offset = words.bounds[text_idx]
    byte_offset = words.text_starts[text_idx]
    span_starts = [
        words.starts[word_offset + span["start"]] - byte_offset for span in spans
    ]
    span_ends = [
        words.ends[word_offset + span["end"] - 1] - byte_offset for span in spans
    ]
    return REDACTION_MARKER.encode().join(
        original[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
    )
