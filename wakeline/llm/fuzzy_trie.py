"""Vectorized fuzzy lookup of words in a trie of terms, using Levenshtein automata.

Each word has an automaton that accepts strings within a small edit distance of it. Its state is one bitmask
per edit count (Wu and Manber, 1992): bit `i` is set if the input so far matches the word's first `i` characters.
The trie traversal advances all automata together and prunes a word once its automaton has no active states.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np

from wakeline.llm.arrays import code_points, find_sorted, run_indices, positions_in_runs

MAX_EDITS = 2
MAX_TERM_LENGTH = 31 - MAX_EDITS

_MAX_MASKS_PER_BATCH = 4_000_000


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int | None = None
    max_edits: int = 0


class FuzzyTrie:
    """A trie of terms, each with its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, max_edits: Mapping[str, int]):
        self.terms = list(max_edits)
        self._max_edits = list(max_edits.values())
        self._alphabet = np.unique(code_points("".join(self.terms)))
        self._root = _Node()
        for term_idx, (term, edits) in enumerate(max_edits.items()):
            if not 0 < len(term) <= MAX_TERM_LENGTH or not 0 <= edits <= MAX_EDITS:
                raise ValueError(
                    f"A term has 1 to {MAX_TERM_LENGTH} characters and up to {MAX_EDITS} edits"
                )
            node = self._root
            for char_id in np.searchsorted(self._alphabet, code_points(term)).tolist():
                node = node.children.setdefault(char_id, _Node())
                node.max_edits = max(node.max_edits, edits)
            node.term = term_idx

    def matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every pair within the term's edit limit."""
        results = [np.zeros((3, 0), np.int64)]
        batch_size = max(_MAX_MASKS_PER_BATCH // (len(self._alphabet) + 1), 1)
        for offset in range(0, len(words), batch_size):
            for word_idx, term_idx, distances in self._intersect(
                words[offset : offset + batch_size]
            ):
                results.append(
                    np.stack(
                        [word_idx + offset, np.full(len(word_idx), term_idx), distances]
                    )
                )
        return tuple(np.concatenate(results, axis=1))

    def _intersect(
        self, words: list[str]
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        has_valid_length = lengths <= MAX_TERM_LENGTH + MAX_EDITS
        char_ids = find_sorted(code_points("".join(words)), self._alphabet)
        word_idx = run_indices(lengths)
        valid_idx = np.flatnonzero((char_ids >= 0) & has_valid_length[word_idx])
        # For each (character, word) pair, a bitmask of the positions where the character occurs in the word.
        char_masks = np.zeros((len(self._alphabet), len(words)), np.uint32)
        bits = (2 << positions_in_runs(lengths)[valid_idx]).astype(np.uint32)
        np.add.at(
            char_masks.ravel(),
            char_ids[valid_idx] * len(words) + word_idx[valid_idx],
            bits,
        )
        accept_masks = (1 << lengths * has_valid_length).astype(np.uint32)
        length_masks = accept_masks | accept_masks - 1

        active = np.flatnonzero(has_valid_length)
        stack = [
            (
                self._root,
                active,
                [
                    (2 << edits) - 1 & length_masks[active]
                    for edits in range(MAX_EDITS + 1)
                ],
            )
        ]
        while stack:
            node, active, states = stack.pop()
            if node.term is not None:
                accepts = (
                    np.array(states[: self._max_edits[node.term] + 1])
                    & accept_masks[active]
                    != 0
                )
                yield active[accepts[-1]], node.term, accepts.argmax(axis=0)[
                    accepts[-1]
                ]
            for char_id, child in node.children.items():
                next_states = _advance_states(
                    states[: child.max_edits + 1], char_masks[char_id][active]
                )
                still_active = np.flatnonzero(next_states[-1] & length_masks[active])
                if len(still_active):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [state[still_active] for state in next_states],
                        )
                    )


def _advance_states(
    states: list[np.ndarray], char_mask: np.ndarray
) -> list[np.ndarray]:
    next_states = [states[0] << 1 & char_mask]
    for fewer_edits_state, state in zip(states, states[1:]):
        matched = state << 1 & char_mask
        inserted = fewer_edits_state
        substituted_or_deleted = (fewer_edits_state | next_states[-1]) << 1
        next_states.append(matched | inserted | substituted_or_deleted)
    return next_states
