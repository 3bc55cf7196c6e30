"""Word shingling and Jaccard threshold calculations in integer arithmetic."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import run_starts
from wakeline.llm.words import WordRule, hash_ngrams

WORD_RULE = WordRule(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words yields a single shingle, and a text with no words yields none.
        """
        words = WORD_RULE.split(texts)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, self.shingle_words).view(np.int64)
        shingle_sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                shingle_sets.append(shingles[run_starts(shingles)])
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:end], max(end - start, 1)).view(
                        np.int64
                    )
                )
        return shingle_sets

    def links(
        self, overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def is_close(
        self, size: int, n_removed: np.ndarray, n_added: np.ndarray
    ) -> np.ndarray:
        """Return whether a variant of a set of `size` is within half the tolerance, so any two such variants match."""
        return (
            2 * (100 * n_removed + self.percent * n_added)
            <= (100 - self.percent) * size
        )

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return size * (100 - self.percent) // 100

    def reach(self, size: int, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given that the first shared shingle is at `position` in this set."""
        return (size - position) * (100 + self.percent) // self.percent - size
