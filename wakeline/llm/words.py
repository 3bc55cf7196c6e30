"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wakeline.llm.arrays import lengths_to_offsets

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts, in order. The words of text `i` are `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    # The concatenated, newline-terminated texts, and the byte offsets of texts and words in that buffer.
    joined: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]


class WordRule:
    """A tokenizer that lowercases A-Z and extracts runs of bytes matching `byte_class`. A newline ends a word."""

    def __init__(self, byte_class: bytes):
        self._is_word_byte = bytes(
            re.fullmatch(byte_class, bytes([byte])) is not None for byte in range(256)
        )

    def split(self, texts: pa.Array) -> Words:
        """Split `texts` into words. A null text produces no words."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*raw, b""]).lower()
        word_mask = np.frombuffer(joined.translate(self._is_word_byte), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(np.frombuffer(joined, np.uint8)[word_mask]),
        ]
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        text_starts = lengths_to_offsets([len(text) + 1 for text in raw])
        return Words(
            values,
            np.searchsorted(starts, text_starts),
            joined,
            text_starts,
            starts,
            ends,
        )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` elements in `hashes`."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
