"""Flat NumPy views of ragged data, and batches cut to a bounded size, for use inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_SLICE_BYTES = 2 * 1024 * 1024


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `budget`, or hold a single item."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Slices of whole texts, small enough that arrays with an entry per byte stay cheap."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), TEXT_SLICE_BYTES
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of these consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each element of these consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each element of these consecutive runs, its position within its run."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long `keys` differs from the position before."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_new)


def find_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The position of each value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    places = np.searchsorted(known, values).clip(max=len(known) - 1)
    return np.where(known[places] == values, places, -1)


def list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """An Arrow array with one list for each of `parts`, of which there must be at least one."""
    bounds = lengths_to_offsets([len(part) for part in parts])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.concatenate(parts))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow array of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(text: str) -> np.ndarray:
    """The number of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
