"""Inverted index probing that skips posting list entries that cannot match."""

import numpy as np

from wakeline.llm.arrays import run_indices, positions_in_runs, run_starts


def find_matching_entries(
    list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs within a posting list where neither entry's size exceeds the other's limit.

    `max_sizes` holds the largest set size each entry can match. A list is sorted into blocks of equal
    set size, and a block by the shingle's position in the set, so this limit decreases within a block.
    Each entry probes the blocks from its own up to its limit. In each block it stops at the first entry
    whose limit is below its own size (positional filtering) and skips to the next block.
    """
    order = np.lexsort((-max_sizes, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    max_sizes = max_sizes[order]
    block_starts = run_starts(list_ids, sizes)
    block_ids = run_indices(np.diff(block_starts, append=len(order)))
    stride = max(sizes.max(initial=0), max_sizes.max(initial=0)) + 1

    end_blocks = np.searchsorted(
        (list_ids * stride + sizes)[block_starts],
        list_ids * stride + max_sizes,
        "right",
    )
    n_blocks = (end_blocks - block_ids).clip(min=0)
    probes = run_indices(n_blocks)
    probed_blocks = block_ids[probes] + positions_in_runs(n_blocks)

    starts = np.maximum(block_starts[probed_blocks], probes + 1)
    stops = np.searchsorted(
        block_ids * stride - max_sizes, probed_blocks * stride - sizes[probes], "right"
    )
    n_matches = (stops - starts).clip(min=0)
    return (
        order[np.repeat(probes, n_matches)],
        order[np.repeat(starts, n_matches) + positions_in_runs(n_matches)],
    )
