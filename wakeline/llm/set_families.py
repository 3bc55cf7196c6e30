"""Answer-level skipping: store near-identical sets as a family of one leader plus per-member deltas.

Each family is indexed once, and only its leader is fully intersected with other sets. A member's overlap
counts are derived from the leader's by correcting for the few shingles the member adds or removes.

The leader consists of the shingles present in a majority of members, so the many families of one large
near-duplicate cluster end up with the same leader. Sets that are *close* to the same leader all meet the
similarity threshold pairwise, whichever shingles differ, so comparisons between them can be skipped.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import lengths_to_offsets, find_sorted, run_indices, run_starts
from wakeline.llm.shingles import SimilarityConfig

# Similar sets are likely to collide on at least one sketch. This affects how much work is shared, never the results.
N_SKETCHES = 6
SHINGLES_PER_SKETCH = 4

_SKETCH_STARTS = np.array(
    [2**64 * sketch // N_SKETCHES - 2**63 for sketch in range(N_SKETCHES)]
)
_SHINGLES_PER_PRODUCT = 1024


class Family(NamedTuple):
    """Shingle sets delta-encoded against a common leader.

    Member `i` is the symmetric difference of `leader` and the next `n_changes[i]` entries of `changes`.
    """

    set_ids: np.ndarray
    n_copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    changes: np.ndarray
    n_changes: np.ndarray

    @classmethod
    def each_of(cls, column: pa.StructArray) -> Iterator["Family"]:
        """Yield one family per row of an Arrow struct column."""
        fields = [
            (list_array.values.to_numpy(), list_array.offsets.to_numpy())
            for list_array in map(column.field, cls._fields)
        ]
        for row in range(len(column)):
            yield cls(
                *(values[offsets[row] : offsets[row + 1]] for values, offsets in fields)
            )

    def closeness(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return a boolean mask of the members that are close to the leader."""
        n_added = (self.n_changes + self.sizes - len(self.leader)) // 2
        return similarity.is_close(len(self.leader), self.n_changes - n_added, n_added)

    def members(self) -> Iterator[np.ndarray]:
        """Yield each member's reconstructed shingle set."""
        for delta in np.split(self.changes, lengths_to_offsets(self.n_changes)[1:-1]):
            yield np.setxor1d(self.leader, delta, assume_unique=True)


def compute_minhash_sketches(shingles: np.ndarray) -> np.ndarray:
    """Compute MinHash sketches of a sorted set by summing the first few shingles from each fixed start value."""
    if not len(shingles):
        return shingles
    indices = np.searchsorted(shingles, _SKETCH_STARTS)[:, None] + np.arange(
        SHINGLES_PER_SKETCH
    )
    return shingles.take(indices, mode="wrap").sum(axis=1) + _SKETCH_STARTS


def build_families(
    set_ids: np.ndarray,
    n_copies: np.ndarray,
    sets: list[np.ndarray],
    similarity: SimilarityConfig,
) -> Iterator[Family]:
    """Partition `sets` into families by repeatedly grouping the most representative set with those similar to it.

    Within a family, either all members are close to the leader or none are.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    family_similarity = SimilarityConfig(percent=max(2 * similarity.percent - 100, 50))

    def make_family(leader: np.ndarray, members: np.ndarray) -> Family:
        changes = [
            np.setxor1d(leader, sets[member], assume_unique=True) for member in members
        ]
        n_changes = np.array([len(delta) for delta in changes])
        return Family(
            set_ids[members],
            n_copies[members],
            sizes[members],
            leader,
            np.concatenate(changes),
            n_changes,
        )

    remaining = np.arange(len(sets))
    while len(remaining) > 1:
        shingles, set_indices = np.concatenate(
            [sets[member] for member in remaining]
        ), run_indices(sizes[remaining])
        unique_shingles, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        representative = remaining[
            np.argmax(np.bincount(set_indices, frequencies[inverse]) / sizes[remaining])
        ]
        is_member = family_similarity.links(
            np.bincount(set_indices, find_sorted(shingles, sets[representative]) >= 0),
            sizes[remaining],
            sizes[representative],
        )
        if is_member.sum() == 1:
            break
        members, remaining = remaining[is_member], remaining[~is_member]
        leader = unique_shingles[
            2 * np.bincount(inverse, is_member[set_indices]) > len(members)
        ]
        is_close = make_family(leader, members).closeness(similarity)
        yield from (
            make_family(leader, members[mask])
            for mask in (is_close, ~is_close)
            if mask.any()
        )
    for singleton in remaining:
        yield make_family(sets[singleton], np.array([singleton]))


def build_index_entries(
    family: Family, shared_shingles: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingles in any member's prefix, each with the minimum size and maximum reach of those members.

    `shared_shingles` holds the family's shingles that also occur in other families, in the global order.
    The family's remaining shingles sort before them and need no index entry.
    """
    value_order = np.argsort(shared_shingles)
    sorted_shingles = shared_shingles[value_order]
    entries = []
    for shingles in family.members():
        size = len(shingles)
        match_indices = find_sorted(shingles, sorted_shingles)
        ranks = np.sort(value_order[match_indices[match_indices >= 0]])
        positions = np.arange(size - len(ranks), similarity.slack(size) + 1)
        entries.append(
            (
                ranks[: len(positions)],
                np.full(len(positions), size),
                similarity.reach(size, positions),
            )
        )
    ranks, sizes, reaches = map(np.concatenate, zip(*entries))
    order = np.argsort(ranks)
    starts = run_starts(ranks[order])
    min_sizes = np.minimum.reduceat(sizes[order], starts)
    return (
        shared_shingles[ranks[order][starts]],
        min_sizes,
        np.maximum.reduceat(reaches[order], starts),
    )


def count_overlaps(a: Family, b: Family) -> np.ndarray:
    """Return the matrix of intersection sizes between members of `a` (rows) and members of `b` (columns)."""
    member_indices_a = run_indices(a.n_changes)
    member_indices_b = run_indices(b.n_changes)
    signs_a, signs_b = (
        np.where(find_sorted(family.changes, family.leader) >= 0, -1, 1)
        for family in (a, b)
    )
    leader_overlap = np.count_nonzero(find_sorted(a.leader, b.leader) >= 0)
    base_overlaps = leader_overlap + np.bincount(
        member_indices_b,
        signs_b * (find_sorted(b.changes, a.leader) >= 0),
        len(b.sizes),
    )
    # Adding or removing a shingle that is in the other leader shifts all of that member's overlap counts.
    corrections = np.bincount(
        member_indices_a,
        signs_a * (find_sorted(a.changes, b.leader) >= 0),
        len(a.sizes),
    )
    overlaps = (base_overlaps + corrections[:, None]).astype(np.int64)
    # Correct the pairs in which both members changed the same shingle.
    shared_changes = np.intersect1d(a.changes, b.changes)
    for batch_start in range(0, len(shared_changes), _SHINGLES_PER_PRODUCT):
        shingles = shared_changes[batch_start : batch_start + _SHINGLES_PER_PRODUCT]
        product = (
            _build_signed_delta_matrix(a, member_indices_a, signs_a, shingles)
            @ _build_signed_delta_matrix(b, member_indices_b, signs_b, shingles).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _build_signed_delta_matrix(
    family: Family, member_indices: np.ndarray, signs: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Build a member-by-shingle matrix with 1 where the member adds the shingle and -1 where it removes it."""
    columns = find_sorted(family.changes, shingles)
    matrix = np.zeros((len(family.sizes), len(shingles)), np.float32)
    matrix[member_indices[columns >= 0], columns[columns >= 0]] = signs[columns >= 0]
    return matrix
