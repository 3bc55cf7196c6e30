"""Simple, unoptimised reference implementations of the library's distributed algorithms."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from wakeline.functions.geo import EARTH_RADIUS_NM


def great_circle_nm(latitude_a, longitude_a, latitude_b, longitude_b):
    """Compute the great-circle distance in nautical miles from the chord length. Accepts scalars or arrays."""

    def to_unit_vector(latitude, longitude):
        lat_rad = np.radians(latitude)
        lon_rad = np.radians(longitude)
        return (
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        )

    component_pairs = zip(
        to_unit_vector(latitude_a, longitude_a), to_unit_vector(latitude_b, longitude_b)
    )
    chord = np.sqrt(sum((a - b) ** 2 for a, b in component_pairs))
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.minimum(chord / 2, 1))


def dijkstra(edges: Iterable[tuple], origin) -> dict:
    """Return shortest-path distances from `origin` over undirected edges `(a, b, length)`."""
    neighbours = defaultdict(list)
    for a, b, length in edges:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
    distances, queue = {}, [(0.0, origin)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in neighbours[node]:
                heapq.heappush(queue, (distance + length, neighbour))
    return distances


def solve_pagerank(
    edges: list[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    if not nodes:
        return {}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix, teleport_vector
            ),
        )
    )


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def interpolation_errors(track: np.ndarray, first: int, last: int) -> np.ndarray:
    """Return the linear interpolation error of each (second, latitude, longitude) row between `first` and `last`."""
    interior = track[first + 1 : last]
    start = track[first]
    end = track[last]
    fraction = (interior[:, 0] - start[0]) / (end[0] - start[0])
    lon_delta = math.remainder(end[2] - start[2], 360)
    return great_circle_nm(
        interior[:, 1],
        interior[:, 2],
        start[1] + (end[1] - start[1]) * fraction,
        start[2] + lon_delta * fraction,
    )


def douglas_peucker_size(track: np.ndarray, tolerance_nm: float) -> int:
    """Count the points retained by Douglas-Peucker simplification at the given tolerance."""
    retained_indices = {0, len(track) - 1}
    segments = [(0, len(track) - 1)]
    while segments:
        first, last = segments.pop()
        if (
            last - first > 1
            and (errors := interpolation_errors(track, first, last)).max()
            > tolerance_nm
        ):
            split_index = first + 1 + int(errors.argmax())
            retained_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return len(retained_indices)
