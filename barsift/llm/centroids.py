"""In-memory components of a vector index: balanced centroids, posting list assignment and a centroid search graph."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from barsift.llm.arrays import lengths_to_offsets, concat_ranges

GRAPH_DEGREE = 24
# Graph search expands this many of the nearest visited centroids, regardless of their distance.
BEAM_WIDTH = 32

_BISECTION_ROUNDS, _POLISH_ROUNDS = 4, 2
_DISTANCES_PER_BATCH = 2**21


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's row slice of ``left`` and its squared distances to every row of ``right``.

    Computing distances from squared norms is fast, but the results inherit the rounding error of those norms.
    """
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        sq_distances = (-2 * batch) @ right.T
        sq_distances += right_sq_norms
        sq_distances += np.einsum("ij,ij->i", batch, batch)[:, None]
        yield slice(start, start + len(batch)), sq_distances


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each vector's ``n`` nearest centroids, nearest first."""
    n = min(n, len(centroids))
    indices = np.empty((len(vectors), n), np.int32)
    distances = np.empty((len(vectors), n))
    for row_slice, sq_distances in squared_distances(vectors, centroids):
        for rank in range(n):
            nearest = np.arange(len(sq_distances)), sq_distances.argmin(axis=1)
            indices[row_slice, rank], distances[row_slice, rank] = (
                nearest[1],
                sq_distances[nearest],
            )
            sq_distances[nearest] = np.inf
    return indices, np.sqrt(np.maximum(distances, 0))


def fit_balanced_centroids(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most ``n_lists`` centroids whose clusters are non-empty and roughly equal in size.

    The sample is recursively bisected using 2-means with a median split, so centroids with nearby indices are close.
    """
    centroids, stack = [], [(sample, n_lists)]
    while stack:
        vectors, n = stack.pop()
        if n == 1:
            centroids.append(vectors.mean(axis=0))
            continue
        n_left = len(vectors) * (n // 2) // n
        direction = rng.standard_normal(sample.shape[1])
        for _ in range(_BISECTION_ROUNDS):
            left, right = np.split(
                vectors[np.argsort(vectors @ direction, kind="stable")], [n_left]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += [(right, n - n // 2), (left, n // 2)]
    centroids = np.array(centroids)
    for _ in range(_POLISH_ROUNDS):
        _, labels, sizes = np.unique(
            find_nearest_centroids(sample, centroids, 1)[0].ravel(),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(labels, column) for column in sample.T])
            / sizes[:, None]
        )
    return centroids[np.unique(find_nearest_centroids(sample, centroids, 1)[0])]


@dataclass(frozen=True)
class CentroidGraph:
    """Undirected nearest-neighbor graph of centroids. Edges between consecutive indices keep it connected."""

    centroids: np.ndarray
    # Adjacency lists in CSR layout: the neighbors of centroid i are links[offsets[i] : offsets[i + 1]].
    links: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n = len(centroids)
        targets = np.column_stack(
            [
                find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)[0],
                np.roll(np.arange(n), 1),
            ]
        )
        sources = np.arange(n)[:, None]
        sources, targets = np.divmod(
            np.unique([sources * n + targets, targets * n + sources]), n
        )
        return cls(
            centroids,
            targets.astype(np.int32),
            lengths_to_offsets(np.bincount(sources)),
        )

    def probe(self, query: np.ndarray, ratio: float, min_probes: int) -> np.ndarray:
        """Return the ``min_probes`` nearest centroids found, plus any within ``ratio`` times the last one's distance.

        The nearest centroid would be a poor baseline, since a query may happen to be very close to it.
        The search runs best-first from a few evenly spaced entry points and computes distances only to visited nodes.
        """
        visited = np.empty(0, np.int32)
        distances = np.empty(0)
        is_expanded = np.empty(0, bool)
        frontier = np.arange(
            0,
            len(self.centroids),
            max(1, len(self.centroids) // (4 * BEAM_WIDTH)),
            dtype=np.int32,
        )
        while True:
            visited = np.append(visited, frontier)
            is_expanded = np.append(is_expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)
            )
            order = np.argsort(distances, kind="stable")
            visited = visited[order]
            distances = distances[order]
            is_expanded = is_expanded[order]
            n_probes = np.searchsorted(
                distances / ratio, distances[:min_probes][-1], "right"
            )
            # Expand more nodes per iteration as the search grows, so wide searches need few iterations.
            to_expand = np.flatnonzero(~is_expanded[: max(BEAM_WIDTH, n_probes)])[
                : BEAM_WIDTH // 4 + is_expanded.sum()
            ]
            if not len(to_expand):
                return visited[:n_probes]
            is_expanded[to_expand] = True
            starts = self.offsets[visited[to_expand]]
            stops = self.offsets[visited[to_expand] + 1]
            frontier = np.setdiff1d(
                self.links[concat_ranges(starts, stops - starts)], visited
            )
