"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node ID. Node 0 is the root, and leaves have no `children`."""

    centres: np.ndarray
    children: list[range]
    # For each internal node, the expected margin by which its best leaf outscores its centroid.
    reach: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: int) -> Self:
        """Split the sample until each leaf has at most `leaf_rows` rows or only equal vectors."""
        rng = np.random.default_rng(0)
        clusters, children = [np.arange(len(sample))], []
        for rows in clusters:
            subclusters = (
                _split_cluster(sample, rows, branching, rng)
                if len(rows) > leaf_rows
                else []
            )
            children.append(range(len(clusters), len(clusters) + len(subclusters)))
            clusters += subclusters
        centroids = np.array([sample[rows].mean(axis=0) for rows in clusters])
        std_devs = np.sqrt([sample[rows].var(axis=0).mean() for rows in clusters])
        return cls(
            centroids, children, std_devs * [bool(child_ids) for child_ids in children]
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = _find_nearest_centroids(
                    vectors[rows], self.centres[child_ids]
                )
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, by estimated inner product with `query`."""
        priority = (-self.centres @ query - self.reach * np.linalg.norm(query)).tolist()
        queue = [(priority[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            for child in self.children[node]:
                heapq.heappush(queue, (priority[child], child))
            if not self.children[node]:
                yield node


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def _split_cluster(
    sample: np.ndarray, rows: np.ndarray, branching: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split rows into up to `branching` clusters, seeded by k-means++. Return [] if unsplit."""
    vectors, seeds = sample[rows], []
    weights, distances = np.ones(len(rows)), np.inf
    while len(seeds) < branching and weights.any():
        seeds.append(vectors[rng.choice(len(rows), p=weights / weights.sum())])
        weights = distances = np.minimum(
            distances, ((vectors - seeds[-1]) ** 2).sum(axis=1)
        )
    labels = _find_nearest_centroids(vectors, np.array(seeds))
    for _ in range(_LLOYD_STEPS):
        centroids = [
            vectors[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
        ]
        prev_labels, labels = labels, _find_nearest_centroids(
            vectors, np.array(centroids)
        )
        if (prev_labels == labels).all():
            break
    subclusters = [rows[labels == cluster] for cluster in np.unique(labels)]
    return subclusters if len(subclusters) > 1 else []
