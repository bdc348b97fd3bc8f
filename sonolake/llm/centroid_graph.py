"""In-memory part of the vector index: balanced centroids and a graph for nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEIGHBOUR_EDGES = 24
_PRUNE_FACTOR = 4
_SPLIT_STEPS = 5
_LLOYD_STEPS = 4
_BLOCK_CELLS = 1 << 22
_SEARCH_BATCH_SIZE = 128


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, trading some precision for speed."""
    return np.maximum(
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ targets.T
        + (targets**2).sum(axis=1),
        0,
    )


def nearest_indices(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest ``targets`` for each vector, in no particular order."""
    k, blocks = min(k, len(targets)), np.array_split(
        vectors, len(vectors) * len(targets) // _BLOCK_CELLS + 1
    )
    partitioned = (
        np.argpartition(squared_distances(block, targets), k - 1, axis=1)
        for block in blocks
    )
    return np.vstack([indices[:, :k].copy() for indices in partitioned])


def _bisect_clusters(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the means of ``k`` equal-sized clusters, using bisecting k-means with quantile-based splits."""
    if k == 1:
        return [points.mean(axis=0)]
    left_k = k // 2
    centred = points - points.mean(axis=0)
    direction = centred[(centred**2).sum(axis=1).argmax()]
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")],
            [len(points) * left_k // k],
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, left_k) + _bisect_clusters(right, k - left_k)


def balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` distinct centroids with roughly equal cluster sizes, so dense regions get more centroids."""
    centroids = np.array(_bisect_clusters(sample, k))
    for _ in range(_LLOYD_STEPS):
        assignments = nearest_indices(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=k)[:, None]
        np.add.at(sums, assignments, sample)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph over centroids, with skip links at index offsets 1, 2, 4, ... to ensure connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph for the given centroids."""
        num_centroids = len(centroids)
        skip_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(
            centroids,
            np.hstack(
                [
                    nearest_indices(centroids, centroids, _NEIGHBOUR_EDGES + 1),
                    skip_links,
                ]
            ),
        )

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``beam_width`` nearest centroids found by best-first search, and their distances."""
        beam_width = min(beam_width, len(self.centroids))
        blocks = np.array_split(vectors, len(vectors) // _SEARCH_BATCH_SIZE + 1)
        centroid_ids, distances = zip(
            *(self._walk(block, beam_width) for block in blocks)
        )
        return np.vstack(centroid_ids), np.vstack(distances)

    def closure(
        self, vectors: np.ndarray, replicas: int, ratio: float, beam_width: int = 16
    ) -> tuple[np.ndarray, ...]:
        """Assign vectors to posting lists and return the row index, list ID and replica number of each posting.

        Replica 0 goes to the nearest centroid's list. A vector is also replicated to lists at most ``ratio`` times as
        far away. A list is pruned if its centroid is four times closer to an already assigned centroid than to the
        vector, since queries would read both lists anyway.
        """
        centroid_ids, distances = self.search(vectors, beam_width)
        is_eligible = distances <= ratio * distances[:, :1]
        rows = np.arange(len(vectors))
        postings = []
        for replica in range(replicas):
            rows = rows[is_eligible[rows].any(axis=1)]
            nearest_pos = is_eligible[rows].argmax(axis=1)
            postings.append(
                (rows, centroid_ids[rows, nearest_pos], np.full(len(rows), replica))
            )
            centroid_distances = self._distances(
                self.centroids[centroid_ids[rows, nearest_pos]], centroid_ids[rows]
            )
            is_eligible[rows] &= _PRUNE_FACTOR * centroid_distances >= distances[rows]
            is_eligible[rows, nearest_pos] = False
        return tuple(map(np.concatenate, zip(*postings)))

    def _distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        diffs = self.centroids[centroid_ids]
        diffs -= vectors[:, None]
        return np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs))

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        beam = np.tile(
            np.arange(beam_width) * len(self.centroids) // beam_width, (len(vectors), 1)
        )
        distances = self._distances(vectors, beam)
        is_visited = np.zeros(beam.shape, bool)
        rows = np.arange(len(vectors))
        while len(rows := rows[~is_visited[rows].all(axis=1)]):
            nearest_pos = np.where(is_visited[rows], np.inf, distances[rows]).argmin(
                axis=1
            )
            is_visited[rows, nearest_pos] = True
            neighbours = np.sort(self.links[beam[rows, nearest_pos]], axis=1)
            is_duplicate = (neighbours[:, :, None] == beam[rows, None, :]).any(
                axis=2
            ) | (np.diff(neighbours, prepend=-1) == 0)
            merged = np.hstack(
                [
                    distances[rows],
                    np.where(
                        is_duplicate, np.inf, self._distances(vectors[rows], neighbours)
                    ),
                ]
            )
            top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            distances[rows] = np.take_along_axis(merged, top_k, axis=1)
            beam[rows] = np.take_along_axis(
                np.hstack([beam[rows], neighbours]), top_k, axis=1
            )
            is_visited[rows] = np.take_along_axis(
                np.hstack([is_visited[rows], is_duplicate]), top_k, axis=1
            )
        return beam, distances
