"""Assign vectors to overlapping clusters with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own k-means codebook, and a *cell* is a pair of centres.
A few thousand centres, which fit in every task's memory, thus partition the vectors into millions of cells.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm.vectors import group_by_dimension

_ROW_BATCH_SIZE = 1024
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Codebooks:
    centres: tuple[np.ndarray, np.ndarray]

    def nearest_cells(self, vectors: pa.Array, overlap: int) -> np.ndarray:
        """Return up to ``overlap`` nearest cells per vector. Vectors of different dimensions never share a cell."""
        left_centres, right_centres = self.centres
        cells = np.zeros(
            (len(vectors), min(overlap, len(left_centres) * len(right_centres))),
            np.int64,
        )
        for dims, (row_indices, unit_vecs) in group_by_dimension(vectors).items():
            subvectors = _split_subvectors(unit_vecs, left_centres.shape[1])
            (left_ids, left_dists), (right_ids, right_dists) = map(
                _nearest_centres, subvectors, self.centres, (overlap, overlap)
            )
            # Prune by rank: at least i * j - 1 other cells are as near as the pair of the i-th and j-th nearest centres.
            i, j = np.nonzero(
                np.outer(
                    1 + np.arange(left_ids.shape[1]), 1 + np.arange(right_ids.shape[1])
                )
                <= overlap
            )
            cell_ids = (dims * len(left_centres) + left_ids[:, i]) * len(
                right_centres
            ) + right_ids[:, j]
            distances = left_dists[:, i] + right_dists[:, j]
            cells[row_indices] = np.take_along_axis(
                cell_ids, np.argsort(distances, kind="stable")[:, :overlap], 1
            )
        return cells

    def share_together(
        self, vectors: pa.Array, neighbours: pa.Array, overlap: int
    ) -> float:
        """Return the fraction of vectors that share at least one cell with their paired neighbour."""
        cells = np.sort(
            np.hstack(
                [self.nearest_cells(side, overlap) for side in (vectors, neighbours)]
            )
        )
        return (np.diff(cells) == 0).any(axis=1).mean()


def generate_pairs_at_cosine(
    sample: pa.ChunkedArray, cosine: float
) -> tuple[pa.Array, pa.Array]:
    """Pair each normalized sample vector with a synthetic neighbour at the given ``cosine``, in a random direction."""
    rng = np.random.default_rng(0)
    vectors = []
    neighbours = []
    for dims, (_, unit_vecs) in group_by_dimension(sample).items():
        vectors.extend(unit_vecs)
        if dims > 1:
            noise = rng.normal(size=unit_vecs.shape)
            noise -= (noise * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
            unit_vecs = cosine * unit_vecs + np.sqrt(
                1 - cosine**2
            ) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        neighbours.extend(unit_vecs)
    return pa.array(vectors), pa.array(neighbours)


def fit_codebooks(sample: pa.ChunkedArray, centres: int) -> Codebooks:
    """Fit codebooks to a non-empty, randomly ordered sample. The most common dimension sets the subvector width."""
    unit_vecs = max(
        (group for _, group in group_by_dimension(sample).values()), key=len
    )
    return Codebooks(
        tuple(
            _k_means(half, centres)
            for half in _split_subvectors(unit_vecs, (unit_vecs.shape[1] + 1) // 2)
        )
    )


def _split_subvectors(unit_vecs: np.ndarray, width: int) -> list[np.ndarray]:
    resized = np.pad(unit_vecs, [(0, 0), (0, max(2 * width - unit_vecs.shape[1], 0))])[
        :, : 2 * width
    ]
    return np.hsplit(resized, 2)


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    centres, inertia = points[:count].copy(), np.inf
    while True:
        labels, distances = (
            result[:, 0] for result in _nearest_centres(points, centres, 1)
        )
        if distances.sum() >= (1 - _CONVERGENCE_TOLERANCE) * inertia:
            return centres
        inertia = distances.sum()
        sums = np.zeros_like(centres)
        np.add.at(sums, labels, points)
        cluster_ids, cluster_sizes = np.unique(labels, return_counts=True)
        centres[cluster_ids] = sums[cluster_ids] / cluster_sizes[:, None]


def _nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``count`` nearest centres, nearest first."""
    results = []
    for batch in np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1):
        distances = np.abs(
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ centres.T
            + (centres**2).sum(axis=1)
        )
        nearest = np.argpartition(distances, min(count, len(centres)) - 1)[:, :count]
        nearest = np.take_along_axis(
            nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
        )
        results.append((nearest, np.take_along_axis(distances, nearest, 1)))
    return tuple(map(np.concatenate, zip(*results)))
