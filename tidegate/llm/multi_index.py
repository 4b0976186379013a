"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of codewords, so two small
codebooks partition the space into a large number of cells.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 10
_ROWS_PER_CHUNK = 2048
_CALIBRATION_PAIRS = 2048


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding overflow. Rows must be nonzero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Resize rows to ``dim`` dimensions by zero-padding and summing chunks of that length."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
    return padded.reshape(len(vectors), -1, dim).sum(axis=1)


def _compute_centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each centroid, omitting the constant term of each point."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, 1 + len(points) // _ROWS_PER_CHUNK)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _compute_centroid_distances(chunk, codebook).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


class MultiIndex(NamedTuple):
    """Two codebooks of equal shape, and the number of cells to probe per search."""

    codebooks: list[np.ndarray]
    n_probes: int

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's ``n_probes`` nearest cells in order of increasing distance.

        This is the multi-sequence algorithm, vectorised over all inputs. Each step pairs every
        first-half codeword with its nearest unvisited second-half codeword and selects the pair
        with the smallest total distance.
        """
        n_codewords, half_dim = self.codebooks[0].shape
        halves = np.hsplit(resize_vectors(vectors, 2 * half_dim), 2)
        distances = [
            _compute_centroid_distances(*pair) for pair in zip(halves, self.codebooks)
        ]
        codes = [
            np.argsort(d, axis=1, kind="stable")[:, : self.n_probes] for d in distances
        ]
        first_dists, second_dists = (
            np.take_along_axis(d, c, axis=1) for d, c in zip(distances, codes)
        )
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        candidate_dists = first_dists + second_dists[:, :1]
        cursors = np.zeros(first_dists.shape, np.int64)
        rows = np.arange(len(vectors))
        for _ in range(self.n_probes):
            best = candidate_dists.argmin(axis=1)
            yield codes[0][rows, best] * n_codewords + codes[1][
                rows, cursors[rows, best]
            ]
            cursors[rows, best] += 1
            candidate_dists[rows, best] = (
                first_dists[rows, best] + second_dists[rows, cursors[rows, best]]
            )


def fit_multi_index(
    sample: np.ndarray,
    n_codewords: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> MultiIndex:
    """Train the codebooks on unit vectors of even dimension and tune ``n_probes`` to ``target_recall``.

    Recall is measured on worst-case pairs: a sampled vector and a copy rotated towards another
    sample until its cosine similarity to the original is exactly ``min_cosine``.
    """
    rng = np.random.default_rng(seed)
    n_clusters = min(n_codewords, len(sample))
    index = MultiIndex(
        [_fit_kmeans(half, n_clusters, rng) for half in np.hsplit(sample, 2)],
        n_clusters**2,
    )
    queries, directions = sample[
        rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
    ]
    directions = directions + 1e-3 * rng.standard_normal(directions.shape)
    orthogonal = l2_normalise_rows(
        directions - queries * (queries * directions).sum(axis=1, keepdims=True)
    )
    target_cells = next(
        index.traverse(min_cosine * queries + np.sqrt(1 - min_cosine**2) * orthogonal)
    )
    found = np.zeros(_CALIBRATION_PAIRS, bool)
    for n_probes, cells in enumerate(index.traverse(queries), 1):
        found |= cells == target_cells
        if found.mean() >= target_recall:
            return index._replace(n_probes=n_probes)
    return index
