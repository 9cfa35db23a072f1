"""Norm-of-sum bounds, which skip distance computations for subvectors that cannot change centroid.

Each bound stores a distance and the iteration in which it was computed. That distance can have
changed by at most how far the centroids have moved since. All past codebooks are retained, so this
is their net displacement, which is never more and often far less than the sum of per-iteration
drift (Newling and Fleuret, "Fast k-means with accurate bounds", 2016).
"""

import math
from typing import NamedTuple

import numpy as np

# Bounds are rounded square roots of exact squared distances. This margin forces a rescan on near ties.
_ROUNDING_MARGIN = 1 + 1e-12
_CELLS_PER_BATCH = 2**21


class Bounds(NamedTuple):
    """Each subvector's assigned centroid, with distance bounds for it and the second nearest."""

    entries: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray

    @classmethod
    def unknown(cls, shape: tuple[int, int]) -> "Bounds":
        """Return zero-initialised bounds, which force a full rescan."""
        return cls(*(np.zeros(shape, dtype) for dtype in (int, float, int, float, int)))

    def update(self, subvectors: np.ndarray, history: np.ndarray) -> int:
        """Assign subvectors using the latest codebooks in ``history``; return the rescan count."""
        iteration = len(history) - 1
        codebooks = history[-1]
        displacement, max_other_displacement = _centroid_displacements(history)
        subspaces = np.arange(len(codebooks))
        lower_shift = max_other_displacement[self.lower_round, subspaces, self.entries]
        upper_shift = displacement[self.upper_round, subspaces, self.entries]
        stale = np.nonzero(
            (self.upper + upper_shift + lower_shift) * _ROUNDING_MARGIN >= self.lower
        )

        assigned_centroids = codebooks[stale[1], self.entries[stale]]
        self.upper[stale] = _root(
            squared_distances(subvectors[stale], assigned_centroids)
        )
        self.upper_round[stale] = iteration
        needs_rescan = (
            self.upper[stale] + lower_shift[stale]
        ) * _ROUNDING_MARGIN >= self.lower[stale]

        rows, columns = (indices[needs_rescan] for indices in stale)
        batch_size = max(_CELLS_PER_BATCH // codebooks[0].size, 1)
        for offset in range(0, len(rows), batch_size):
            batch = (
                rows[offset : offset + batch_size],
                columns[offset : offset + batch_size],
            )
            sq_distances = squared_distances(
                subvectors[batch][:, None], codebooks[batch[1]]
            )
            self.entries[batch] = sq_distances.argmin(axis=1)
            nearest = np.sort(
                np.pad(_root(sq_distances), [(0, 0), (0, 1)], constant_values=np.inf)
            )
            self.upper[batch], self.lower[batch] = nearest[:, 0], nearest[:, 1]
            self.lower_round[batch] = iteration
        return len(rows)


def cast_to_exact_dtype(*vectors: np.ndarray) -> list[np.ndarray]:
    """Cast the arrays to Python integers if their squared distances could overflow int64."""
    max_abs = max(max(int(values.max()), -int(values.min())) for values in vectors)
    fits_int64 = 2 * max_abs < math.isqrt(2**63 // vectors[0].shape[-1])
    return [values if fits_int64 else values.astype(object) for values in vectors]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def _centroid_displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's displacement since each iteration, and the maximum among the others.

    Both arrays are indexed by iteration, subspace and centroid.
    """
    displacement = _root(squared_distances(history, history[-1]))
    ranked = np.sort(np.pad(displacement, [(0, 0), (0, 0), (1, 0)]))
    largest = ranked[..., -1:]
    second_largest = ranked[..., -2:-1]
    return displacement, np.where(displacement == largest, second_largest, largest)


def _root(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances.astype(float))
