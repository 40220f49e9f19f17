"""Exact nearest-centroid lookup using equal-average, equal-variance search.

For vectors of ``n`` components, let ``S`` be the sum of the components and ``D = sqrt(n * sum of squares - S**2)``,
which are ``n`` times the mean and the standard deviation, respectively. Then

    n * squared distance  >=  (difference in S)**2 + (difference in D)**2

Centroids are sorted by ``S`` and scanned outward from the query vector's ``S``. The first term is the early termination
bound, and both terms together prune individual centroids. Distances are computed only for the remaining candidates.
The search uses exact integer arithmetic.
"""

import math
from typing import NamedTuple

import numpy as np

# Bounds and distances fit in int64 while the dimension count times the largest magnitude is below this limit.
_INT64_SAFE_RANGE = 1 << 29


class NearestCentroids(NamedTuple):
    """Per-vector search results: nearest centroid ID, squared distance and number of distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def widen_if_needed(vectors: np.ndarray) -> np.ndarray:
    """Upcast vectors to arbitrary-precision integers if their distances could overflow int64."""
    max_abs = int(np.abs(vectors).max(initial=0))
    return (
        vectors
        if max_abs * vectors.shape[1] < _INT64_SAFE_RANGE
        else vectors.astype(object)
    )


def _integer_sqrt(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(values)
    roots = np.sqrt(values).astype(np.int64)
    return roots - (roots * roots > values) + ((roots + 1) * (roots + 1) <= values)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _compute_moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``S`` and ``floor(D)`` for each vector, as defined in the module docstring."""
    sums = vectors.sum(axis=1)
    return sums, _integer_sqrt(vectors.shape[1] * _squared_norms(vectors) - sums * sums)


class Codebook:
    """Search index over one or more integer centroids. A centroid's ID is its row index in the input."""

    def __init__(self, centroids: np.ndarray):
        centroids = widen_if_needed(centroids)
        sums, deviations = _compute_moments(centroids)
        self._numbers = np.argsort(sums, kind="stable")
        self._centroids, self._sums, self._deviations = (
            arr[self._numbers] for arr in (centroids, sums, deviations)
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid by squared Euclidean distance, breaking ties by lowest ID.

        The scan is vectorised: at each step, every active vector visits the next centroid above or below it, whichever
        has the closer mean.
        """
        vectors = (
            vectors.astype(object)
            if self._centroids.dtype == object
            else widen_if_needed(vectors)
        )
        (count, dimensions), last_idx = vectors.shape, len(self._sums) - 1
        sums, deviations = _compute_moments(vectors)
        next_high = np.searchsorted(self._sums.astype(sums.dtype), sums)
        next_low = next_high - 1
        result = NearestCentroids(
            np.zeros(count, np.int32),
            np.zeros(count, vectors.dtype),
            np.zeros(count, np.int32),
        )

        active = np.arange(count)
        for step in range(last_idx + 1):
            low = next_low[active]
            high = next_high[active]
            query_sums = sums[active]
            gap_low = query_sums - self._sums[low.clip(0)]
            gap_high = self._sums[high.clip(max=last_idx)] - query_sums
            scan_up = (low < 0) | ((high <= last_idx) & (gap_high < gap_low))
            next_high[active], next_low[active] = high + scan_up, low - ~scan_up
            candidates = np.where(scan_up, high, low)
            mean_bound = np.where(scan_up, gap_high, gap_low) ** 2

            # Both square roots were rounded down, so their true difference may be smaller by up to one.
            full_bound = (
                mean_bound
                + np.maximum(
                    np.abs(deviations[active] - self._deviations[candidates]) - 1, 0
                )
                ** 2
            )
            # Keep centroids whose bound equals the best distance, since they may tie and have a lower ID.
            threshold = dimensions * result.distance[active] if step else full_bound
            rows = active[full_bound <= threshold]
            candidates = candidates[full_bound <= threshold]

            distance = _squared_norms(vectors[rows] - self._centroids[candidates])
            cluster = self._numbers[candidates]
            best = result.distance[rows]
            is_better = (
                (step == 0)
                | (distance < best)
                | ((distance == best) & (cluster < result.cluster[rows]))
            )
            result.cluster[rows[is_better]], result.distance[rows[is_better]] = (
                cluster[is_better],
                distance[is_better],
            )
            result.measured[rows] += 1

            active = active[mean_bound <= threshold]
            if not len(active):
                break
        return result
