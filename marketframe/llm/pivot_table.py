"""Task-local candidate pruning with a pivot table (Micó, Oncina and Vidal's LAESA, 1994).

For any pivot p, the distance between q and x is at least ``|d(q, p) - d(x, p)|``, and therefore at
least the maximum over all pivots. Since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, this lower bound on the
distance gives an upper bound on the inner product. Candidates are evaluated in descending order of
upper bound until the next bound is below the k-th best score. A region's distance ranges give an
upper bound for all of its vectors in the same way.
"""

from typing import NamedTuple

import numpy as np

# Distances are stored as float32. Bounds are relaxed by this relative tolerance, which exceeds the rounding error.
_SLACK = 2.0**-20
_FIRST_STEP = 64
# Sentinel for a query that has no minimum score yet.
NO_LOWER_BOUND = -(2**63)


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select the origin and up to ``n_pivots - 1`` rows of ``sample`` by farthest-first traversal.

    Pivots are ordered along a greedy nearest-neighbour path from the origin, so adjacent pivots are close.
    """
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = pivot_distances(sample, pivots)[:, 0]
    while len(pivots) < n_pivots and min_distances.any():
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, pivots[-1:])[:, 0]
        )
    path = [0]
    pairwise_distances = pivot_distances(pivots, pivots)
    while len(path) < len(pivots):
        pairwise_distances[:, path[-1]] = np.inf
        path.append(pairwise_distances[path[-1]].argmin())
    return pivots[path]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every vector (rows) to every pivot (columns)."""
    return np.sqrt([_squared_lengths(vectors - pivot) for pivot in pivots]).T.astype(
        np.float32
    )


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)


def _approx_argsort_desc(values: np.ndarray) -> np.ndarray:
    """Argsort ``values`` in descending order, quantized to 16 bits so a radix sort needs only two passes."""
    gap_to_max = values.max(initial=-np.inf) - values
    return np.argsort(
        (gap_to_max * (65535 / gap_to_max.max(initial=1))).astype(np.uint16),
        kind="stable",
    )


class Regions:
    """Distance statistics (``nearest``, ``mean``, ``farthest``) per region (rows) and pivot (columns)."""

    def __init__(
        self,
        numbers: np.ndarray,
        sizes: np.ndarray,
        nearest: np.ndarray,
        mean: np.ndarray,
        farthest: np.ndarray,
    ):
        self.numbers = numbers
        self.sizes = sizes
        self.mean = mean
        self.nearest = nearest.astype(np.float64)
        self.farthest = farthest.astype(np.float64)

    def ceilings(self, distances: np.ndarray) -> np.ndarray:
        """Return each region's upper bound on the inner product, given a query's pivot ``distances``."""
        min_distances = np.maximum(
            self.nearest - distances, distances - self.farthest
        ).max(axis=1)
        tolerance = _SLACK * self.farthest.max(axis=1, initial=distances.max())
        # The first pivot is the origin, so distances to it are vector norms.
        squared_norm_sums = self.farthest[:, 0] ** 2 + float(distances[0]) ** 2
        return (
            squared_norm_sums * (1 + _SLACK)
            - np.maximum(min_distances - tolerance, 0) ** 2
        ) / 2

    def home(self, distances: np.ndarray) -> np.ndarray:
        """Return the id of the region, if any, whose mean pivot distances are closest to the query's."""
        squared_errors = _squared_lengths(self.mean - distances)
        return self.numbers[np.argsort(squared_errors, kind="stable")[:1]]

    def reaching(self, distances: np.ndarray, min_score: int) -> np.ndarray:
        """Return the ids of the regions that may contain a score of at least ``min_score``."""
        return self.numbers[self.ceilings(distances) >= min_score]


class SearchResult(NamedTuple):
    """A query's top matches in rank order, and the number of inner products evaluated to find them."""

    ids: np.ndarray
    scores: np.ndarray
    n_evaluated: int


class Shard:
    """A set of integer vectors with distinct ``ids``, and their rows of the pivot table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.squares = _squared_lengths(vectors)
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.farthest, self.longest = float(distances.max()), float(self.squares.max())
        self.vectors = vectors
        self.small_vectors = vectors.astype(np.float32)

    def ceilings(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``."""
        max_diff, diff = np.zeros((2, len(self.ids)), np.float32)
        for column, distance in zip(self.by_pivot, distances, strict=True):
            np.maximum(
                max_diff,
                np.abs(np.subtract(column, distance, out=diff), out=diff),
                out=max_diff,
            )
        tolerance = _SLACK * max(self.farthest, float(distances.max()))
        min_distances = np.maximum(max_diff.astype(np.float64) - tolerance, 0)
        return (
            (self.squares + _squared_lengths(query)) * (1 + _SLACK) - min_distances**2
        ) / 2

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = NO_LOWER_BOUND,
    ) -> SearchResult:
        """Return the top ``k`` inner products of at least ``min_score``, excluding ``query_id`` itself.

        Candidates are evaluated in batches that double in size. Ties are broken by the smaller id, so
        a candidate whose upper bound equals the k-th best score must still be evaluated.
        """
        upper_bounds = self.ceilings(query, distances)
        candidates = np.flatnonzero(
            (upper_bounds >= min_score) & (self.ids != query_id)
        )
        candidates = candidates[_approx_argsort_desc(upper_bounds[candidates])]
        upper_bounds = upper_bounds[candidates]
        top_rows = candidates[:0]
        scores = np.empty(0, np.int64)
        n_evaluated = 0
        while len(candidates) and upper_bounds.max() >= min_score:
            batch_size = max(_FIRST_STEP, k, n_evaluated)
            batch = candidates[:batch_size][upper_bounds[:batch_size] >= min_score]
            candidates = candidates[batch_size:]
            upper_bounds = upper_bounds[batch_size:]
            n_evaluated += len(batch)
            top_rows = np.append(top_rows, batch)
            scores = np.append(scores, self._products(batch, query))
            if len(top_rows) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            keep_indices = np.flatnonzero(scores >= min_score)
            top_rows = top_rows[keep_indices]
            scores = scores[keep_indices]
        order = np.lexsort((self.ids[top_rows], -scores))[:k]
        return SearchResult(self.ids[top_rows[order]], scores[order], n_evaluated)

    def _products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Single precision is several times faster, and exact as long as no sum can exceed 2**24.
        if self.longest * _squared_lengths(query) < 2.0**48:
            return (
                self.small_vectors.take(rows, axis=0) @ query.astype(np.float32)
            ).astype(np.int64)
        return self.vectors.take(rows, axis=0) @ query
