"""A task-local, query-aware collision-counting LSH index over one shard of vectors.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015). Each projection stores the vectors in a sorted array. A vector collides with a query when it
falls in the window centred on the query's projection, and is scored exactly once its collision count
reaches a threshold. Widening the windows replaces rehashing at a larger radius (virtual rehashing).

An extra coordinate maps all vectors onto the unit sphere, reducing maximum inner product search to
nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math
from itertools import zip_longest
from statistics import NormalDist

import numpy as np

# Number of pages per sorted array. Windows are rounded to whole pages.
PAGES = 256
# Window half-width per unit of radius, chosen to best separate neighbours from typical vectors.
WINDOW = 1.15
# The initial search radius as a fraction of the radius earlier queries needed, and its growth factor.
FIRST_RADIUS = 0.95
RADIUS_GROWTH = 1.15
_MIN_DISTANCE = 1e-6


class CollisionIndex:
    """Approximate nearest neighbour index that finds each true neighbour with probability about ``recall``."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_projections: int,
        recall: float,
        seed: int,
    ):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.square(scaled).sum(axis=1)
        self.points = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        self.usual_radius = max(np.sqrt(self.points.var(axis=0).sum()), _MIN_DISTANCE)
        self.directions = _random_projections(n_projections, self.points.shape[1], seed)

        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1, kind="stable")
        page_size = math.ceil(len(ids) / PAGES)
        # Complex numbers sort by their real part first, so one array holds every projection's pages.
        page_starts = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        self.page_starts = np.arange(n_projections)[:, None] + 1j * page_starts
        # For each projection and page, store a bit set of all vectors in earlier pages.
        self.before = np.zeros(
            (n_projections, PAGES + 1, math.ceil(len(ids) / 64)), "<u8"
        )
        indices = (
            np.arange(n_projections)[:, None],
            np.arange(len(ids)) // page_size + 1,
            order // 64,
        )
        np.bitwise_or.at(
            self.before, indices, np.uint64(1) << (order % 64).astype(np.uint64)
        )
        np.bitwise_or.accumulate(self.before, axis=1, out=self.before)

        p_collision = 2 * NormalDist().cdf(WINDOW) - 1
        count_dist = NormalDist(
            n_projections * p_collision,
            math.sqrt(n_projections * p_collision * (1 - p_collision)),
        )
        self.threshold = max(0, math.floor(count_dist.inv_cdf(1 - recall)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` ids and inner products, nearest first, excluding its own id."""
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        projected = unit_queries @ self.directions[:, :-1].T
        radii = np.full(len(queries), FIRST_RADIUS * self.usual_radius)
        verified = query_ids[:, None] == self.ids
        nearest = [(np.empty(0, np.intp), np.empty(0))] * len(queries)
        active = np.arange(len(queries))
        while len(active):
            is_candidate = self._frequent(projected[active], radii[active])
            kth_distances = np.empty(len(active))
            for i, query_idx in enumerate(active):
                new_rows = np.flatnonzero(is_candidate[i] & ~verified[query_idx])
                verified[query_idx, new_rows] = True
                nearest[query_idx] = self._verify(
                    queries[query_idx], new_rows, *nearest[query_idx], k
                )
                kth_distances[i] = self._reach(
                    unit_queries[query_idx], nearest[query_idx][0], k
                )
            # A query is done once its radius covers its k-th nearest neighbour or all vectors are verified.
            unfinished = (kth_distances > radii[active]) & ~verified[active].all(axis=1)
            radii[active] = np.minimum(kth_distances, RADIUS_GROWTH * radii[active])
            active = active[unfinished]
        self.usual_radius = min(np.quantile(radii, 0.75), 2.0)
        return [(self.ids[rows], scores) for rows, scores in nearest]

    def _frequent(self, projected: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a query-by-vector mask of the vectors that fall in at least ``threshold`` windows."""
        half_width = WINDOW * radii[:, None]
        projection_idx = np.arange(len(self.before))[:, None]
        bounds = projection_idx + 1j * np.stack(
            [(projected - half_width).T, (projected + half_width).T]
        )
        page_offsets = projection_idx * self.page_starts.shape[1]
        start, end = np.searchsorted(self.page_starts.ravel(), bounds) - page_offsets
        windows = self.before[projection_idx, end]
        windows ^= self.before[projection_idx, np.maximum(start - 1, 0)]
        candidate_bits = threshold_bit_sets(windows, self.threshold).view(np.uint8)
        return np.unpackbits(
            candidate_bits, axis=1, count=len(self.ids), bitorder="little"
        ).view(bool)

    def _verify(
        self,
        query: np.ndarray,
        new_rows: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ):
        rows = np.concatenate([rows, new_rows])
        scores = np.concatenate(
            [scores, np.einsum("ij,j->i", self.vectors[new_rows], query)]
        )
        if len(rows) > k:
            is_candidate = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]

    def _reach(self, unit_query: np.ndarray, rows: np.ndarray, k: int) -> float:
        """Return the distance to the current k-th nearest neighbour, or infinity if there are fewer."""
        return (
            _cosine_to_distance(self.points[rows[-1], :-1] @ unit_query)
            if len(rows) == k
            else math.inf
        )


def threshold_bit_sets(bit_sets: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of ``bit_sets``, counting 64 at a time.

    Full adders reduce three bit sets to a sum and a carry until the sum holds the least significant bit
    of each count. The carries are then reduced in the same way to produce the next bit.
    """
    meets_threshold = ~np.zeros_like(bit_sets[0])
    for bit in range(len(bit_sets).bit_length()):
        sum_bits, carries = bit_sets[0], []
        for left, right in zip_longest(
            bit_sets[1::2], bit_sets[2::2], fillvalue=np.uint64(0)
        ):
            half_sum = left ^ right
            carries.append(left & right | half_sum & sum_bits)
            sum_bits = sum_bits ^ half_sum
        meets_threshold = (
            sum_bits & meets_threshold
            if threshold >> bit & 1
            else sum_bits | meets_threshold
        )
        bit_sets = carries
    return meets_threshold


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to unit-vector distance, clamped above rounding error so a radius can grow."""
    return np.sqrt(np.maximum(2 - 2 * cosine, _MIN_DISTANCE**2))


def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions, orthogonalized in blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(seed)
    block_size = min(count, dimensions)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimensions, block_size)))[0].T
        for _ in range(0, count, block_size)
    ]
    return np.concatenate(blocks)[:count] * np.sqrt(
        rng.chisquare(dimensions, (count, 1))
    )
