"""A vantage-point tree for batched nearest neighbor search over one shard of vectors.

See P. Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (1993). The metric is the Euclidean distance between unit vectors, which decreases as
cosine similarity increases.
"""

from dataclasses import dataclass

import numpy as np

# Floating-point tolerances for cosine similarities and the distances derived from them.
_COSINE_ROUNDING = 1e-12
_DISTANCE_ROUNDING = 1e-5


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two.

    This preserves cosine similarity and keeps squared norms from overflowing or underflowing.
    """
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as flat arrays in preorder.

    A subtree with more than ``leaf_rows`` rows starts with its vantage point, followed by the half
    of the remaining rows inside its radius and then the half outside.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_rows: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> "VantageTree":
        """Build a tree over ``vectors``.

        Each subtree's vantage point is the row farthest from its parent's, so it lies near the
        boundary of the data.
        """
        unit_vectors = rescale(vectors)
        unit_vectors /= _l2_norms(unit_vectors)[:, None]
        order = np.lexsort((unit_vectors[:, 0], ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start <= leaf_rows:
                continue
            vantage = order[stop - 1]
            others = order[start : stop - 1]
            middle = _split_index(start, stop)
            distances = _cosine_to_distance(
                unit_vectors[others] @ unit_vectors[vantage]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = np.concatenate([[vantage], others[distance_order]])
            radii[start] = distances[distance_order[middle - start - 1]]
            stack += [(start + 1, middle), (middle, stop)]
        return cls(ids[order], vectors[order], radii, leaf_rows)


class KnnSearch:
    """Search a tree for each query's ``k`` nearest neighbors, excluding rows with the query's id.

    A node's far subtree is pruned if ``relaxation`` times the distance to its boundary exceeds the
    distance to the current ``k``-th nearest neighbor. At 1 this is the triangle inequality and the
    search is exact. ``scores`` and ``ids`` hold the results, best first, with a score of ``-inf``
    for unfilled slots. ``comparisons`` counts the cosine similarities evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.comparisons = 0
        self._tree = tree
        self._query_ids = ids
        self._relaxation = relaxation
        self._rows = rescale(tree.vectors)
        self._queries = rescale(vectors)
        self._row_norms, self._query_norms = _l2_norms(self._rows), _l2_norms(
            self._queries
        )
        self._visit(0, len(tree.ids), np.arange(len(ids)))

    def _visit(self, start: int, stop: int, queries: np.ndarray) -> None:
        if not len(queries) or start == stop:
            return
        if stop - start <= self._tree.leaf_rows:
            self._compare(start, stop, queries)
            return
        signed_distance = (
            _cosine_to_distance(self._compare(start, start + 1, queries)[:, 0])
            - self._tree.radii[start]
        )
        is_inside = signed_distance < 0
        middle = _split_index(start, stop)

        def crosses_boundary() -> np.ndarray:
            lower_bound = np.abs(signed_distance) - _DISTANCE_ROUNDING
            return self._relaxation * lower_bound <= _cosine_to_distance(
                self.scores[queries, -1]
            )

        # Visit each query's near subtree first to get a tight pruning bound for the far one.
        self._visit(start + 1, middle, queries[is_inside])
        self._visit(middle, stop, queries[~is_inside | crosses_boundary()])
        self._visit(start + 1, middle, queries[~is_inside & crosses_boundary()])

    def _compare(self, start: int, stop: int, queries: np.ndarray) -> np.ndarray:
        """Score a row range against ``queries``, update their top k, and return the cosines."""
        cosines = self._queries[queries] @ self._rows[start:stop].T
        cosines /= self._query_norms[queries, None] * self._row_norms[start:stop]
        self.comparisons += cosines.size
        k, ids = self.scores.shape[1], self._tree.ids
        candidate_scores = np.where(
            ids[start:stop] == self._query_ids[queries, None], -np.inf, cosines
        )
        threshold = np.maximum(self.scores[queries, -1], -2)
        if stop - start > k and (threshold < -1).any():
            threshold = np.maximum(
                threshold, np.partition(candidate_scores, -k, axis=1)[:, -k]
            )
        query_offsets, row_offsets = np.nonzero(
            candidate_scores >= threshold[:, None] - _COSINE_ROUNDING
        )
        if len(query_offsets):
            self._admit(queries[query_offsets], start + row_offsets)
        return cosines

    def _admit(self, queries: np.ndarray, rows: np.ndarray) -> None:
        # Rounding in a matrix product depends on position. Recompute the dot products row by row
        # so that identical vectors tie exactly.
        dot_products = (self._queries[queries] * self._rows[rows]).sum(axis=1)
        cosines = dot_products / (self._query_norms[queries] * self._row_norms[rows])
        updated_queries = np.unique(queries)
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(updated_queries, k), queries])
        scores = np.concatenate([self.scores[updated_queries].ravel(), cosines])
        ids = np.concatenate([self.ids[updated_queries].ravel(), self._tree.ids[rows]])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
