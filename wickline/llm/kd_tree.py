"""A KD-tree for batched maximum inner product search over integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max


def inner_products(
    left: np.ndarray, right: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute pairwise inner products of rows, given an upper bound on their magnitude.

    Results are exact, but saturate outside the int64 range.
    """
    if max_magnitude < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, NO_SCORE + 1, _INT64_MAX).astype(np.int64)


@dataclass(frozen=True)
class KDNode:
    """A tree node with a tight bounding box and either two children or, for a leaf, row indices."""

    corners: np.ndarray
    halves: tuple[KDNode, ...]
    rows: np.ndarray | None

    @classmethod
    def over(cls, vectors: np.ndarray, rows: np.ndarray, leaf_size: int) -> KDNode:
        """Build a subtree by recursively splitting at the median of the widest dimension.

        A median split keeps the tree balanced even when all vectors are identical.
        """
        node_vectors = vectors[rows]
        low = node_vectors.min(axis=0)
        high = node_vectors.max(axis=0)
        if len(rows) <= leaf_size:
            return cls(np.concatenate([low, high]), (), rows)
        middle = len(rows) // 2
        order = np.argpartition(
            node_vectors[:, np.argmax(high.astype(float) - low)], middle
        )
        children = (
            cls.over(vectors, child_rows, leaf_size)
            for child_rows in np.split(rows[order], [middle])
        )
        return cls(np.concatenate([low, high]), tuple(children), None)


class KDTree:
    """Search index for one shard. `n_scored` counts the inner products computed after pruning."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.n_scored = 0
        self.root = KDNode.over(vectors, np.arange(len(ids)), leaf_size)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` IDs and scores per query, with scores padded with `NO_SCORE`.

        Only scores at or above the query's entry in `min_scores` are returned. A query never
        matches its own ID, and ties go to the smaller ID.

        The search is best-first branch and bound. A node's upper bound is the score of the bounding
        box corner selected by the query's signs. The node with the highest bound is expanded first,
        and only for queries whose current k-th score it can still reach.
        """
        max_magnitude = float(queries.shape[1])
        for matrix in (queries, self.vectors):
            max_magnitude *= np.abs(matrix.astype(float)).max()
        queries_by_sign = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        best_ids = np.full((len(queries), k), _INT64_MAX)
        best_scores = np.full((len(queries), k), NO_SCORE)
        min_scores = min_scores.copy()

        heap = [(0, 0, self.root, np.arange(len(queries)), _INT64_MAX)]
        n_pushed = 0
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            if node.halves:
                corners = np.stack([child.corners for child in node.halves])
                child_bounds = inner_products(
                    corners, queries_by_sign[active], max_magnitude
                )
                for child, bounds in zip(node.halves, child_bounds):
                    n_pushed += 1
                    heapq.heappush(
                        heap, (-int(bounds.max()), n_pushed, child, active, bounds)
                    )
                continue

            ids = self.ids[node.rows]
            scores = inner_products(
                queries[active], self.vectors[node.rows], max_magnitude
            )
            self.n_scored += scores.size
            scores[
                (scores < min_scores[active, None]) | (query_ids[active, None] == ids)
            ] = NO_SCORE
            has_candidates = scores.max(axis=1) > NO_SCORE
            active = active[has_candidates]
            scores = scores[has_candidates]
            ids = np.hstack([best_ids[active], np.broadcast_to(ids, scores.shape)])
            scores = np.hstack([best_scores[active], scores])
            order = np.lexsort((ids, ~scores))[:, :k]
            best_ids[active] = np.take_along_axis(ids, order, 1)
            best_scores[active] = np.take_along_axis(scores, order, 1)
            min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])
        return best_ids, best_scores
