"""KD-tree for exact maximum inner product search over one shard of vectors."""

from __future__ import annotations

import heapq

import numpy as np

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

LEAF_SIZE = 256


class KdTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self.leaves_read = 0
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._children: dict[int, tuple[int, int]] = {}
        nodes, boxes = [np.arange(len(ids))], []
        for node, indices in enumerate(nodes):
            node_vectors = vectors[indices]
            low = node_vectors.min(axis=0)
            high = node_vectors.max(axis=0)
            boxes.append(np.concatenate([low, high]))
            if len(indices) <= leaf_size:
                self._leaves[node] = ids[indices], node_vectors
                continue
            mid = len(indices) // 2
            partitioned = indices[
                np.argpartition(node_vectors[:, np.argmax(high - low)], mid)
            ]
            self._children[node] = len(nodes), len(nodes) + 1
            nodes += [partitioned[:mid], partitioned[mid:]]
        self._boxes = np.array(boxes)

    def search(
        self, query: np.ndarray, k: int, min_score: float
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs scoring at least ``min_score``.

        Uses best-first branch and bound, with each box's highest-scoring corner as its upper bound.
        The threshold rises to the kth best score found, and the search stops when no remaining box
        can reach it. Ties are broken by ascending id.
        """
        corner_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        upper_bounds = (self._boxes @ corner_weights).tolist()
        frontier, top_k = [(-upper_bounds[0], 0)], []
        while frontier and -frontier[0][0] >= min_score:
            _, node = heapq.heappop(frontier)
            for child in self._children.get(node, ()):
                heapq.heappush(frontier, (-upper_bounds[child], child))
            if node not in self._leaves:
                continue
            self.leaves_read += 1
            ids, vectors = self._leaves[node]
            scores = vectors @ query
            (hits,) = (scores >= min_score).nonzero()
            if len(hits):
                candidates = zip(
                    (-scores[hits]).tolist(), ids[hits].tolist(), strict=True
                )
                top_k = sorted([*top_k, *candidates])[:k]
                min_score = -top_k[-1][0] if len(top_k) == k else min_score
        return [(vec_id, int(-neg_score)) for neg_score, vec_id in top_k]
