"""Voronoi partitioning for the metric join, applied to the sets within one task.

Jaccard distance obeys the triangle inequality. So if a set is within the radius of another whose
nearest pivot is ``p``, it is at most twice the radius farther from ``p`` than from its own nearest
pivot. A set's *home* region is that of its nearest pivot, and it is *replicated* to other regions
within that window. Two replicas are never compared, so each pair is found in exactly one region.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from learnflow.llm.shingles import Similarity
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

NUM_PIVOTS = 8

_MIN_SPLIT_SIZE = 2 * NUM_PIVOTS
_MATRIX_CELLS = 2**23
_EPSILON = 1e-9


class SetSpace:
    """An indexed collection of non-empty shingle sets for computing exact overlaps."""

    def __init__(self, sets: Sequence[bytes]) -> None:
        self._sets = [np.frombuffer(shingles, np.uint64) for shingles in sets]
        self._sizes = np.array([len(shingles) for shingles in self._sets])

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes, each of shape (len(left), len(right))."""
        all_shingles = np.concatenate(
            [self._sets[member] for member in (*left, *right)]
        )
        codes = pa.array(all_shingles).dictionary_encode().indices.to_numpy()
        sides = np.split(codes, [self._sizes[left].sum()])
        left_counts, right_counts = (
            np.bincount(side, minlength=codes.max() + 1) for side in sides
        )
        is_shared = (left_counts > 0) & (right_counts > 0)
        column_by_code = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        n_columns = is_shared.sum()
        entries = [
            (
                len(set_ids),
                np.repeat(np.arange(len(set_ids)), self._sizes[set_ids]),
                column_by_code[side],
            )
            for set_ids, side in zip((left, right), sides, strict=True)
        ]
        intersection = np.zeros((len(left), len(right)), np.int64)
        chunk_width = _MATRIX_CELLS // (len(left) + len(right))
        for start in range(0, n_columns, chunk_width):
            a, b = (
                _build_incidence_matrix(
                    *side, start, min(chunk_width, n_columns - start)
                )
                for side in entries
            )
            intersection += (a @ b.T).astype(np.int64)
        return intersection, self._sizes[left, None] + self._sizes[right] - intersection


def assign_regions(
    distances: np.ndarray, is_home: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return region membership and home region masks, given set-to-pivot distances.

    Region 0 holds outliers that are far from every pivot and would otherwise fall in every window.
    It acts as a virtual pivot equidistant from all sets, so the same distance bound holds.
    """
    outlier_distance = max(radius, 1 - 3 * radius)
    distances = np.insert(distances, 0, outlier_distance, axis=1)
    nearest = distances.argmin(axis=1)[:, None]
    regions = np.arange(distances.shape[1])
    in_window = (
        distances - distances.min(axis=1, keepdims=True) <= 2 * radius + _EPSILON
    )
    # When two similar sets have different home regions, only one needs to be replicated.
    is_member = in_window & (~is_home[:, None] | (regions >= nearest))
    return is_member, is_home[:, None] & (regions == nearest)


def find_pairs_in_region(
    space: SetSpace, members: np.ndarray, is_home: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair with at least one home member exactly once.

    The region is split recursively as long as that reduces the number of comparisons.
    """
    home_members = members[is_home]
    if len(home_members) >= _MIN_SPLIT_SIZE:
        intersection, union = space.overlaps(
            members, home_members[:: len(home_members) // NUM_PIVOTS][:NUM_PIVOTS]
        )
        member_masks, home_masks = assign_regions(
            1 - intersection / union, is_home, similarity.radius
        )
        if 2 * member_masks.sum(axis=0) @ home_masks.sum(axis=0) < len(members) * len(
            home_members
        ):
            for member_mask, home_mask in zip(
                member_masks.T, home_masks.T, strict=True
            ):
                yield from find_pairs_in_region(
                    space, members[member_mask], home_mask[member_mask], similarity
                )
            return
    if len(home_members):
        is_similar = similarity.links(*space.overlaps(home_members, members))
        rows, columns = (
            is_similar & (~is_home | (home_members[:, None] < members))
        ).nonzero()
        yield home_members[rows], members[columns]


def _build_incidence_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    """Build a column slice of a 0/1 matrix, narrow enough for products to be exact in float32."""
    matrix = np.zeros((n_rows, width), np.float32)
    in_slice = (columns >= start) & (columns < start + width)
    matrix[rows[in_slice], columns[in_slice] - start] = 1
    return matrix
