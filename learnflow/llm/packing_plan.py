"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Each step repeats a combination of lengths as many times as the inventory allows, so the running
time and plan size depend on the sequence length rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Piece ``lengths`` shared by ``times`` sequences, each with ``gap`` unused tokens."""

    gap: int
    lengths: tuple[int, ...]
    times: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits first, then best-fit decreasing."""
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    residual = Counter()
    while inventory.lengths:
        selected = _fill_gap(inventory, capacity)
        n_sequences = inventory.consume(selected)
        lengths = tuple(sorted(selected.elements(), reverse=True))
        if sum(lengths) == capacity:
            patterns.append(PackingPattern(0, lengths, n_sequences))
        else:
            residual.update(
                {length: count * n_sequences for length, count in selected.items()}
            )
    return patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the sequence where it leaves the least free space."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, (length,))
            target = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(capacity, (), remaining)
            )
            per_sequence = min(target.gap // length, remaining)
            n_sequences = min(target.times, remaining // per_sequence)
            extended = PackingPattern(
                target.gap - per_sequence * length,
                target.lengths + (length,) * per_sequence,
                n_sequences,
            )
            insort(patterns, extended)
            if target.lengths and n_sequences < target.times:
                insort(patterns, target._replace(times=target.times - n_sequences))
            remaining -= per_sequence * n_sequences
    return patterns


def _fill_gap(inventory: _PieceInventory, gap: int) -> Counter[int]:
    """Greedily add the longest fitting piece until up to three more fill the gap, or none fits."""
    selected: Counter[int] = Counter()
    while length := inventory.longest_within(gap, selected):
        selected[length] += 1
        gap -= length
        for complement in inventory.complements(gap):
            if inventory.has(exact_fit := selected + Counter(complement)):
                return exact_fit
    return selected


class _PieceInventory:
    """Unassigned pieces, with an index of the sums reachable with one, two or three lengths.

    ``_ways[n][total]`` counts the ordered choices of ``n`` available lengths that sum to ``total``,
    so ruling out a gap that cannot be filled takes only three lookups.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._counts = +Counter(histogram)
        self.lengths = sorted(self._counts)
        singles = np.zeros(capacity + 1, np.int64)
        singles[self.lengths] = 1
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def has(self, required: Counter[int]) -> bool:
        return all(self._counts[length] >= count for length, count in required.items())

    def longest_within(self, gap: int, reserved: Counter[int]) -> int | None:
        candidates = map(
            self.lengths.__getitem__, reversed(range(bisect_right(self.lengths, gap)))
        )
        return next(
            (
                length
                for length in candidates
                if self._counts[length] > reserved[length]
            ),
            None,
        )

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``gap``.

        Those with fewer, more evenly sized pieces come first, saving short pieces for small gaps.
        """
        for n_pieces in self._ways:
            yield from self._summing_to(gap, n_pieces, 1)

    def consume(self, required: Counter[int]) -> int:
        """Remove a combination as many times as the inventory allows and return that count."""
        n_sequences = min(
            self._counts[length] // count for length, count in required.items()
        )
        for length, count in required.items():
            self._counts[length] -= count * n_sequences
            if not self._counts[length]:
                self._forget(length)
        return n_sequences

    def _summing_to(
        self, total: int, n_pieces: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        if not self._ways[n_pieces][total]:
            return
        if n_pieces == 1:
            yield (total,)
            return
        candidates = np.arange(total // n_pieces, min_length - 1, -1)
        is_feasible = (
            self._ways[1][candidates] * self._ways[n_pieces - 1][total - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._summing_to(total - first, n_pieces - 1, first):
                yield (first, *rest)

    def _forget(self, length: int) -> None:
        def shift_by_length(ways: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), ways[:-length]])

        # As polynomials: a^2 - b^2 = (a - b)(a + b), and a^3 - b^3 = (a - b)(a^2 + ab + b^2).
        singles, pairs, triples = self._ways.values()
        new_singles = singles.copy()
        new_singles[length] = 0
        new_pairs = pairs - shift_by_length(singles + new_singles)
        cross_term = new_pairs + shift_by_length(new_singles)
        new_triples = triples - shift_by_length(pairs + cross_term + new_pairs)
        self._ways = {1: new_singles, 2: new_pairs, 3: new_triples}
        self.lengths.remove(length)
