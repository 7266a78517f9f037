"""Proportional allocation of a total among a few parties, using exact arithmetic."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[party] for party in eligible_parties)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(caps[party], total * weights[party] / remaining_weight)
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Apportion seats using the Sainte-Laguë method.

    Each seat goes to the highest quotient ``votes / (2 * seats_won + 1)``, with ties broken by
    lowest index. Quotients above a conservative divisor are guaranteed a seat and are allocated
    in bulk, so the running time does not depend on the number of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    initial_seats_per_vote = Fraction(max(0, seats - len(votes))) / total_votes
    seats_won = [
        math.floor(vote * initial_seats_per_vote + Fraction(1, 2)) for vote in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * seats_won[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(seats_won)):
        party = heap[0][1]
        seats_won[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return seats_won
