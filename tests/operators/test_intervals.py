import random
from itertools import pairwise

import pytest

from learnflow.operators.intervals import (
    to_disjoint_intervals,
    find_gaps,
    count_overlaps,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows

INTERVALS_SCHEMA = "key int, start bigint, end bigint"


@pytest.fixture(scope="module")
def intervals():
    rng = random.Random(6)
    starts = [(rng.choice([1, 1, 2]), rng.randrange(-50, 400)) for _ in range(90)]
    return [
        (key, start, start + rng.choice([0, 1, 3, 3, 30])) for key, start in starts
    ] * 2


def covered(intervals):
    return [
        (key, pos) for key, start, end, *_ in intervals for pos in range(start, end)
    ]


def test_disjoint_intervals_cover_input_positions_exactly_once(intervals):
    disjoint_intervals = collect_sorted_rows(
        to_disjoint_intervals(
            make_df(INTERVALS_SCHEMA, intervals), ["key"], chunk_bits=3
        )
    )
    positions = set(covered(intervals))
    assert covered(disjoint_intervals) == sorted(positions)
    run_starts = {
        (key, start)
        for key, start, _, prev_max_end in disjoint_intervals
        if start != prev_max_end
    }
    assert run_starts == {
        (key, pos) for key, pos in positions if (key, pos - 1) not in positions
    }


def test_count_overlaps_reports_every_change_in_active_intervals(intervals):
    count_active = covered(intervals).count
    steps = [
        (
            key,
            pos,
            count_active((key, pos)),
            count_active((key, pos)) - count_active((key, pos - 1)),
        )
        for key in (1, 2)
        for pos in range(-50, 450)
    ]
    actual = count_overlaps(make_df(INTERVALS_SCHEMA, intervals), ["key"], chunk_bits=3)
    assert collect_sorted_rows(actual) == [step for step in steps if step[-1]]


def test_finds_gaps_within_and_across_bitmap_words():
    rng = random.Random(7)
    values = sorted(
        {*rng.sample(range(-200, 200), 300), *range(256, 448), 2**40, 2**40 + 63}
    )
    df = make_df("key int, value bigint", [(1, value) for value in values] + [(2, 5)])
    assert collect_sorted_rows(find_gaps(df, ["key"], "value", chunk_bits=7)) == [
        (1, low + 1, high - 1) for low, high in pairwise(values) if high - low > 1
    ]
