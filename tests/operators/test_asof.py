import random

import pytest

from learnflow.operators.asof import ROWS_PER_SALT, asof_join
from tests.building import make_df
from tests.comparing import collect_sorted_rows

ROWS = "id int, key int, at bigint"
EVENTS = "key int, at bigint, match int"


@pytest.mark.parametrize(
    "lane_rows", [ROWS_PER_SALT, 3], ids=["whole slots", "slots split into lanes"]
)
def test_matches_latest_event_at_or_before_each_row(lane_rows):
    rng = random.Random(5)
    rows = [(n, rng.choice([1, 1, 2, 3]), rng.randint(-60, 200)) for n in range(300)]
    rows += [(n, 1, 20) for n in range(300, 450)]
    events = [
        (rng.choice([1, 1, 2, 4]), rng.randrange(-40, 90, 5), n) for n in range(40)
    ]

    joined = asof_join(
        make_df(ROWS, rows), make_df(EVENTS, events), ["key"], 3, lane_rows
    )

    def find_latest_match(key, timestamp):
        candidates = [
            event for event in events if event[0] == key and event[1] <= timestamp
        ]
        return max(candidates)[2] if candidates else None

    assert collect_sorted_rows(joined) == [
        (n, key, timestamp, find_latest_match(key, timestamp))
        for n, key, timestamp in rows
    ]


def test_keeps_all_rows_unmatched_when_events_are_empty():
    joined = asof_join(
        make_df(ROWS, [(1, 1, 5), (1, 1, 5)]), make_df(EVENTS, []), ["key"]
    )
    assert collect_sorted_rows(joined) == [(1, 1, 5, None)] * 2
