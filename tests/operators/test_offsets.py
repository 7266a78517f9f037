import pytest

from learnflow.operators.offsets import (
    advance_offsets,
    next_offsets,
    collect_positions,
    filter_unread,
)
from learnflow.state.tables import OFFSETS
from tests.building import make_df
from tests.comparing import collect_sorted_rows

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"


@pytest.mark.parametrize(
    "positions", [{}, {0: 5}, {0: 6, 1: 2**40, 3: 4}, {2: 5, 9: 0}]
)
def test_filter_unread_keeps_records_at_or_after_partition_position(positions):
    records = [
        (partition, offset) for partition in range(-1, 4) for offset in (4, 5, 2**35)
    ]
    expected = [
        record for record in records if record[1] >= positions.get(record[0], 0)
    ]
    assert (
        collect_sorted_rows(filter_unread(make_df(POSITION_SCHEMA, records), positions))
        == expected
    )


def test_collect_positions_filters_by_group_and_topic():
    stored_offsets_df = make_df(
        OFFSETS.ddl, [("g", "t", 0, 5), ("g", "other", 1, 6), ("other", "t", 2, 7)]
    )
    assert collect_positions(stored_offsets_df, "g", "t") == {0: 5}


def test_offsets_never_move_backwards():
    stored_offsets_df = make_df(
        OFFSETS.ddl, [("g", "t", 0, 50), ("g", "t", 1, 2), ("other", "t", 2, 1)]
    )
    next_offsets_df = next_offsets(
        make_df(POSITION_SCHEMA, [(0, 7), (1, 9), (1, 3), (2, 0)]), "g", "t"
    )
    assert collect_sorted_rows(advance_offsets(stored_offsets_df, next_offsets_df)) == [
        ("g", "t", 0, 50),
        ("g", "t", 1, 10),
        ("g", "t", 2, 1),
        ("other", "t", 2, 1),
    ]
