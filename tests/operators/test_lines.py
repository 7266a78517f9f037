from learnflow.operators.lines import reconcile_lines
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows

LINES_SCHEMA = "dt string, line string"


def test_duplicate_line_does_not_mask_missing_line():
    source_df = make_df(LINES_SCHEMA, [("1", "a"), ("1", "a"), ("1", ""), ("2", "a")])
    archived_df = make_df(LINES_SCHEMA, [("1", "a"), ("1", ""), ("1", ""), ("3", "a")])
    actual = collect_sorted_rows(reconcile_lines(source_df, archived_df))
    assert actual == [("1", 3, 3, 1, 1), ("2", 1, 0, 1, 0), ("3", 0, 1, 0, 1)]


def test_matching_days_reconcile_without_shuffling_lines():
    lines_df = make_df(LINES_SCHEMA, [("1", "a"), ("1", "a"), ("2", "")])
    result_df = reconcile_lines(lines_df, lines_df)
    assert collect_sorted_rows(result_df) == [("1", 2, 2, 0, 0), ("2", 1, 1, 0, 0)]
    assert "Exchange" not in get_physical_plan(result_df)
