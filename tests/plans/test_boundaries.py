"""Test each report's boundary conditions against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from learnflow.catalog import discover_jobs
from learnflow.schemas import INPUT_TABLES
from tests.building import (
    BASE_TIME,
    write_input_tables,
    make_exercise_line,
    make_page_line,
    records,
)
from tests.comparing import collect_sorted_rows

MONDAY = datetime(2024, 3, 4)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, **tables):
        data_dir = write_input_tables(
            tmp_path, **dict.fromkeys(INPUT_TABLES, ()) | tables
        )
        return collect_sorted_rows(discover_jobs()[job_name](spark, data_dir))

    return run_report


def make_records_from_events(*events):
    return [
        (0, offset, timestamp, None, line)
        for offset, (timestamp, line) in enumerate(events)
    ]


def test_lag_status_changes_just_outside_partition_offset_range(report):
    log = [row for partition in range(5) for row in records(["a", None], 10, partition)]
    stored_offsets = [
        ("g", "qz_log", *row) for row in [(0, 9), (1, 10), (2, 12), (3, 13), (7, 5)]
    ]
    lag = report(
        "consumer_lag",
        qz_log=log,
        offset_manager=[*stored_offsets, ("g", "gone", 0, 1)],
    )
    assert [row[2:] for row in lag] == [
        (0, 9, 12, 2, BASE_TIME, "expired"),
        (1, 10, 12, 2, BASE_TIME, "ok"),
        (2, 12, 12, 0, None, "ok"),
        (3, 13, 12, 0, None, "ahead"),
        (4, 10, 12, 2, BASE_TIME, "fresh"),
        (7, 5, None, 0, None, "empty"),
    ]


def test_funnel_steps_must_be_strictly_ordered_within_same_day(report):
    views_by_user = {
        "1": [(1, 0), (2, 1), (9, 2), (3, 3)],
        "2": [(1, 0), (2, 0), (3, 1)],
        "3": [(3, 0), (1, 1), (2, 2), (3, 2)],
        "4": [(1, 86_399), (2, 86_400)],
        "guest": [(1, 0), (2, 1)],
    }
    events = [
        (MONDAY + second * SECOND, make_page_line(page=page, uid=uid))
        for uid, steps in views_by_user.items()
        for page, second in steps
    ]
    assert report(
        "ordered_user_funnel", page_log=make_records_from_events(*events)
    ) == [(MONDAY.date(), 4, 2, 1)]


def test_cohort_weeks_start_on_monday_and_inactive_weeks_are_omitted(report):
    activity = [
        (1, -SECOND),
        (1, 0 * DAY),
        (1, DAY),
        (2, -7 * DAY),
        (2, 14 * DAY),
        (3, 0 * DAY),
    ]
    log = make_records_from_events(
        *[(MONDAY + delta, make_exercise_line(user)) for user, delta in activity]
    )
    assert report("cohort_retention", qz_log=log) == [
        (2, date(2024, 2, 26), 0, 2, 2, 1.0),
        (2, date(2024, 2, 26), 1, 1, 2, 0.5),
        (2, date(2024, 2, 26), 3, 1, 2, 0.5),
        (2, date(2024, 3, 4), 0, 1, 1, 1.0),
    ]


def test_streaks_span_leap_day_and_ties_resolve_to_earliest(report):
    days = [
        "02-28",
        "02-29",
        "02-29",
        "03-01",
        "02-30",
        "03-03",
        "03-04",
        "03-05",
        "03-09",
    ]
    log = records(make_exercise_line(time=f"2024-{day} 23:59:59") for day in days)
    streaks = report("study_streaks", qz_log=log)
    assert streaks == [(1, 7, 3, 3, date(2024, 2, 28), date(2024, 3, 9))]


def test_first_attempt_is_selected_by_event_time_then_offset(report):
    answers = [
        (1, "a", 1, 5),
        (1, "a", 0, 0),
        (1, "b", 1, 0),
        (1, "b", 0, 0),
        (2, "a", 1, 0),
    ]
    lines = [
        make_exercise_line(
            user, question=question, istrue=istrue, time=BASE_TIME + second * SECOND
        )
        for user, question, istrue, second in answers
    ]
    assert report(
        "question_statistics",
        qz_log=records([*lines, make_exercise_line(time="never")]),
    ) == [
        (2, 3, "a", 3, 2, 2 / 3, 0.5, None, 1.0),
        (2, 3, "b", 2, 1, 0.5, 1.0, 0.0, None),
    ]


def test_daily_versions_use_arrival_time_and_count_distinct_questions(report):
    incorrect_line = make_exercise_line(istrue=0)
    other_question_line = make_exercise_line(question="other")
    log = make_records_from_events(
        (MONDAY - SECOND, make_exercise_line()),
        (MONDAY + DAY, incorrect_line),
        (MONDAY + DAY, other_question_line),
    )
    assert [row[3:] for row in report("mastery_daily_versions", qz_log=log)] == [
        (date(2024, 3, 3), date(2024, 3, 5), 1, 1, 1, 1.0, 1 / 30),
        (date(2024, 3, 5), None, 3, 2, 2, 2 / 3, 2 / 30 * (2 / 3)),
    ]


def test_audit_counts_empty_ids_and_tolerates_only_rounding_error(report):
    question_ids_by_user = {1: "", 2: "a,,a", 3: "a", 4: "a", 5: "a"}
    metrics_by_user = {
        1: (2, 0.5 + 5e-10),
        2: (2, 0.5),
        3: (2, 0.5 + 2e-9),
        4: (0, 0.5),
        6: (2, 0.5),
    }
    problems = report(
        "mastery_state_audit",
        qz_point_history=[
            (user, 2, 3, ids, "t", "t") for user, ids in question_ids_by_user.items()
        ],
        qz_point_detail=[
            (user, 2, 3, n, 1, 1, rate, 1 / 60, "t", "t")
            for user, (n, rate) in metrics_by_user.items()
        ],
    )
    expected = [
        "count_mismatch",
        "rate_mismatch",
        "rate_mismatch",
        "no_detail",
        "no_history",
    ]
    assert [(row[0], row[3]) for row in problems] == list(enumerate(expected, 2))


def test_dwell_time_of_exactly_30_minutes_is_not_an_exit(report):
    log = make_records_from_events(
        *[
            (BASE_TIME + second * SECOND, make_page_line())
            for second in (0, 10, 1810, 3611)
        ]
    )
    assert report("page_dwell_time", page_log=log) == [(1, 4, 2, 905.0, 10, 1800)]


def test_peak_interval_is_end_exclusive_and_ties_resolve_to_earliest(report):
    log = records(["é"] * 6 + [None]) + records(
        [None], partition=1, start=BASE_TIME + 5 * SECOND
    )
    assert report("partition_load", qz_log=log) == [
        ("qz_log", 0, 7, 12, 3, BASE_TIME, 7 / 8),
        ("qz_log", 1, 1, 0, 1, BASE_TIME + 3 * SECOND, 1 / 8),
    ]


def test_guessing_run_allows_three_second_gaps_and_requires_five_distinct_questions(
    report,
):
    answers = [*zip("abcdee", (0, 3, 6, 6, 9, 9)), *zip("afghh", (13, 14, 15, 16, 17))]
    log = records(
        make_exercise_line(question=q, time=BASE_TIME + n * SECOND) for q, n in answers
    )
    expected_run = (1, 2, 3, BASE_TIME, BASE_TIME + 9 * SECOND, 5, 5, 5, 4)
    assert report("rapid_guessing_runs", qz_log=log) == [expected_run]


def test_activation_window_starts_at_earliest_registration_with_inclusive_bounds(
    report,
):
    lines = [f"{user}\tapp\t{BASE_TIME}\t" for user in range(1, 5)]
    lines += [
        f"1\tapp\t{BASE_TIME + DAY}\tlater",
        f"5\tapp\t{BASE_TIME}",
        f"6\tapp\t{BASE_TIME}\t\t",
    ]
    attempt_delays = [(1, -SECOND), (1, DAY + SECOND / 2), (2, DAY + SECOND), (4, -DAY)]
    assert report(
        "registration_activation",
        register_log=[("file", line) for line in lines],
        qz_log=make_records_from_events(
            *[
                (BASE_TIME + delay, make_exercise_line(user))
                for user, delay in attempt_delays
            ]
        ),
        qz_point_history=[
            (3, 2, 3, "q", str(BASE_TIME), "t"),
            (4, 2, 3, "q", "never", "t"),
        ],
    ) == [("", MONDAY.date(), 4, 3, 2, 3, 86_400, 86_401)]
