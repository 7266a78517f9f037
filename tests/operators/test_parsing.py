"""Test the parsers against plain Python. All input lines, including malformed ones, are synthetic."""

import json
import random

import pytest

from learnflow.operators import parsing
from learnflow.schemas import EXERCISE_FIELDS, PAGE_FIELDS
from tests.building import (
    make_exercise_line,
    make_df,
    make_page_line,
    make_records_df,
    make_video_line,
)
from tests.comparing import collect_sorted_rows
from tests.odd_rows import INVALID_JSON_OBJECTS


def collect_reject_reasons(checked_df):
    return [row.reason for row in checked_df.select("reason").collect()]


def is_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_exercise_validation_checks_field_count_before_integers():
    cases = {
        make_exercise_line(): None,
        make_exercise_line() + "\t\t": None,
        make_exercise_line(question="", istrue="", time="soon"): None,
        make_exercise_line(time=""): "arity",
        make_exercise_line(user="x") + "\tseventh": "arity",
        "": "arity",
        None: "arity",
        make_exercise_line(user=""): "bad_int",
        make_exercise_line(course=" 7"): "bad_int",
        make_exercise_line(point=2**31): "bad_int",
    }
    assert collect_reject_reasons(
        parsing.check_exercises(make_records_df(cases))
    ) == list(cases.values())


def test_parse_attempts_preserves_string_fields():
    lines = ["+7\t007\t-1\t q \t1\t t \t", "7\t7\t1\t\t01\tt"]
    attempts_df = parsing.parse_attempts(make_records_df(lines)).select(
        *EXERCISE_FIELDS, "is_correct"
    )
    assert collect_sorted_rows(attempts_df) == [
        (7, 7, -1, " q ", "1", " t ", True),
        (7, 7, 1, "", "01", "t", False),
    ]


def test_page_validation_reports_first_matching_reject_reason():
    cases = {
        make_page_line(page="02", uid="x", ip=None): None,
        None: "blank",
        " \t": "blank",
        **dict.fromkeys(INVALID_JSON_OBJECTS, "malformed_json"),
        **dict.fromkeys(
            ["{'uid':1}", "{},null", '{},null],"x":[1', "{},null]}"], "malformed_json"
        ),
        "{}": "bad_int",
        make_page_line(page=2.0): "bad_int",
        make_page_line(following=None): "bad_int",
    }
    assert collect_reject_reasons(parsing.check_pages(make_records_df(cases))) == list(
        cases.values()
    )


def test_view_fields_are_parsed_as_strings_regardless_of_json_type():
    line = (
        r'{"uid":7,"app_id":false,"device_id":" a\"é","ip":null,"page_id":[1],"IP":"x"}'
    )
    views_df = parsing.parse_views(make_records_df([line])).select(*PAGE_FIELDS)
    assert collect_sorted_rows(views_df) == [("7", "false", ' a"é', "", "", "[1]", "")]


def test_filter_signed_in_requires_integer_uid():
    lines = [make_page_line(uid=uid) for uid in ("+7", 8, "", "guest", None)]
    views_df = parsing.filter_signed_in(
        parsing.parse_views(make_records_df(lines), ["uid"])
    )
    assert collect_sorted_rows(views_df.select("userid")) == [(7,), (8,)]


@pytest.mark.parametrize("fields", [["ip"], PAGE_FIELDS])
def test_malformed_json_is_detected_regardless_of_selected_fields(fields):
    rng = random.Random(2)
    valid_line = make_page_line(extra={"a": [1, "b\\"]})
    lines = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_line))
        replacement = rng.choice(["", *'{}[]",:\\ \t0x'])
        lines.append(
            valid_line[:pos]
            + replacement
            + valid_line[pos + rng.choice([0, 1, 2, 500]) :]
        )
    views_df = parsing.parse_views(make_records_df(lines), fields)
    expected = [(offset,) for offset, line in enumerate(lines) if is_json_object(line)]
    assert collect_sorted_rows(views_df.select("msg_offset")) == expected


def test_video_validation_reports_first_matching_reject_reason():
    cases = {
        make_video_line(ps="8", ts=9000, sourceType=None): None,
        "": "blank",
        make_video_line()[:-1]: "malformed_json",
        make_video_line(speed=1.5): "bad_int",
        make_video_line(pe=2**31): "bad_int",
        make_video_line(ps=9, ts=-1): "bad_positions",
        make_video_line(ts=9001): "bad_times",
        make_video_line(te=4102444800000): "bad_times",
    }
    lines_df = make_df("line string", [(line,) for line in cases])
    assert collect_reject_reasons(parsing.check_plays(lines_df)) == list(cases.values())
