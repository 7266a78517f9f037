import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from learnflow.functions.text import (
    is_blank,
    extract_json_object,
    parse_json_line,
    parse_strict_integer,
    strip_numbering,
    split_tab_fields,
)
from tests.building import evaluate_expression
from tests.odd_rows import INVALID_INTEGERS, EDGE_CASE_INTEGERS


def test_parse_strict_integer_accepts_sign_and_leading_zeros():
    actual = evaluate_expression(
        parse_strict_integer(col("value")),
        "string",
        [*EDGE_CASE_INTEGERS, "0" * 40 + "1"],
    )
    assert actual == [7, 7, -3, 2**31 - 1, -(2**31), 1]


def test_parse_strict_integer_returns_null_for_invalid_input():
    texts = [*INVALID_INTEGERS, None, "7\n", "--7"]
    assert evaluate_expression(parse_strict_integer(col("value")), "string", texts) == [
        None
    ] * len(texts)


def test_parse_strict_integer_enforces_bigint_range():
    texts = [str(2**63 - 1), str(2**63)]
    assert evaluate_expression(
        parse_strict_integer(col("value"), "bigint"), "string", texts
    ) == [2**63 - 1, None]


def test_split_tab_fields_drops_only_trailing_empty_fields():
    fields = evaluate_expression(
        split_tab_fields(col("value")), "string", ["a\t\tb\t\t", "\ta ", "\t", None]
    )
    assert fields == [["a", "", "b"], ["", "a "], [""], None]


def test_is_blank_treats_only_spaces_and_tabs_as_whitespace():
    lines = [None, "", " \t ", " x", "\N{NO-BREAK SPACE}"]
    assert evaluate_expression(is_blank(col("value")), "string", lines) == [
        True,
        True,
        True,
        False,
        False,
    ]


def extract_json_ids(lines):
    return evaluate_expression(
        extract_json_object(parse_json_line(col("value"), ["id"]))["id"],
        "string",
        lines,
    )


def test_json_parsing_rejects_multiple_objects_per_line():
    # These inputs are crafted to mimic the parser's internal framing.
    lines = [
        '{"id":"1"},{"_end_of_log_line":""}',
        '{"id":"1"},{}]}',
        '{"id":"1"}{"id":"2"}',
    ]
    assert extract_json_ids(lines) == [None] * 3


def test_json_parsing_preserves_numeric_literals():
    numbers = ["1.50", "1e2", "-0", "1E999", "0.12345678901234567890123", "7"]
    other_fields = '"a": [2.0, {"b": "]"}], "c": ":1.0,\\"", "d": 1.0'
    assert (
        extract_json_ids(f'{{{other_fields}, "id" : {number} }}' for number in numbers)
        == numbers
    )
    lines = ['{"id":":1.50,"}', '{"id":{"a":1.5}}', '{"id":01.5}', '{"id":1.}']
    assert extract_json_ids(lines) == [":1.50,", '{"a":1.5}', None, None]


def test_strip_numbering_removes_numbering_and_keeps_leading_dot():
    texts = ["12ab.c.", "1.2x", ".a.b", "a\n12", "", None]
    cleaned = evaluate_expression(strip_numbering(col("value")), "string", texts)
    assert cleaned == ["abc", "2x", ".ab", "a\n12", "", None]


@given(st.lists(st.text("019.a \n٣", max_size=6), min_size=100))
def test_strip_numbering_matches_reference_regex(texts):
    expected = [re.sub(r"\A[0-9]+|(?!\A)\.", "", text) for text in texts]
    assert (
        evaluate_expression(strip_numbering(col("value")), "string", texts) == expected
    )
