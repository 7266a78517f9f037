"""Parse raw log lines into typed events.

Each ``check_*`` function keeps every row and adds the parsed fields and a reject ``reason``, which
is null for valid lines, so one parse can feed both the metrics and the quarantine table. Each
``parse_*`` function keeps only valid rows. All of them support streaming, and none shuffles.

JSON parsing dominates the cost of every page log job, and Spark cannot prune the keys a job does
not use. The page parsers therefore take the ``fields`` to extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnull, lit, size, split, when

from learnflow.functions.text import (
    is_blank,
    extract_json_object,
    parse_json_line,
    parse_strict_integer,
    split_tab_fields,
)
from learnflow.functions.times import parse_device_time
from learnflow.operators.reuse import computed_once
from learnflow.schemas import (
    EXERCISE_FIELDS,
    LEARNER_POINT_KEY,
    PAGE_FIELDS,
    POSITION_KEY,
    ROUTE_FIELDS,
    VIDEO_FIELDS,
)

# Reject reasons.
ARITY = "arity"
BLANK = "blank"
MALFORMED_JSON = "malformed_json"
BAD_INT = "bad_int"
BAD_POSITIONS = "bad_positions"
BAD_TIMES = "bad_times"

_YEAR_2100_MILLIS = 4_102_444_800_000

# The columns added by each parse step. They are cached to avoid rebuilding them per micro-batch.
_ParseSteps = list[list[Column]]


def check_exercises(records: DataFrame, line: str = "msg_value") -> DataFrame:
    """Parse and validate exercise answers: six tab-separated fields, the first three integers."""
    return _apply_parse_steps(records, _exercise_steps(line))


def check_pages(
    records: DataFrame, fields: Sequence[str] = (), line: str = "msg_value"
) -> DataFrame:
    """Parse and validate page events: one JSON object per line, with three integer page ids.

    Page ids are returned as integers, and the visitor's ``fields`` as in ``parse_views``.
    """
    return _apply_parse_steps(
        records, _page_steps(line, texts=tuple(fields), integers=ROUTE_FIELDS)
    )


def check_plays(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse JSON video playback events and validate their position and time ranges."""
    return _apply_parse_steps(lines, _video_steps(line))


def check_sign_ups(records: DataFrame, line: str = "msg_value") -> DataFrame:
    """Parse and validate sign-ups: four tab-separated fields; app and channel may be empty."""
    return _apply_parse_steps(records, _sign_up_steps(line))


def parse_attempts(records: DataFrame, line: str = "msg_value") -> DataFrame:
    """Return valid exercise attempts. ``is_correct`` requires an ``istrue`` of exactly ``1``."""
    return filter_valid(check_exercises(records, line))


def parse_views(records: DataFrame, fields: Sequence[str] = PAGE_FIELDS) -> DataFrame:
    """Return page records containing a JSON object, with ``fields`` as strings (empty if missing).

    Requesting ``uid`` also adds ``userid``: its integer value for signed-in visitors, else null.
    """
    return filter_valid(
        _apply_parse_steps(
            records, _page_steps("msg_value", texts=tuple(fields), integers=())
        )
    )


def parse_jumps(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return page jumps: views with valid previous, current and next page ids."""
    return filter_valid(check_pages(records, fields))


def parse_plays(lines: DataFrame, line: str = "line") -> DataFrame:
    """Return valid playback segments, with the JSON keys as lower-case columns."""
    return filter_valid(check_plays(lines, line))


def filter_valid(checked: DataFrame) -> DataFrame:
    """Keep rows that passed validation, such as exercise attempts, page jumps or video plays."""
    return checked.filter("reason IS NULL")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Keep rows that failed validation, each with its ``reason``."""
    return checked.filter("reason IS NOT NULL")


def filter_views(checked_pages: DataFrame) -> DataFrame:
    """Keep page records containing a JSON object, even if their page ids are invalid."""
    return checked_pages.filter(f"reason IS NULL OR reason = '{BAD_INT}'")


def exercise_rejects(checked_exercises: DataFrame) -> DataFrame:
    """Return rejected exercise records in the quarantine table's schema."""
    return filter_rejected(checked_exercises).select(
        *POSITION_KEY, "reason", "msg_value"
    )


def page_rejects(checked_pages: DataFrame) -> DataFrame:
    """Return rejected page records; those with only an invalid page id still count as views."""
    is_view = (col("reason") == BAD_INT).alias("counts_for_province")
    return filter_rejected(checked_pages).select(
        *POSITION_KEY, "reason", "msg_value", is_view
    )


def prune_for_cache(checked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Prune columns before caching, keeping ``fields`` and, for rejected rows, the raw line."""
    rejected_value = "if(reason IS NULL, NULL, msg_value) AS msg_value"
    return checked.selectExpr(*POSITION_KEY, *fields, "reason", rejected_value)


def filter_timed(attempts: DataFrame) -> DataFrame:
    """Keep attempts with a valid device timestamp, parsed into ``answered_at``."""
    parsed = attempts.select(
        "*", computed_once(answered_at=parse_device_time(col("createtime")))
    )
    return parsed.filter("answered_at IS NOT NULL")


def filter_signed_in(views: DataFrame) -> DataFrame:
    """Keep views from signed-in learners."""
    return views.filter("userid IS NOT NULL")


def _apply_parse_steps(df: DataFrame, steps: _ParseSteps) -> DataFrame:
    for columns in steps:
        df = df.select("*", *columns)
    return df.drop("_json", "_fields")


@cache
def _exercise_steps(line: str) -> _ParseSteps:
    fields = col("_fields")
    raw = {name: get(fields, index) for index, name in enumerate(EXERCISE_FIELDS)}
    wrong_arity = fields.isNull() | (size(fields) != len(EXERCISE_FIELDS))
    return [
        [computed_once(_fields=split_tab_fields(col(line)))],
        [
            computed_once(
                **{name: parse_strict_integer(raw[name]) for name in LEARNER_POINT_KEY}
            )
        ],
        [
            *[
                raw[name].alias(name)
                for name in EXERCISE_FIELDS
                if name not in LEARNER_POINT_KEY
            ],
            (raw["istrue"] == "1").alias("is_correct"),
            when(wrong_arity, ARITY)
            .when(_any_null(LEARNER_POINT_KEY), BAD_INT)
            .alias("reason"),
        ],
    ]


@cache
def _sign_up_steps(line: str) -> _ParseSteps:
    fields = col("_fields")
    userid, app_id, time, channel = (get(fields, index) for index in range(4))
    reason = (
        when(fields.isNull() | (size(fields) != 4), ARITY)
        .when(isnull("userid"), BAD_INT)
        .when(isnull("signed_up_at"), BAD_TIMES)
    )
    return [
        [computed_once(_fields=split(line, "\t"))],
        [
            computed_once(
                userid=parse_strict_integer(userid),
                signed_up_at=parse_device_time(time),
            )
        ],
        [app_id.alias("app_id"), channel.alias("channel"), reason.alias("reason")],
    ]


@cache
def _page_steps(
    line: str, texts: tuple[str, ...], integers: tuple[str, ...]
) -> _ParseSteps:
    fields = col("_fields")
    int_cols = {name: parse_strict_integer(fields[name]) for name in integers}
    if "uid" in texts:
        int_cols["userid"] = parse_strict_integer(fields["uid"])
    reason = _json_reject_reason(line).when(_any_null(integers), BAD_INT)
    return [
        *_json_steps(line, [*texts, *integers]),
        [computed_once(**int_cols)] if int_cols else [],
        [*[_json_text(name).alias(name) for name in texts], reason.alias("reason")],
    ]


@cache
def _video_steps(line: str) -> _ParseSteps:
    int_cols = {
        key.lower(): parse_strict_integer(col("_fields")[key], data_type)
        for key, data_type in VIDEO_FIELDS.items()
        if data_type != "string"
    }
    int_cols |= {name: int_cols[name].cast("int") for name in ("speed", "ps", "pe")}
    start_pos, end_pos, start_ts, end_ts = (
        col(name) for name in ("ps", "pe", "ts", "te")
    )
    reason = (
        _json_reject_reason(line)
        .when(_any_null(list(int_cols)), BAD_INT)
        .when(~start_pos.between(0, end_pos), BAD_POSITIONS)
        .when(~start_ts.between(0, end_ts) | (end_ts >= _YEAR_2100_MILLIS), BAD_TIMES)
    )
    return [
        *_json_steps(line, list(VIDEO_FIELDS)),
        [computed_once(**int_cols)],
        [_json_text("sourceType").alias("sourcetype"), reason.alias("reason")],
    ]


def _json_steps(line: str, keys: Sequence[str]) -> _ParseSteps:
    return [
        [computed_once(_json=parse_json_line(col(line), keys))],
        [computed_once(_fields=extract_json_object(col("_json")))],
    ]


def _json_text(key: str) -> Column:
    return coalesce(col("_fields")[key], lit(""))


def _json_reject_reason(line: str) -> Column:
    reason = when(is_blank(col(line)), BLANK).otherwise(MALFORMED_JSON)
    return when(isnull("_fields"), reason)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns), lit(False))
