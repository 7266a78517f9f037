from datetime import date, datetime

from pyspark.sql.functions import col

from learnflow.functions import times
from tests.building import evaluate_expression
from tests.odd_rows import EDGE_CASE_TIMESTAMPS

# One timestamp in the session time zone's DST gap, and one before the Unix epoch.
TIMES = [
    datetime(2024, 3, 10, 2, 30, 4, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]


def test_parse_device_time_requires_valid_timestamp_in_exact_format():
    parsed = evaluate_expression(
        times.parse_device_time(col("value")), "string", EDGE_CASE_TIMESTAMPS
    )
    assert [
        str(timestamp) for timestamp in parsed if timestamp
    ] == EDGE_CASE_TIMESTAMPS[:3]


def test_epoch_seconds_rounds_down_before_and_after_epoch():
    seconds = evaluate_expression(
        times.epoch_seconds(col("value")), "timestamp_ntz", TIMES
    )
    assert seconds == [1710037804, -1]


def test_time_buckets_are_aligned_to_midnight():
    starts = evaluate_expression(
        times.time_bucket_start(col("value"), 3), "timestamp_ntz", TIMES
    )
    assert starts == [
        datetime(2024, 3, 10, 2, 30, 3),
        datetime(1969, 12, 31, 23, 59, 57),
    ]


def test_ntz_round_trips_through_zoned_timestamp():
    round_trip = times.timestamp_to_ntz(times.ntz_to_timestamp(col("value")))
    assert evaluate_expression(round_trip, "timestamp_ntz", TIMES) == TIMES


def test_dates_use_utc_day_boundaries():
    dates = evaluate_expression(
        times.date_from_millis(col("value")), "bigint", [86_399_999, 86_400_000]
    )
    assert dates == [date(1970, 1, 1), date(1970, 1, 2)]
    partition_dates = evaluate_expression(
        times.format_partition_date(col("value")),
        "timestamp_ntz",
        [datetime(2024, 12, 30)],
    )
    assert partition_dates == ["20241230"]
