"""Activation metrics for new accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, trunc, when

from learnflow.functions.times import (
    SECONDS_PER_DAY,
    date_from_timestamp,
    parse_device_time,
    epoch_seconds,
)
from learnflow.operators import parsing
from learnflow.operators.joins import skew_join
from learnflow.operators.quantiles import percentile
from learnflow.operators.registrations import deduplicate_sign_ups
from learnflow.operators.reuse import shared
from learnflow.operators.running import sum_before
from learnflow.sources.tables import read_attempts, read_table

_COHORT_KEY = ["channel", "signup_week"]
_NEVER = -1


def registration_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activation counts and delays by sign-up channel and week.

    The activation delay is the time from sign-up to the first practice event at or after it: an
    attempt's arrival time or a stored question history's creation time. ``p50_s`` and ``p90_s``
    are exact percentiles of the delays, or null if no account in the cohort activated.
    """
    sign_ups = parsing.check_sign_ups(
        read_table(spark, data_dir, "register_log"), "line"
    )
    accounts = deduplicate_sign_ups(parsing.filter_valid(sign_ups)).select(
        "userid",
        "channel",
        trunc(date_from_timestamp("signed_up_at"), "week").alias("signup_week"),
        epoch_seconds(col("signed_up_at")).alias("since"),
    )
    history = read_table(spark, data_dir, "qz_point_history")
    practice_events = (
        read_attempts(spark, data_dir)
        .select("userid", col("arrived_at").alias("at"))
        .union(history.select("userid", parse_device_time(col("createtime"))))
    )
    elapsed = epoch_seconds(col("at")) - col("since")
    after_sign_up = skew_join(practice_events, accounts, ["userid"], "inner").filter(
        elapsed >= 0
    )
    event_delays = shared(after_sign_up.select("userid", elapsed.alias("delay")))
    activation_delays = event_delays.groupBy("userid").agg(
        F.min("delay").alias("delay")
    )

    delay = col("delay")
    counts = (
        accounts.join(activation_delays, "userid", "left")
        .fillna({"delay": _NEVER})
        .groupBy(*_COHORT_KEY, delay)
        .agg(count("*").alias("accounts"), count_if(delay != _NEVER).alias("n"))
    )

    def count_activated_within(days: int) -> Column:
        return F.sum(when(delay <= days * SECONDS_PER_DAY, col("n")).otherwise(0))

    cumulative_counts = sum_before(
        counts, _COHORT_KEY, ["delay"], floor(delay / SECONDS_PER_DAY), "n"
    )
    return cumulative_counts.groupBy(_COHORT_KEY).agg(
        F.sum("accounts").alias("n_accounts"),
        F.sum("n").alias("n_activated"),
        count_activated_within(1).alias("n_within_day"),
        count_activated_within(7).alias("n_within_week"),
        percentile("delay", 50).alias("p50_s"),
        percentile("delay", 90).alias("p90_s"),
    )
