"""Learner engagement metrics: study streaks, cohort retention and daily activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import date_from_timestamp, date_from_millis
from learnflow.operators import parsing
from learnflow.operators.joins import union_with_label
from learnflow.operators.reuse import cached
from learnflow.sources.tables import read_attempts, read_plays, read_views
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir

DAILY_ACTIVITY = Table(
    "learner_daily_activity",
    "userid bigint, dt date, n_attempts bigint, n_correct bigint, n_views bigint, "
    "n_plays bigint, play_ms bigint",
    key=("dt", "userid"),
    partition_by=("dt",),
)


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each learner's streaks of consecutive study days, to reward regular practice.

    Dates use device time, so offline work counts for the day it was done. Attempts without a valid
    timestamp are excluded. If streaks tie for longest, ``longest_start`` is the earliest start.
    """
    attempts = parsing.filter_timed(read_attempts(spark, data_dir))
    active_days = attempts.select(
        "userid", date_from_timestamp("answered_at").alias("day")
    ).distinct()
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("userid").orderBy("day")
    )
    streaks = (
        active_days.withColumn("streak", streak_id)
        .groupBy("userid", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    return streaks.groupBy("userid").agg(
        F.sum("days").alias("n_days"),
        count("*").alias("n_streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max("end").alias("last_day"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly learner retention by course and cohort.

    A learner's cohort is the week (starting Monday) in which their first attempt in the course
    arrived. ``week_no`` is zero-based. Weeks with no active learners have no row.
    """
    week_start = trunc(date_from_timestamp("arrived_at"), "week").alias("week")
    active_weeks = (
        read_attempts(spark, data_dir)
        .select("courseid", "userid", week_start)
        .distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("courseid", "userid"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    # Every member is active in week 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("courseid", "cohort_week"))
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("courseid", "cohort_week", week_no)
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def learner_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate attempts, page views and video plays, and write one row per learner and day.

    Attempts and views use their arrival date; plays use their UTC start date. Each run overwrites
    only the date partitions present in the logs and returns the full table, including dates that
    are no longer in the logs.
    """

    def count_events(kind: str) -> Column:
        return count_if(col("kind") == kind).alias(f"n_{kind}")

    key_cols = ("userid", date_from_timestamp("arrived_at").alias("dt"))
    play_cols = (
        date_from_millis(col("ts")).alias("dt"),
        (col("te") - col("ts")).alias("ms"),
    )
    events_by_kind = {
        "attempts": read_attempts(spark, data_dir).select(*key_cols, "is_correct"),
        "views": parsing.filter_signed_in(read_views(spark, data_dir, ["uid"])).select(
            *key_cols
        ),
        "plays": read_plays(spark, data_dir).select("userid", *play_cols),
    }
    activity = (
        union_with_label("kind", events_by_kind)
        .groupBy("userid", "dt")
        .agg(
            *map(count_events, events_by_kind),
            count_if("is_correct").alias("n_correct"),
            or_zero(F.sum("ms")).alias("play_ms"),
        )
    )
    store = Store(spark, resolve_job_dir(spark, DAILY_ACTIVITY.name, output))
    with store.transaction() as txn, cached(activity):
        existing_rows = txn.lookup(DAILY_ACTIVITY, activity.select("dt"))
        txn.upsert(DAILY_ACTIVITY, activity, replacing=existing_rows)
    return store.read(DAILY_ACTIVITY)
