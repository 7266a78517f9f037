"""Sessionise page jumps per device with a 30-minute inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from learnflow.functions.times import time_bucket_index
from learnflow.operators.funnel import ORDER_PAGE
from learnflow.operators.running import preceding_rows_window
from learnflow.schemas import POSITION_KEY

SESSION_GAP = timedelta(minutes=30)


def session_fragments(jumps: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each device's jumps into time buckets of length ``gap``.

    Jumps in one bucket always share a session, so even a high-volume device leaves only one row per
    bucket to sort: its ``first`` and ``last`` jump, ``n_jumps``, and a ``converted`` flag.
    """
    jump = struct("arrived_at", *POSITION_KEY, "page_id")
    bucket = time_bucket_index(col("arrived_at"), int(gap.total_seconds())).alias(
        "slot"
    )
    fragments = (
        jumps.filter(col("device_id") != "")
        .groupBy("device_id", bucket)
        .agg(
            F.min(jump).alias("first"),
            F.max(jump).alias("last"),
            count("*").alias("n_jumps"),
            bool_or(col("page_id") == ORDER_PAGE).alias("converted"),
        )
    )
    return fragments.drop("slot")


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments or existing sessions that overlap or are at most ``gap`` apart."""
    previous_end = F.max("last.arrived_at").over(
        preceding_rows_window(["device_id"], "first")
    )
    is_new_session = col("first.arrived_at") > previous_end + lit(gap)
    session_index = count_if("opens").over(
        Window.partitionBy("device_id").orderBy("first")
    )
    sessions = (
        fragments.withColumn("opens", is_new_session)
        .withColumn("session", session_index)
        .groupBy("device_id", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_jumps").alias("n_jumps"),
            bool_or("converted").alias("converted"),
        )
    )
    return sessions.drop("session")
