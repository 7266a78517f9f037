"""Session reports. A device's session ends after more than 30 minutes without a page jump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    shiftright,
    try_divide,
    when,
)

from learnflow.functions.times import epoch_micros, seconds_between
from learnflow.operators.asof import asof_join
from learnflow.operators.quantiles import percentile
from learnflow.operators.running import sum_before
from learnflow.operators.sessions import SESSION_GAP, merge_sessions, session_fragments
from learnflow.sources.tables import read_jumps
from learnflow.storage.workspace import materialised


def entry_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions by entry page to compare landing page performance.

    Returns one row per entry page with counts of all sessions, single-jump sessions (``n_bounces``)
    and sessions that include the order page (``n_converted``), plus the mean session length in
    jumps and in seconds.
    """
    sessions = merge_sessions(
        session_fragments(read_jumps(spark, data_dir, ["device_id"]))
    )
    duration_seconds = seconds_between(col("first.arrived_at"), col("last.arrived_at"))
    return sessions.groupBy(col("first.page_id").alias("entry_page_id")).agg(
        count("*").alias("n_sessions"),
        count_if(col("n_jumps") == 1).alias("n_bounces"),
        count_if("converted").alias("n_converted"),
        avg("n_jumps").alias("mean_jumps"),
        (F.sum(duration_seconds).cast("double") / count("*")).alias("mean_seconds"),
    )


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per page to show which pages visitors read or skip.

    Dwell time is the number of whole seconds until the device's next strictly later jump. A jump
    that ends a session has no dwell time and is counted in ``n_exits``. Percentiles are exact.
    """
    arrived_at = col("arrived_at")
    seconds = col("seconds")
    n = col("n")
    jumps = read_jumps(spark, data_dir, ["device_id"]).filter(col("device_id") != "")
    jump_counts = materialised(
        jumps.groupBy("device_id", "page_id", arrived_at).count()
    )
    with_next_jump = asof_join(
        jump_counts.withColumn("at", -epoch_micros(arrived_at) - 1),
        jump_counts.withColumns({"at": -epoch_micros(arrived_at), "match": arrived_at}),
        ["device_id"],
    )
    same_session = coalesce(col("match") <= arrived_at + lit(SESSION_GAP), lit(False))
    dwell = when(
        same_session, floor(seconds_between(arrived_at, col("match")))
    ).otherwise(0)
    counts = with_next_jump.groupBy(
        "page_id", dwell.cast("bigint").alias("seconds")
    ).agg(
        F.sum("count").alias("n_jumps"),
        F.sum(col("count") * same_session.cast("int")).alias("n"),
    )
    cumulative_counts = sum_before(
        counts, ["page_id"], ["seconds"], shiftright(seconds, 20), "n"
    )
    return cumulative_counts.groupBy("page_id").agg(
        F.sum("n_jumps").alias("n_jumps"),
        F.sum(col("n_jumps") - n).alias("n_exits"),
        try_divide(F.sum(seconds * n), F.sum(n)).alias("mean_s"),
        *[
            percentile("seconds", percent).alias(f"p{percent}_s")
            for percent in (50, 90)
        ],
    )
