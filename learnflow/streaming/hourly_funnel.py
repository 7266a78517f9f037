"""Hourly funnel metrics, which quickly reveal a broken step that barely affects all-time rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from learnflow.functions.times import ntz_to_timestamp, timestamp_to_ntz
from learnflow.operators import funnel, parsing
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

HOURLY_FUNNEL = Table(
    "hourly_funnel",
    "hour_start timestamp_ntz, num1 bigint, num2 bigint, num3 bigint, rate2 double, rate3 double",
    ("hour_start",),
)


def start_hourly_funnel(
    pages: DataFrame, settings: JobSettings, max_lateness: str | None = None
) -> StreamJob:
    """Start the hourly funnel job on a stream of page records.

    By default, every page jump is counted regardless of lateness. Setting ``max_lateness`` (e.g.
    ``"1 hour"``) adds a watermark so Spark can evict older windows and drop their late records.
    """
    jumps_df = parsing.parse_jumps(pages).filter(col("page_id").isin(*funnel.FUNNEL))
    steps_df = jumps_df.select(
        ntz_to_timestamp(col("arrived_at")).alias("time"), "page_id"
    )
    if max_lateness:
        steps_df = steps_df.withWatermark("time", max_lateness)
    hourly_df = (
        steps_df.groupBy(window("time", "1 hour"))
        .agg(*funnel.step_counts())
        .withColumns(
            {"hour_start": timestamp_to_ntz(col("window.start")), **funnel.step_rates()}
        )
    )
    return upsert_changes(hourly_df, HOURLY_FUNNEL, settings)


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page log into hourly page jump counts and conversion rates per funnel step."""
    settings = build_backfill_settings(spark, HOURLY_FUNNEL.name, output)
    job = start_hourly_funnel(stream_table(spark, data_dir, "page_log"), settings)
    return job.wait().read(HOURLY_FUNNEL)
