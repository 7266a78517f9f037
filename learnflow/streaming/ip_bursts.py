"""Streaming alerts for IP addresses with enough views per minute to distort page metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from learnflow.functions.times import (
    time_bucket_start,
    ntz_to_timestamp,
    timestamp_to_ntz,
)
from learnflow.operators import parsing
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.distinct import build_member_and_count_rows
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

MIN_BURST_VIEWS = 30

BURSTS = Table(
    "ip_bursts",
    "ip string, minute_start timestamp_ntz, n_views bigint, n_devices bigint, n_signed_in bigint",
    ("minute_start", "ip"),
)


def start_ip_bursts(
    pages: DataFrame,
    settings: JobSettings,
    min_views: int = MIN_BURST_VIEWS,
    max_lateness: str | None = None,
) -> StreamJob:
    """Start the IP burst detection job on a stream of page records.

    By default, every view is counted regardless of lateness. Setting ``max_lateness`` (e.g.
    ``"1 hour"``) adds a watermark so Spark can evict older windows and drop their late records.
    """
    views_df = parsing.parse_views(pages, ["ip", "uid", "device_id"]).filter("ip != ''")
    minute_start = ntz_to_timestamp(time_bucket_start(col("arrived_at"), 60))
    views_df = views_df.withColumns(
        {"minute": minute_start, "device_id": expr("nullif(device_id, '')")}
    )
    pre_aggregated_df = build_member_and_count_rows(
        views_df,
        ["ip", "minute"],
        "device_id",
        n_views=lit(1),
        n_signed_in=isnotnull("userid"),
    )
    if max_lateness:
        pre_aggregated_df = pre_aggregated_df.withWatermark("minute", max_lateness)
    minute_counts_df = (
        pre_aggregated_df.dropDuplicates()
        .groupBy("ip", "minute")
        .agg(
            F.sum("n_views").alias("n_views"),
            count("device_id").alias("n_devices"),
            F.sum("n_signed_in").alias("n_signed_in"),
        )
        .withColumn("minute_start", timestamp_to_ntz(col("minute")))
    )
    return upsert_changes(
        minute_counts_df.filter(col("n_views") >= min_views), BURSTS, settings
    )


def stream_ip_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_views: int = MIN_BURST_VIEWS,
) -> DataFrame:
    """Stream the page log into alerts for IP addresses with a burst of views in one minute.

    Returns one row per ``ip`` string and minute with at least ``min_views`` views. The device and
    signed-in view counts help distinguish a classroom from a crawler.
    """
    settings = build_backfill_settings(spark, BURSTS.name, output)
    job = start_ip_bursts(
        stream_table(spark, data_dir, "page_log"), settings, min_views
    )
    return job.wait().read(BURSTS)
