"""Top three provinces by page views over a one-hour window that slides every 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from learnflow.functions.times import ntz_to_timestamp, timestamp_to_ntz
from learnflow.operators import geo, parsing
from learnflow.operators.ranking import top_per_group
from learnflow.operators.reuse import cached
from learnflow.sources.tables import read_table
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table, Transaction
from learnflow.streaming.runner import JobSettings, StreamJob, build_backfill_settings

WINDOW, SLIDE = "60 minutes", "15 minutes"

WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp_ntz, province string, num bigint",
    ("window_start", "province"),
)
RANKINGS = Table(
    "sliding_top_provinces",
    "window_start timestamp_ntz, place int, province string, num bigint",
    ("window_start", "place"),
)


def start_sliding_provinces(
    pages: DataFrame,
    ip_ranges: DataFrame,
    settings: JobSettings,
    max_lateness: str | None = None,
) -> StreamJob:
    """Start the province ranking job on a stream of page records.

    By default, late views are always counted. Setting ``max_lateness`` (e.g. ``"1 hour"``) adds a
    watermark, which lets Spark evict old window state and drop late data.
    """
    views = geo.locate(
        parsing.parse_views(pages, ["ip"]), geo.index_ranges(ip_ranges, kept=True)
    )
    views = views.select(ntz_to_timestamp(col("arrived_at")).alias("time"), "province")
    if max_lateness:
        views = views.withWatermark("time", max_lateness)
    counts = (
        views.groupBy(window("time", WINDOW, SLIDE), "province")
        .agg(count("*").alias("num"))
        .select(
            timestamp_to_ntz(col("window.start")).alias("window_start"),
            "province",
            "num",
        )
    )
    return StreamJob(counts, _rank_changed_windows, settings, output_mode="update")


def _rank_changed_windows(change: Transaction, counts: DataFrame) -> None:
    # Counts only increase, so the upsert overwrites every previous rank and leaves no stale rows.
    with cached(counts):
        change.upsert(WINDOW_COUNTS, counts)
        window_counts = change.lookup(WINDOW_COUNTS, counts.select("window_start"))
        ranked = top_per_group(
            window_counts, ["window_start"], geo.busiest_first(), geo.TOP_PROVINCES
        )
        change.upsert(RANKINGS, ranked)


def stream_province_sliding_top3(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page log and return the top three provinces by views per one-hour sliding window.

    Windows use arrival time and start every 15 minutes. A window is re-ranked whenever one of its
    counts changes; ties are broken by province name in ascending order.
    """
    job = start_sliding_provinces(
        stream_table(spark, data_dir, "page_log"),
        read_table(spark, data_dir, "ip_range"),
        build_backfill_settings(spark, RANKINGS.name, output),
    )
    return job.wait().read(RANKINGS)
