"""Engagement reports for course videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from learnflow.operators.intervals import to_disjoint_intervals, count_overlaps
from learnflow.schemas import PLAY_COLUMNS
from learnflow.sources.tables import read_plays


def video_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewer counts and watch time by courseware chapter and device type.

    ``wall_ms`` is the wall-clock time spent and ``content_s`` is the duration of video played,
    including rewatched segments. Play events are deduplicated first.
    """
    plays = read_plays(spark, data_dir).select(*PLAY_COLUMNS).distinct()
    return plays.groupBy(
        "edutypeid", "subjectid", "cwareid", "chapterid", "sourcetype"
    ).agg(
        count("*").alias("n_plays"),
        count_distinct("userid").alias("n_viewers"),
        F.sum(col("te") - col("ts")).alias("wall_ms"),
        F.sum(col("pe") - col("ps")).alias("content_s"),
    )


def video_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent viewers per courseware for streaming capacity planning.

    ``peak_ts`` is the time the peak was first reached. Each play covers the half-open interval
    ``[ts, te)``, and a learner with overlapping plays is counted once.
    """
    plays = read_plays(spark, data_dir).withColumnsRenamed({"ts": "start", "te": "end"})
    viewer_counts = count_overlaps(
        to_disjoint_intervals(plays, ["cwareid", "userid"]), ["cwareid"]
    )
    return viewer_counts.groupBy("cwareid").agg(
        F.max("open").alias("peak_viewers"),
        min_by("at", struct(-col("open"), "at")).alias("peak_ts"),
    )


def video_audience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's audience retention curve to show where viewers drop off.

    Returns one row per position ``from_s`` at which ``n_viewers`` changes, with the delta in
    ``change``. A learner who rewatches a segment is counted once.
    """
    video_key = ["cwareid", "videoid"]
    plays = read_plays(spark, data_dir).withColumnsRenamed({"ps": "start", "pe": "end"})
    viewer_counts = count_overlaps(
        to_disjoint_intervals(plays, [*video_key, "userid"]), video_key
    )
    return viewer_counts.withColumnsRenamed({"at": "from_s", "open": "n_viewers"})
