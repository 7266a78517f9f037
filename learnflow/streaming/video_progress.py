"""Track watch progress per learner and video, counting rewatched segments once."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from learnflow.operators import parsing
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.keyed_state import Items, reduce_state_by_key
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

_PROGRESS_KEY = ("userid", "cwareid", "videoid")
_PROGRESS_KEY_COLUMNS = "userid bigint, cwareid bigint, videoid bigint"

PROGRESS = Table(
    "video_progress",
    f"{_PROGRESS_KEY_COLUMNS}, covered_s bigint, n_stretches bigint, furthest_s bigint, last_te bigint",
    _PROGRESS_KEY,
)


def start_video_progress(
    lines: DataFrame, settings: JobSettings, line: str = "line"
) -> StreamJob:
    """Start the progress job on a stream with video log lines in the column named by ``line``."""

    def merge_intervals(intervals: Items) -> Items:
        """Merge overlapping or adjacent intervals, keeping the maximum end position and time."""
        merged: Items = []
        for interval in sorted(intervals, key=itemgetter("ps")):
            if merged and interval["ps"] <= merged[-1]["pe"]:
                merged[-1] |= {
                    key: max(interval[key], merged[-1][key]) for key in ("pe", "te")
                }
            else:
                merged.append(interval)
        return merged

    plays = parsing.parse_plays(lines, line)
    progress = reduce_state_by_key(
        plays, _PROGRESS_KEY, struct("ps", "pe", "te"), merge_intervals
    ).selectExpr(
        *_PROGRESS_KEY,
        "aggregate(items, 0L, (total, stretch) -> total + stretch.pe - stretch.ps) AS covered_s",
        "size(filter(items, stretch -> stretch.ps < stretch.pe)) AS n_stretches",
        "array_max(items.pe) AS furthest_s",
        "array_max(items.te) AS last_te",
    )
    return upsert_changes(progress, PROGRESS, settings)


def stream_video_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the video log and return watch progress per learner and video.

    ``covered_s`` is the total duration played at least once, across ``n_stretches`` disjoint
    intervals. ``furthest_s`` is the maximum playback position and ``last_te`` is the latest
    playback end time.
    """
    settings = build_backfill_settings(spark, PROGRESS.name, output)
    job = start_video_progress(
        stream_table(spark, data_dir, "course_learn_log"), settings
    )
    return job.wait().read(PROGRESS)
