"""Match course page views to the learner's first exercise attempt within 30 minutes.

A stream-stream join would pair every view with every attempt in the window, which is quadratic for
a shared account, and could emit unmatched views only after the watermark passes. This job writes
each view immediately and updates it when an earlier matching attempt is read.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, least, lit, when

from learnflow.functions.times import epoch_micros, time_bucket_index
from learnflow.operators import parsing
from learnflow.operators.asof import asof_join
from learnflow.operators.funnel import COURSE_PAGE
from learnflow.operators.joins import union_with_label
from learnflow.operators.reuse import cached
from learnflow.schemas import POSITION_KEY
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table, Transaction
from learnflow.streaming.runner import JobSettings, StreamJob, build_backfill_settings

ATTRIBUTION_WINDOW = timedelta(minutes=30)

# ``slot`` is a time bucket one attribution window wide, so a match is in the same or next slot.
COURSE_VIEWS = Table(
    "course_views",
    "slot bigint, partition_id bigint, msg_offset bigint, userid bigint, "
    "viewed_at timestamp_ntz, first_attempt_at timestamp_ntz",
    ("slot", "userid", *POSITION_KEY),
)
ATTEMPT_TIMES = Table(
    "attempt_times",
    "slot bigint, userid bigint, arrived_at timestamp_ntz",
    ("slot", "userid", "arrived_at"),
)


def start_view_to_attempt(
    pages: DataFrame,
    exercises: DataFrame,
    settings: JobSettings,
    max_lateness: str | None = None,
) -> StreamJob:
    """Start the attribution job on streams of page records and exercise records.

    By default, late views are always matched. If ``max_lateness`` is set (e.g. ``"1 hour"``),
    stored attempts expire once they are that much older than the latest view.
    """
    transitions = parsing.filter_signed_in(parsing.parse_jumps(pages, ["uid"]))
    views = transitions.filter(col("page_id") == COURSE_PAGE).select(
        "userid", "arrived_at", *POSITION_KEY
    )
    attempts = parsing.parse_attempts(exercises).select("userid", "arrived_at")
    events = union_with_label("kind", {"view": views, "attempt": attempts})
    bucketed_events = events.withColumn("slot", _get_time_slot(col("arrived_at")))
    return StreamJob(bucketed_events, partial(_match_batch, max_lateness), settings)


def _get_time_slot(timestamp: Column) -> Column:
    return time_bucket_index(timestamp, int(ATTRIBUTION_WINDOW.total_seconds()))


def _match_batch(
    max_lateness: str | None, change: Transaction, events: DataFrame
) -> None:
    with cached(events):
        attempts = events.filter("kind = 'attempt'").select(*ATTEMPT_TIMES.key)
        views = events.filter("kind = 'view'").withColumnRenamed(
            "arrived_at", "viewed_at"
        )
        stored_views = change.lookup(COURSE_VIEWS, _slots(attempts, neighbour=-1))
        stored_attempts = change.lookup(ATTEMPT_TIMES, _slots(views, neighbour=1))
        matched = _with_next_attempt(
            views.unionByName(stored_views, allowMissingColumns=True),
            attempts.unionByName(stored_attempts),
        )
        earliest_attempt = least("first_attempt_at", "next_attempt_at")
        changed = matched.filter(
            isnotnull("kind") | ~earliest_attempt.eqNullSafe(col("first_attempt_at"))
        )
        change.upsert(
            COURSE_VIEWS, changed.withColumn("first_attempt_at", earliest_attempt)
        )
        expired = None
        if max_lateness:
            cutoff = F.max("viewed_at") - lit(max_lateness).cast("interval")
            (cutoff_slot,) = views.agg(_get_time_slot(cutoff)).first()
            expired = change.read(ATTEMPT_TIMES).filter(col("slot") < cutoff_slot)
        change.upsert(ATTEMPT_TIMES, attempts.distinct(), replacing=expired)


def _slots(events: DataFrame, neighbour: int) -> DataFrame:
    slots = array("slot", col("slot") + neighbour)
    return events.select(explode(slots).alias("slot"), "userid")


def _with_next_attempt(views: DataFrame, attempts: DataFrame) -> DataFrame:
    arrived_at = col("arrived_at")
    viewed_at = col("viewed_at")
    attempt_at = col("match")
    matched = asof_join(
        views.withColumn("at", -epoch_micros(viewed_at)),
        attempts.withColumns({"at": -epoch_micros(arrived_at), "match": arrived_at}),
        ["userid"],
    )
    return matched.withColumn(
        "next_attempt_at",
        when(attempt_at <= viewed_at + lit(ATTRIBUTION_WINDOW), attempt_at),
    )


def stream_view_to_attempt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page and exercise logs and return the first attempt after each course page view.

    Returns one row per signed-in page transition on the course page. ``first_attempt_at`` is null
    unless an attempt by the same learner arrives within 30 minutes (both bounds inclusive).
    """
    job = start_view_to_attempt(
        stream_table(spark, data_dir, "page_log"),
        stream_table(spark, data_dir, "qz_log"),
        build_backfill_settings(spark, COURSE_VIEWS.name, output),
    )
    return job.wait().read(COURSE_VIEWS).drop("slot")
