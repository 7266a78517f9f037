"""Streaming sessionisation per device, including open sessions.

Spark's session windows emit a session only after the watermark closes it. This job also exposes
open sessions, and allows arbitrarily late records to extend a session or merge two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from learnflow.functions.times import epoch_micros
from learnflow.operators import parsing
from learnflow.operators.reuse import cached
from learnflow.operators.sessions import SESSION_GAP, merge_sessions, session_fragments
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Snapshot, Table, Transaction
from learnflow.streaming.runner import JobSettings, StreamJob, build_backfill_settings

_JUMP_SCHEMA = "struct<arrived_at timestamp_ntz, partition_id bigint, msg_offset bigint, page_id bigint>"

# Keyed, and therefore sorted, by session end time so that a batch scans only recent sessions.
SESSIONS = Table(
    "page_sessions",
    f"ended_micros bigint, device_id string, first {_JUMP_SCHEMA}, last {_JUMP_SCHEMA}, "
    "n_jumps bigint, converted boolean",
    ("ended_micros", "device_id"),
)


def start_page_sessions(
    pages: DataFrame, settings: JobSettings, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Start the sessionisation job on a stream of page records."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        jumps_df = parsing.parse_jumps(batch_df, ["device_id"])
        with (
            cached(session_fragments(jumps_df, gap)) as fragments_df,
            cached(_lookup_adjacent_sessions(txn, fragments_df, gap)) as adjacent_df,
        ):
            merged_df = merge_sessions(
                fragments_df.unionByName(adjacent_df.drop("ended_micros")), gap
            )
            sessions_df = merged_df.withColumn(
                "ended_micros", epoch_micros(col("last.arrived_at"))
            )
            txn.upsert(SESSIONS, sessions_df, replacing=adjacent_df)

    return StreamJob(pages, process_batch, settings)


def _lookup_adjacent_sessions(
    snapshot: Snapshot, fragments_df: DataFrame, gap: timedelta
) -> DataFrame:
    if not snapshot.has(SESSIONS):
        return snapshot.read(SESSIONS)
    time_bounds_df = fragments_df.groupBy("device_id").agg(
        (F.min("first.arrived_at") - lit(gap)).alias("earliest"),
        (F.max("last.arrived_at") + lit(gap)).alias("latest"),
    )
    (cutoff_micros,) = time_bounds_df.agg(epoch_micros(F.min("earliest"))).first()
    recent_df = snapshot.read(SESSIONS).filter(col("ended_micros") >= cutoff_micros)
    adjacent_df = recent_df.join(time_bounds_df, "device_id").filter(
        "last.arrived_at >= earliest AND first.arrived_at <= latest"
    )
    return adjacent_df.drop("earliest", "latest")


def build_session_overview(snapshot: Snapshot) -> DataFrame:
    """Return each session's start and end times, page jump count, and entry and exit pages."""
    return snapshot.read(SESSIONS).select(
        "device_id",
        col("first.arrived_at").alias("started_at"),
        col("last.arrived_at").alias("ended_at"),
        "n_jumps",
        col("first.page_id").alias("entry_page_id"),
        col("last.page_id").alias("exit_page_id"),
    )


def stream_page_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page log into sessions per device, including open sessions.

    An inactivity gap of over 30 minutes starts a new session. Page jumps without a device ID are
    excluded.
    """
    settings = build_backfill_settings(spark, SESSIONS.name, output)
    job = start_page_sessions(stream_table(spark, data_dir, "page_log"), settings)
    return build_session_overview(job.wait().snapshot())
