"""Jobs that commit and inspect consumer group offsets. None of them parses message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import time_bucket_start
from learnflow.operators.intervals import find_gaps
from learnflow.operators.joins import broadcast_if_small, union_with_label
from learnflow.operators.offsets import advance_offsets
from learnflow.schemas import (
    EXERCISE_TOPIC,
    LANDING_GROUP,
    MASTERY_GROUP,
    OFFSET_KEY,
    PAGE_GROUP,
    PAGE_TOPIC,
    TOPIC_TABLES,
)
from learnflow.sources.tables import read_records, read_table
from learnflow.state.tables import OFFSETS, resume_from
from learnflow.storage.workspace import resolve_job_dir
from learnflow.streaming.runner import BATCH_SECONDS

# The consumer groups that read each topic.
CONSUMER_GROUPS_BY_TOPIC = {
    EXERCISE_TOPIC: [MASTERY_GROUP, LANDING_GROUP],
    PAGE_TOPIC: [PAGE_GROUP, LANDING_GROUP],
}

_PARTITION_KEY = ["topic", "partition_id"]


def offset_commit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Commit the end offsets for every job's consumer group and return the offset table.

    A partition's end offset is its last record's offset plus one, whether or not that record is
    valid. Offsets never move backwards, and rows for other groups are unchanged.
    """
    end_offsets = {
        topic: read_table(spark, data_dir, TOPIC_TABLES[topic])
        .groupBy("partition_id")
        .agg((F.max("msg_offset") + 1).alias("until_offset"))
        .withColumn("groupid", explode(lit(groups)))
        for topic, groups in CONSUMER_GROUPS_BY_TOPIC.items()
    }
    store = resume_from(
        spark, resolve_job_dir(spark, "offsets", output), data_dir, OFFSETS
    )
    with store.transaction() as txn:
        txn.replace(
            OFFSETS,
            advance_offsets(txn.read(OFFSETS), union_with_label("topic", end_offsets)),
        )
    return store.read(OFFSETS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's resume offset and lag, for review before a restart.

    Returns one row per group, topic and partition. ``status`` is ``empty`` if there are no records,
    ``fresh`` if there is no committed offset, ``expired`` or ``ahead`` if that offset is below or
    above the available range, and ``ok`` otherwise.
    """
    records = read_records(spark, data_dir)
    committed = read_table(spark, data_dir, OFFSETS.name).filter(
        col("topic").isin(*TOPIC_TABLES)
    )
    until_offset = col("until_offset")
    first_offset = col("first_offset")
    end_offset = col("end_offset")
    record_stats = struct(
        count("*").alias("records"), F.min("arrived_at").alias("oldest")
    )

    partition_stats = records.groupBy(_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        record_stats.alias("whole"),
    )
    group_lag = (
        records.join(broadcast_if_small(committed), _PARTITION_KEY)
        .filter(col("msg_offset") >= until_offset)
        .groupBy(*OFFSET_KEY)
        .agg(record_stats.alias("rest"))
    )
    subscriptions = (
        committed.select("groupid", "topic").distinct().join(partition_stats, "topic")
    )
    positions = subscriptions.join(committed, list(OFFSET_KEY), "full")
    unread_stats = when(until_offset.isNull(), col("whole")).otherwise(col("rest"))
    status = (
        when(end_offset.isNull(), "empty")
        .when(until_offset.isNull(), "fresh")
        .when(until_offset < first_offset, "expired")
        .when(until_offset > end_offset, "ahead")
        .otherwise("ok")
    )
    return positions.join(group_lag, list(OFFSET_KEY), "left").select(
        *OFFSET_KEY,
        coalesce(until_offset, first_offset).alias("start_offset"),
        end_offset,
        or_zero(unread_stats["records"]).alias("n_unread"),
        unread_stats["oldest"].alias("oldest_unread"),
        status.alias("status"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, to trace lost records.

    Returns one row per gap between two records, with inclusive bounds.
    """
    gaps = find_gaps(read_records(spark, data_dir), _PARTITION_KEY, "msg_offset")
    return gaps.withColumn("n_missing", col("last_missing") - col("first_missing") + 1)


def partition_load(
    spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Report traffic skew across each topic's partitions, to help choose a rate limit.

    Returns each partition's record count, bytes, ``share`` of the topic and peak record count per
    batch interval. A rate limit below that peak causes consumer lag on the partition.
    """
    batch_start = time_bucket_start(col("arrived_at"), batch_seconds).alias(
        "batch_start"
    )
    batch_stats = (
        read_records(spark, data_dir)
        .groupBy(*_PARTITION_KEY, batch_start)
        .agg(
            count("*").alias("records"), F.sum(octet_length("msg_value")).alias("bytes")
        )
    )
    partition_stats = batch_stats.groupBy(_PARTITION_KEY).agg(
        F.sum("records").alias("n_records"),
        or_zero(F.sum("bytes")).alias("n_bytes"),
        F.max("records").alias("peak_records"),
        min_by("batch_start", struct(-col("records"), "batch_start")).alias(
            "peak_start"
        ),
    )
    topic_total = F.sum("n_records").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("share", col("n_records") / topic_total)
