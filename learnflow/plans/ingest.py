"""Log parsing, quarantine of invalid records, and ingestion quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftright,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import (
    date_from_timestamp,
    parse_device_time,
    epoch_seconds,
)
from learnflow.operators import parsing
from learnflow.operators.joins import union_with_label
from learnflow.operators.quantiles import percentile
from learnflow.operators.running import sum_before
from learnflow.schemas import (
    EXERCISE_FIELDS,
    EXERCISE_TOPIC,
    PAGE_FIELDS,
    PAGE_TOPIC,
    PLAY_COLUMNS,
    POSITION_KEY,
)
from learnflow.sources.tables import read_attempts, read_table, read_views
from learnflow.state.tables import EXERCISE_QUARANTINE, PAGE_QUARANTINE
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir, materialised

VIDEO_QUARANTINE = Table(
    "video_quarantine",
    "file_name string, line string, reason string, n_copies bigint",
    ("file_name", "line"),
)


def qz_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid exercise records into typed attempts, with their partition and offset.

    IDs are cast to integers; the question, outcome and time keep their raw values. Invalid records
    are handled by ``qz_rejects``.
    """
    return read_attempts(spark, data_dir).select(
        *POSITION_KEY, *EXERCISE_FIELDS, "is_correct"
    )


def qz_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid exercise records and return the quarantine table.

    Each row keeps its partition, offset and raw value for tracing. The reason is ``arity`` if the
    record does not have exactly six fields, otherwise ``bad_int``. Reruns are idempotent.
    """
    rejects = parsing.exercise_rejects(_read_checked_exercises(spark, data_dir))
    return _upsert_quarantine(rejects, EXERCISE_QUARANTINE, output)


def page_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page record that contains a JSON object into a view with seven string fields.

    Missing or null fields become empty strings. Page IDs are not validated at this stage.
    """
    return read_views(spark, data_dir, PAGE_FIELDS).select(*POSITION_KEY, *PAGE_FIELDS)


def page_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine page records that are invalid for the funnel and return the quarantine table.

    The reason is ``blank``, ``malformed_json`` or ``bad_int``. ``bad_int`` records still count as
    views and are flagged by ``counts_for_province``. Reruns are idempotent.
    """
    rejects = parsing.page_rejects(_read_checked_pages(spark, data_dir))
    return _upsert_quarantine(rejects, PAGE_QUARANTINE, output)


def learn_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse valid video log lines into typed plays and quarantine the rest.

    Plays are not deduplicated. The log is parsed once for both outputs.
    """
    columns = (
        *PLAY_COLUMNS,
        "file_name",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
    )
    checked_lines = materialised(
        _read_checked_plays(spark, data_dir).selectExpr(*columns)
    )
    _quarantine_video_lines(checked_lines, output)
    return parsing.filter_valid(checked_lines).select(*PLAY_COLUMNS)


def learn_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid video log lines and return the quarantine table.

    Lines have no offset, so duplicates within a file are stored as one row with a count.
    """
    return _quarantine_video_lines(_read_checked_plays(spark, data_dir), output)


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected records per topic and day, to detect faulty producers.

    Returns one row per ``outcome`` (``ok`` or a rejection reason), with its ``share`` of the
    topic's records that arrived that day.
    """
    outcome_cols = (
        date_from_timestamp("arrived_at").alias("dt"),
        coalesce("reason", lit("ok")).alias("outcome"),
    )
    outcomes_by_topic = {
        EXERCISE_TOPIC: _read_checked_exercises(spark, data_dir).select(*outcome_cols),
        PAGE_TOPIC: _read_checked_pages(spark, data_dir).select(*outcome_cols),
    }
    grouped = union_with_label("topic", outcomes_by_topic).groupBy(
        "topic", "dt", "outcome"
    )
    counts = grouped.agg(count("*").alias("n_records"))
    day_total = F.sum("n_records").over(Window.partitionBy("topic", "dt"))
    return counts.withColumn("share", col("n_records") / day_total)


def resent_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attempts that were delivered more than once and therefore inflate the mastery totals.

    Duplicates match on all six fields, regardless of partition, offset or arrival time. Returns one
    row per duplicate group.
    """
    return (
        read_attempts(spark, data_dir)
        .groupBy(*EXERCISE_FIELDS)
        .agg(
            count("*").alias("n_copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter(col("n_copies") > 1)
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of attempts, to determine how much lateness jobs must allow.

    Returns one row per arrival date with exact delay percentiles in whole seconds. A negative delay
    means the device clock is ahead. Attempts without a valid timestamp count only in ``n_untimed``.
    """
    delay, frequency = col("delay"), col("n")
    answered_at = parse_device_time(col("createtime"))
    delays = read_attempts(spark, data_dir).select(
        date_from_timestamp("arrived_at").alias("dt"),
        (epoch_seconds(col("arrived_at")) - epoch_seconds(answered_at)).alias(
            "measured"
        ),
    )
    histogram = delays.groupBy("dt", or_zero("measured").alias("delay")).agg(
        count("measured").alias("n"), count_if(isnull("measured")).alias("untimed")
    )
    cumulative_counts = sum_before(
        histogram, ["dt"], ["delay"], shiftright(delay, 20), "n"
    )
    return cumulative_counts.groupBy("dt").agg(
        F.sum(frequency).alias("n_timed"),
        F.sum("untimed").alias("n_untimed"),
        or_zero(F.sum(when(delay < 0, frequency))).alias("n_early"),
        or_zero(F.sum(when(delay > 3600, frequency))).alias("n_over_hour"),
        *[
            percentile("delay", percent).alias(f"p{percent}_s")
            for percent in (50, 95, 99)
        ],
        percentile("delay", 100).alias("max_s"),
    )


def _read_checked_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.check_exercises(read_table(spark, data_dir, "qz_log"))


def _read_checked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.check_pages(read_table(spark, data_dir, "page_log"))


def _read_checked_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.check_plays(read_table(spark, data_dir, "course_learn_log"))


def _quarantine_video_lines(checked_lines: DataFrame, output: str | None) -> DataFrame:
    grouped = parsing.filter_rejected(checked_lines).groupBy(
        "file_name", "line", "reason"
    )
    return _upsert_quarantine(
        grouped.agg(count("*").alias("n_copies")), VIDEO_QUARANTINE, output
    )


def _upsert_quarantine(
    rejects: DataFrame, table: Table, output: str | None
) -> DataFrame:
    """Upsert rejected records by key, so reprocessing them creates no duplicates."""
    spark = rejects.sparkSession
    store = Store(spark, resolve_job_dir(spark, "quarantine", output))
    with store.transaction() as txn:
        txn.upsert(table, rejects)
    return store.read(table)
