"""Batch jobs that backfill, incrementally update, audit and version the mastery tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    lit,
    size,
    when,
)

from learnflow.functions.times import date_from_timestamp
from learnflow.operators import parsing
from learnflow.operators.mastery import (
    METRIC_COLUMNS,
    QUESTIONS_PER_POINT,
    has_invalid_rates,
    parse_question_ids,
    compute_mastery_metrics,
    mastery_rates,
)
from learnflow.schemas import EXERCISE_TOPIC, LEARNER_POINT_KEY, MASTERY_GROUP
from learnflow.sources.tables import read_attempts, read_table
from learnflow.state.mastery import update_history, update_mastery
from learnflow.state.offsets import backlog
from learnflow.state.tables import DETAIL, HISTORY, OFFSETS, resume_from
from learnflow.storage.store import Store, Transaction
from learnflow.storage.workspace import resolve_job_dir

# Batch runs stamp rows with the scheduled time rather than wall-clock time, for reproducibility.
DEFAULT_RUN_TIME = "2024-04-01 00:00:00"


def mastery_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
    questions_per_point: int = QUESTIONS_PER_POINT,
) -> DataFrame:
    """Rebuild the detail table from the full exercise log, ignoring stored state.

    Metrics reflect this log alone and can use a different ``questions_per_point``. Returns one row
    per learner and knowledge point, with the lexicographically smallest ``createtime``. Resent
    attempts are not deduplicated.
    """
    metrics = compute_mastery_metrics(
        read_attempts(spark, data_dir), questions_per_point
    )
    store = Store(spark, resolve_job_dir(spark, "mastery_backfill", output))
    with store.transaction() as txn:
        txn.replace(DETAIL, metrics.withColumn("updatetime", lit(run_time)))
    return store.read(DETAIL).drop("updatetime")


def mastery_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the initial load of the history, detail and offset tables from the full exercise log.

    Processing a large log at the streaming rate limit would take days. After this single batch, the
    mastery job can resume from the same tables. Returns the question lists.
    """
    store = Store(spark, resolve_job_dir(spark, "mastery", output))
    with _unread_attempts(store, data_dir) as (txn, attempts):
        update_mastery(txn, attempts, run_time)
    return store.read(HISTORY).select(*LEARNER_POINT_KEY, "questionids", "createtime")


def question_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the mastery consumer group's backlog into the stored question lists.

    Returns the full history table. For each key in the backlog, the list becomes the sorted union
    of its existing and new IDs; all other rows are unchanged. Offsets are committed atomically with
    the table, so reruns are idempotent.
    """
    job_dir = resolve_job_dir(spark, "question_history", output)
    store = resume_from(spark, job_dir, data_dir, HISTORY, OFFSETS)
    with _unread_attempts(store, data_dir) as (txn, attempts):
        update_history(txn, attempts, run_time)
    return store.read(HISTORY).drop("exact_ids")


def mastery_detail_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
    questions_per_point: int = QUESTIONS_PER_POINT,
) -> DataFrame:
    """Merge the mastery consumer group's backlog into the stored mastery totals.

    Use this to catch up in one batch after an outage. Returns the full detail table. Rates are
    recomputed only for keys in the backlog. History and offsets are committed atomically with the
    table, because the next run resumes from them.
    """
    job_dir = resolve_job_dir(spark, "mastery_detail", output)
    store = resume_from(spark, job_dir, data_dir, HISTORY, DETAIL, OFFSETS)
    with _unread_attempts(store, data_dir) as (txn, attempts):
        update_mastery(txn, attempts, run_time, questions_per_point)
    return store.read(DETAIL)


def mastery_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored mastery tables for consistency with each other and the rate formulas.

    Returns one row per key and ``problem``: ``no_detail`` or ``no_history`` if the key is missing
    from one table, ``count_mismatch`` if ``qz_count`` differs from the length of the question list,
    and ``rate_mismatch`` if a rate is inconsistent with the counts.
    """
    history = read_table(spark, data_dir, HISTORY.name).select(
        *LEARNER_POINT_KEY, size(parse_question_ids(col("questionids"))).alias("listed")
    )
    detail = read_table(spark, data_dir, DETAIL.name).select(
        *LEARNER_POINT_KEY,
        "qz_count",
        has_invalid_rates().alias("wrong_rate"),
    )
    problems = array(
        when(isnull("qz_count"), "no_detail"),
        when(isnull("listed"), "no_history"),
        when(col("listed") != col("qz_count"), "count_mismatch"),
        when(col("wrong_rate"), "rate_mismatch"),
    )
    joined = history.join(detail, list(LEARNER_POINT_KEY), "full")
    return joined.select(
        *LEARNER_POINT_KEY, explode(problems).alias("problem")
    ).dropna()


def mastery_daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily SCD Type 2 history of the mastery table for point-in-time lookups.

    Returns one row per learner, knowledge point and arrival date with attempts. Metrics are
    cumulative through ``valid_from`` and apply until ``valid_to`` (exclusive), which is null for
    the current version. Both windows run over daily totals, so each window partition has at most
    one row per calendar day.
    """
    daily_question_counts = (
        read_attempts(spark, data_dir)
        .groupBy(
            *LEARNER_POINT_KEY,
            "questionid",
            date_from_timestamp("arrived_at").alias("valid_from"),
        )
        .agg(count("*").alias("qz_sum"), count_if("is_correct").alias("qz_istrue"))
    )
    first_day = F.min("valid_from").over(
        Window.partitionBy(*LEARNER_POINT_KEY, "questionid")
    )
    count_cols = ("qz_sum", "qz_count", "qz_istrue")
    daily_totals = (
        daily_question_counts.withColumn(
            "qz_count", (col("valid_from") == first_day).cast("int")
        )
        .groupBy(*LEARNER_POINT_KEY, "valid_from")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    window = Window.partitionBy(*LEARNER_POINT_KEY).orderBy("valid_from")
    versions = daily_totals.withColumns(
        {
            "valid_to": lead("valid_from").over(window),
            **{name: F.sum(name).over(window) for name in count_cols},
        }
    )
    return versions.withColumns(mastery_rates()).select(
        *LEARNER_POINT_KEY, "valid_from", "valid_to", *METRIC_COLUMNS
    )


@contextmanager
def _unread_attempts(
    store: Store, data_dir: str
) -> Iterator[tuple[Transaction, DataFrame]]:
    records = read_table(store.spark, data_dir, "qz_log")
    with backlog(store, records, MASTERY_GROUP, EXERCISE_TOPIC) as (
        txn,
        unread_records,
    ):
        yield txn, parsing.parse_attempts(unread_records)
