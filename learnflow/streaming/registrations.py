"""Streaming job that maintains daily and cumulative counts of new accounts per app.

Spark's state store holds each account's earliest sign-up to distinguish new accounts from existing
ones. The accounts table is read only in batches where a late sign-up reassigns an account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import date_from_timestamp
from learnflow.operators import parsing
from learnflow.operators.registrations import SIGN_UP_COLUMNS
from learnflow.schemas import POSITION_KEY, REGISTRATION_GROUP
from learnflow.sources.topics import Topic
from learnflow.state.tables import REGISTRATION_QUARANTINE
from learnflow.storage.store import Snapshot, Table, Transaction
from learnflow.streaming.runner import JobSettings, StreamJob, consume_with_state

ACCOUNTS = Table(
    "accounts",
    "userid bigint, signed_up_at timestamp_ntz, app_id string, channel string",
    ("userid",),
)
DAILY_ACCOUNTS = Table(
    "daily_accounts",
    "app_id string, dt date, n_new bigint, n_total bigint",
    ("app_id", "dt"),
)


def start_registrations(
    spark: SparkSession,
    topic: Topic,
    settings: JobSettings,
    group: str = REGISTRATION_GROUP,
) -> StreamJob:
    """Start a job that counts each userid once, by the app and date of its earliest sign-up.

    Late data is never dropped: a sign-up that predates the stored one reassigns the account.
    """
    return consume_with_state(
        spark,
        topic,
        group,
        settings,
        _load_initial_state,
        _track_account_changes,
        _write,
    )


def _load_initial_state(tables: Snapshot) -> DataFrame:
    return tables.read(ACCOUNTS).selectExpr("*", "0L AS stamp")


def _track_account_changes(records: DataFrame, seed: DataFrame) -> DataFrame:
    """Emit new accounts, reassigned accounts (``has_moved``) and new rejects in update mode.

    Each sign-up is tagged with its batch timestamp in ``stamp``, so an account has changed if its
    earliest sign-up has the current batch's timestamp.
    """
    batch_ts = unix_micros(current_timestamp())
    reject = when(isnotnull("reason"), struct(*POSITION_KEY, "reason", "msg_value"))
    return (
        parsing.check_sign_ups(records)
        .select(
            "userid", *SIGN_UP_COLUMNS, batch_ts.alias("stamp"), reject.alias("reject")
        )
        .unionByName(seed, allowMissingColumns=True)
        .groupBy("userid", "reject")
        .agg(
            F.min(struct(*SIGN_UP_COLUMNS, "stamp")).alias("earliest"),
            (F.min("stamp") != F.max("stamp")).alias("has_moved"),
        )
        .filter(col("earliest.stamp") == batch_ts)
        .select("userid", "earliest.*", "has_moved", "reject")
    )


def _write(change: Transaction, rows: DataFrame) -> None:
    accounts = rows.filter("reject IS NULL")
    deltas = accounts.selectExpr("app_id", "signed_up_at", "1 AS step")
    reassigned_ids = accounts.filter("has_moved").select("userid")
    if not reassigned_ids.isEmpty():
        retractions = change.lookup(ACCOUNTS, reassigned_ids).selectExpr(
            "app_id", "signed_up_at", "-1 AS step"
        )
        deltas = deltas.union(retractions)
    _update_daily_counts(change, deltas)
    change.upsert(ACCOUNTS, accounts)
    change.upsert(
        REGISTRATION_QUARANTINE, rows.filter("reject IS NOT NULL").select("reject.*")
    )


def _update_daily_counts(change: Transaction, deltas: DataFrame) -> None:
    """Apply deltas to the counts. With only one row per app and day, the table is overwritten."""
    table = change.tables.get(DAILY_ACCOUNTS.name, DAILY_ACCOUNTS)
    join_keys = list(DAILY_ACCOUNTS.key)
    by_app_and_day = deltas.groupBy(
        "app_id", date_from_timestamp("signed_up_at").alias("dt")
    )
    daily_deltas = by_app_and_day.agg(F.sum("step").alias("_gain"))
    counts = (
        change.read(table)
        .join(daily_deltas, join_keys, "full")
        .withColumn("n_new", or_zero("n_new") + or_zero("_gain"))
        .filter("n_new > 0")
        .withColumn(
            "n_total", F.sum("n_new").over(Window.partitionBy("app_id").orderBy("dt"))
        )
    )
    change.replace(table, counts)
