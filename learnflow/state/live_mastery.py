"""Stateful streaming aggregation of mastery totals, so batches never read the stored tables.

Stored rows are fed into the aggregation once, as a *seed* with the same schema as attempts.
Spark's state store then looks up only the keys in each batch and emits their updated totals.
Rejected records pass through under their own grouping keys, so each line is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode_outer,
    isnull,
    lit,
    lpad,
    size,
    sort_array,
    struct,
    substr,
    unix_micros,
    when,
)

from learnflow.operators import mastery, parsing
from learnflow.schemas import LEARNER_POINT_KEY, POSITION_KEY
from learnflow.session import run_concurrently
from learnflow.state.tables import DETAIL, EXERCISE_QUARANTINE, HISTORY
from learnflow.storage.store import Snapshot, Transaction

_STAMP_DIGITS = 20


def seed_rows(tables: Snapshot) -> DataFrame:
    """Build the initial aggregation state from the stored history and detail tables.

    The seed is written and read back, so ``questionid`` stays an array until ``running_totals``.
    """
    history_df = tables.read(HISTORY).select(
        *LEARNER_POINT_KEY,
        mastery.stored_question_ids().alias("questionid"),
        col("createtime").alias("known_since"),
    )
    detail_df = tables.read(DETAIL).select(
        *LEARNER_POINT_KEY,
        "qz_sum",
        "qz_istrue",
        col("createtime").alias("detail_since"),
    )
    return history_df.unionByName(detail_df, allowMissingColumns=True)


def running_totals(records: DataFrame, seed: DataFrame) -> DataFrame:
    """Aggregate totals per key. Update mode emits keys with new attempts and each new ``reject``."""
    is_attempt = isnull("reason")
    batch_ts = lpad(unix_micros(current_timestamp()).cast("string"), _STAMP_DIGITS, "0")
    updates_df = parsing.check_exercises(records).select(
        *LEARNER_POINT_KEY,
        when(~is_attempt, struct(*POSITION_KEY, "reason", "msg_value")).alias("reject"),
        "questionid",
        lit(1).cast("bigint").alias("qz_sum"),
        col("is_correct").cast("bigint").alias("qz_istrue"),
        batch_ts.alias("stamp"),
        "createtime",
    )
    exploded_seed_df = seed.withColumn("questionid", explode_outer("questionid"))
    totals_df = (
        updates_df.unionByName(exploded_seed_df, allowMissingColumns=True)
        .groupBy(*LEARNER_POINT_KEY, "reject")
        .agg(
            *[F.sum(name).alias(name) for name in ("qz_sum", "qz_istrue")],
            *[
                F.max(name).alias(name)
                for name in ("known_since", "detail_since", "stamp")
            ],
            collect_set("questionid").alias("questions"),
            F.min(concat("stamp", "createtime")).alias("first"),
        )
    )
    # ``first`` is the minimum createtime in the key's first batch, prefixed by the batch timestamp.
    createtime = substr("first", lit(_STAMP_DIGITS + 1))
    seen_in_earlier_batch = ~col("first").startswith(col("stamp"))
    known_since = coalesce("known_since", when(seen_in_earlier_batch, createtime))
    return totals_df.filter("stamp IS NOT NULL").select(
        *[*LEARNER_POINT_KEY, "reject", "qz_sum", "qz_istrue", "detail_since"],
        sort_array("questions").alias("questions"),
        createtime.alias("createtime"),
        known_since.alias("known_since"),
    )


def write_totals(
    txn: Transaction, batch_df: DataFrame, now: str, questions_per_point: int
) -> None:
    """Upsert one batch of ``running_totals`` into the history, detail and quarantine tables."""
    totals_df = batch_df.filter("reject IS NULL")
    detail_df = totals_df.withColumns(
        {
            "qz_count": size("questions"),
            "createtime": coalesce("detail_since", "createtime"),
            "updatetime": lit(now),
        }
    )
    rejected_df = batch_df.filter("reject IS NOT NULL").select("reject.*")
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(HISTORY, mastery.build_history_rows(totals_df, now)),
        lambda: txn.upsert(
            DETAIL, detail_df.withColumns(mastery.mastery_rates(questions_per_point))
        ),
        lambda: txn.upsert(EXERCISE_QUARANTINE, rejected_df),
    )
