"""In-place repair of stored mastery rows whose source logs are no longer available."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size, struct, when

from learnflow.operators.mastery import (
    has_invalid_rates,
    mastery_rates,
    stored_question_ids,
)
from learnflow.plans.mastery import DEFAULT_RUN_TIME
from learnflow.schemas import LEARNER_POINT_KEY, LEARNER_POINT_DDL
from learnflow.session import run_concurrently
from learnflow.sources.tables import table_path
from learnflow.state.tables import DETAIL, HISTORY, resume_from
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir, materialised

_REPAIRED_COLUMNS = ("qz_count", "correct_rate", "mastery_rate", "updatetime")
_REPAIR_VALUES_TYPE = "struct<qz_count bigint, correct_rate double, mastery_rate double, updatetime string>"

REPAIRS = Table(
    "mastery_repairs",
    f"{LEARNER_POINT_DDL}, repaired_at string, old {_REPAIR_VALUES_TYPE}, new {_REPAIR_VALUES_TYPE}",
    (*LEARNER_POINT_KEY, "repaired_at"),
)
OPEN_PROBLEMS = Table(
    "open_problems", f"{LEARNER_POINT_DDL}, outcome string", LEARNER_POINT_KEY
)


def repair_mastery(store: Store, run_time: str) -> DataFrame:
    """Recompute counts and rates for detail rows inconsistent with their history or the formulas.

    Returns the detail table with each row's ``outcome``: ``kept``, ``repaired``, or
    ``unrepairable`` if it has no attempts. Old and new values are upserted into ``REPAIRS``.
    Unrepairable rows and history keys with no detail row are written to ``OPEN_PROBLEMS``.
    """
    join_keys = list(LEARNER_POINT_KEY)
    with store.transaction() as txn:
        table = txn.tables.get(DETAIL.name, DETAIL)
        history = txn.read(HISTORY).select(
            *join_keys, size(stored_question_ids()).alias("listed")
        )
        detail = txn.read(table).select(*DETAIL.schema.names, struct("*").alias("row"))
        outcome = (
            when(isnull("row"), "no_detail")
            .when(col("qz_sum") <= 0, "unrepairable")
            .when((col("listed") != col("qz_count")) | has_invalid_rates(), "repaired")
            .otherwise("kept")
        )
        classified = materialised(
            detail.join(history, join_keys, "full").withColumn("outcome", outcome)
        )
        repaired = (
            classified.filter("outcome = 'repaired'")
            .withColumns(
                {"old": struct(*_REPAIRED_COLUMNS), "repaired_at": lit(run_time)}
            )
            .withColumns(
                {
                    "qz_count": coalesce("listed", "qz_count"),
                    "updatetime": lit(run_time),
                }
            )
            .withColumns(mastery_rates())
            .withColumn("new", struct(*_REPAIRED_COLUMNS))
        )
        unchanged_cols = [
            f"row.`{name}`"
            for name in table.schema.names
            if name not in _REPAIRED_COLUMNS
        ]
        unresolved = classified.filter("outcome IN ('no_detail', 'unrepairable')")
        run_concurrently(
            store.spark,
            lambda: txn.upsert(
                table, repaired.select(*unchanged_cols, *_REPAIRED_COLUMNS)
            ),
            lambda: txn.upsert(REPAIRS, repaired),
            lambda: txn.replace(OPEN_PROBLEMS, unresolved),
        )
    flagged = classified.filter("outcome != 'kept'").select(*join_keys, "outcome")
    return (
        store.read(DETAIL).join(flagged, join_keys, "left").fillna({"outcome": "kept"})
    )


def mastery_repair_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Repair stored mastery rows that fail the audit and return all rows with their outcome.

    Attempt counts, ``createtime``, the history and any extra table columns are preserved. The
    repair is idempotent: a rerun finds nothing to repair.
    """
    detail_ddl = spark.read.parquet(table_path(data_dir, DETAIL.name)).schema.toDDL()
    job_dir = resolve_job_dir(spark, "mastery_repair", output)
    store = resume_from(
        spark, job_dir, data_dir, HISTORY, replace(DETAIL, ddl=detail_ddl)
    )
    return repair_mastery(store, run_time)
