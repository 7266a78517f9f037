"""Apply a batch of exercise records to the history and detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnflow.operators import mastery
from learnflow.operators.reuse import cached
from learnflow.schemas import LEARNER_POINT_KEY
from learnflow.session import run_concurrently
from learnflow.state.tables import DETAIL, HISTORY
from learnflow.storage.store import Snapshot, Table, Transaction


def update_history(txn: Transaction, attempts_df: DataFrame, now: str) -> None:
    """Merge the question IDs in ``attempts_df`` into each learner's history."""
    with cached(mastery.batch_totals(attempts_df)) as totals_df:
        merged_df = mastery.with_history(
            totals_df, _read_stored_rows(txn, HISTORY, totals_df)
        )
        txn.upsert(HISTORY, mastery.build_history_rows(merged_df, now))


def update_mastery(
    txn: Transaction,
    attempts_df: DataFrame,
    now: str,
    questions_per_point: int = mastery.QUESTIONS_PER_POINT,
) -> None:
    """Merge ``attempts_df`` into the history and detail tables, upserting only affected keys."""
    with (
        cached(mastery.batch_totals(attempts_df)) as totals_df,
        cached(
            mastery.with_history(totals_df, _read_stored_rows(txn, HISTORY, totals_df))
        ) as merged_df,
    ):

        def write_history() -> None:
            txn.upsert(HISTORY, mastery.build_history_rows(merged_df, now))

        def write_detail() -> None:
            stored_df = _read_stored_rows(txn, DETAIL, totals_df)
            txn.upsert(
                DETAIL,
                mastery.build_detail_rows(
                    merged_df, stored_df, now, questions_per_point
                ),
            )

        run_concurrently(txn.spark, write_history, write_detail)


def _read_stored_rows(
    snapshot: Snapshot, table: Table, totals_df: DataFrame
) -> DataFrame:
    return snapshot.covering(table, totals_df.select(*LEARNER_POINT_KEY))
