"""Bootstrap the state tables from the school's SQL database and sync updates back to it.

The job's store remains the source of truth. The database receives each batch's rows as absolute
totals, never as increments, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnflow.operators.offsets import filter_offsets
from learnflow.sources.database import Database, Upsert
from learnflow.state.tables import (
    DETAIL,
    HISTORY,
    OFFSETS,
    PAGES,
    PROVINCES,
    TOP_PROVINCES,
)
from learnflow.storage.store import Store, Table, Transaction

# Maps offset table columns to their names in the database.
_OFFSET_COLUMNS = {"partition_id": "partition", "until_offset": "untilOffset"}


def import_tables(store: Store, database: Database, *tables: Table) -> None:
    """Initialise any ``tables`` missing from the store by copying them from the database."""
    missing_tables = [table for table in tables if not store.snapshot().has(table)]
    if missing_tables:
        with store.transaction() as txn:
            for table in missing_tables:
                source_df = _read(store.spark, database, table)
                txn.upsert(
                    table,
                    txn.read(table).unionByName(source_df, allowMissingColumns=True),
                )


def mirror_batch(txn: Transaction, database: Database, group: str, topic: str) -> None:
    """Upsert a batch's output rows and its offsets into the database in a single transaction."""
    upserts = [
        Upsert(table.name, txn.last_written(table), table.key)
        for table in (HISTORY, DETAIL, PAGES, PROVINCES)
        if txn.has_written(table)
    ]
    if txn.has_written(TOP_PROVINCES):
        upserts.append(Upsert(TOP_PROVINCES.name, txn.read(TOP_PROVINCES), key=()))
    offsets_df = filter_offsets(txn.read(OFFSETS), group, topic).withColumnsRenamed(
        _OFFSET_COLUMNS
    )
    key_cols = [_OFFSET_COLUMNS.get(name, name) for name in OFFSETS.key]
    database.apply(txn.spark, [*upserts, Upsert(OFFSETS.name, offsets_df, key_cols)])


def _read(spark: SparkSession, database: Database, table: Table) -> DataFrame:
    df = database.read(spark, table.name, "userid" if "userid" in table.key else None)
    return df.withColumnsRenamed(
        {db_col: store_col for store_col, db_col in _OFFSET_COLUMNS.items()}
    )
