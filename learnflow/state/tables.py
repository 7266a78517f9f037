"""Definitions of the tables maintained by the mastery, page and landing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from learnflow.schemas import INPUT_TABLES, LEARNER_POINT_KEY, OFFSET_KEY, POSITION_KEY
from learnflow.sources.tables import table_path
from learnflow.storage.store import Store, Table

_REJECT_DDL = "partition_id bigint, msg_offset bigint, reason string, msg_value string"

HISTORY = Table(
    "qz_point_history",
    f"{INPUT_TABLES['qz_point_history']}, exact_ids array<string>",
    LEARNER_POINT_KEY,
)
DETAIL = Table("qz_point_detail", INPUT_TABLES["qz_point_detail"], LEARNER_POINT_KEY)
PAGES = Table("page_jump_rate", INPUT_TABLES["page_jump_rate"], ("page_id",))
PROVINCES = Table(
    "tmp_city_num_detail", INPUT_TABLES["tmp_city_num_detail"], ("province",)
)
TOP_PROVINCES = Table(
    "top_city_num", "place int, province string, num bigint", ("place",)
)
OFFSETS = Table("offset_manager", INPUT_TABLES["offset_manager"], OFFSET_KEY)
# OFFSETS plus the applied record count and the offset it starts from; both null for imported rows.
COUNTED_OFFSETS = Table(
    OFFSETS.name, f"{OFFSETS.ddl}, counted_from bigint, n_applied bigint", OFFSET_KEY
)
START_OFFSETS = Table("start_offsets", OFFSETS.ddl, OFFSET_KEY)
EXERCISE_QUARANTINE = Table("qz_quarantine", _REJECT_DDL, POSITION_KEY)
REGISTRATION_QUARANTINE = Table("register_quarantine", _REJECT_DDL, POSITION_KEY)
PAGE_QUARANTINE = Table(
    "page_quarantine", f"{_REJECT_DDL}, counts_for_province boolean", POSITION_KEY
)


def resume_from(
    spark: SparkSession, store_dir: str, data_dir: str, *tables: Table
) -> Store:
    """Open a job's store, initialising any missing ``tables`` from ``data_dir``."""
    store = Store(spark, store_dir)
    missing_tables = [table for table in tables if not store.snapshot().has(table)]
    if missing_tables:
        with store.transaction() as txn:
            for table in missing_tables:
                txn.adopt(table, table_path(data_dir, table.name))
    return store
