"""Apply a batch of page records to the page and province tables.

These tables have one row per page or province regardless of log size, so each upsert merges the
batch with the full table and overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnflow.operators import funnel, geo
from learnflow.state.tables import PAGES, PROVINCES, TOP_PROVINCES
from learnflow.storage.store import Transaction


def update_pages(txn: Transaction, jumps_df: DataFrame) -> None:
    """Merge ``jumps_df`` into the page totals and recompute funnel rates, even if it is empty."""
    merged_df = funnel.merge_page_totals(jumps_df, txn.read(PAGES))
    txn.replace(PAGES, funnel.with_jump_rates(merged_df))


def update_provinces(
    txn: Transaction, views_df: DataFrame, range_index_df: DataFrame
) -> None:
    """Merge ``views_df`` into the province totals and recompute the top provinces ranking."""
    geolocated_df = geo.locate(views_df, range_index_df)
    txn.replace(
        PROVINCES, geo.merge_province_totals(txn.read(PROVINCES), geolocated_df)
    )
    txn.replace(TOP_PROVINCES, geo.top_provinces(txn.read(PROVINCES)))
