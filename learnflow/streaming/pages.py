"""Streaming job that maintains page and province totals, funnel rates and the top 3 provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from learnflow.operators import geo, parsing
from learnflow.operators.joins import union_with_label
from learnflow.operators.reuse import cached
from learnflow.schemas import PAGE_GROUP, PAGE_TOPIC, ROUTE_FIELDS
from learnflow.session import run_concurrently
from learnflow.sources.tables import read_table
from learnflow.sources.topics import Topic, table_topic
from learnflow.state.pages import update_pages, update_provinces
from learnflow.state.tables import (
    OFFSETS,
    PAGE_QUARANTINE,
    PAGES,
    PROVINCES,
    TOP_PROVINCES,
    resume_from,
)
from learnflow.storage.store import Snapshot, Transaction
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    consume,
)

STORED_TABLES = (PAGES, PROVINCES, OFFSETS)


def start_pages(
    spark: SparkSession,
    topic: Topic,
    ip_ranges: DataFrame,
    settings: JobSettings,
    group: str = PAGE_GROUP,
) -> StreamJob:
    """Start updating the page and province tables from a topic, parsing each record only once."""
    range_index = geo.index_ranges(ip_ranges, kept=True)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = parsing.prune_for_cache(
            parsing.check_pages(batch_df, ["ip"]), ("ip", *ROUTE_FIELDS)
        )
        with cached(validated_df):
            # Populate the cache with count() before the concurrent writes read from it.
            validated_df.count()
            run_concurrently(
                spark,
                lambda: txn.upsert(PAGE_QUARANTINE, parsing.page_rejects(validated_df)),
                lambda: update_pages(txn, parsing.filter_valid(validated_df)),
            )
            update_provinces(txn, parsing.filter_views(validated_df), range_index)

    return consume(spark, topic, group, settings, process_batch)


def build_page_overview(snapshot: Snapshot) -> DataFrame:
    """Union the job's three tables into a common schema, with the table name in ``target``."""
    page_col = col("page_id").cast("string").alias("item")
    province_col = col("province").alias("item")
    dfs_by_table = {
        PAGES.name: snapshot.read(PAGES).select(page_col, "num", "jump_rate"),
        PROVINCES.name: snapshot.read(PROVINCES).select(province_col, "num"),
        TOP_PROVINCES.name: snapshot.read(TOP_PROVINCES).select(province_col, "num"),
    }
    return union_with_label("target", dfs_by_table)


def page_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the page job from the stored offsets and totals and run it to the end of the log.

    Returns the rows of the page, province and top-three province tables, with the table name in
    ``target`` and the row key in ``item``.
    """
    settings = build_backfill_settings(spark, "pages", output)
    resume_from(spark, settings.folder, data_dir, *STORED_TABLES)
    ip_ranges_df = read_table(spark, data_dir, "ip_range")
    job = start_pages(spark, table_topic(data_dir, PAGE_TOPIC), ip_ranges_df, settings)
    return build_page_overview(job.wait().snapshot())
