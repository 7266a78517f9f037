"""Raw archive compaction and audits, and backfills of data past topic retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    hour,
    isnull,
    lit,
    when,
)

from learnflow.functions.lookups import map_lookup
from learnflow.functions.rates import or_zero
from learnflow.operators import parsing
from learnflow.operators.joins import union_with_label
from learnflow.operators.lines import reconcile_lines, compute_line_stats
from learnflow.operators.reuse import cached
from learnflow.schemas import PAGE_TOPIC, TOPIC_TABLES
from learnflow.sources.tables import read_table
from learnflow.storage.archive import TARGET_FILE_BYTES, Archive, to_archive_lines
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir
from learnflow.streaming.landing import raw_landing_job

DAILY_PAGES = Table(
    "daily_page_counts",
    "dt string, page_id bigint, num bigint",
    key=("dt", "page_id"),
    partition_by=("dt",),
)
ARCHIVE_QUARANTINE = Table(
    "archive_quarantine",
    "dt string, line string, reason string, num bigint",
    ("dt", "line"),
)


def compact_archive(
    archive: Archive,
    target_bytes: int = TARGET_FILE_BYTES,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compact a date range and return daily line statistics and file counts before and after."""
    reduction = or_zero(
        map_lookup(archive.compact(target_bytes, first_day, last_day), col("dt"))
    )
    lines = archive.read_with_files(first_day, last_day)
    file_count = count_distinct("file")
    counts = (file_count + reduction).alias("files_before"), file_count.alias(
        "files_after"
    )
    return compute_line_stats(lines, ["dt"]).join(
        lines.groupBy("dt").agg(*counts), "dt"
    )


def reprocess_pages(
    archive: Archive,
    store: Store,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Backfill daily page counts for a range of archived days, leaving other days unchanged.

    Returns those days' counts with each page's running total over the range.
    """
    checked = parsing.check_pages(archive.read(first_day, last_day), line="line")
    is_valid = isnull("reason")
    page_id = when(is_valid, col("page_id"))
    bad_line = when(~is_valid, col("line"))
    grouped = checked.groupBy(
        "dt", page_id.alias("page_id"), bad_line.alias("line"), "reason"
    )
    in_range = col("dt").isin(archive.days(first_day, last_day))
    with cached(
        grouped.agg(count("*").alias("num"))
    ) as counts, store.transaction() as txn:
        for table, condition in (
            (DAILY_PAGES, is_valid),
            (ARCHIVE_QUARANTINE, ~is_valid),
        ):
            stale_rows = txn.read(table).filter(in_range)
            txn.upsert(table, counts.filter(condition), replacing=stale_rows)
    running_total = F.sum("num").over(Window.partitionBy("page_id").orderBy("dt"))
    return (
        store.read(DAILY_PAGES)
        .filter(in_range)
        .withColumn("running_num", running_total)
    )


def audit_archive(
    archived: DataFrame,
    records: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Reconcile archived lines against their topic's records for a range of arrival dates."""
    day = col("dt")
    in_range = day.between(coalesce(lit(first_day), day), coalesce(lit(last_day), day))
    sent = to_archive_lines(records, col("arrived_at"))
    return reconcile_lines(
        sent.filter(in_range), archived.select("dt", "line").filter(in_range)
    )


def load_archive(
    archive: Archive, records: DataFrame, appends_per_day: int = 1
) -> None:
    """Load stored records into an archive, simulating ``appends_per_day`` appends each day."""
    batch_index = floor(hour("arrived_at") * appends_per_day / 24)
    for batch in range(appends_per_day):
        archive.append(
            to_archive_lines(records.filter(batch_index == batch), col("arrived_at"))
        )


def landing_compaction(
    spark: SparkSession,
    data_dir: str,
    appends_per_day: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the page log into a new archive in several appends, then compact each daily partition.

    Streaming appends produce many small files, which slow down reads. The result has daily line
    statistics to verify that no data was lost, and file counts before and after. To compact an
    existing archive, call ``compact_archive``.
    """
    archive = Archive(spark, resolve_job_dir(spark, "archive"), PAGE_TOPIC)
    load_archive(archive, read_table(spark, data_dir, "page_log"), appends_per_day)
    return compact_archive(archive, target_bytes)


def landing_reprocess(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Load the page log into a new archive, then backfill the daily page counts from it.

    This recomputes metrics for days past topic retention. Returns one row per day and page, with
    its jump count and running total. For an existing archive, call ``reprocess_pages``.
    """
    archive = Archive(spark, resolve_job_dir(spark, "archive"), PAGE_TOPIC)
    load_archive(archive, read_table(spark, data_dir, "page_log"))
    store = Store(spark, resolve_job_dir(spark, DAILY_PAGES.name, output))
    return reprocess_pages(archive, store, first_day, last_day)


def landing_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the archive and reconcile it line by line before topic retention expires.

    Returns one row per topic and day. ``n_missing`` counts topic lines absent from the archive,
    such as those before the landing job's starting offsets, and ``n_extra`` counts the reverse.
    """
    archived = raw_landing_job(spark, data_dir, output)
    audits = {
        topic: audit_archive(
            archived.filter(col("topic") == topic), read_table(spark, data_dir, table)
        )
        for topic, table in TOPIC_TABLES.items()
    }
    return union_with_label("topic", audits)
