"""IP geolocation and regional traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, struct

from learnflow.functions.addresses import block_label
from learnflow.functions.rates import or_zero
from learnflow.functions.times import epoch_micros
from learnflow.operators import geo, parsing
from learnflow.operators.asof import asof_join
from learnflow.schemas import PAGE_GROUP, PAGE_TOPIC, POSITION_KEY
from learnflow.sources.tables import (
    read_attempts,
    read_located_views,
    read_range_index,
    read_table,
)
from learnflow.state.offsets import backlog
from learnflow.state.pages import update_provinces
from learnflow.state.tables import OFFSETS, PROVINCES, TOP_PROVINCES, resume_from
from learnflow.storage.store import Snapshot
from learnflow.storage.workspace import resolve_job_dir

_REGION_FIELDS = ("country", "province", "city")


def view_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every page view with country, province, city and ISP.

    Values come from the lookup range that contains the view's IPv4 address. Views with no address
    or no matching range are kept, with all four fields set to ``'0'``.
    """
    geo_fields = (*_REGION_FIELDS, "isp")
    views = read_located_views(spark, data_dir, places=geo_fields)
    return views.select(*POSITION_KEY, "ip", "address", *geo_fields)


def province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per province over the full page log, ignoring stored state.

    Views with invalid page IDs are included. Views that cannot be geolocated count under ``'0'``.
    """
    return geo.province_totals(read_located_views(spark, data_dir))


def province_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the page consumer group's backlog into the stored province totals.

    Returns one row per province in the stored table or the backlog, with its previous total
    (``stored_num``), added views (``batch_num``) and updated total (``num``). Offsets are committed
    atomically with the table, so reruns do not double-count.
    """
    before, after = _catch_up_provinces(spark, data_dir, output)
    previous_totals = before.read(PROVINCES).withColumnRenamed("num", "stored_num")
    stored_num = or_zero("stored_num")
    return (
        after.read(PROVINCES)
        .join(previous_totals, "province", "left")
        .withColumns({"stored_num": stored_num, "batch_num": col("num") - stored_num})
        .select("province", "stored_num", "batch_num", "num")
    )


def province_top3(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the backlog into the stored totals and publish the top three provinces by views.

    The ranking is replaced atomically, so dashboards never see it empty mid-update. Ties are broken
    by name in ascending order, and the unknown province is ranked like any other.
    """
    _, after = _catch_up_provinces(spark, data_dir, output)
    return after.read(TOP_PROVINCES)


def unlocated_ip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IP blocks with unmatched addresses, to show coverage gaps in the lookup table.

    Returns one row per /24 block with its counts of unmatched views and addresses. Excludes views
    without a valid address, and addresses that match a range with an unknown province.
    """
    views = read_located_views(spark, data_dir, places=())
    unmatched_views = views.filter("address IS NOT NULL AND NOT is_located")
    address_counts = unmatched_views.groupBy("address").agg(count("*").alias("n_views"))
    return address_counts.groupBy(block_label(col("address")).alias("block")).agg(
        F.sum("n_views").alias("n_views"), count("*").alias("n_addresses")
    )


def geo_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, devices and signed-in learners by country, province and city.

    Subtotals have null in the rolled-up columns. Devices and learners are exact distinct counts at
    every level, so a subtotal can be less than the sum of its rows.
    """
    device = nullif("device_id", lit("")).alias("device")
    # Pre-aggregate so the rollup expands visitor rows rather than raw views.
    visitors = (
        read_located_views(spark, data_dir, ["uid", "device_id"], _REGION_FIELDS)
        .groupBy(*_REGION_FIELDS, device, "userid")
        .agg(count("*").alias("n_views"))
    )
    return visitors.rollup(*_REGION_FIELDS).agg(
        F.sum("n_views").alias("n_views"),
        count_distinct("device").alias("n_devices"),
        count_distinct("userid").alias("n_learners"),
    )


def attempt_province_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every attempt with the province and app of the learner's most recent page view.

    Exercise records have no IP address, so an as-of join takes the learner's latest view at or
    before the attempt, with no lookback limit. If there is no match, ``viewed_at``, ``province``
    and ``app_id`` are null.
    """
    arrival_micros = epoch_micros(col("arrived_at")).alias("at")
    view_struct = struct("arrived_at", *POSITION_KEY, "province", "app_id").alias(
        "match"
    )
    attempts = read_attempts(spark, data_dir).select(
        *POSITION_KEY, "userid", arrival_micros
    )
    views = parsing.filter_signed_in(
        read_located_views(spark, data_dir, ["uid", "app_id"])
    )
    return asof_join(
        attempts, views.select("userid", arrival_micros, view_struct), ["userid"]
    ).select(
        *POSITION_KEY,
        "userid",
        col("match.arrived_at").alias("viewed_at"),
        "match.province",
        "match.app_id",
    )


def _catch_up_provinces(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Snapshot, Snapshot]:
    """Merge the backlog into the province tables and return the before and after snapshots."""
    store = resume_from(
        spark, resolve_job_dir(spark, "provinces", output), data_dir, PROVINCES, OFFSETS
    )
    before = store.snapshot()
    records = read_table(spark, data_dir, "page_log")
    with backlog(store, records, PAGE_GROUP, PAGE_TOPIC) as (txn, unread_records):
        views = parsing.parse_views(unread_records, ["ip"])
        update_provinces(txn, views, read_range_index(spark, data_dir))
    return before, store.snapshot()
