"""Page counts and funnel conversion from home page to course page to order page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import date_from_timestamp, time_bucket_index
from learnflow.operators import funnel, geo, parsing
from learnflow.operators.funnel import COURSE_PAGE, FUNNEL, HOME_PAGE, ORDER_PAGE
from learnflow.operators.reuse import shared
from learnflow.schemas import PAGE_GROUP, PAGE_TOPIC
from learnflow.sources.tables import read_jumps, read_range_index, read_table
from learnflow.state.offsets import backlog
from learnflow.state.pages import update_pages
from learnflow.state.tables import OFFSETS, PAGES, resume_from
from learnflow.storage.workspace import resolve_job_dir


def page_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each (previous, current, next) page route.

    IDs are grouped by value, whether sent as numbers or strings. Resent records are not
    deduplicated.
    """
    return funnel.route_counts(read_jumps(spark, data_dir))


def funnel_jump_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page totals and funnel conversion from the full page log, ignoring stored state.

    Equivalent to rebuilding the page table from this log alone. ``jump_rate`` is ``100%`` for the
    home page, an integer percentage of the previous step for the course and order pages, and null
    for all other pages.
    """
    return funnel.with_jump_rates(funnel.merge_page_totals(read_jumps(spark, data_dir)))


def page_count_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the page consumer group's backlog into the stored page table and return the table.

    Use this to catch up in one batch after an outage. Existing pages keep their previous and next
    page IDs, and funnel rates are refreshed even without new jumps. Offsets are committed
    atomically with the table, so reruns are idempotent.
    """
    store = resume_from(
        spark, resolve_job_dir(spark, "page_counts", output), data_dir, PAGES, OFFSETS
    )
    records = read_table(spark, data_dir, "page_log")
    with backlog(store, records, PAGE_GROUP, PAGE_TOPIC) as (txn, unread_records):
        update_pages(txn, parsing.parse_jumps(unread_records))
    return store.read(PAGES)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the funnel down by day, province and app to identify drop-off.

    Includes every subtotal, with null in the aggregated dimensions. Rates are unrounded fractions
    of the previous step: they may exceed 1, and are 0 when that step has no jumps.
    """
    jumps = read_jumps(spark, data_dir, ["ip", "app_id"]).filter(
        col("page_id").isin(*FUNNEL)
    )
    # Pre-aggregate so the cube's 8x row expansion applies to segments rather than raw jumps.
    segments = (
        geo.locate(jumps, read_range_index(spark, data_dir))
        .groupBy(date_from_timestamp("arrived_at").alias("dt"), "province", "app_id")
        .agg(*funnel.step_counts())
    )
    totals = segments.cube("dt", "province", "app_id").agg(
        *[F.sum(f"num{page}").alias(f"num{page}") for page in FUNNEL]
    )
    return totals.withColumns(funnel.step_rates())


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners per day who viewed the home, course and order pages in that order.

    Unlike the ratio of page totals, this tracks individual learners across devices. Each step must
    arrive strictly after the previous one.

    A learner completes the funnel if any course view falls between their first home view and their
    last order view. This range join is keyed by learner and hour to reduce skew from busy accounts.
    """

    def page_view_time(page_id: int) -> Column:
        return when(col("page_id") == page_id, col("arrived_at"))

    def hour_bucket(time_col: str) -> Column:
        return time_bucket_index(col(time_col), 3600)

    home_at = col("home_at")
    course_at = col("course_at")
    order_at = col("order_at")
    steps = shared(
        parsing.filter_signed_in(read_jumps(spark, data_dir, ["uid"]))
        .filter(col("page_id").isin(*FUNNEL))
        .withColumns(
            {
                "dt": date_from_timestamp("arrived_at"),
                "course_at": page_view_time(COURSE_PAGE),
            }
        )
        .groupBy("dt", "userid", "course_at")
        .agg(
            F.min(page_view_time(HOME_PAGE)).alias("home_at"),
            F.max(page_view_time(ORDER_PAGE)).alias("order_at"),
        )
    )
    learners = (
        steps.groupBy("dt", "userid")
        .agg(
            F.min(home_at).alias("home_at"),
            F.max(course_at).alias("last_course_at"),
            F.max(order_at).alias("order_at"),
        )
        .filter(home_at.isNotNull())
    )
    hours = sequence(hour_bucket("home_at"), hour_bucket("order_at"))
    completed = (
        steps.select("userid", hour_bucket("course_at").alias("hour"), course_at)
        .join(
            learners.filter(home_at < order_at).withColumn("hour", explode(hours)),
            ["userid", "hour"],
        )
        .filter((home_at < course_at) & (course_at < order_at))
        .groupBy("dt")
        .agg(count_distinct("userid").alias("n_step3"))
    )
    started = learners.groupBy("dt").agg(
        count("*").alias("n_step1"),
        count_if(col("last_course_at") > home_at).alias("n_step2"),
    )
    return started.join(completed, "dt", "left").withColumn(
        "n_step3", or_zero("n_step3")
    )
