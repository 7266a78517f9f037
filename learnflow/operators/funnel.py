"""Page totals and conversion rates for the funnel from home page to course page to order page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from learnflow.functions.rates import or_zero, format_percent, ratio_or_zero
from learnflow.schemas import ROUTE_FIELDS

HOME_PAGE, COURSE_PAGE, ORDER_PAGE = FUNNEL = (1, 2, 3)


def route_counts(jumps: DataFrame) -> DataFrame:
    """Count the jumps for each (previous, current, next) page route as ``num``."""
    return jumps.groupBy(*ROUTE_FIELDS).agg(count("*").alias("num"))


def step_counts() -> list[Column]:
    """Return aggregates that count the jumps on each funnel page as ``num1`` to ``num3``."""
    return [count_if(col("page_id") == page).alias(f"num{page}") for page in FUNNEL]


def step_rates() -> dict[str, Column]:
    """Return step conversion rates ``rate2`` and ``rate3``, or 0 if the previous step is empty."""
    return {
        f"rate{page}": ratio_or_zero(col(f"num{page}"), col(f"num{page - 1}"))
        for page in (COURSE_PAGE, ORDER_PAGE)
    }


def merge_page_totals(jumps: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert per-page jump counts into ``existing``, incrementing only ``num`` for matched pages.

    A new page gets its numerically smallest (``last_page_id``, ``next_page_id``) pair.
    """
    # Packing two 32-bit ids into one long preserves pair order and keeps the aggregation hash-based.
    packed_pair = f"shiftleft(last_page_id, 32) | (next_page_id + {2**31})"
    counts = jumps.groupBy("page_id").agg(
        expr(f"min({packed_pair}) AS pair"), count("*").alias("num")
    )
    updates = counts.selectExpr(
        "page_id",
        "shiftright(pair, 32) AS last_page_id",
        f"pmod(pair, {2**32}) - {2**31} AS next_page_id",
        "num",
        f"if(page_id = {HOME_PAGE}, '100%', NULL) AS jump_rate",
    )
    if existing is None:
        return updates

    def pack_columns(pages: DataFrame, alias: str) -> DataFrame:
        attributes = f"struct(last_page_id, next_page_id, jump_rate) AS {alias}"
        return pages.selectExpr("page_id", attributes, f"num AS {alias}_num")

    joined = pack_columns(existing, "stored").join(
        pack_columns(updates, "fresh"), "page_id", "full"
    )
    num = (or_zero("stored_num") + or_zero("fresh_num")).alias("num")
    merged = joined.withColumn("kept", coalesce("stored", "fresh"))
    return merged.select(
        "page_id", "kept.last_page_id", "kept.next_page_id", num, "kept.jump_rate"
    )


def with_jump_rates(pages: DataFrame) -> DataFrame:
    """Set ``jump_rate`` on the course and order pages to the conversion from the previous step."""
    page = col("page_id")
    # The funnel pages share one window partition; every other page gets its own.
    partition_key = when(page.isin(*FUNNEL), HOME_PAGE).otherwise(page)
    prev_step_window = (
        Window.partitionBy(partition_key).orderBy(page).rangeBetween(-1, -1)
    )
    conversion = format_percent(col("num"), F.sum("num").over(prev_step_window))
    rate = when(page.isin(COURSE_PAGE, ORDER_PAGE), conversion).otherwise(
        col("jump_rate")
    )
    return pages.withColumn("jump_rate", rate)
