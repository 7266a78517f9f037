"""Line statistics and checksums for reconciling two copies of a log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from learnflow.operators.joins import union_with_label
from learnflow.storage.workspace import materialised


def compute_line_stats(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count lines, distinct lines and UTF-8 bytes (excluding line endings) per group."""
    return lines.groupBy(*group_cols).agg(
        count("*").alias("n_lines"),
        count_distinct("line").alias("n_distinct"),
        F.sum(octet_length("line")).alias("n_bytes"),
    )


def checksum(line_col: str = "line") -> Column:
    """Return an order-independent checksum aggregate that is sensitive to duplicate lines."""
    return F.sum(xxhash64(line_col).cast("decimal(20,0)"))


def reconcile_lines(sent: DataFrame, archived: DataFrame) -> DataFrame:
    """Reconcile two DataFrames of ``dt`` and ``line``, including duplicates.

    Returns daily counts of the lines on each side and of missing and extra lines in the archive.
    Lines are shuffled only for days present on both sides whose counts or checksums differ.
    """
    totals = [
        lines.groupBy("dt").agg(count("*").alias(f"n_{side}"), checksum().alias(side))
        for side, lines in (("sent", sent), ("archived", archived))
    ]
    daily_totals = materialised(totals[0].join(totals[1], "dt", "full"))
    mismatched_days = daily_totals.filter(
        "n_sent != n_archived OR sent != archived"
    ).collect()
    has_diff = col("dt").isin([row.dt for row in mismatched_days])
    summary = (
        daily_totals.filter(~has_diff)
        .fillna(0)
        .selectExpr(
            "dt",
            "n_sent",
            "n_archived",
            "greatest(n_sent - n_archived, 0) AS n_missing",
            "greatest(n_archived - n_sent, 0) AS n_extra",
        )
    )
    return summary.unionByName(
        _compare_line_counts(sent.filter(has_diff), archived.filter(has_diff))
    )


def _compare_line_counts(sent: DataFrame, archived: DataFrame) -> DataFrame:
    line_counts = (
        union_with_label("side", {"sent": sent, "archived": archived})
        .groupBy("dt", "line")
        .agg(
            *[
                count_if(col("side") == side).alias(side)
                for side in ("sent", "archived")
            ]
        )
    )
    count_diff = col("sent") - col("archived")
    return line_counts.groupBy("dt").agg(
        F.sum("sent").alias("n_sent"),
        F.sum("archived").alias("n_archived"),
        F.sum(greatest(count_diff, lit(0))).alias("n_missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("n_extra"),
    )
