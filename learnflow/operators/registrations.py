"""Deduplicate repeated or conflicting sign-ups into one record per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

SIGN_UP_COLUMNS = ("signed_up_at", "app_id", "channel")


def deduplicate_sign_ups(sign_ups: DataFrame) -> DataFrame:
    """Keep the earliest sign-up per ``userid``, breaking ties by lowest app id, then channel."""
    earliest = F.min(struct(*SIGN_UP_COLUMNS)).alias("earliest")
    return sign_ups.groupBy("userid").agg(earliest).select("userid", "earliest.*")
