"""As-of join that matches each row to its key's latest event without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from learnflow.operators.joins import broadcast_if_small
from learnflow.operators.running import preceding_rows_window
from learnflow.storage.workspace import materialised

# With ``at`` in microseconds, a time bucket spans about 18 minutes.
TIME_BUCKET_BITS = 30
ROWS_PER_SALT = 1_000_000


def asof_join(
    df: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    bucket_bits: int = TIME_BUCKET_BITS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add ``match`` from the key's latest event at or before each row, or null if there is none.

    Both inputs need ``key_cols`` and an integer time ``at``; negate it for a forward join. Ties
    between events at the same time are broken by the greatest ``match``.

    Rows and events are sorted together within time buckets, and the latest preceding event is
    carried forward into each bucket, so a hot key is spread across its buckets. Buckets with more
    than ``rows_per_salt`` rows are also salted, with their events replicated to every salt.
    """
    bucket_key = [*key_cols, "_slot"]
    distinct_events = events.groupBy(*key_cols, "at").agg(F.max("match").alias("match"))
    timeline = materialised(
        df.withColumn("_asks", lit(True))
        .unionByName(distinct_events, allowMissingColumns=True)
        .withColumn("_slot", shiftright("at", bucket_bits))
    )
    event = when(isnull("_asks"), struct("at", "match"))
    buckets = timeline.groupBy(*bucket_key).agg(
        count("_asks").alias("rows"), F.max(event).alias("last")
    )
    carried_forward = (
        buckets.withColumn(
            "before", F.max("last").over(preceding_rows_window(key_cols, "_slot"))
        )
        .filter((col("rows") > 0) & col("before").isNotNull())
        .select(*bucket_key, "before.*")
    )
    hot_buckets = buckets.filter(col("rows") > rows_per_salt).select(
        *bucket_key, ceil(col("rows") / rows_per_salt).alias("_lanes")
    )
    salted = _salt_hot_keys(
        timeline.unionByName(carried_forward, allowMissingColumns=True),
        hot_buckets,
        bucket_key,
    )
    window = preceding_rows_window(
        [*bucket_key, "_lane"], "at", asc_nulls_first("_asks")
    )
    matched = salted.withColumn("match", last("match", ignorenulls=True).over(window))
    return matched.filter("_asks").select(*df.columns, "match")


def _salt_hot_keys(
    timeline: DataFrame, hot_buckets: DataFrame, bucket_key: list[str]
) -> DataFrame:
    if hot_buckets.isEmpty():
        return timeline.withColumn("_lane", lit(0))
    n_salts = coalesce("_lanes", lit(1))
    row_salt = array(pmod(xxhash64(*timeline.columns), n_salts))
    all_salts = sequence(lit(0), n_salts - 1)
    joined = timeline.join(broadcast_if_small(hot_buckets), bucket_key, "left")
    return joined.withColumn(
        "_lane", explode(when(col("_asks"), row_salt).otherwise(all_salts))
    )
