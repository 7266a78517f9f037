"""Document keys and helpers for joining small per-document results back to the documents."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from learnflow.session import session_defaults
from learnflow.storage.workspace import materialised, materialise_with_metrics

WHITE_SPACE = " \t\n\v\f\r"
DOC_KEY_COLUMNS = ["doc_key", "text_key"]
NULL_ID_SENTINEL = 2**63 - 1

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_LANE = 5000

_BYTES_PER_ROW = 64
_MAX_SKEWED_KEYS = 100_000


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Add ``DOC_KEY_COLUMNS`` and nest the input in a ``row`` struct to avoid name collisions.

    The key is never null and sorts like ``doc_id``, with nulls last. It distinguishes rows with
    the same id but different text; rows that share both get the same key and the same results.
    """
    return docs_df.select(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc_key"),
        xxhash64("doc_id", "text").alias("text_key"),
        struct("*").alias("row"),
    )


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def row_hash(row: Column) -> Column:
    """Hash a row for use as a tiebreaker, casting to string because Spark cannot hash maps."""
    return xxhash64(row.cast("string"))


def word_count(col_name: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(col_name), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes, since a task holds several copies of each."""
    return session_defaults(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )


def materialize_lookup_table(df: DataFrame, extra_bytes: str = "0") -> DataFrame:
    """Materialise the small side of a join with documents, estimating its size during the write.

    If it is small enough it is broadcast, which avoids shuffling the documents; otherwise both
    sides are shuffled. ``extra_bytes`` is a SQL expression for a row's size beyond a few numeric
    columns.
    """
    lookup_df, (n_rows, n_extra_bytes) = materialise_with_metrics(
        df, "count(*)", f"sum({extra_bytes})"
    )
    return with_join_hint(lookup_df, n_rows, n_extra_bytes or 0)


def with_join_hint(df: DataFrame, n_rows: int, extra_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if the estimated size allows it, or a sort-merge join hint otherwise."""
    return broadcast(df) if _is_small(n_rows, extra_bytes) else df.hint("merge")


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    counts: DataFrame,
    salt: Column,
    extra_bytes: str = "0",
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a ``lookup_df`` with unique join keys.

    ``counts`` holds the join key and its ``count`` in ``df``, and is read only if the lookup table
    is too large to broadcast. In that case, rows with the most skewed keys are distributed across
    buckets by ``salt``, and the matching lookup row is replicated to each bucket. All other keys
    use a single bucket, so no rows are lost.
    """
    join_key, _ = counts.columns
    lookup_df, (n_rows, n_extra_bytes) = materialise_with_metrics(
        lookup_df, "count(*)", f"sum({extra_bytes})"
    )
    if _is_small(n_rows, n_extra_bytes or 0):
        return df.join(broadcast(lookup_df), join_key, "left")

    required_buckets = ceil(F.max("count") / ROWS_PER_LANE).alias("lanes")
    skewed_groups = counts.filter(col("count") > ROWS_PER_LANE).groupBy(
        xxhash64(join_key).alias("crowd")
    )
    skewed_keys_df = materialised(
        skewed_groups.agg(required_buckets)
        .orderBy(desc("lanes"))
        .limit(_MAX_SKEWED_KEYS)
    )

    def with_salt_bucket(input_df: DataFrame, bucket: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(skewed_keys_df), xxhash64(join_key) == col("crowd"), "left"
        )
        return joined_df.select(*input_df.columns, bucket.alias("lane"))

    n_buckets = coalesce("lanes", lit(1))
    salted_df = with_salt_bucket(df, pmod(salt, n_buckets))
    replicated_df = with_salt_bucket(
        lookup_df, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "lane"], "left").drop(
        "lane"
    )


def _is_small(n_rows: int, extra_bytes: int) -> bool:
    return n_rows * _BYTES_PER_ROW + extra_bytes <= MAX_BROADCAST_BYTES
