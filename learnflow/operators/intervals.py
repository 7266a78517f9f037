"""Per-key unions and overlap counts of half-open integer intervals, and integer gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    greatest,
    inline,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    stack,
    when,
)

from learnflow.operators.running import max_before, sum_before

# At most 2**CHUNK_BITS distinct start positions are sorted together.
CHUNK_BITS = 20


def to_disjoint_intervals(
    intervals: DataFrame, key_cols: Sequence[str], chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Trim each key's [``start``, ``end``) intervals to disjoint ones with the same coverage.

    ``reach`` is the end of the previous interval, or null for a key's first. An interval is
    contiguous with the previous one only if it starts exactly at ``reach``.
    """
    start = col("start")
    end = col("end")
    prev_end = col("end_before")
    longest = (
        intervals.filter(start < end)
        .groupBy(*key_cols, "start")
        .agg(F.max(end).alias("end"))
    )
    with_prev_end = max_before(
        longest, key_cols, ["start"], shiftright(start, chunk_bits), "end"
    )
    return with_prev_end.filter(prev_end.isNull() | (end > prev_end)).select(
        *key_cols,
        greatest(start, prev_end).alias("start"),
        end,
        prev_end.alias("reach"),
    )


def count_overlaps(
    intervals: DataFrame, key_cols: Sequence[str], chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Count each key's active intervals (``open``) from each position ``at`` onward.

    Returns one row per position where the count changes, with the delta in ``change``.
    """
    boundaries = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "step")
    deltas = (
        intervals.select(*key_cols, boundaries)
        .groupBy(*key_cols, "at")
        .agg(F.sum("step").alias("change"))
        .filter(col("change") != 0)
    )
    running_totals = sum_before(
        deltas, key_cols, ["at"], shiftright("at", chunk_bits), "change"
    )
    return running_totals.selectExpr(
        *key_cols, "at", "change_before + change AS open", "change"
    )


def find_gaps(
    df: DataFrame, key_cols: Sequence[str], value_col: str, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Return the gaps in each key's integer values, from ``first_missing`` to ``last_missing``.

    Values are packed into 64-bit bitmaps first, so dense keys shuffle only one row per 64 values.
    """
    value = col(value_col)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps = df.groupBy(*key_cols, value.bitwiseAND(-64).alias("base")).agg(
        bit_or(bit_mask).alias("bits")
    )
    bits = col("bits")
    run_starts = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    run_ends = _set_bit_positions(
        bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    )
    runs = bitmaps.select(
        *key_cols,
        "base",
        inline(arrays_zip(run_starts.alias("first"), run_ends.alias("last"))),
    ).select(
        *key_cols,
        (col("base") + col("first")).alias("start"),
        (col("base") + col("last") + 1).alias("end"),
    )
    gaps = to_disjoint_intervals(runs, key_cols, chunk_bits).filter(
        col("start") > col("reach")
    )
    return gaps.select(
        *key_cols,
        col("reach").alias("first_missing"),
        (col("start") - 1).alias("last_missing"),
    )


def _set_bit_positions(bitmap: Column) -> Column:
    """Return the positions of the set bits, with a fast path for the common single-bit case."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda pos: bit_get(bitmap, pos) == 1
    )
    return when(bit_count(bitmap) == 1, array(length(F.bin(bitmap)) - 1)).otherwise(
        positions
    )
