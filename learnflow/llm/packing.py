"""Pack document pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths, from which one packing plan is built for the whole
corpus. Pieces of equal length are interchangeable, so each is assigned a slot in the plan by its
rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from learnflow.llm.documents import (
    materialize_lookup_table,
    row_hash,
    limit_arrow_batch_size,
)
from learnflow.llm.packing_plan import PackingPattern, plan_sequences
from learnflow.operators.running import sum_before
from learnflow.storage.workspace import materialised

SEQUENCE_TOKENS = 4096

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]
# Pieces of each length are ranked in 1024 chunks, keyed by the top bits of the row hash.
_CHUNK_SHIFT = 54


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each row's ``sequence_id`` and ``offset`` by packing on ``length``.

    Sequences are filled contiguously from offset 0. Duplicate rows get separate slots, and the
    packing is deterministic for the same input rows.

    Raises:
        ValueError: If a length is not between 1 and ``capacity``.
    """
    rows_df = pieces_df.drop("sequence_id", "offset")
    row = struct("*")
    with limit_arrow_batch_size(rows_df):
        hashed_df = materialised(
            rows_df.select("length", row_hash(row).alias("draw"), row.alias("row"))
        )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slot_rows = np.array(list(_slots(plan_sequences(histogram, capacity))), np.int64)
    slots = pa.table(
        list(slot_rows.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS
    )
    counted_df = hashed_df.withColumn("pieces", lit(1))
    chunk = shiftright("draw", _CHUNK_SHIFT)
    ranked_df = sum_before(counted_df, ["length"], ["draw"], chunk, "pieces")
    return (
        ranked_df.join(
            materialize_lookup_table(pieces_df.sparkSession.createDataFrame(slots)),
            "length",
        )
        .filter("pieces_before >= first_rank AND pieces_before < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (pieces_before - first_rank) div per_sequence AS sequence_id",
            "first_offset + (pieces_before - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement (``_SLOT_COLUMNS``) of each length in each pattern."""
    ranks_used: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = ranks_used[length]
            ranks_used[length] += per_sequence * pattern.times
            yield length, first_rank, ranks_used[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.times
