"""Custom per-key state in Spark's state store, for when built-in aggregates retain too much."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    format_string,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType

from learnflow.operators.reuse import computed_once

Items = list[dict]

# Transferring one state row to Python costs as much as reducing hundreds of items, so keys are
# hashed into this many state rows. Changing the bucket count invalidates existing checkpoints.
STATE_BUCKETS = 2**16


def reduce_state_by_key(
    stream_df: DataFrame,
    key: Sequence[str],
    item_col: Column,
    reduce_func: Callable[[Items], Items],
) -> DataFrame:
    """Reduce items per key in update mode, emitting the keys whose ``items`` changed in a batch.

    ``item_col`` yields one struct of numeric and string fields per row. ``reduce_func`` returns the
    items to retain in state, and its result must not depend on input grouping or order. It first
    runs map-side to limit shuffle volume for hot keys. State is bucketed by key hash, and a batch
    accesses only the buckets of the keys it contains.
    """
    key_schema = stream_df.select(*key).schema
    items_type = ArrayType(stream_df.select(item_col).schema[0].dataType)
    items_df = stream_df.select(*key, to_json(item_col).alias("items"))

    def reduce_json_items(fragments: Sequence[str]) -> str:
        return json.dumps(reduce_func(json.loads(f"[{','.join(fragments)}]")))[1:-1]

    def pre_aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_key = pa.Table.from_batches([batch]).group_by(
                list(key), use_threads=False
            )
            groups = by_key.aggregate([("items", "list")])
            items = pa.array(
                map(reduce_json_items, groups["items_list"].to_pylist()), pa.string()
            )
            yield from groups.select(key).append_column("items", items).to_batches()

    def serialise_bucket(bucket: dict[str, str]) -> bytes:
        """Compress keys and items as alternating lines; both are JSON, so newlines are escaped."""
        return zlib.compress(
            "\n".join(chain(*bucket.items())).encode(), zlib.Z_BEST_SPEED
        )

    def deserialise_bucket(payload: bytes) -> dict[str, str]:
        lines = zlib.decompress(payload).decode().split("\n")
        return dict(zip(lines[::2], lines[1::2], strict=True))

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = deserialise_bucket(*state.get) if state.exists else {}
        new_state = dict(old_state)
        for pdf in pdfs:
            incoming_by_key = defaultdict(list)
            for key_json, items in zip(
                pdf["key"].tolist(), pdf["items"].tolist(), strict=True
            ):
                incoming_by_key[key_json].append(items)
            for key_json, incoming in incoming_by_key.items():
                new_state[key_json] = reduce_json_items(
                    [new_state[key_json], *incoming]
                    if key_json in new_state
                    else incoming
                )
        if changes := [
            (key_json, items)
            for key_json, items in new_state.items()
            if items != old_state.get(key_json)
        ]:
            state.update((serialise_bucket(new_state),))
            yield pd.DataFrame(changes, columns=["key", "items"])

    bucket_col = pmod(xxhash64(*key), lit(STATE_BUCKETS)).alias("bucket")
    changes_df = (
        items_df.mapInArrow(pre_aggregate_batches, items_df.schema)
        .select(bucket_col, to_json(struct(*key)).alias("key"), "items")
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            "key string, items string",
            "packed binary",
            "update",
            "NoTimeout",
        )
    )
    return changes_df.select(
        computed_once(
            key=from_json("key", key_schema),
            items=from_json(format_string("[%s]", "items"), items_type),
        )
    ).select("key.*", "items")
