"""Weighted source mixing using Sainte-Lague apportionment of fixed-size word blocks.

Each source is sharded by a seeded hash, with the shard count based on its size. A shard's
documents, in seeded order, form a ring that is divided into blocks. The mix's blocks are allocated
to sources by highest quotient, then to each source's shards in the same way. Each shard takes its
quota of consecutive blocks from a seeded starting block, wrapping around if needed. This samples
documents uniformly and truncates at most two per shard.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from learnflow.functions.rates import or_zero
from learnflow.llm.apportionment import allocate_capped_shares, sainte_lague
from learnflow.llm.documents import WHITE_SPACE, row_hash, word_count
from learnflow.operators.running import preceding_rows_window
from learnflow.storage.workspace import materialised

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000

_MAX_SHARDS = 65_536
_MIN_SHARD_WORDS = 100_000
_MIN_BLOCKS_PER_SOURCE = 500


class MixSettings(NamedTuple):
    """Sampling settings for a mix, where ``budget`` is its size as a multiple of the corpus size.

    The block size is reduced below ``block_words`` if a source would otherwise get too few blocks
    to approximate its target.
    """

    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 256
    seed: int = 0


def cyclic_weights(*weights: float) -> Weights:
    """Return a function assigning weights round-robin to sources in code point order, null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs``, one row per sampled occurrence.

    For a partially sampled document, ``text`` contains only the sampled span.
    """
    plan_df = plan_mix(docs, word_count("text"), weights, settings)
    spans_df = plan_df.select("row", "size", inline("spans"))
    full_text = col("row.text")
    first_word = col("first_word")
    n_words = col("n_words")
    word_start_pattern = f"(?<=[{WHITE_SPACE}])(?=[^{WHITE_SPACE}])"
    words = split(ltrim(full_text, lit(WHITE_SPACE)), word_start_pattern)
    span_text = array_join(
        F.slice(words, (first_word + 1).cast("int"), n_words.cast("int")), ""
    )
    text = when(n_words == col("size"), full_text).otherwise(span_text)
    return spans_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def plan_mix(
    docs: DataFrame, size: Column, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute the spans to sample from rows with a ``doc_id``, a ``source`` and ``size`` words.

    Returns the input as a ``row`` struct, its ``size``, its source's ``source_size`` and
    ``target``, the number of words ``taken``, and their ``spans`` (``first_word``, ``n_words``).
    Targets are proportional to the weights and capped at ``max_repeats`` times the source size,
    with any excess redistributed to the other sources.

    Null is treated as a regular source. Sources without a weight and rows without words are never
    sampled. Duplicate rows count separately. The result is deterministic for the same rows and
    seed.

    Raises:
        ValueError: If there are more than ``MAX_SOURCES`` distinct sources.
    """
    spark = docs.sparkSession
    rows_df = docs.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        or_zero(size).cast("long").alias("size"),
    ).withColumn("draw", xxhash64(lit(settings.seed), "row.doc_id", "size"))
    sizes_df = materialised(rows_df.drop("row"))
    allocations = _allocate_sources(sizes_df, weights, settings)
    sources_df = _build_source_table(spark, allocations)

    def assign_shards(df: DataFrame) -> DataFrame:
        joined_df = df.join(sources_df, col("source").eqNullSafe(col("name")))
        return joined_df.withColumn("shard", pmod("draw", "shards"))

    shard_keys = ["number", "shard"]
    shard_sizes = sorted(
        assign_shards(sizes_df).groupBy(*shard_keys).sum("size").collect()
    )
    quotas_df = _build_broadcast_table(
        spark,
        list(_compute_shard_quotas(allocations, shard_sizes, settings)),
        dict.fromkeys([*shard_keys, "ring", "run_start", "run_end"], pa.int64()),
    )
    word_offset = or_zero(
        F.sum("size").over(
            preceding_rows_window(shard_keys, "draw", row_hash(col("row")))
        )
    )
    positioned_df = (
        assign_shards(rows_df)
        .withColumn("position", word_offset)
        .join(quotas_df, shard_keys)
    )
    n_sampled_words = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return positioned_df.withColumn(
        "spans", _sampled_spans(settings.max_repeats)
    ).select(
        "row", "size", "source_size", "target", n_sampled_words.alias("taken"), "spans"
    )


class _SourceAllocation(NamedTuple):
    source: Source
    size: int
    target: Fraction


def _allocate_sources(
    sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> list[_SourceAllocation]:
    totals = dict(
        materialised(sizes_df.groupBy("source").sum("size")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix weighs at most {MAX_SOURCES} sources; group them first"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(settings.budget) * sum(totals.values()),
        [Fraction(source_weights.get(name, 0)) for name in names],
        [Fraction(settings.max_repeats * totals[name]) for name in names],
    )
    return [
        _SourceAllocation(name, totals[name], target)
        for name, target in zip(names, targets, strict=True)
    ]


def _build_source_table(
    spark: SparkSession, allocations: list[_SourceAllocation]
) -> DataFrame:
    shard_words = max(
        _MIN_SHARD_WORDS, sum(alloc.size for alloc in allocations) // _MAX_SHARDS
    )
    rows = [
        (
            alloc.source,
            float(alloc.target),
            source_id,
            alloc.size,
            alloc.size // shard_words + 1,
        )
        for source_id, alloc in enumerate(allocations)
    ]
    int_fields = dict.fromkeys(["number", "source_size", "shards"], pa.int64())
    return _build_broadcast_table(
        spark, rows, {"name": pa.string(), "target": pa.float64(), **int_fields}
    )


def _compute_shard_quotas(
    allocations: list[_SourceAllocation],
    shard_sizes: Sequence[tuple[int, int, int]],
    settings: MixSettings,
) -> Iterator[tuple[int, ...]]:
    """Yield each shard's key, word count, and the start and end offsets of its sampled range."""
    targets = [alloc.target for alloc in allocations]
    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(settings.block_words, min_target // _MIN_BLOCKS_PER_SOURCE))
    sizes_by_source: dict[int, dict[int, int]] = defaultdict(dict)
    for source_id, shard, n_words in shard_sizes:
        sizes_by_source[source_id][shard] = n_words
    rng = random.Random(settings.seed)
    for source_id, n_blocks in enumerate(
        sainte_lague(targets, round(sum(targets) / block_size))
    ):
        quotas = sainte_lague(list(sizes_by_source[source_id].values()), n_blocks)
        for (shard, shard_size), quota in zip(
            sizes_by_source[source_id].items(), quotas, strict=True
        ):
            length = min(quota * block_size, settings.max_repeats * shard_size)
            # Full passes cover the same words from any offset; start at 0 to avoid splitting a document.
            start_block = (
                rng.randrange(math.ceil(shard_size / block_size))
                if shard_size and length % shard_size
                else 0
            )
            yield source_id, shard, shard_size, start_block * block_size, start_block * block_size + length


def _sampled_spans(max_repeats: int) -> Column:
    """Return a document's word spans that overlap the sampled range on each pass over its shard."""

    def span_for_pass(pass_index: Column) -> Column:
        doc_start = col("position") + pass_index * col("ring")
        span_start = greatest(col("run_start") - doc_start, lit(0))
        span_end = least(col("run_end") - doc_start, col("size"))
        return struct(
            span_start.alias("first_word"), (span_end - span_start).alias("n_words")
        )

    spans = transform(sequence(lit(0), lit(max_repeats)), span_for_pass)
    return F.filter(spans, lambda span: span["n_words"] > 0)


def _build_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], column_types: Mapping[str, pa.DataType]
) -> DataFrame:
    """Broadcast one row per source or shard, bounded by ``MAX_SOURCES`` and ``_MAX_SHARDS``."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return broadcast(
        spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    )
