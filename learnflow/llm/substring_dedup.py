"""Exact substring deduplication: find and remove long byte strings that repeat in a corpus.

A corpus is too large for one suffix array, so it is sharded by anchor (see ``segments``), and
initially only hashes are shuffled. An anchor that occurs once has no repeats. A shard of identical
segments is a single LCP interval, so its bytes need not be read. For the remaining shards, one copy
of each distinct segment (a *variant*) is fetched and scanned (see ``interval_tree``). A hot shard
with too many variants for one task is re-sharded with longer anchors, up to the window size.

Texts are processed as UTF-8 bytes, null is treated as empty, and matches never cross document
boundaries. Each row is a separate document, so duplicate rows count as repeats regardless of id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    min_by,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from learnflow.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    with_join_hint,
    with_doc_key,
    materialize_lookup_table,
    null_to_empty,
    limit_arrow_batch_size,
)
from learnflow.llm.interval_tree import Segment, find_maximal_repeats
from learnflow.llm.segments import SEGMENT_COLUMNS, Segmenter
from learnflow.operators.joins import skew_join
from learnflow.operators.reuse import computed_once
from learnflow.operators.running import preceding_rows_window
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised, materialise_with_metrics, release

pickle_module_by_value(__name__)

MIN_REPEAT_BYTES = 400
SHARD_SEGMENTS = 4096

# Each re-sharding pass reduces the candidate anchor positions per window by this factor.
_REFINEMENT = 20
_ROWS_PER_BATCH = 65_536
_VARIANT_COLUMNS = ["anchor", "digest"]
_OCCURRENCE_COLUMNS = ["repeat_id", *DOC_KEY_COLUMNS, "start", "length"]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns each document as a struct ``row``, its sorted, maximal ``removed`` spans (``start``,
    ``end``), and the remaining bytes as ``kept``. All occurrences are removed, including
    overlapping ones. A span may end inside a multi-byte character.
    """
    keyed_docs = with_doc_key(docs)
    partitioned = _repartition_by_key(keyed_docs)
    search = _RepeatSearch(
        _to_content_rows(keyed_docs),
        _to_content_rows(partitioned),
        min_bytes,
        shard_segments,
        nested=False,
    )
    joined = partitioned.join(
        _merged(search.occurrences()).hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    removed, data = col("removed"), col("data")

    def slice_gap_before(span_index: Column) -> Column:
        start = coalesce(get(removed, span_index - 1)["end"], lit(0))
        end = coalesce(get(removed, span_index)["start"], F.length(data))
        return _slice_bytes(data, start, end - start).cast("string")

    # array_join only accepts strings; casting between binary and string preserves the bytes.
    parts = transform(sequence(lit(0), size(removed)), slice_gap_before)
    return joined.select(
        "row",
        coalesce(removed, array()).alias("removed"),
        computed_once(data=null_to_empty("row.text").cast("binary")),
    ).select("row", removed, array_join(parts, "").cast("binary").alias("kept"))


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Return maximal repeat occurrences as ``repeat_id``, ``doc_id``, ``start`` and ``length``.

    A shard covers less than twice ``min_bytes`` of a repeat, so overlapping groups with the same
    occurrences are merged. If part of a repeat also occurs elsewhere, the repeat is returned as
    several overlapping groups, each listing all occurrences of its own substring.
    """
    contents = _to_content_rows(with_doc_key(docs))
    search = _RepeatSearch(contents, contents, min_bytes, shard_segments, nested=True)
    occurrences = materialised(search.occurrences())
    doc_id = nullif(col("doc_key"), lit(NULL_ID_SENTINEL)).alias("doc_id")
    merged_repeats = occurrences.drop("length").join(
        _find_repeat_chains(occurrences), "repeat_id"
    )
    return merged_repeats.select("repeat_id", doc_id, "start", "length")


def _repartition_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Repartition by document key so that all joins in a query reuse a single shuffle."""
    return keyed_docs.repartition(*DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, computed_once(row=col("row"))
    )


def _to_content_rows(keyed_docs: DataFrame) -> DataFrame:
    data = null_to_empty("row.text").cast("binary").alias("data")
    return keyed_docs.select(
        *DOC_KEY_COLUMNS, lit(1).cast("long").alias("copies"), data
    )


class _RepeatSearch(NamedTuple):
    """A repeat search over rows of ``DOC_KEY_COLUMNS``, ``data`` and a ``copies`` count.

    ``contents`` and ``joinable`` hold the same rows: the former keeps the source partitioning, and
    the latter is the version to use in joins.
    """

    contents: DataFrame
    joinable: DataFrame
    window: int
    shard_segments: int
    nested: bool

    def occurrences(self, anchor_bytes: int | None = None) -> DataFrame:
        anchor_bytes = anchor_bytes or max(1, self.window // 4)
        with limit_arrow_batch_size(self.contents):
            segments = materialised(
                _extract_segments(self.contents, self.window, anchor_bytes)
            )
        is_mixed = (F.min("digest") != F.max("digest")).alias("is_mixed")
        shards = segments.groupBy("anchor").agg(
            F.sum("copies").alias("total"), is_mixed
        )
        repeated, (n_mixed,) = materialise_with_metrics(
            skew_join(segments, shards.filter("total > 1"), ["anchor"], "inner"),
            "count_if(is_mixed)",
        )
        release(segments)
        identical = repeated.filter("NOT is_mixed").withColumnRenamed(
            "digest", "repeat_id"
        )
        if not n_mixed:
            return identical.select(_OCCURRENCE_COLUMNS)
        mixed = repeated.filter("is_mixed")
        matches = mixed.drop("length").join(
            self._repeats_in_variants(mixed, anchor_bytes), _VARIANT_COLUMNS
        )
        shifted = matches.withColumn("start", col("start") + col("offset"))
        return identical.select(_OCCURRENCE_COLUMNS).union(
            shifted.select(_OCCURRENCE_COLUMNS)
        )

    def _repeats_in_variants(self, segments: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return the ``repeat_id``, ``offset`` and ``length`` of the repeats in each variant."""
        first_copy = F.min(struct(*DOC_KEY_COLUMNS, "start", "length", "lead")).alias(
            "copy"
        )
        variants = materialised(
            segments.groupBy(_VARIANT_COLUMNS).agg(
                F.sum("copies").alias("n"), first_copy
            )
        )
        shard_sizes = variants.groupBy("anchor").count()
        hot_shards, (n_hot,) = materialise_with_metrics(
            shard_sizes.filter(f"count > {self.shard_segments}"), "count(*)"
        )
        hot_shards = with_join_hint(hot_shards, n_hot)
        requests = _build_fetch_requests(
            variants.join(hot_shards, "anchor", "left_anti")
        ).hint("shuffle_hash")
        repeats = _scan_variants(
            _fetch_segments(requests, self.joinable), self.window, self.nested
        )
        if not n_hot:
            return repeats
        requests = _build_fetch_requests(
            variants.join(hot_shards, "anchor", "left_semi")
        )
        hot_segments = _fetch_segments(
            materialize_lookup_table(requests, "64 * size(all)"), self.contents
        )
        hot_contents = (
            hot_segments.select(*_VARIANT_COLUMNS, "copies", "data")
            .distinct()
            .toDF(*self.contents.columns)
        )
        next_anchor_bytes = self.window - (self.window - anchor_bytes) // _REFINEMENT
        return repeats.union(
            self._replace(contents=hot_contents, joinable=hot_contents).occurrences(
                next_anchor_bytes
            )
        )


def _extract_segments(
    contents: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    passthrough_cols = [*DOC_KEY_COLUMNS, "copies"]

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window_bytes, anchor_bytes)
        for batch in batches:
            segment_rows = (
                (row_index, *segment)
                for row_index, data in enumerate(batch["data"])
                for segment in segmenter.segments(data.as_py())
            )
            for row_indices, *columns in _to_column_batches(segment_rows):
                source_rows = batch.select(passthrough_cols).take(row_indices)
                yield pa.record_batch(
                    [*source_rows.columns, *columns],
                    names=[*passthrough_cols, *SEGMENT_COLUMNS],
                )

    return contents.mapInArrow(
        segment_partition, _long_schema([*passthrough_cols, *SEGMENT_COLUMNS])
    )


def _build_fetch_requests(variants: DataFrame) -> DataFrame:
    """Group variant locations by document so that the join does not replicate any text."""
    request = struct(*_VARIANT_COLUMNS, "n", "copy.start", "copy.length", "copy.lead")
    by_document = variants.groupBy([f"copy.{name}" for name in DOC_KEY_COLUMNS])
    return by_document.agg(collect_list(request).alias("all"))


def _fetch_segments(requests: DataFrame, contents: DataFrame) -> DataFrame:
    segments = transform(
        "all",
        lambda req: req.withField(
            "data", _slice_bytes(col("data"), req["start"], req["length"])
        ),
    )
    fetched = contents.join(requests, DOC_KEY_COLUMNS).select(inline(segments))
    return fetched.select(*_VARIANT_COLUMNS, "data", "lead", col("n").alias("copies"))


def _scan_variants(variants: DataFrame, window_bytes: int, nested: bool) -> DataFrame:
    """Run the stack-based repeat scan on each shard, keeping one shard in memory at a time."""
    output_cols = ["repeat_id", *_VARIANT_COLUMNS, "offset", "length"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for columns in _to_column_batches(_scan_shards(rows, window_bytes, nested)):
            yield pa.record_batch(list(columns), names=output_cols)

    sorted_variants = variants.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_variants.mapInArrow(scan_partition, _long_schema(output_cols))


def _scan_shards(
    rows: Iterable[tuple], window_bytes: int, nested: bool
) -> Iterator[tuple[int, ...]]:
    for anchor, shard in groupby(rows, itemgetter(0)):
        by_digest = {digest % 2**64: Segment(*segment) for _, digest, *segment in shard}
        digests = list(by_digest)
        for repeat in find_maximal_repeats(
            list(by_digest.values()), window_bytes, nested
        ):
            repeat_id = xxhash.xxh3_64_intdigest(repeat.data, 1)
            for segment_index, offset in repeat.places:
                yield repeat_id, anchor % 2**64, digests[segment_index], offset, len(
                    repeat.data
                )


def _merged(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted array of disjoint spans."""
    runs = (
        _assign_span_runs(occurrences, DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS, col("run").alias("start"))
        .max("end")
    )
    removed = sort_array(collect_list(struct("start", col("max(end)").alias("end"))))
    return runs.groupBy(DOC_KEY_COLUMNS).agg(removed.alias("removed"))


def _find_repeat_chains(occurrences: DataFrame) -> DataFrame:
    """Return the first ``repeat_id`` and total ``length`` of each chain of repeat groups.

    A chain consists of overlapping or adjacent groups with the same relative occurrence positions.
    """
    first = F.min(struct(*DOC_KEY_COLUMNS, "start", "length")).alias("first")
    first_occurrences = occurrences.groupBy("repeat_id").agg(first)
    position_hash = xxhash64(*DOC_KEY_COLUMNS, col("start") - col("first.start")).cast(
        "decimal(20,0)"
    )
    groups = (
        skew_join(occurrences, first_occurrences, ["repeat_id"], "inner")
        .groupBy("repeat_id", "first")
        .agg(F.sum(position_hash).alias("places"))
        .select("repeat_id", "places", "first.*")
    )
    runs = _assign_span_runs(groups, [*DOC_KEY_COLUMNS, "places"]).groupBy(
        *DOC_KEY_COLUMNS, "places", "run"
    )
    length = (F.max("end") - col("run")).alias("length")
    return runs.agg(min_by("repeat_id", "start").alias("repeat_id"), length).drop(
        *DOC_KEY_COLUMNS
    )


def _assign_span_runs(spans: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add each span's ``end`` and ``run``, the start of its overlapping or adjacent span group."""
    preceding = preceding_rows_window(partition_cols, "start", "end")
    start = col("start")
    run_start = when(coalesce(start > F.max("end").over(preceding), lit(True)), start)
    return (
        spans.withColumn("end", start + col("length"))
        .withColumn("run", run_start)
        .withColumn(
            "run",
            F.max("run").over(Window.partitionBy(partition_cols).orderBy("start")),
        )
    )


def _to_column_batches(rows: Iterator[tuple[int, ...]]) -> Iterator[np.ndarray]:
    """Convert uint64 rows to size-limited columnar batches, reinterpreted as int64."""
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield np.array(batch, np.uint64).view(np.int64).T


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return substring(data, (start + 1).cast("int"), length.cast("int"))


def _long_schema(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
