"""Cross-document line deduplication using only built-in Spark functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so
the first row for each hash identifies the document that keeps the line. The result is a compressed
bitmap per document, which is joined back to the text to filter its lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    flatten,
    get,
    getbit,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from learnflow.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    with_doc_key,
    materialize_lookup_table,
    null_to_empty,
)
from learnflow.operators.reuse import computed_once
from learnflow.storage.workspace import materialise_with_metrics

MIN_LINE_CHARS = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
_SAMPLES_PER_SALT_BUCKET = 50


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Remove lines from ``text`` that appear in an earlier document. Null text stays null."""
    deduped_df = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars))
    text = when(col("row.text").isNotNull(), array_join("kept", "\n"))
    return deduped_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters is kept only in the smallest ``doc_id`` containing it, including any
    repeats within that document. Rows that share an id count as one document, null ids sort last,
    and null or empty text counts as one empty line.

    A bitmap is a sorted array with the ``word`` index and ``bits`` mask of each 64-line block that
    has a dropped line. A set bit means the line is kept.
    """
    hashes_df, (n_lines,) = materialise_with_metrics(
        _hash_lines(docs, min_chars), "count(*)"
    )
    partition_cols = [*_HASH_COLUMNS, "lane"]
    order_cols = ["doc_key", "position"]
    sorted_df = (
        _salt_skewed_hashes(hashes_df, n_lines)
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_doc_key = coalesce("keeper", first("doc_key").over(window))
    duplicates_df = sorted_df.withColumn("keeper", first_doc_key).filter(
        "doc_key > keeper"
    )
    bitmap_words_df = (
        duplicates_df.repartition(*DOC_KEY_COLUMNS)
        .groupBy(
            *DOC_KEY_COLUMNS, expr(f"int(position div {_WORD_BITS})").alias("word")
        )
        .agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
    )
    bitmap = sort_array(collect_list(struct("word", "bits")))
    return bitmap_words_df.groupBy(*DOC_KEY_COLUMNS).agg(bitmap.alias("keep"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_lines`` and an array of ``kept`` lines."""
    joined_df = with_doc_key(docs).join(
        materialize_lookup_table(bitmaps_df, "32 * size(keep)"), DOC_KEY_COLUMNS, "left"
    )
    lines_df = joined_df.select(
        "row", "keep", computed_once(lines=split(null_to_empty("row.text"), "\n"))
    )
    lines, bitmap = col("lines"), col("keep")
    kept_lines = when(bitmap.isNull(), lines).otherwise(
        _filter_by_bitmap(lines, bitmap)
    )
    return lines_df.select(
        "row", size(lines).cast("long").alias("n_lines"), kept_lines.alias("kept")
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded_lines = posexplode(split(null_to_empty("row.text"), "\n")).alias(
        "position", "line"
    )
    line = col("line")
    line_key_cols = [*DOC_KEY_COLUMNS, "position"]
    # ``lower`` is much faster than ``translate`` and equivalent for ASCII input.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        with_doc_key(docs)
        .select(*DOC_KEY_COLUMNS, exploded_lines)
        .select(*line_key_cols, computed_once(line=btrim(line, lit(WHITE_SPACE))))
        .filter(length(line) >= min_chars)
        .select(*line_key_cols, computed_once(line=lowercased))
        .select(
            *line_key_cols,
            *[xxhash64(lit(name), line).alias(name) for name in _HASH_COLUMNS],
        )
    )


def _salt_skewed_hashes(hashes_df: DataFrame, n_lines: int) -> DataFrame:
    """Add a ``lane`` salt column that spreads hot line hashes across range partitions.

    No salt bucket sees every occurrence of a hot hash, so its ``keeper`` is precomputed over all
    rows. Like the range bounds, hot keys come from a sample that affects only partitioning, never
    the result. There are at most about two hot keys per partition.
    """
    n_partitions = int(hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, 2 * n_partitions * _SAMPLES_PER_SALT_BUCKET / max(n_lines, 1))
    n_salts = ceil(count("*") / _SAMPLES_PER_SALT_BUCKET).alias("lanes")
    hot_keys_df = (
        hashes_df.sample(fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .agg(n_salts)
        .filter("lanes > 1")
    )
    hot_groups = hashes_df.join(broadcast(hot_keys_df), _HASH_COLUMNS).groupBy(
        *_HASH_COLUMNS, "lanes"
    )
    first_docs_df = materialize_lookup_table(
        hot_groups.agg(F.min("doc_key").alias("keeper"))
    )
    salt = coalesce(pmod(xxhash64(*DOC_KEY_COLUMNS, "position"), "lanes"), lit(0))
    return (
        hashes_df.join(first_docs_df, _HASH_COLUMNS, "left")
        .withColumn("lane", salt)
        .drop("lanes")
    )


def _filter_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter ``lines`` by a keep bitmap, in time linear in the number of lines."""

    def block_end(index: Column) -> Column:
        return coalesce((get(bitmap, index)["word"] + 1) * _WORD_BITS, lit(0))

    def filter_segment(block: Column, index: Column) -> Column:
        start = block["word"] * _WORD_BITS
        prev_end = block_end(index - 1)
        kept_lines = F.filter(
            F.slice(lines, start + 1, _WORD_BITS),
            lambda _, bit: getbit(block["bits"], bit) == 1,
        )
        return concat(F.slice(lines, prev_end + 1, start - prev_end), kept_lines)

    trailing_lines = F.slice(lines, block_end(size(bitmap) - 1) + 1, size(lines))
    return concat(flatten(transform(bitmap, filter_segment)), trailing_lines)
