"""Partition a corpus into candidate regions for a Jaccard join without separating similar pairs.

Unrelated texts are all at a distance of about 1 from each other, so pivots cannot separate them
and a metric join alone would compare every pair. Prefix filtering avoids this: under a global
shingle order, similar sets must share one of their first few shingles (Bayardo, Ma and Srikant,
2007). With the rarest first, most texts share none, and the rest form small connected components.

Shingles are shuffled for counting as packed tokens: the top bits of a hash select the bucket and
the next 32 bits are sent. Token collisions can merge regions but never split one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    shiftrightunsigned,
    sort_array,
    struct,
)

from learnflow.llm.shingles import Similarity, compute_set_digests, compute_shingle_sets
from learnflow.llm.words import (
    encode_utf8,
    is_run_start,
    packed,
    run_boundaries,
    iter_text_slices,
)
from learnflow.operators.components import connected_components
from learnflow.operators.joins import skew_join
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised

pickle_module_by_value(__name__)

_TOKENS_PER_BUCKET = 2**21
_MIN_BUCKET_BITS = 5
_MAX_TASKS = 2**17
_TOKEN_BITS = 32
# Shingles that occur this often within one slice of texts would skew their bucket.
_MIN_COMMON_COUNT = 4
_MAX_COMMON_SHINGLES = 2**19
# A rank packs a count above this many token bits; common shingles sort after exactly counted ones.
_RANK_BITS = 40
_MAX_COUNT = 2**21

_MESSAGE_SCHEMA = "bucket long, tokens binary, owners binary, owner long, spare long, ranks array<long>"
_SHARED_TOKEN_SCHEMA = "owner long, part long, spare long, ranks array<long>"


def find_common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in at least ``_MIN_COMMON_COUNT`` of the given sets."""
    shingles = np.sort(np.concatenate(sets))
    shifted = shingles[_MIN_COMMON_COUNT - 1 :]
    common = shifted[shifted == shingles[: len(shifted)]]
    return common[is_run_start(common)]


def find_candidate_regions(
    texts_df: DataFrame,
    common_shingles_df: DataFrame,
    n_shingles: int,
    similarity: Similarity,
) -> DataFrame:
    """Return the ``region`` of each set that may have a match, keyed by ``owner``.

    ``owner`` is the first half of the set's digest. ``common_shingles_df`` has a ``shingle`` row
    for each result of ``find_common_shingles``. To avoid hot buckets, the most frequent of these
    are ranked by that frequency instead of being shuffled. All other shingles are counted exactly.
    """
    spark = texts_df.sparkSession
    bucket_bits = max(_MIN_BUCKET_BITS, (n_shingles // _TOKENS_PER_BUCKET).bit_length())
    shift = 64 - bucket_bits - _TOKEN_BITS
    token_counts_df = common_shingles_df.groupBy(
        shiftrightunsigned("shingle", shift).alias("token")
    ).count()
    top_tokens = (
        token_counts_df.orderBy(desc("count"), "token")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )
    top_tokens_bc = spark.sparkContext.broadcast(
        [c.to_numpy() for c in top_tokens.sort_by("token").columns]
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                sets = compute_shingle_sets(
                    batch["text"][text_slice], similarity.shingle_words
                )
                yield from _build_bucket_messages(
                    sets, similarity, bucket_bits, *top_tokens_bc.value
                )

    messages_df = texts_df.select("text").mapInArrow(emit_messages, _MESSAGE_SCHEMA)
    # Partition by bucket id: hash partitioning would give some tasks several buckets and others none.
    bucketed_df = messages_df.withColumn("bucket", col("bucket").cast("int"))
    bucket_groups = bucketed_df.repartitionById(
        min(2**bucket_bits, _MAX_TASKS), "bucket"
    ).groupBy("bucket")
    shared_tokens_df = bucket_groups.applyInArrow(
        _find_shared_tokens, _SHARED_TOKEN_SCHEMA
    )
    # ``spare`` is the negated number of tokens that a set must share to have a match.
    prefix = expr("slice(ranks, 1, int(greatest(size(ranks) + spare, 0)))")
    signatures_df = materialised(
        shared_tokens_df.groupBy("owner")
        .agg(
            F.max("spare").alias("spare"),
            collect_set(struct("part", "ranks")).alias("parts"),
        )
        .withColumn("ranks", sort_array(flatten("parts.ranks")))
        .select("owner", explode(prefix).alias("rank"))
    )
    hubs_df = signatures_df.groupBy("rank").agg(F.min("owner").alias("hub"))
    edges_df = skew_join(signatures_df, hubs_df, ["rank"], "inner").selectExpr(
        "owner AS a", "hub AS b"
    )
    return connected_components(edges_df).toDF("owner", "region")


def _build_bucket_messages(
    sets: list[np.ndarray],
    similarity: Similarity,
    bucket_bits: int,
    common_tokens: np.ndarray,
    common_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's tokens and owners, then each distinct set's common token ranks."""
    digests, unique_indices = np.unique(
        compute_set_digests(sets), axis=0, return_index=True
    )
    sizes = np.array([len(sets[index]) for index in unique_indices])
    hashes = np.concatenate([sets[index] for index in unique_indices])
    tokens = (hashes >> np.uint64(64 - bucket_bits - _TOKEN_BITS)).view(np.int64)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_new = is_run_start(set_indices, tokens)
    tokens = tokens[is_new]
    set_indices = set_indices[is_new]
    owners = digests[:, 0]
    prefix_offsets = (
        similarity.slack(sizes) + 1 - np.bincount(set_indices, minlength=len(sizes))
    )

    is_common = pc.is_in(tokens, pa.array(common_tokens)).to_numpy(zero_copy_only=False)
    common = tokens[is_common]
    counts = np.minimum(common_counts[common_tokens.searchsorted(common)], _MAX_COUNT)
    bounds = set_indices[is_common].searchsorted(np.arange(len(sizes) + 1))
    per_set = {
        "bucket": (zlib.crc32(digests) + np.arange(len(sizes))) % 2**bucket_bits,
        "owner": owners,
        "spare": prefix_offsets,
        "ranks": pa.ListArray.from_arrays(
            bounds, _encode_ranks(common, _MAX_COUNT + counts)
        ),
    }

    tokens = tokens[~is_common]
    set_indices = set_indices[~is_common]
    buckets = tokens >> _TOKEN_BITS
    order = np.argsort(
        buckets.astype(np.min_scalar_type(2**bucket_bits - 1)), kind="stable"
    )
    bounds = run_boundaries(buckets[order])
    per_bucket = {
        "bucket": buckets[order[bounds[:-1]]],
        "tokens": packed(tokens[order].astype(np.uint32), bounds),
        "owners": packed(owners[set_indices[order]], bounds),
    }
    messages = pa.concat_tables(
        [pa.table(per_bucket), pa.table(per_set)], promote_options="default"
    )
    yield from messages.to_batches()


def _find_shared_tokens(messages: pa.Table) -> pa.Table:
    """Return, for each set, the ranks of its tokens in this bucket that occur in another set."""
    bucket = messages["bucket"][0].as_py()
    tokens, owners = (
        np.frombuffer(b"".join(encode_utf8(messages[name].drop_null())), dtype)
        for name, dtype in (("tokens", np.uint32), ("owners", np.int64))
    )
    keys = np.sort(
        tokens.astype(np.uint64) << np.uint64(32) | np.arange(len(tokens), dtype="u8")
    )
    is_first = is_run_start(keys >> np.uint64(32))
    duplicate_indices = keys[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
    tokens = tokens[duplicate_indices]
    owners = owners[duplicate_indices]

    order = np.argsort(owners, kind="stable")
    order = order[is_run_start(owners[order], tokens[order])]
    token_ids = np.cumsum(is_run_start(tokens))[order]
    counts = np.bincount(token_ids)[token_ids]
    order = order[counts > 1]
    counts = np.minimum(counts[counts > 1], _MAX_COUNT)
    ranks = _encode_ranks(
        tokens[order].astype(np.int64) | bucket << _TOKEN_BITS, counts
    )
    bounds = run_boundaries(owners[order])
    shared_tokens = {
        "owner": owners[order[bounds[:-1]]],
        "part": np.full(len(bounds) - 1, bucket),
        "spare": pa.nulls(len(bounds) - 1, pa.int64()),
        "ranks": pa.ListArray.from_arrays(bounds, ranks),
    }
    per_set = messages.select(["owner", "spare", "ranks"]).drop_null()
    return pa.concat_tables(
        [pa.table(shared_tokens), per_set], promote_options="default"
    )


def _encode_ranks(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts << _RANK_BITS | tokens & (2**_RANK_BITS - 1)
