"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, so a task holds one shard and one
block, and nothing is broadcast. Each query first searches a single shard. Its kth best score there
is the threshold for all other shards, pruning tree nodes and reducing the size of the final shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from learnflow.llm.kd_tree import KdTree
from learnflow.operators.ranking import top_per_group
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised, materialise_with_metrics

pickle_module_by_value(__name__)

SHARD_ROWS = 32_768
BLOCK_ROWS = 8_192

_NO_SCORE_THRESHOLD = -(2**63)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query", "query_id", "vec_id", "score"], pa.int64())
)


def quantise(embedding_col: str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    values = col(embedding_col).cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return when(is_finite, transform(values, lambda value: floor(value * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows where either is null are ignored.
    Ranks start at 1. A query never matches its own id, and ties go to the smaller id. Shorter
    vectors are zero-padded. Inputs are not deduplicated: each copy of a vector is ranked, and each
    copy of a query gets its own matches. The job fails if scores could overflow 64 bits.
    """
    not_null = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors, (n_vectors,) = materialise_with_metrics(
        _with_row_id(vectors.filter(not_null), "row"), "count(*)"
    )
    queries, (n_queries,) = materialise_with_metrics(
        _with_row_id(queries.filter(not_null), "query"), "count(*)"
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(n_vectors / shard_rows))
    sharded = vectors.select("vec_id", "vector", _hash_bucket("row", "shard", n_shards))

    def search_shards(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        n_blocks = max(1, math.ceil(queries_per_shard / block_rows))
        vector_groups = sharded.select(
            "*", _explode_buckets("block", n_blocks)
        ).groupBy("shard", "block")
        query_groups = routed_queries.select(
            "*", _hash_bucket("query", "block", n_blocks)
        ).groupBy("shard", "block")
        schema = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
        return vector_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), schema
        )

    initial_queries = queries.select(
        "*",
        _hash_bucket("query", "shard", n_shards),
        lit(_NO_SCORE_THRESHOLD).alias("floor"),
    )
    initial_matches = materialised(search_shards(initial_queries, n_queries / n_shards))
    thresholds = initial_matches.groupBy("query").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = (
        queries.join(thresholds, "query", "left")
        .withColumn("floor", coalesce("floor", lit(_NO_SCORE_THRESHOLD)))
        .select("*", _explode_buckets("shard", n_shards))
        .filter(col("shard") != _hash_bucket("query", "shard", n_shards))
    )
    matches = initial_matches.union(search_shards(fanout_queries, n_queries))
    top_matches = top_per_group(matches, ["query"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    row_id = monotonically_increasing_id().alias(id_col)
    return df.select(
        row_id, col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _hash_bucket(id_col: str, bucket_col: str, n_buckets: int) -> Column:
    return (
        pmod(xxhash64(lit(bucket_col), id_col), lit(n_buckets))
        .cast("int")
        .alias(bucket_col)
    )


def _explode_buckets(bucket_col: str, n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1))).alias(bucket_col)


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(queries):
        return _MATCH_SCHEMA.empty_table()
    vectors, query_vectors = _to_padded_matrices(shard["vector"], queries["vector"])
    ids = shard["vec_id"].to_numpy()
    tree, matches = KdTree(ids, vectors), []
    for query, vector in zip(
        queries.drop_columns("vector").to_pylist(), query_vectors, strict=True
    ):
        query_id = query["vec_id"]
        candidates = tree.search(
            vector, k + np.count_nonzero(ids == query_id), query["floor"]
        )
        neighbours = [match for match in candidates if match[0] != query_id]
        matches += [(query["query"], query_id, *match) for match in neighbours[:k]]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, len(_MATCH_SCHEMA)).T),
        schema=_MATCH_SCHEMA,
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to a common width, using doubles for speed when scores remain exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(vector_lengths.max()) for vector_lengths in lengths))
    matrices, score_bound = [], width
    for column, vector_lengths in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < vector_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        score_bound *= max(int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    if score_bound >= 2**63:
        raise OverflowError(
            "scores could exceed 64 bits; quantise with a smaller scale"
        )
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2**53
        else matrices
    )
