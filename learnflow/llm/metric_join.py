"""Exact similarity join using recursive Voronoi partitioning (Silva and Reed, 2012).

While a region is too large for one task, Spark samples pivots from it and assigns its sets to the
pivots' regions and boundary windows. Each task then continues partitioning locally. A region that
pivots cannot shrink is split into tiles of bounded size, so the recursion always terminates and no
pairs are missed.

When only connected components are needed, sets linked to a region's pivot need not be compared
with each other, so a large cluster of near-duplicates is processed in linear time.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from learnflow.llm.documents import with_join_hint
from learnflow.llm.shingles import Similarity
from learnflow.llm.voronoi import (
    NUM_PIVOTS,
    SetSpace,
    find_pairs_in_region,
    assign_regions,
)
from learnflow.llm.words import encode_utf8
from learnflow.operators.components import find_component_roots
from learnflow.operators.ranking import top_per_group
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised, materialise_with_metrics

pickle_module_by_value(__name__)

TILE_SHINGLES = 2**20

# Fixed overhead added to each set's shingle count, which limits a tile to about a thousand sets.
_SET_WEIGHT = 1024
_MEMBER_SCHEMA = (
    "region long, node long, shingles binary, size long, home boolean, linked boolean"
)


def find_similar_pairs(
    sets_df: DataFrame,
    similarity: Similarity,
    all_pairs: bool,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return pairs of similar nodes as edges (``a``, ``b``).

    ``sets_df`` has columns ``region``, ``node``, ``shingles`` and ``size`` (the shingle count).
    With ``all_pairs``, each similar pair is returned exactly once. Otherwise, fewer edges are
    returned, but they form the same connected components.
    """
    members_df = materialised(
        sets_df.selectExpr("*", "true AS home", "false AS linked", "0L AS parent")
    )
    edges_df = sets_df.sparkSession.range(0).selectExpr("id AS a", "id AS b")
    for depth in count():
        regions_df, (n_to_split, n_to_join) = materialise_with_metrics(
            _plan_regions(members_df, tile_shingles),
            "count_if(is_split)",
            "count_if(NOT is_split)",
        )
        if n_to_join:
            leaves_df = members_df.join(
                with_join_hint(regions_df.filter("NOT is_split"), n_to_join), "region"
            )
            edges_df = edges_df.union(_join_tiles(leaves_df, similarity, all_pairs))
        if not n_to_split:
            return edges_df
        oversized_df = members_df.join(
            with_join_hint(regions_df.filter("is_split"), n_to_split), "region"
        )
        members_df = materialised(
            _split_regions(oversized_df, similarity, all_pairs, depth)
        )
        edges_df = edges_df.union(members_df.filter("linked").select("node", "pivot"))


def _plan_regions(members_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Compute the split flag and chunk counts for each region that may contain new pairs.

    Either the region's replicated (non-``home``) sets or its already linked sets, whichever weigh
    more, are marked *passive*. Passive sets are not compared with each other.
    """

    def sum_weight(condition: str) -> Column:
        return F.sum(expr(f"if({condition}, size + {_SET_WEIGHT}, 0)"))

    def count_chunks(weight: Column) -> Column:
        return ceil(weight / tile_shingles).cast("int")

    home_weight = sum_weight("home")
    passive_weight = greatest(sum_weight("NOT home"), sum_weight("linked"))
    active_weight = sum_weight("true") - passive_weight
    parent_weight = F.max("parent")
    has_shrunk = (parent_weight == 0) | (4 * home_weight <= 3 * parent_weight)
    regions_df = members_df.groupBy("region").agg(
        home_weight.alias("homes"),
        ((active_weight > tile_shingles) & has_shrunk).alias("is_split"),
        (sum_weight("linked") > sum_weight("NOT home")).alias("linked_are_passive"),
        count_chunks(active_weight).alias("active_chunks"),
        count_chunks(passive_weight).alias("passive_chunks"),
    )
    return regions_df.filter("homes > 0 AND active_chunks > 0")


def _split_regions(
    members_df: DataFrame, similarity: Similarity, all_pairs: bool, depth: int
) -> DataFrame:
    """Sample pivots for each region and assign its sets to subregions, one chunk at a time."""

    def assign_chunk(sets: pa.Table, pivots: pa.Table) -> pa.Table:
        return _assign_to_pivots(sets, pivots.sort_by("node"), similarity, all_pairs)

    n_chunks = col("active_chunks") + col("passive_chunks")
    sample_key = xxhash64(lit(depth), "node")
    sampled_df = materialised(
        top_per_group(
            members_df.filter("home"), ["region"], [sample_key, "node"], NUM_PIVOTS
        )
    )
    pivots_df = sampled_df.select(
        "region",
        "node",
        "shingles",
        explode(sequence(lit(0), n_chunks - 1)).alias("chunk"),
    )
    chunk_groups = members_df.withColumn("chunk", _chunk_id(n_chunks)).groupBy(
        "region", "chunk"
    )
    cogrouped = chunk_groups.cogroup(pivots_df.groupBy("region", "chunk"))
    assigned_df = cogrouped.applyInArrow(
        assign_chunk, f"{_MEMBER_SCHEMA}, parent long, pivot long"
    )
    return assigned_df.withColumn("region", xxhash64("region", "pivot"))


def _assign_to_pivots(
    sets: pa.Table, pivots: pa.Table, similarity: Similarity, all_pairs: bool
) -> pa.Table:
    n_pivots = len(pivots)
    space = SetSpace(encode_utf8(pivots["shingles"]) + encode_utf8(sets["shingles"]))
    intersection, union = space.overlaps(
        np.arange(n_pivots + len(sets)), np.arange(n_pivots)
    )
    distances = 1 - (intersection / union)[n_pivots:]
    in_region, is_home = assign_regions(
        distances, sets["home"].to_numpy(), similarity.radius
    )
    is_linked = np.zeros_like(in_region)
    if not all_pairs:
        is_similar = similarity.links(intersection, union)
        pivot_roots = find_component_roots(n_pivots, *is_similar[:n_pivots].nonzero())
        is_linked[:, 1:] = is_similar[n_pivots:] @ (pivot_roots[:, None] == pivot_roots)
    rows, regions = in_region.nonzero()
    member_columns = {
        name: sets[name].take(rows) for name in ("region", "node", "shingles", "size")
    }
    return pa.table(
        member_columns
        | {
            "home": is_home[in_region],
            "linked": is_linked[in_region],
            "parent": sets["homes"].take(rows),
            "pivot": np.append(-1, pivots["node"].to_numpy())[regions],
        }
    )


def _join_tiles(
    members_df: DataFrame, similarity: Similarity, all_pairs: bool
) -> DataFrame:
    """Join each active chunk with itself and all later chunks; most regions are a single chunk."""

    def join_group(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("node"), similarity, all_pairs)

    n_active = col("active_chunks")
    n_passive = col("passive_chunks")
    chunk = col("chunk")
    is_passive = expr("if(linked_are_passive, linked, NOT home)")
    assigned_chunk = when(is_passive, n_active + _chunk_id(n_passive)).otherwise(
        _chunk_id(n_active)
    )
    partner_chunks = sequence(
        lit(0), when(is_passive, n_active).otherwise(n_active + n_passive) - 1
    )
    tiles_df = members_df.select(
        "*", assigned_chunk.alias("chunk"), explode(partner_chunks).alias("partner")
    ).select(
        *["region", "node", "shingles", "home", "chunk"],
        least(chunk, "partner").alias("low"),
        greatest(chunk, "partner").alias("high"),
    )
    return tiles_df.groupBy("region", "low", "high").applyInArrow(
        join_group, "a long, b long"
    )


def _join_tile(tile: pa.Table, similarity: Similarity, all_pairs: bool) -> pa.Table:
    nodes, is_home, chunk, low, high = (
        tile[name].to_numpy() for name in ("node", "home", "chunk", "low", "high")
    )
    space = SetSpace(encode_utf8(tile["shingles"]))
    indices = np.arange(len(tile))
    pairs = find_pairs_in_region(space, indices, chunk == low, similarity)
    a, b = np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
    if all_pairs:
        owned_by_tile = (is_home[a] | is_home[b]) & (
            np.maximum(chunk[a], chunk[b]) == high[a]
        )
        return pa.table({"a": nodes[a[owned_by_tile]], "b": nodes[b[owned_by_tile]]})
    roots = find_component_roots(len(tile), a, b)
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(roots != indices)


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("node"), n_chunks).cast("int")
