"""Linear systems and shortest paths over a sparse graph with integer node ids.

Each node has an equation, stored as one row per *term*: a ``weight`` on the value of a ``source``,
or a constant if the source is null. Each iteration joins the terms with the current values and
aggregates them, propagating values by one hop. This converges quickly on well-connected graphs but
slowly on chains, so chains are first contracted by path doubling in O(log n) iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from operator import add, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, try_divide, when

from learnflow.functions.rates import or_zero
from learnflow.operators.fixed_point import solve_fixed_point
from learnflow.operators.joins import skew_join
from learnflow.operators.reuse import cached
from learnflow.session import session_defaults
from learnflow.storage.workspace import materialised, materialise_with_metrics, release

# Maximum in-degree of a chain node, allowing for bidirectional chains and edges from a hub.
_CHAIN_SOURCES = 3
_STEPS_PER_PASS = 8
_TERMS_PER_TASK = 2_000_000


class _PathAlgebra(NamedTuple):
    """Operations that combine weights along a path and across paths, and eliminate self-loops."""

    along: Callable[[Column, Column], Column]
    across: Callable[[Column], Column]
    without_loop: Callable[[Column, Column], Column]


_SUM_PRODUCT = _PathAlgebra(
    mul, F.sum, lambda weight, loop: or_zero(try_divide(weight, 1 - or_zero(loop)))
)
_MIN_PLUS = _PathAlgebra(add, F.min, lambda weight, loop: weight)


def solve_linear(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Return the least solution of ``value = given + sum(weight * value[source])`` per ``node``.

    ``nodes`` has ``node`` and ``given``; ``edges`` has a ``weight`` per ``source`` and ``node``.
    The weights must describe a random walk that eventually terminates wherever ``given`` is
    nonzero. Sources missing from ``nodes`` count as 0, and nodes unreachable from any nonzero
    ``given`` are exactly 0.
    """
    terms = _contract_chains(nodes, edges, _SUM_PRODUCT)
    constants = terms.filter("source IS NULL").selectExpr("node", "weight AS value")
    # Partition terms by source and constants by node, so each step shuffles only partial sums.
    partitioned_terms = terms.selectExpr(
        "*", "coalesce(source, node) AS home"
    ).repartition("home")
    weighted_sum = expr("sum(if(source IS NULL, weight, weight * value)) AS value")

    def propagate(values: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_PASS):
            current_values = values.toDF("home", "value").hint("shuffle_hash")
            values = (
                partitioned_terms.join(current_values, "home")
                .groupBy("node")
                .agg(weighted_sum)
            )
        return values

    spark = nodes.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, terms.count() // _TERMS_PER_TASK
    )
    static_plan_conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with session_defaults(spark, static_plan_conf), cached(partitioned_terms):
        return solve_fixed_point(constants, propagate, tolerance)


def shortest_path_lengths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``depth`` in hops from the nearest ``is_start`` node, null if unreachable.

    ``edges`` has one row per directed edge from ``source`` to ``node``. Each iteration relaxes
    only the edges leaving the frontier: the nodes whose depth has just decreased.
    """
    initial_depths = nodes.select(
        "node", when(col("is_start"), 0).otherwise(math.inf).alias("given")
    )
    terms = _contract_chains(
        initial_depths, edges.withColumn("weight", lit(1)), _MIN_PLUS
    )
    depths = terms.filter("source IS NULL").select(
        "node", col("weight").alias("depth"), (col("weight") < math.inf).alias("fell")
    )
    while True:
        frontier = depths.filter("fell").selectExpr("node AS source", "depth")
        candidates = terms.join(frontier, "source").selectExpr(
            "node", "depth + weight AS offer"
        )
        relaxed = (
            depths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("depth").alias("depth"), F.min("offer").alias("offer"))
            .selectExpr("node", "least(depth, offer) AS depth", "offer < depth AS fell")
        )
        prev_depths, (depths, (n_updated,)) = depths, materialise_with_metrics(
            relaxed, "count_if(fell)"
        )
        release(prev_depths)
        if not n_updated:
            return depths.selectExpr("node", "try_cast(depth AS INT) AS depth")


def _contract_chains(
    nodes: DataFrame, edges: DataFrame, algebra: _PathAlgebra
) -> DataFrame:
    """Return an equivalent system in which chain nodes depend directly on the chain's endpoints.

    Each iteration substitutes the equations of low-degree nodes into each other, doubling the path
    length they cover (cyclic reduction; Hockney and Jesshope, 1981). An equation that exceeds
    ``_CHAIN_SOURCES`` sources is finalised, so the term count stays proportional to the edge count.
    """
    constants = nodes.selectExpr(
        "bigint(node)", "bigint(NULL) AS source", "double(given) AS weight"
    )
    terms = constants.union(
        edges.selectExpr("bigint(node)", "bigint(source)", "double(weight)")
    )
    is_low_degree = (count("source") <= _CHAIN_SOURCES).alias("is_thin")
    terms, (n_low_degree,) = materialise_with_metrics(
        skew_join(terms, terms.groupBy("node").agg(is_low_degree), ["node"], "inner"),
        "count_if(is_thin AND source IS NULL)",
    )
    finalised = terms.filter("NOT is_thin")
    for _ in range(n_low_degree.bit_length()):
        substituted = _substitute_equations(terms.filter("is_thin"), algebra)
        terms, (n_active,) = materialise_with_metrics(
            substituted, "count_if(is_thin AND is_new)"
        )
        terms = terms.drop("is_new")
        finalised = finalised.union(terms.filter("NOT is_thin"))
        if not n_active:
            break
    return materialised(
        finalised.union(terms.filter("is_thin")).drop("is_thin").hint("rebalance")
    )


def _substitute_equations(terms: DataFrame, algebra: _PathAlgebra) -> DataFrame:
    """Substitute the equations into each other; ``is_new`` flags terms with a substituted source."""
    source_terms = terms.selectExpr(
        "node AS source", "source AS beyond", "weight AS onward"
    )
    weight = col("weight")
    source = col("source")
    is_replaced = isnotnull("onward")
    new_source = when(is_replaced, col("beyond")).otherwise(source).alias("source")
    path_weight = when(is_replaced, algebra.along(weight, col("onward"))).otherwise(
        weight
    )
    node_window = Window.partitionBy("node")
    is_self_loop = source.eqNullSafe(col("node"))
    return (
        terms.join(source_terms, "source", "left")
        .repartition("node")
        .groupBy("node", new_source)
        .agg(
            algebra.across(path_weight).alias("weight"),
            (count("beyond") > 0).alias("is_new"),
        )
        .select(
            "node",
            "source",
            algebra.without_loop(
                weight, F.max(when(is_self_loop, weight)).over(node_window)
            ).alias("weight"),
            (
                count(when(~is_self_loop, source)).over(node_window) <= _CHAIN_SOURCES
            ).alias("is_thin"),
            "is_new",
        )
        .filter(~is_self_loop)
    )
