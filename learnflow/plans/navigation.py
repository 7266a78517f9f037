"""Graph analysis of observed page transitions. Page IDs below 1 are external to the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    stack,
    struct,
)

from learnflow.operators.funnel import HOME_PAGE, ORDER_PAGE
from learnflow.operators.graphs import shortest_path_lengths, solve_linear
from learnflow.schemas import ROUTE_FIELDS
from learnflow.sources.tables import read_jumps
from learnflow.storage.workspace import materialised

DAMPING = 0.85

_TOLERANCE = 1e-11
_INTERNAL_LINK_FILTER = "source > 0 AND node > 0"


def page_transition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's next-page distribution, to show link usage and where visitors exit.

    Returns one row per page and next page (0 means exit), with its ``share`` of the page's jumps
    and its rank (``place``). The windows run over aggregated counts, so each window partition has
    at most one row per next page.
    """
    rank_window = Window.partitionBy("page_id").orderBy(desc("num"), "next_page_id")
    return _transitions(spark, data_dir).withColumns(
        {"share": _share_per_page("page_id"), "place": row_number().over(rank_window)}
    )


def page_importance(
    spark: SparkSession, data_dir: str, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank over the observed links, weighted by jump count.

    A score is the share of time a random surfer spends on the page, so scores sum to 1. The restart
    term is the same for every page, so it is set to 1 and the scores are normalised afterwards.
    """
    transitions = materialised(
        _transitions(spark, data_dir).toDF("source", "node", "num")
    )
    edges = transitions.filter(_INTERNAL_LINK_FILTER).withColumn(
        "weight", damping * _share_per_page("source")
    )
    scores = solve_linear(
        _distinct_pages(transitions).withColumn("given", lit(1)), edges, _TOLERANCE
    )
    total = scores.agg(F.sum("value")).scalar()
    return scores.select(
        col("node").alias("page_id"), (col("value") / total).alias("score")
    )


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the order page from each page before exiting.

    ``p_order`` is 1 for the order page. For other pages it is the mean of the next pages'
    probabilities, weighted by jump count. It is exactly 0 if the order page is unreachable.
    """
    node = col("node")
    transitions = _transitions(spark, data_dir).toDF("node", "source", "num")
    transitions = materialised(transitions.filter(node > 0))
    page_totals = transitions.groupBy(node).agg(F.sum("num").alias("n_jumps"))
    # Self-loops do not affect the probabilities, and dropping them speeds up the solver.
    outgoing = transitions.filter((node != col("source")) & (node != ORDER_PAGE))
    edges = outgoing.withColumn("weight", _share_per_page("node"))
    nodes = _distinct_pages(transitions).withColumn("given", node == ORDER_PAGE)
    probabilities = solve_linear(nodes, edges.filter(_INTERNAL_LINK_FILTER), _TOLERANCE)
    p_order = greatest(least("value", lit(1.0)), lit(0.0)).alias("p_order")
    return page_totals.join(probabilities, "node").select(
        node.alias("page_id"), "n_jumps", p_order
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from the home page, to find hard-to-reach pages.

    ``depth`` is null for unreachable pages. ``via_page_id`` is the predecessor on a shortest path,
    with ties broken by the lowest page ID.
    """
    prev_page, page, next_page = ROUTE_FIELDS
    edge_cols = stack(lit(2), prev_page, page, page, next_page).alias("source", "node")
    transitions = materialised(read_jumps(spark, data_dir).select(edge_cols).distinct())
    edges = transitions.filter(_INTERNAL_LINK_FILTER)
    depths = shortest_path_lengths(
        _distinct_pages(transitions).withColumn("is_start", col("node") == HOME_PAGE),
        edges,
    )
    predecessors = (
        edges.filter(col("node") != HOME_PAGE)
        .join(depths.toDF("source", "depth").dropna(), "source")
        .groupBy("node")
        .agg(min_by("source", struct("depth", "source")).alias("via_page_id"))
    )
    return depths.join(predecessors, "node", "left").withColumnRenamed(
        "node", "page_id"
    )


def _transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped = read_jumps(spark, data_dir).groupBy("page_id", "next_page_id")
    return grouped.agg(count("*").alias("num"))


def _share_per_page(page_col: str) -> Column:
    return col("num") / F.sum("num").over(Window.partitionBy(page_col))


def _distinct_pages(transitions: DataFrame) -> DataFrame:
    endpoints = transitions.select(explode(array("source", "node")).alias("node"))
    return endpoints.filter("node > 0").distinct()
