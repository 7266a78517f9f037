"""Extract the main text of web pages, using per-host voting on the article's DOM path.

Scoring a page in isolation can fail, for example when a long comment outscores a short article.
Pages on the same host share a few layouts, so each page votes for the path of its best container,
Spark counts the votes per host, and every page is parsed again with the selected paths. Votes are
pre-aggregated before the shuffle. Pages are shuffled only if the path table is too large to
broadcast, in which case skewed hosts are salted across tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from learnflow.llm.documents import skew_aware_left_join, null_to_empty, row_hash
from learnflow.llm.html_scoring import ScoredPage
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised

pickle_module_by_value(__name__)

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.25

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def select_article_paths(
    pages_df: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return each ``host`` with the article ``paths`` that meet both vote thresholds.

    Pages without a host or an article do not vote. Duplicate rows each count as a vote.
    """

    @arrow_udf("string")
    def find_best_path(html: pa.Array) -> pa.Array:
        return pa.array(
            [ScoredPage(page.as_py()).best_path() for page in html], pa.string()
        )

    host_pages_df = pages_df.select(
        _extract_host().alias("host"), null_to_empty("html").alias("html")
    ).filter("host != ''")
    page_paths_df = host_pages_df.select("host", find_best_path("html").alias("path"))
    votes_df = materialised(page_paths_df.groupBy("host", "path").count()).dropna()
    host_totals_df = votes_df.groupBy("host").agg(F.sum("count").alias("turnout"))
    return (
        votes_df.filter(col("count") >= min_votes)
        .join(host_totals_df, "host")
        .filter(col("count") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(sort_array(collect_list("path")).alias("paths"))
    )


def extract_main_text(pages_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column holding each page's article blocks, one per line.

    ``paths_df`` comes from ``select_article_paths``, run on these pages or an earlier crawl. A page
    that matches none of its host's paths, or has no host, falls back to its own best container,
    with ties broken by document order. Null ``html`` or a page without an article gives an empty
    string.
    """

    @arrow_udf("string")
    def extract_text(html: pa.Array, article_paths: pa.Array) -> pa.Array:
        pairs = zip(html, article_paths.to_pylist(), strict=True)
        texts = [ScoredPage(page.as_py()).text(paths or ()) for page, paths in pairs]
        return pa.array(texts, pa.string())

    host_pages_df = pages_df.select(
        _extract_host().alias("host"), struct("*").alias("row")
    )
    joined_df = skew_aware_left_join(
        host_pages_df,
        paths_df,
        counts=pages_df.groupBy(_extract_host().alias("host")).count(),
        salt=row_hash(col("row")),
        extra_bytes="octet_length(concat_ws('', host, paths))",
    )
    row_with_text = col("row").withField(
        "text", extract_text(null_to_empty("row.html"), "paths")
    )
    return joined_df.select(row_with_text.alias("row")).select("row.*")


def _extract_host() -> Column:
    return lower(regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
