"""The plans that a corpus gets once its lookup tables are too large to broadcast.

All pages and texts here are made up for the tests.
"""

from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from learnflow.llm.documents import skew_aware_left_join
from learnflow.llm.html_extraction import extract_main_text, select_article_paths
from learnflow.llm.jaccard import drop_near_duplicates
from learnflow.llm.line_dedup import drop_duplicate_lines
from learnflow.llm.packing import pack_pieces
from learnflow.llm.warc import normalise_archives, read_archives, write_archives
from learnflow.session import session_defaults
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"


@contextmanager
def as_if_large(spark):
    """No lookup table is small, and adaptive execution neither merges nor splits partitions."""
    with (
        patch.multiple(
            "learnflow.llm.documents", MAX_BROADCAST_BYTES=-1, ROWS_PER_LANE=4
        ),
        session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}),
    ):
        yield


def get_max_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_busy_keys_are_spread_whether_found_missing_or_null(spark):
    rows = list(
        enumerate([*["found", "missing", None] * 300, "rare", "rare and missing"])
    )
    values = {"found": 1, "rare": 2, "unused": 3}
    left = spark.createDataFrame(rows, "id long, key string")
    table = spark.createDataFrame(list(values.items()), "key string, value long")
    with as_if_large(spark):
        joined = skew_aware_left_join(
            left, table, left.groupBy("key").count(), xxhash64("id")
        )
        assert collect_sorted_rows(joined) == sort_rows(
            (key, n, values.get(key)) for n, key in rows
        )
        assert get_max_partition_fraction(joined) < 0.25


def test_a_huge_host_is_spread_and_still_overrules_its_pages(spark):
    def page(story, other):
        return f'<div class="left"><p>{story}</div><div class="right"><p>{other}</div>'

    stories = {n: generate_text(n, 30 if n % 10 else 3) for n in range(300)}
    rows = [
        (n, f"http://a.example/{n}", page(text, generate_text(0, 9)))
        for n, text in stories.items()
    ]
    pages = documents(spark, [*rows, (300, None, None)], PAGES_SCHEMA)
    with as_if_large(spark):
        found = extract_main_text(pages, select_article_paths(pages)).select(
            "page_id", "text"
        )
        assert collect_sorted_rows(found) == [*stories.items(), (300, "")]
        assert get_max_partition_fraction(found) < 0.3


def test_copies_of_one_payload_fill_many_archives(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", None if n % 3 == 0 else "x" * 100)
        for n in range(600)
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    fetched_at = datetime(2024, 3, 1, tzinfo=UTC)
    with as_if_large(spark):
        archives = write_archives(pages, f"{tmp_path}/whole", fetched_at)
    seekable = normalise_archives(archives, f"{tmp_path}/seekable")
    assert seekable.agg(F.max("n_records")).first()[0] < 150
    assert collect_sorted_rows(
        read_archives(seekable).select("page_id", "record_type", "refers_to")
    ) == [
        (n, "revisit", 1) if html and n > 1 else (n, "response", None)
        for n, _, html in rows
    ]


def test_shuffled_bitmaps_drop_the_same_lines(spark):
    rows = [(n, f"{generate_text(n, 9)}\nall rights reserved") for n in range(40)]
    docs = documents(spark, rows + make_edge_case_rows())
    expected = collect_sorted_rows(drop_duplicate_lines(docs))
    with as_if_large(spark):
        assert collect_sorted_rows(drop_duplicate_lines(docs)) == expected


def test_shuffled_verdicts_leave_one_of_each_group(spark):
    story = generate_text("story", 300)
    stay = [(1, story), (4, generate_text(4, 300)), (5, None)]
    docs = documents(
        spark, [*stay, (1, story), (2, story), (3, replace_random_words(story, 0, 2))]
    )
    with as_if_large(spark):
        assert (
            collect_sorted_rows(drop_near_duplicates(docs).select("doc_id", "text"))
            == stay
        )


def test_a_shuffled_plan_packs_alike(spark):
    pieces = spark.range(200).selectExpr("id", "id * id % 61 + 1 AS length")
    expected = collect_sorted_rows(pack_pieces(pieces, 64))
    with as_if_large(spark):
        assert collect_sorted_rows(pack_pieces(pieces, 64)) == expected
