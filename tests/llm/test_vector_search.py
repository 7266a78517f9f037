import math

import numpy as np
import pytest

from learnflow.llm.kd_tree import KdTree
from learnflow.llm.queries import nearest_embeddings
from learnflow.llm.vector_search import quantise, top_inner_products
from learnflow.sql import load_sql
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)
        )


def test_kd_tree_is_exact_and_prunes_most_leaves_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-50, 50, (4000, 3))
    tree = KdTree(np.arange(4000), vectors, leaf_size=8)
    for query in vectors[:50]:
        expected = brute_force_top_k(
            list(enumerate(vectors.tolist())), [(-1, query.tolist())], 5
        )
        assert tree.search(query, 5, -math.inf) == [row[2:] for row in expected]
    assert tree.leaves_read < 50 * 512 / 10


def test_kd_tree_reads_no_leaves_when_min_score_exceeds_all_bounds():
    tree = KdTree(np.arange(3), np.eye(3))
    assert (tree.search(np.ones(3), 2, 4), tree.leaves_read) == ([], 0)


@pytest.mark.parametrize("scale", [1, 2**28 + 1])
def test_sharded_search_matches_brute_force_with_ties_duplicates_and_mixed_lengths(
    spark, scale
):
    base_vectors = np.random.default_rng(2).integers(-2, 3, (200, 4))
    rows = list(enumerate((base_vectors * scale).tolist())) + [
        (n, [1, 1, 1, 1]) for n in range(200, 300)
    ]
    rows += [rows[10], rows[11], (310, []), (320, [5]), (321, [0, 0, 0, 0, 9])]
    vectors = documents(
        spark, [*rows, (None, [9, 9, 9, 9]), (330, None)], VECTORS_SCHEMA
    )
    actual = top_inner_products(vectors, vectors.filter("vec_id % 10 = 0"), 5, 20, 8)
    assert collect_sorted_rows(actual) == sorted(
        brute_force_top_k(rows, [r for r in rows if r[0] % 10 == 0], 5)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    pair_df = documents(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(pair_df, pair_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(empty_df, empty_df, 5).collect() == []


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    rows = [[0.5, -0.001], [1.0, None], [math.nan], [-math.inf], None]
    vectors = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    actual = vectors.select(quantise("embedding", 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]


def test_report_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.1")
    expected = run_sql(load_sql("nearest_embeddings"), data_dir)
    assert_same_rows(nearest_embeddings(spark, data_dir), expected)
