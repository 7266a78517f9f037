import random

import numpy as np
import pytest
from pyspark.sql.functions import shiftright

from learnflow.operators.quantiles import interpolated_quantile, percentile
from learnflow.operators.running import with_balanced_chunks, max_before, sum_before
from learnflow.session import session_defaults
from tests.building import make_df
from tests.comparing import collect_sorted_rows

INPUT_SCHEMA = "key int, at bigint, n bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    rows_per_key = {1: 200, 2: 7, 3: 1}
    return sorted(
        (key, at, rng.randint(1, 9))
        for key, row_count in rows_per_key.items()
        for at in rng.sample(range(-300, 300), row_count)
    )


def earlier(rows, key, at):
    return [n for row_key, row_at, n in rows if row_key == key and row_at < at]


def test_running_sum_carries_across_chunks(rows):
    running_sum_df = sum_before(
        make_df(INPUT_SCHEMA, rows), ["key"], ["at"], shiftright("at", 4), "n"
    )
    assert collect_sorted_rows(running_sum_df) == [
        (key, at, n, sum(earlier(rows, key, at)), sum(earlier(rows, key, 300)))
        for key, at, n in rows
    ]


def test_running_max_carries_across_chunks(rows):
    running_max_df = max_before(
        make_df(INPUT_SCHEMA, rows), ["key"], ["at"], shiftright("at", 4), "n"
    )
    assert collect_sorted_rows(running_max_df.drop("n_total")) == [
        (key, at, n, max(earlier(rows, key, at), default=None)) for key, at, n in rows
    ]


def test_balanced_chunks_split_hot_key_and_preserve_order(spark, rows):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chunked_df = with_balanced_chunks(make_df(INPUT_SCHEMA, rows), ["key"], ["at"])
    chunk_ids = [
        chunk_id for key, _, _, chunk_id in collect_sorted_rows(chunked_df) if key == 1
    ]
    assert chunk_ids == sorted(chunk_ids)
    assert max(map(chunk_ids.count, chunk_ids)) < len(chunk_ids) / 4


def test_quantiles_from_counts_match_numpy_on_raw_values(rows):
    cumulative_df = sum_before(
        make_df(INPUT_SCHEMA, rows), ["key"], ["at"], shiftright("at", 4), "n"
    )
    quantiles_df = cumulative_df.groupBy("key").agg(
        percentile("at", 95), interpolated_quantile("at", 0.25)
    )
    for key, p95, p25 in collect_sorted_rows(quantiles_df):
        values = [at for row_key, at, n in rows if row_key == key for _ in range(n)]
        assert p95 == np.percentile(values, 95, method="inverted_cdf")
        assert p25 == pytest.approx(np.quantile(values, 0.25))
