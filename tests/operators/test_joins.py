import pytest
from pyspark.sql.functions import expr

from learnflow.operators.joins import (
    broadcast_if_small,
    dimension_join,
    estimate_size_bytes,
    skew_join,
)
from learnflow.session import session_defaults
from tests.building import make_df
from tests.comparing import get_physical_plan


def test_size_estimate_uses_byte_length_of_strings():
    short_df, long_df = (
        make_df("text string", [(text,), (None,)]) for text in ("", "é" * 500)
    )
    assert estimate_size_bytes(long_df) - estimate_size_bytes(short_df) == 1000


def test_broadcast_raises_when_row_size_is_unknown():
    with pytest.raises(TypeError):
        broadcast_if_small(make_df("ids array<int>", [([1],)]))


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame with a third of its rows on one key, with Spark set to treat it as large."""
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_defaults(spark, skew_conf):
        yield spark.range(30_000, numPartitions=8).select(
            "id", expr("if(id % 3 = 0, 0, id) key")
        )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(hot_rows):
    joined = skew_join(hot_rows, hot_rows.groupBy("key").count(), ["key"], "inner")
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_dimension_join_splits_hot_key_when_too_large_to_broadcast(spark, hot_rows):
    joined = dimension_join(
        hot_rows, spark.range(30_000).toDF("key"), ["key"], max_bytes=0
    )
    grouped = joined.groupBy("key", "id").count()
    assert len(grouped.collect()) == 30_000
    assert "skew=true" in get_physical_plan(grouped)
