"""Read input tables from a data directory as raw records or parsed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from learnflow.operators import geo, parsing
from learnflow.operators.joins import union_with_label
from learnflow.schemas import INPUT_TABLES, TOPIC_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the exercise and page topic records, adding a ``topic`` column."""
    tables = {
        topic: read_table(spark, data_dir, table)
        for topic, table in TOPIC_TABLES.items()
    }
    return union_with_label("topic", tables)


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid exercise attempts."""
    return parsing.parse_attempts(read_table(spark, data_dir, "qz_log"))


def read_views(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> DataFrame:
    """Read all page views, regardless of page IDs, with the requested fields as strings."""
    return parsing.parse_views(read_table(spark, data_dir, "page_log"), fields)


def read_jumps(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read page views that have all three page IDs, with those IDs and the requested fields."""
    return parsing.parse_jumps(read_table(spark, data_dir, "page_log"), fields)


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid video play events."""
    return parsing.parse_plays(read_table(spark, data_dir, "course_learn_log"))


def read_range_index(
    spark: SparkSession, data_dir: str, places: Sequence[str] = ("province",)
) -> DataFrame:
    """Read the IP ranges and build a lookup index for the region fields in ``places``."""
    return geo.index_ranges(read_table(spark, data_dir, "ip_range"), places)


def read_located_views(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (),
    places: Sequence[str] = ("province",),
) -> DataFrame:
    """Read and geolocate page views, with ``ip``, ``fields`` and the region fields in ``places``."""
    views = read_views(spark, data_dir, ["ip", *fields])
    return geo.locate(views, read_range_index(spark, data_dir, places))
