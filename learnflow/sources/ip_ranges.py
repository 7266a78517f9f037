"""IP lookup table that maps non-overlapping ranges (``lo`` to ``hi``) to a ``region``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, when

from learnflow.functions.addresses import REGION_FIELDS, ipv4_address
from learnflow.functions.text import is_blank
from learnflow.schemas import INPUT_TABLES
from learnflow.storage.workspace import materialise_with_metrics


def read_ip_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read the IP lookup table from Parquet or from a ``.txt`` file with one range per line.

    The line format is ``1.0.1.0|1.0.3.255|country|area|province|city|isp``. Text input is parsed
    once and materialised so that streaming jobs do not reparse it for every micro-batch.

    Raises:
        ValueError: If a non-blank line in a text file is not a valid range.
    """
    if not path.endswith(".txt"):
        return spark.read.schema(INPUT_TABLES["ip_range"]).parquet(path)
    line = col("value")
    start_ip, end_ip, region = (get(split(line, r"\|", 3), index) for index in range(3))
    lo = ipv4_address(start_ip)
    hi = ipv4_address(end_ip)
    is_valid_range = (lo <= hi) & (size(split(region, r"\|")) == len(REGION_FIELDS))
    corrupt_record = when(is_valid_range, None).otherwise(line)
    lines = spark.read.text(path).filter(~is_blank(line))
    parsed = lines.select(lo, hi, region, corrupt_record).toDF(
        "lo", "hi", "region", "fault"
    )
    ranges, (bad_line,) = materialise_with_metrics(parsed, "min(fault)")
    if bad_line is not None:
        raise ValueError(f"{path} holds a line that is no address range: {bad_line!r}")
    return ranges.drop("fault")
