"""Read and write log files as DataFrames with one ``line`` per row.

Written lines round-trip exactly. Readers strip a byte order mark (BOM) at the start of a file, so
an extra BOM is prepended when a file's first line starts with one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

MIN_READ_PARTITIONS = 10

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def read_lines(
    spark: SparkSession, path: str, min_partitions: int = MIN_READ_PARTITIONS
) -> DataFrame:
    """Read lines from UTF-8 text files into at least ``min_partitions`` partitions."""
    lines = spark.read.text(path).toDF("line")
    needs_repartition = lines.rdd.getNumPartitions() < min_partitions
    return lines.repartition(min_partitions) if needs_repartition else lines


def write_file_per_task(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write ``line`` to a new directory; all rows in a task must share ``partition_by`` values."""
    # Pre-sort so that the writer skips its own sort and each task's first row stays first.
    ordered = lines.sortWithinPartitions(*partition_by) if partition_by else lines
    is_first_line = monotonically_increasing_id() % _IDS_PER_TASK == 0
    _build_writer(
        _with_extra_bom(ordered, is_first_line), partition_by, compression
    ).save(path)


def write_lines(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write ``line`` to a new directory, regardless of how the input is partitioned.

    The first line of each file is not known in advance, so the rare lines that start with a BOM
    are excluded from the first pass and then written to separate files.
    """
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    non_bom_lines = lines.observe(
        observation, count_if(has_bom).alias("marked")
    ).filter(~has_bom)
    _build_writer(non_bom_lines, partition_by, compression).save(path)
    if not observation.get["marked"]:
        return
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    row_number = F.row_number().over(
        Window.partitionBy("task", *partition_by).orderBy("line")
    )
    bom_lines = (
        lines.filter(has_bom)
        .withColumn("task", pmod(spark_partition_id(), lit(num_partitions)))
        .repartitionById(num_partitions, "task")
        .withColumn("place", row_number)
        .sortWithinPartitions(*partition_by, "place")
    )
    escaped_lines = _with_extra_bom(bom_lines, col("place") == 1)
    _build_writer(escaped_lines, partition_by, compression).mode("append").save(path)


def _with_extra_bom(lines: DataFrame, is_first_line: Column) -> DataFrame:
    line = col("line")
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = concat(lit(_BYTE_ORDER_MARK), line)
    return lines.withColumn("line", when(needs_extra_bom, escaped_line).otherwise(line))


def _build_writer(
    lines: DataFrame, partition_by: Sequence[str], compression: str
) -> DataFrameWriter:
    writer = (
        lines.select(*partition_by, "line")
        .write.format("text")
        .partitionBy(*partition_by)
    )
    return writer.options(compression=compression, maxRecordsPerFile=0)
