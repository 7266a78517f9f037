"""Streaming sources and sinks for topics, backed by Kafka or, without a broker, by a directory.

Both implementations return records with the ``schemas.RECORD_DDL`` schema, so jobs run on either.
"""

from __future__ import annotations

import json
import logging
import posixpath
import time
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from learnflow.functions.lookups import map_lookup
from learnflow.functions.rates import or_zero
from learnflow.functions.times import timestamp_literal, wall_clock, timestamp_to_ntz
from learnflow.operators.offsets import Positions, filter_unread
from learnflow.schemas import INPUT_TABLES, RECORD_DDL, TOPIC_TABLES
from learnflow.sources.tables import table_path
from learnflow.storage.files import Files, unique_name
from learnflow.storage.workspace import materialised, release

TOPIC_PARTITIONS = 10
# The slowest consumer's default batch limit, summed over ten partitions.
RECORDS_PER_FILE = 600
BULK_RECORDS_PER_FILE = 1_000_000

# Kafka producer settings for acknowledgements (acks) and batching.
ALL_REPLICAS, LEADER_ONLY = "-1", "1"
PRODUCER_BATCHING = {
    "batch.size": "16384",
    "linger.ms": "10",
    "buffer.memory": "33554432",
}

_EARLIEST = -2
_UNCAPPED_BYTES_PER_CORE = 256 * 1024 * 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka``; ``options`` are passed to the connector.

    All partitions are read, including those added later. Unless ``partitions`` is set, the
    partition count is fetched from the brokers when a stream starts.
    """

    name: str
    brokers: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    is_ordered: ClassVar[bool] = True

    def stream(
        self,
        spark: SparkSession,
        start: Positions | None = None,
        batch_cap: int | None = None,
        group: str | None = None,
    ) -> DataFrame:
        """Stream records from the ``start`` offsets.

        Each micro-batch is limited to ``batch_cap`` times the partition count. The connector splits
        that limit in proportion to lag, so a busy partition may exceed ``batch_cap``.
        """
        topic = self
        if self.partitions is None and (start or batch_cap):
            topic = replace(self, partitions=self._count_partitions(spark))
        options = topic.consumer_options(start, batch_cap, group)
        reader = spark.readStream.format("kafka").options(**options)
        # The connector ignores startingOffsets once a checkpoint exists.
        return filter_unread(kafka_records(reader.load()), start or {})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return kafka_records(
            spark.read.format("kafka").options(**self.consumer_options()).load()
        )

    def publish(self, lines: DataFrame, acks: str = ALL_REPLICAS) -> None:
        """Publish each ``line`` as an unkeyed message. Fails unless all are acknowledged."""
        messages_df = lines.select(col("line").alias("value"))
        messages_df.write.format("kafka").options(**self.producer_options(acks)).save()

    def consumer_options(
        self,
        start: Positions | None = None,
        batch_cap: int | None = None,
        group: str | None = None,
    ) -> dict[str, str]:
        """Build the connector's read options. Spark does not commit group offsets to Kafka."""
        options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if start:
            # The connector requires exactly the existing partitions, with a stored offset or not.
            offsets = {
                partition: start.get(partition, _EARLIEST)
                for partition in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        if batch_cap is not None:
            options["maxOffsetsPerTrigger"] = str(batch_cap * self.partitions)
        if group is not None:
            options["kafka.group.id"] = group
        return {"kafka.bootstrap.servers": self.brokers, **options, **self.options}

    def producer_options(self, acks: str) -> dict[str, str]:
        """Build the connector's write options."""
        client_config = {
            "bootstrap.servers": self.brokers,
            "acks": acks,
            **PRODUCER_BATCHING,
        }
        options = {f"kafka.{name}": value for name, value in client_config.items()}
        return {"topic": self.name, **options, **self.options}

    def _count_partitions(self, spark: SparkSession) -> int:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.consumer_options().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        admin_client_cls = spark._jvm.org.apache.kafka.clients.admin.AdminClient
        with closing(admin_client_cls.create(properties)) as admin:
            topics = admin.describeTopics([self.name]).allTopicNames().get()
            return len(topics[self.name].partitions())


@dataclass(frozen=True)
class FolderTopic:
    """A durable topic backed by Parquet files instead of a broker. Supports one writer at a time.

    Micro-batches consist of whole files, so ``records_per_file`` sets the rate limit granularity.
    ``partitions`` is the number of partitions to publish to; streams read all that exist.

    A rate-limited stream first counts the records in every file, since other writers may have
    produced larger files. Set ``only_own_files`` to skip this scan if all files were written
    through this topic.
    """

    name: str
    path: str
    partitions: int = TOPIC_PARTITIONS
    records_per_file: int = RECORDS_PER_FILE
    only_own_files: bool = False

    is_ordered: ClassVar[bool] = False

    def stream(
        self,
        spark: SparkSession,
        start: Positions | None = None,
        batch_cap: int | None = None,
        group: str | None = None,
    ) -> DataFrame:
        """Stream from ``start``, with about ``batch_cap`` records per partition per micro-batch."""
        files_per_batch = batch_cap and self._files_within(
            spark, batch_cap * self.partitions
        )
        return filter_unread(
            stream_parquet(spark, self.path, RECORD_DDL, files_per_batch), start or {}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return (
            spark.read.schema(RECORD_DDL)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publish(self, lines: DataFrame, acks: str = ALL_REPLICAS) -> None:
        """Append each ``line`` as an unkeyed record. Files are durable, so ``acks`` is ignored.

        Lines are assigned to partitions round-robin, so every file is balanced across partitions
        and each partition's offsets stay contiguous.
        """
        spark, end_offsets = lines.sparkSession, {}
        if Files(spark, self.path).names(self.path):
            by_partition = self.read(spark).groupBy("partition_id")
            end_offsets = dict(by_partition.agg(F.max("msg_offset") + 1).collect())
        with _with_row_numbers(lines) as numbered_df:
            partition = col("number") % self.partitions
            offset = or_zero(map_lookup(end_offsets, partition)) + expr(
                f"number div {self.partitions}"
            )
            self.append(
                numbered_df.select(
                    partition.alias("partition_id"),
                    offset.alias("msg_offset"),
                    timestamp_literal(wall_clock()).alias("arrived_at"),
                    lit(None).cast("string").alias("msg_key"),
                    col("line").alias("msg_value"),
                )
            )

    def append(self, records_df: DataFrame) -> None:
        """Atomically append records, preserving their offsets. Streams read them in row order."""
        fs = Files(records_df.sparkSession, self.path)
        segment = unique_name()
        staging_dir = f"{self.path}/_{segment}"
        records_df.write.option("maxRecordsPerFile", self.records_per_file).parquet(
            staging_dir
        )
        # The file source orders files by modification time, but tasks finish in any order.
        for name in fs.names(staging_dir):
            fs.set_modified(f"{staging_dir}/{name}", time.time_ns() // 1_000_000)
            time.sleep(0.001)
        fs.move(staging_dir, f"{self.path}/{segment}")

    def _files_within(self, spark: SparkSession, max_records: int) -> int:
        """Return the file limit per batch, based on the largest existing or configured file size."""
        max_file_records = self.records_per_file
        if not self.only_own_files:
            counts_df = self.read(spark).groupBy(col("_metadata.file_path")).count()
            max_file_records = max(
                counts_df.agg(F.max("count")).first()[0] or 0, max_file_records
            )
        if max_file_records > max_records:
            message = "%s has files of up to %d records, so batches will exceed their cap of %d"
            _log.warning(message, self.path, max_file_records, max_records)
        return max(1, max_records // max_file_records)


Topic = KafkaTopic | FolderTopic


@contextmanager
def _with_row_numbers(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the lines ordered by a contiguous, zero-based ``number`` column.

    Only one row per Spark partition is collected to the driver.
    """
    id_cols = spark_partition_id().alias("task"), monotonically_increasing_id().alias(
        "id"
    )
    materialised_df = materialised(lines.select("line", *id_cols))
    task_stats = sorted(
        materialised_df.groupBy("task").agg(F.min("id"), count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in task_stats), initial=0)
    id_offsets = {
        task: start - min_id for (task, min_id, _), start in zip(task_stats, starts)
    }
    row_number = (col("id") + map_lookup(id_offsets, col("task"))).alias("number")
    sorted_df = materialised_df.repartitionById(
        max(id_offsets, default=0) + 1, "task"
    ).sortWithinPartitions("id")
    yield sorted_df.select("line", row_number)
    release(materialised_df)


def kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the record schema, casting keys and values to strings."""
    return messages_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        timestamp_to_ntz(col("timestamp")).alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def table_topic(data_dir: str, topic: str) -> FolderTopic:
    """Wrap a topic's input table in a ``FolderTopic`` so it can be streamed in place."""
    return FolderTopic(topic, table_path(data_dir, TOPIC_TABLES[topic]))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows of an input table as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory. By default, batch size scales with the core count."""
    if not Files(spark, path).exists(path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # The file source accepts a single file only if its path is a glob pattern.
    parent_dir, name = posixpath.split(path.rstrip("/"))
    pattern = posixpath.join(parent_dir, f"{{{name}}}")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    batch_bytes = spark.sparkContext.defaultParallelism * _UNCAPPED_BYTES_PER_CORE
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
