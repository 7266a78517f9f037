"""Read and upsert SQL database tables through Spark's JDBC connector.

The connector does not support upserts, so executors load new rows into staging tables. These are
merged into the target tables with plain ``UPDATE`` and ``INSERT`` statements in one transaction.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from learnflow.storage.files import unique_name

MAX_CONNECTIONS = 10


class Upsert(NamedTuple):
    """Rows to upsert into ``table`` by ``key``. An empty key replaces all existing rows.

    Updates preserve target columns that are absent from ``rows``.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds connection options such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer column to partition on."""
        reader = self._reader(spark, table)
        if split_by is not None:
            low, high = reader.load().agg(F.min(split_by), F.max(split_by)).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=low, upperBound=high
                )
        return reader.load()

    def apply(self, spark: SparkSession, upserts: Sequence[Upsert]) -> None:
        """Apply all upserts atomically. Target tables must exist; extra source columns are ignored."""
        upserts = [self._fitted(upsert) for upsert in upserts]
        with self._connection(spark) as connection, ExitStack() as cleanup:
            execute = cleanup.enter_context(
                closing(connection.createStatement())
            ).executeUpdate
            quote = connection.getMetaData().getIdentifierQuoteString()
            statements = []
            for upsert in upserts:
                staging = f"staging_{unique_name()}"
                self._load(staging, upsert)
                cleanup.callback(execute, f"DROP TABLE {staging}")
                statements += _merge_statements(upsert, staging, quote)
            with _transaction(connection):
                for statement in statements:
                    execute(statement)

    def _options(self, table: str) -> dict[str, Any]:
        jdbc_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.max_connections,
        }
        return {**self.properties, **jdbc_options}

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._options(table))

    def _fitted(self, upsert: Upsert) -> Upsert:
        """Align an upsert with the target schema: drop extra columns and match column name case."""
        target = self._reader(upsert.rows.sparkSession, upsert.table).load()
        target_names = {name.lower(): name for name in target.columns}
        common_cols = [
            name for name in upsert.rows.columns if name.lower() in target_names
        ]
        rows = upsert.rows.select(*common_cols).toDF(
            *[target_names[name.lower()] for name in common_cols]
        )
        return Upsert(
            upsert.table, rows, [target_names[name.lower()] for name in upsert.key]
        )

    def _load(self, staging: str, upsert: Upsert) -> None:
        writer = upsert.rows.write.format("jdbc").options(**self._options(staging))
        # Use VARCHAR for string keys: not every database can compare the default LOB type.
        string_keys = [
            name
            for name in upsert.key
            if upsert.rows.schema[name].dataType == StringType()
        ]
        if string_keys:
            column_types = ", ".join(f"`{name}` VARCHAR(1024)" for name in string_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save()

    def _connection(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )


def _merge_statements(upsert: Upsert, staging: str, quote: str) -> list[str]:
    """Build the standard SQL statements that merge a staging table into the target table."""
    table = upsert.table
    columns = [f"{quote}{name}{quote}" for name in upsert.rows.columns]
    keys = [f"{quote}{name}{quote}" for name in upsert.key]
    select_list = ", ".join(f"{staging}.{name}" for name in columns)
    insert = f"INSERT INTO {table} ({', '.join(columns)}) SELECT {select_list} FROM {staging}"
    if not keys:
        return [f"DELETE FROM {table}", insert]
    join_condition = " AND ".join(f"{staging}.{name} = {table}.{name}" for name in keys)
    match_sql = f"FROM {staging} WHERE {join_condition}"
    assignments = [
        f"{name} = (SELECT {staging}.{name} {match_sql})"
        for name in columns
        if name not in keys
    ]
    update = f"UPDATE {table} SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 {match_sql})"
    insert_new = f"{insert} LEFT JOIN {table} ON {join_condition} WHERE {table}.{keys[0]} IS NULL"
    return [update, insert_new] if assignments else [insert_new]


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)
