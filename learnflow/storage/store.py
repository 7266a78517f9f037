"""Keyed Parquet tables with atomic multi-table commits.

Plain Parquet has no upsert, so each table is stored as a short list of Parquet directories
(*layers*) that are merged on read, taking each key's row from the latest layer that contains it.
An upsert writes only the changed rows as a new layer. A single small commit file lists the layers
of all of a job's tables, so a batch and its offsets become visible atomically. A store supports
one writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, desc, expr, inline, lit
from pyspark.sql.types import IntegralType, StructType

from learnflow.operators.joins import broadcast_if_small
from learnflow.operators.ranking import first_per_group
from learnflow.storage.files import Files

MAX_LAYERS = 8
SMALL_TABLE_BYTES = 32 * 1024 * 1024

_DELETED = "_deleted"
_MAX_LISTED_KEYS = 5000

WriteListener = Callable[[str], None]


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, non-null primary key and partition columns."""

    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)


class Layer(NamedTuple):
    """One Parquet directory of a table. Its path is store-relative, or absolute if ``adopted``."""

    path: str
    size: int
    adopted: bool = False


class BatchId(NamedTuple):
    """Identifies a micro-batch by its stream and its batch number within that stream."""

    stream: str
    number: int


class Commit(NamedTuple):
    """Commit metadata: tables and layers by table name, and the last applied batch per stream.

    ``stream`` is the stream that wrote this commit, if any.
    """

    tables: dict[str, Table]
    layers: dict[str, list[Layer]]
    batches: dict[str, int]
    stream: str | None = None

    def to_json(self) -> dict:
        return self._asdict() | {
            "tables": [astuple(table) for table in self.tables.values()]
        }

    @classmethod
    def from_json(cls, payload: dict) -> Commit:
        tables = {
            name: Table(name, ddl, tuple(key), tuple(partition_by))
            for name, ddl, key, partition_by in payload["tables"]
        }
        layers = {
            name: [Layer(*layer) for layer in payload["layers"][name]]
            for name in tables
        }
        return cls(tables, layers, payload["batches"], payload["stream"])


class Snapshot:
    """The tables of a store as of one commit."""

    def __init__(self, spark: SparkSession, folder: str, commit: Commit) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = dict(commit.tables)
        self.layers = dict(commit.layers)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.layers

    def read(self, table: Table, by_key: bool = False) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        Set ``by_key`` when joining the whole table on its key. Multiple change layers are then
        merged in the shuffle that the join already requires.
        """
        return self._merged(table, self.layers.get(table.name, []), by_key)

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must all be key columns.

        A large table is filtered by predicate pushdown and is not shuffled if ``keys_df`` is small.
        """
        layers = self.layers.get(table.name, [])
        df = self._scan(table, layers)
        if not self._is_small(table):
            df = df.filter(_build_pushdown_filter(keys_df, keys_df.columns[0]))
            keys_df = broadcast_if_small(keys_df.distinct())
        df = df.join(keys_df, keys_df.columns, "left_semi")
        return _drop_tombstones(
            _latest_per_key(df, table) if len(layers) > 1 else df, table
        )

    def covering(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return a superset of ``lookup`` for a join; small tables are cheaper to read in full."""
        return (
            self.read(table) if self._is_small(table) else self.lookup(table, keys_df)
        )

    def _is_small(self, table: Table) -> bool:
        return (
            sum(layer.size for layer in self.layers.get(table.name, []))
            <= SMALL_TABLE_BYTES
        )

    def _merged(
        self, table: Table, layers: list[Layer], by_key: bool = False
    ) -> DataFrame:
        """Merge the change layers into the base layer, which is usually by far the largest.

        An anti join avoids shuffling the base layer, at the cost of scanning the changes twice.
        """
        df = self._scan(table, layers[:1])
        if len(layers) > 1:
            changes_df = self._scan(table, layers[1:])
            if by_key and len(layers) > 2:
                return _drop_tombstones(
                    _apply_changes(df, _latest_per_key(changes_df, table), table), table
                )
            unchanged_df = df.join(
                changes_df.select(*table.key), list(table.key), "left_anti"
            )
            df = unchanged_df.unionByName(
                _latest_per_key(changes_df, table) if len(layers) > 2 else changes_df
            )
        return _drop_tombstones(df, table)

    def _scan(self, table: Table, layers: list[Layer]) -> DataFrame:
        ddl = f"{table.ddl}, {_DELETED} boolean"
        if not layers:
            empty_array = array().cast(f"array<struct<{ddl}, _layer int>>")
            return self.spark.range(0).select(inline(empty_array)).filter(lit(False))
        paths = [
            layer.path if layer.adopted else f"{self.folder}/{layer.path}"
            for layer in layers
        ]
        layer_dfs = [
            self.spark.read.schema(ddl).parquet(path).withColumn("_layer", lit(index))
            for index, path in enumerate(paths)
        ]
        return reduce(DataFrame.unionByName, layer_dfs)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes; other readers see them only after commit."""

    def __init__(
        self, store: Store, start: Commit, batch: BatchId | None, fs: Files
    ) -> None:
        super().__init__(store.spark, store.folder, start)
        self.batch = batch
        self.written: list[str] = []
        self._last_write: dict[str, Layer] = {}
        self._files = fs
        self._on_write = store.on_write

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a table. They are read in place and never modified."""
        fs = Files(self.spark, path)
        self.tables[table.name] = table
        self.layers[table.name] = [
            Layer(fs.absolute(path), fs.size(path), adopted=True)
        ]

    def copy(self, source: Table, target: Table) -> None:
        """Make ``target`` a shallow clone of ``source`` that shares its current data files."""
        self.tables[target.name] = target
        self.layers[target.name] = self.layers.get(source.name, [])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add(table, [], _cast_to_schema(rows, table))

    def upsert(
        self, table: Table, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` (one per key) and delete the keys that appear only in ``replacing``."""
        changes_df = _cast_to_schema(rows, table)
        if replacing is not None and self.has(table):
            tombstones_df = replacing.select(*table.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(
            table,
            self.layers.get(table.name, []),
            changes_df.sortWithinPartitions(*table.key),
        )

    def has_written(self, table: Table) -> bool:
        """Return whether this transaction has written to the table."""
        return table.name in self._last_write

    def last_written(self, table: Table) -> DataFrame:
        """Read back the rows of this transaction's latest write to a table from its files."""
        return self._merged(table, [self._last_write[table.name]])

    def _add(self, table: Table, existing_layers: list[Layer], rows: DataFrame) -> None:
        self._last_write[table.name] = self._write(table, rows)
        layers = [*existing_layers, self._last_write[table.name]]
        if len(layers) > MAX_LAYERS:
            layers = self._folded(table, layers)
        self.tables[table.name] = table
        self.layers[table.name] = layers
        if self._on_write:
            self._on_write(table.name)

    def _folded(self, table: Table, layers: list[Layer]) -> list[Layer]:
        """Compact the latest layers, stopping at an older layer over twice their total size."""
        num_retained = len(layers) - MAX_LAYERS // 2
        while num_retained and layers[num_retained - 1].size <= 2 * sum(
            layer.size for layer in layers[num_retained:]
        ):
            num_retained -= 1
        if num_retained:
            compacted_df = _latest_per_key(
                self._scan(table, layers[num_retained:]), table
            ).drop("_layer")
        else:
            compacted_df = self._merged(table, layers)
        sorted_df = compacted_df.repartitionByRange(*table.key).sortWithinPartitions(
            *table.key
        )
        return [*layers[:num_retained], self._write(table, sorted_df)]

    def _write(self, table: Table, rows: DataFrame) -> Layer:
        path = self._files.new_path(f"{self.folder}/{table.name}")
        if table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        rows.write.partitionBy(*table.partition_by).parquet(path)
        layer = Layer(path.removeprefix(f"{self.folder}/"), self._files.size(path))
        self.written.append(layer.path)
        return layer


class Store:
    """A transactional store for one job's tables under a single directory.

    ``on_write`` is called with each table's name after its files are written. Files that this
    instance wrote and later superseded are retained for ``keep_seconds`` so that active readers can
    finish, then deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_write: WriteListener | None = None,
        keep_seconds: float = 3600,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.on_write = on_write
        self._files = Files(spark, folder)
        self._keep_seconds = keep_seconds
        self._version = 0
        self._commit = Commit({}, {}, {})
        self._own_in_use: set[str] = set()
        self._own_superseded: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self.folder, self._latest())

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return batch.number <= self._latest().batches.get(batch.stream, -1)

    def was_last_written_by(self, stream: str) -> bool:
        """Return whether ``stream`` wrote the latest commit."""
        return self._latest().stream == stream

    @contextmanager
    def transaction(self, batch: BatchId | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds, recording ``batch`` as applied.

        Raises:
            FileExistsError: If another writer has committed since the transaction started.
        """
        base_commit = self._latest()
        version = self._version + 1
        txn = Transaction(self, base_commit, batch, self._files)
        yield txn
        applied_batches, stream = (
            ({batch.stream: batch.number}, batch.stream) if batch else ({}, None)
        )
        commit = Commit(
            txn.tables, txn.layers, base_commit.batches | applied_batches, stream
        )
        commit_file = _commit_file(version)
        self._files.write_json(f"{self.folder}/{commit_file}", commit.to_json())
        self._version, self._commit = version, commit
        self._release({commit_file, *txn.written}, {commit_file} | _layer_paths(txn))

    def unused_folders(self) -> list[str]:
        """List orphaned directories that no table references, such as those from earlier runs."""
        referenced_paths = _layer_paths(self.snapshot())
        return [
            f"{self.folder}/{table}/{name}"
            for table in self._files.names(self.folder)
            for name in self._files.names(f"{self.folder}/{table}")
            if f"{table}/{name}" not in referenced_paths
        ]

    def _latest(self) -> Commit:
        """Return the latest commit, listing the commit log only if the cached commit is stale."""
        current_path, next_path = (
            f"{self.folder}/{_commit_file(self._version + increment)}"
            for increment in (0, 1)
        )
        if self._files.exists(next_path) or not self._files.exists(current_path):
            commit_files = self._files.names(f"{self.folder}/_commits")
            if commit_files:
                self._version = int(commit_files[-1].removesuffix(".json"))
                payload = self._files.read_json(
                    f"{self.folder}/_commits/{commit_files[-1]}"
                )
                self._commit = Commit.from_json(payload)
        return self._commit

    def _release(self, written_paths: set[str], referenced_paths: set[str]) -> None:
        """Delete superseded files written by this instance once their retention period expires."""
        now = time.monotonic()
        owned_paths = self._own_in_use | written_paths
        self._own_in_use = owned_paths & referenced_paths
        self._own_superseded |= dict.fromkeys(owned_paths - referenced_paths, now)
        for path, superseded_at in list(self._own_superseded.items()):
            if now - superseded_at >= self._keep_seconds:
                self._files.remove(f"{self.folder}/{path}")
                del self._own_superseded[path]


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _layer_paths(snapshot: Snapshot) -> set[str]:
    return {layer.path for layers in snapshot.layers.values() for layer in layers}


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    cast_exprs = [
        f"`{f.name}`::{f.dataType.simpleString()} AS `{f.name}`" for f in table.schema
    ]
    return rows.selectExpr(*cast_exprs)


def _drop_tombstones(rows: DataFrame, table: Table) -> DataFrame:
    return rows.filter(f"{_DELETED} IS NULL").selectExpr(*table.schema.names)


def _latest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return each key's row from its latest layer, preferring data rows to tombstones on ties."""
    order_by = [desc("_layer"), asc_nulls_first(_DELETED)]
    return first_per_group(rows, table.key, order_by)


def _apply_changes(rows: DataFrame, changes_df: DataFrame, table: Table) -> DataFrame:
    """Merge the latest change per key into ``rows``, leaving the result partitioned by key."""
    combined_df = (
        rows.repartition(*table.key)
        .withColumn("_layer", lit(-1))
        .unionByName(changes_df)
    )
    latest_layer = F.max("_layer").over(Window.partitionBy(*table.key))
    has_null_key = " OR ".join(f"`{name}` IS NULL" for name in table.key)
    return combined_df.withColumn("_top", latest_layer).filter(
        f"_layer = _top OR {has_null_key}"
    )


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a Parquet page-skipping predicate: an IN list for a few integer keys, else a range."""
    data_type = keys_df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        ids = keys_df.select(column).distinct().take(_MAX_LISTED_KEYS + 1)
        if 0 < len(ids) <= _MAX_LISTED_KEYS:
            return expr(f"{column} IN ({', '.join(str(row[0]) for row in ids)})")
    min_key, max_key = keys_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(
        lit(min_key).cast(data_type), lit(max_key).cast(data_type)
    )
