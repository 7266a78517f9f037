"""Raw archive of all topic lines, as Snappy-compressed text in ``topic=<name>/dt=<yyyyMMdd>``.

Files are immutable. Appends and compactions write to a hidden staging directory and commit by
renaming it. The files are then moved into place, a step any run can complete after an interruption.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    pmod,
    struct,
    xxhash64,
)

from learnflow.functions.lookups import map_lookup
from learnflow.functions.times import format_partition_date
from learnflow.operators.joins import union_with_label
from learnflow.operators.lines import checksum
from learnflow.sources.text_files import write_file_per_task, write_lines
from learnflow.storage.files import DirectoryEntry, Files, unique_name

TARGET_FILE_BYTES = 128 * 1024 * 1024

_METADATA_FILE = "_note.json"
_WRITE_OPTIONS = {"partition_by": ["dt"], "compression": "snappy"}


class Archive:
    """One topic's archive under ``base``. One job may append while another compacts."""

    def __init__(self, spark: SparkSession, base: str, topic: str) -> None:
        self.spark = spark
        self.folder = f"{base.rstrip('/')}/topic={topic}"
        self._files = Files(spark, base)
        self._last_append: str | None = None

    def days(
        self, first_day: str | None = None, last_day: str | None = None
    ) -> list[str]:
        """List the dates of non-empty partitions, optionally within an inclusive range."""
        return self._days_in(self.folder, first_day, last_day)

    def files_of(self, day: str) -> list[DirectoryEntry]:
        """List the data files in a date partition."""
        return self._files.entries(f"{self.folder}/dt={day}")

    def read(
        self, first_day: str | None = None, last_day: str | None = None
    ) -> DataFrame:
        """Read ``dt`` and ``line`` for a date range, without listing files in other partitions.

        An interrupted compaction is read as if it had completed.
        """
        return self.read_with_files(first_day, last_day).drop("file")

    def read_with_files(self, first_day: str | None, last_day: str | None) -> DataFrame:
        """Like ``read``, but include each line's source file name in a ``file`` column."""
        lines = self._read_days(first_day, last_day)
        pending_dfs = []
        for commit_dir in self._changes("_compactions"):
            replaced_files = [
                name for names in self._note(commit_dir).values() for name in names
            ]
            lines = lines.filter(~concat_ws("/", "dt", "file").isin(replaced_files))
            partitions = [
                f"dt={day}" for day in self._days_in(commit_dir, first_day, last_day)
            ]
            pending_dfs.append(self._read(commit_dir, partitions))
        return reduce(DataFrame.unionByName, pending_dfs, lines).select(
            "dt", "line", "file"
        )

    def append(self, lines: DataFrame, note: Any = None) -> None:
        """Append rows of ``dt`` and ``line``, writing one file per task and date partition.

        ``note`` is commit metadata for ``finish_appends``, kept until this instance's next append.
        """
        if self._last_append:
            self._files.remove(self._last_append)
        staging_dir = self._new_draft()
        write_lines(lines, staging_dir, **_WRITE_OPTIONS)
        commit_dir = self._decide(staging_dir, "_appends", note)
        self._move_in(commit_dir)
        self._last_append = commit_dir

    def finish_appends(self) -> list[Any]:
        """Complete the last append of each previous run and return their commit metadata."""
        commit_dirs = self._changes("_appends")
        for commit_dir in commit_dirs:
            self._move_in(commit_dir)
        return [self._note(commit_dir) for commit_dir in commit_dirs]

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> dict[str, int]:
        """Compact each date partition's small files into files of about ``target_bytes``.

        Old files are replaced only after the new files' line counts and checksums are verified.
        They are moved to ``_retired`` for the archive's owner to clean up. Directories are listed
        once. Returns the reduction in file count for each compacted date.
        """
        for commit_dir in self._changes("_compactions"):
            self._finish_compaction(commit_dir)
        small_files_df = self._read_days(first_day, last_day).filter(
            col("bytes") < target_bytes
        )
        old_stats = _collect_daily_stats(small_files_df)
        target_counts = {
            day: math.ceil(stats.bytes / target_bytes)
            for day, stats in old_stats.items()
        }
        files_per_day = {
            day: n for day, n in target_counts.items() if n < len(old_stats[day].files)
        }
        if not files_per_day:
            return {}
        staging_dir = self._new_draft()
        lines = small_files_df.filter(col("dt").isin(*files_per_day))
        write_file_per_task(
            _repartition_for_compaction(lines, files_per_day),
            staging_dir,
            **_WRITE_OPTIONS,
        )
        new_stats = _collect_daily_stats(self._read(staging_dir, [""]))
        for day in files_per_day:
            if day not in new_stats or new_stats[day].content != old_stats[day].content:
                raise RuntimeError(
                    f"compaction changed the lines of {day}; the old files stay"
                )
        replaced_files = {
            day: [f"{day}/{name}" for name in old_stats[day].files]
            for day in files_per_day
        }
        self._finish_compaction(
            self._decide(staging_dir, "_compactions", replaced_files)
        )
        return {
            day: len(old_stats[day].files) - len(new_stats[day].files)
            for day in files_per_day
        }

    def _new_draft(self) -> str:
        return self._files.new_path(f"{self.folder}/_drafts")

    def _decide(self, staging_dir: str, kind: str, note: Any) -> str:
        commit_dir = f"{self.folder}/{kind}/{unique_name()}"
        self._files.write_json(f"{staging_dir}/{_METADATA_FILE}", note)
        self._files.move(staging_dir, commit_dir)
        return commit_dir

    def _move_in(self, commit_dir: str) -> None:
        list_dir = self._files.names
        paths = [
            f"{day}/{name}"
            for day in list_dir(commit_dir)
            for name in list_dir(f"{commit_dir}/{day}")
        ]
        self._move_all(paths, commit_dir, self.folder)

    def _move_all(self, paths: Iterable[str], source: str, target: str) -> None:
        self._files.move_remaining(
            {f"{source}/{path}": f"{target}/{path}" for path in paths}
        )

    def _finish_compaction(self, commit_dir: str) -> None:
        self._move_in(commit_dir)
        retired_dir = f"{self.folder}/_retired/{commit_dir.rpartition('/')[2]}"
        paths = (
            f"dt={name}" for names in self._note(commit_dir).values() for name in names
        )
        self._move_all(paths, self.folder, retired_dir)
        self._files.move(commit_dir, f"{retired_dir}/_compaction")

    def _changes(self, kind: str) -> list[str]:
        folder = f"{self.folder}/{kind}"
        return [f"{folder}/{name}" for name in self._files.names(folder)]

    def _note(self, commit_dir: str) -> Any:
        return self._files.read_json(f"{commit_dir}/{_METADATA_FILE}")

    def _days_in(
        self, folder: str, first_day: str | None, last_day: str | None
    ) -> list[str]:
        days = (name.removeprefix("dt=") for name in self._files.names(folder))
        days_in_range = (
            day for day in days if (first_day or day) <= day <= (last_day or day)
        )
        return [
            day
            for day in days_in_range
            if not self._files.is_empty(f"{folder}/dt={day}")
        ]

    def _read_days(self, first_day: str | None, last_day: str | None) -> DataFrame:
        return self._read(
            self.folder, [f"dt={day}" for day in self.days(first_day, last_day)]
        )

    def _read(self, base_path: str, paths: Iterable[str]) -> DataFrame:
        paths = [f"{base_path}/{path}" for path in paths]
        if not paths:
            return self.spark.createDataFrame(
                [], "line string, dt string, file string, bytes long"
            )
        reader = self.spark.read.schema("line string, dt string").option(
            "basePath", base_path
        )
        metadata_exprs = "_metadata.file_name AS file", "_metadata.file_size AS bytes"
        return reader.text(paths).selectExpr("*", *metadata_exprs)


def to_archive_lines(records_df: DataFrame, partition_ts: Column) -> DataFrame:
    """Convert records to ``dt`` and ``line``, dropping null values but keeping empty strings."""
    lines = records_df.select(
        format_partition_date(partition_ts).alias("dt"), col("msg_value").alias("line")
    )
    return lines.filter(col("line").isNotNull())


def read_archives(spark: SparkSession, base: str, topics: Iterable[str]) -> DataFrame:
    """Read and union the full archives of ``topics`` as ``topic``, ``dt`` and ``line``."""
    return union_with_label(
        "topic", {topic: Archive(spark, base, topic).read() for topic in topics}
    )


def _repartition_for_compaction(
    lines: DataFrame, files_per_day: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file.

    The hash includes the source file name to avoid skew from duplicate lines.
    """
    *first_task_ids, n_tasks = accumulate(files_per_day.values(), initial=0)
    first_task_id = map_lookup(
        dict(zip(files_per_day, first_task_ids, strict=True)), col("dt")
    )
    file_index = pmod(xxhash64("file", "line"), map_lookup(files_per_day, col("dt")))
    task_id = (first_task_id + file_index).cast("int").alias("task")
    return lines.select("dt", "line", task_id).repartitionById(n_tasks, "task")


def _collect_daily_stats(lines: DataFrame) -> dict[str, Row]:
    """Collect each date's ``files``, total ``bytes`` and ``content`` (line count and checksum)."""
    content_aggs = count("*").alias("n"), checksum().alias("sum")
    file_stats_df = lines.groupBy("dt", "file", "bytes").agg(*content_aggs)
    daily_stats_df = file_stats_df.groupBy("dt").agg(
        collect_list("file").alias("files"),
        F.sum("bytes").alias("bytes"),
        struct(F.sum("n"), F.sum("sum")).alias("content"),
    )
    return {row.dt: row for row in daily_stats_df.collect()}
