"""Helpers for listing, moving and small JSON file I/O on any file system Spark can write to."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    size: int


def unique_name() -> str:
    """Generate a file or directory name that is unique across runs."""
    return uuid.uuid4().hex


class Files:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials.

    An instance only deletes paths that it created with ``new_path`` or ``write_json``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def new_path(self, parent_dir: str, prefix: str = "") -> str:
        """Generate a unique path under ``parent_dir``, owned by this instance."""
        path = f"{parent_dir}/{prefix}{unique_name()}"
        self._own.add(path)
        return path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_empty(self, directory: str) -> bool:
        """Return whether a directory is empty, fetching at most the first page of its listing."""
        return not self._system.listStatusIterator(self._path(directory)).hasNext()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or an entire directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[DirectoryEntry]:
        """List a directory's entries sorted by name, excluding those Spark treats as hidden.

        Returns an empty list if the directory does not exist.
        """
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        entries = (
            DirectoryEntry(status.getPath().getName(), status.getLen())
            for status in statuses
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's ``entries``."""
        return [entry.name for entry in self.entries(directory)]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(posixpath.dirname(target)))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        if source in self._own:
            self._own.remove(source)
            self._own.add(target)

    def move_remaining(self, targets: Mapping[str, str]) -> None:
        """Rename paths concurrently, skipping those already moved by a previous attempt."""

        def move_if_exists(source: str) -> None:
            if self.exists(source):
                self.move(source, targets[source])

        with ThreadPoolExecutor(
            min(_MAX_CONCURRENT_MOVES, len(targets) // _MAX_CONCURRENT_MOVES + 1)
        ) as pool:
            list(pool.map(move_if_exists, targets))

    def remove(self, path: str) -> None:
        """Delete a path created by this instance. Raises ``PermissionError`` for any other path."""
        self._require_own(path)
        self._own.remove(path)
        self._system.cancelDeleteOnExit(self._path(path))
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._require_own(path)
        self._system.deleteOnExit(self._path(path))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically by writing to a temporary path and renaming it."""
        temp_path = self.new_path(posixpath.dirname(path), prefix="_")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _require_own(self, path: str) -> None:
        if path not in self._own:
            raise PermissionError(f"{path} was not made by this run")
