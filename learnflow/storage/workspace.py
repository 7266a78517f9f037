"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from learnflow.storage.files import Files, unique_name

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_cleanup_stacks_by_df: WeakKeyDictionary[DataFrame, ExitStack] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir().name
    return shared_dir.rstrip("/")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="learnflow-", ignore_cleanup_errors=True)


def resolve_job_dir(spark: SparkSession, job: str, output: str | None = None) -> str:
    """Return ``<output>/<job>``, or a unique path in the shared directory if ``output`` is None."""
    if output is not None:
        return f"{output.rstrip('/')}/{job}"
    return f"{get_shared_dir(spark)}/{job}-{unique_name()}"


def materialised(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table in the shared directory and read it back to truncate lineage.

    Unlike ``checkpoint()``, this gives the planner accurate size statistics; estimates propagated
    through iterative joins grow without bound. The table is deleted by ``release``, or otherwise
    when the application exits.
    """
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    fs = Files(spark, shared_dir)
    scope_cleanup = _cleanup_stack.get()
    path = fs.new_path(shared_dir, prefix="intermediate-")
    rows.write.parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    table_cleanup = _cleanup_stacks_by_df[materialised_df] = ExitStack()
    table_cleanup.callback(fs.remove, path)
    if scope_cleanup is None:
        fs.remove_at_exit(path)
    else:
        scope_cleanup.push(table_cleanup)
    return materialised_df


def release(table: DataFrame) -> None:
    """Delete a ``materialised`` table that is no longer needed; a no-op for other DataFrames."""
    if table in _cleanup_stacks_by_df:
        _cleanup_stacks_by_df.pop(table).close()


def materialise_with_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list]:
    """Materialise ``rows`` and also return SQL aggregates observed during the write.

    This lets an iterative algorithm check its stopping condition without a second pass.
    """
    observation = Observation()
    materialised_df = materialised(
        rows.observe(observation, expr(f"struct({', '.join(agg_exprs)}) AS figures"))
    )
    return materialised_df, list(observation.get["figures"])


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete the tables materialised in the block on exit, as required in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
