"""Helpers for comparing Spark results with literal rows or DuckDB results on the same tables."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from learnflow.sql import load_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def run_named_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL queries and return the result as a pandas DataFrame."""
    return run_sql(load_sql(name), data_dir).to_pandas()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in non_float_cols):
        rows = (
            table.select(non_float_cols).to_pylist() for table in (actual, expected)
        )
        for actual_row, expected_row in zip(*rows, strict=True):
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    for name in set(actual.schema.names) - set(non_float_cols):
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, err_msg=name
        )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive example scores above a negative one."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives
