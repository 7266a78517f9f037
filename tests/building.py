"""Test data factories for log lines, records and tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnflow.schemas import INPUT_TABLES, RECORD_DDL

BASE_TIME = datetime(2024, 3, 4, 9)


def make_exercise_line(
    user=1, course=2, point=3, question="q", istrue="1", time=BASE_TIME
) -> str:
    return "\t".join(map(str, (user, course, point, question, istrue, time)))


def make_page_line(last=0, page=1, following=2, **overrides) -> str:
    navigation = {"last_page_id": last, "page_id": page, "next_page_id": following}
    visitor = {"uid": "1", "app_id": "1", "device_id": "d", "ip": "10.0.0.1"}
    return json.dumps(visitor | navigation | overrides)


def make_video_line(**overrides) -> str:
    ids = {
        "userId": 1,
        "cwareId": 2,
        "videoId": 3,
        "chapterId": 4,
        "edutypeId": 5,
        "subjectId": 6,
    }
    playback = {
        "sourceType": "PC",
        "speed": 1,
        "ts": 1000,
        "te": 9000,
        "ps": 0,
        "pe": 8,
    }
    return json.dumps(ids | playback | overrides)


def records(
    lines: Iterable[str | None], first_offset=0, partition=0, start=BASE_TIME
) -> list[tuple]:
    """Build records for one partition with arrival times one second apart."""
    return [
        (partition, first_offset + i, start + timedelta(seconds=i), None, line)
        for i, line in enumerate(lines)
    ]


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_records_df(lines: Iterable[str | None], **record_kwargs) -> DataFrame:
    return make_df(RECORD_DDL, records(lines, **record_kwargs))


def evaluate_expression(expression: Column, data_type: str, values: Iterable) -> list:
    """Evaluate an expression over a ``value`` column of the given values and collect the results."""
    df = make_df(f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def write_input_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the named input tables to a data directory as Parquet files."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)
