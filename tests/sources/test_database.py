"""Test JDBC tables using the embedded, in-memory Derby database bundled with Spark."""

import pytest
from py4j.protocol import Py4JJavaError

from learnflow.cli import main
from learnflow.schemas import INPUT_TABLES
from learnflow.sources.database import Database, Upsert
from learnflow.state.tables import DETAIL, PAGES
from learnflow.storage.files import unique_name
from tests.building import (
    write_input_tables,
    make_exercise_line,
    make_df,
    make_page_line,
    records,
)
from tests.comparing import collect_sorted_rows
from tests.faults import failing_at

TOTALS_SCHEMA = "province string, num bigint"
OFFSETS_SCHEMA = "groupid string, topic string, partition int, untilOffset bigint"
HISTORY_SCHEMA = INPUT_TABLES["qz_point_history"].replace("bigint", "int")


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{unique_name()};create=true")


def create(database, table_name, ddl, rows=()):
    column_types = ddl.replace("string", "varchar(20)")
    make_df(ddl, rows).write.option("createTableColumnTypes", column_types).jdbc(
        database.url, table_name
    )


def test_upsert_updates_matching_keys_and_inserts_new_rows(spark, database):
    create(database, "totals", TOTALS_SCHEMA, [("kept", 1), ("changed", 2)])
    updates_df = make_df(
        "NUM bigint, province string, extra int",
        [(3, "changed", 0), (4, "it's new", 0)],
    )
    database.apply(spark, [Upsert("totals", updates_df, ["province"])])
    assert collect_sorted_rows(database.read(spark, "totals")) == [
        ("changed", 3),
        ("it's new", 4),
        ("kept", 1),
    ]


def test_upsert_preserves_target_columns_missing_from_source(spark, database):
    create(
        database,
        "totals",
        f"{TOTALS_SCHEMA}, remark string",
        [("changed", 2, "by hand")],
    )
    updates_df = make_df(TOTALS_SCHEMA, [("changed", 3), ("new", 4)])
    database.apply(spark, [Upsert("totals", updates_df, ["province"])])
    assert collect_sorted_rows(database.read(spark, "totals")) == [
        ("changed", 3, "by hand"),
        ("new", 4, None),
    ]


def test_failed_upsert_rolls_back_all_tables(spark, database):
    create(database, "totals", TOTALS_SCHEMA, [("kept", 1)])
    create(database, "leaders", TOTALS_SCHEMA, [("kept", 1)])
    upserts = [
        Upsert("totals", make_df(TOTALS_SCHEMA, [("kept", 2)]), ["province"]),
        Upsert("leaders", make_df(TOTALS_SCHEMA, [("too long for its column", 2)]), []),
    ]
    with pytest.raises(Py4JJavaError):
        database.apply(spark, upserts)
    assert collect_sorted_rows(database.read(spark, "totals")) == [("kept", 1)]
    assert collect_sorted_rows(database.read(spark, "leaders")) == [("kept", 1)]


def test_partitioned_read_uses_multiple_connections(spark, database):
    create(database, "totals", TOTALS_SCHEMA, [("p", num) for num in range(50)])
    totals_df = database.read(spark, "totals", split_by="num")
    assert totals_df.rdd.getNumPartitions() == database.max_connections
    assert totals_df.count() == 50


def test_mastery_job_bootstraps_from_database_and_replays_batch_idempotently(
    spark, database, tmp_path
):
    create(
        database, "qz_point_history", HISTORY_SCHEMA, [(1, 2, 3, "a", "then", "then")]
    )
    create(
        database,
        "qz_point_detail",
        DETAIL.ddl,
        [(1, 2, 3, 3, 1, 1, 0.3, 0.01, "then", "then")],
    )
    stored_offsets = [("qz_point_group", "qz_log", 0, 1), ("qz_point_group", "y", 0, 5)]
    create(database, "offset_manager", OFFSETS_SCHEMA, stored_offsets)
    write_input_tables(
        tmp_path,
        qz_log=records(
            [make_exercise_line(question="read before"), make_exercise_line()]
        ),
    )
    command = f"mastery --topic-path {tmp_path}/qz_log.parquet --tables {tmp_path}/tables --drain"

    # Fail the batch commit, which is the third after the import and startup commits.
    with failing_at(r"/_commits/0*3\.json"):
        main([*command.split(), "--jdbc-url", database.url])
    external_update_df = make_df(OFFSETS_SCHEMA, [("qz_point_group", "y", 0, 9)])
    database.apply(spark, [Upsert("offset_manager", external_update_df, ["topic"])])
    main([*command.split(), "--jdbc-url", database.url])

    (detail,) = collect_sorted_rows(
        database.read(spark, "qz_point_detail").drop("updatetime")
    )
    assert detail == (1, 2, 3, 4, 2, 2, 0.5, 2 / 30 * 0.5, "then")
    assert database.read(spark, "qz_point_history").first().questionids == "a,q"
    offsets = collect_sorted_rows(database.read(spark, "offset_manager"))
    assert offsets == [
        ("qz_point_group", "qz_log", 0, 2),
        ("qz_point_group", "y", 0, 9),
    ]


def test_page_job_updates_all_three_database_tables(spark, database, odd_dir, tmp_path):
    create(database, "page_jump_rate", PAGES.ddl, [(1, 0, 2, 4, "100%")])
    create(database, "tmp_city_num_detail", TOTALS_SCHEMA, [("Coast", 4)])
    create(database, "top_city_num", TOTALS_SCHEMA, [("outdated", 99)])
    create(database, "offset_manager", OFFSETS_SCHEMA)
    write_input_tables(tmp_path, page_log=records([make_page_line(1, 2, 3)]))

    main(
        f"pages --topic-path {tmp_path}/page_log.parquet --tables {tmp_path}/tables --drain "
        f"--ip-ranges {odd_dir}/ip_range.parquet --jdbc-url {database.url}".split()
    )

    pages = collect_sorted_rows(database.read(spark, "page_jump_rate"))
    assert pages == [(1, 0, 2, 4, "100%"), (2, 1, 3, 1, "25%")]
    for table in ("tmp_city_num_detail", "top_city_num"):
        assert collect_sorted_rows(database.read(spark, table)) == [
            ("Coast", 4),
            ("Hill's End", 1),
        ]
