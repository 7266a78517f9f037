import signal
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import repeat
from unittest.mock import Mock, PropertyMock

import pytest

from learnflow.cli import build_parser, main, options
from learnflow.cli.streams import run_until_stopped
from learnflow.sources.topics import KafkaTopic
from learnflow.storage.archive import Archive
from learnflow.streaming.runner import StreamJob
from tests.building import (
    BASE_TIME,
    write_input_tables,
    make_exercise_line,
    make_page_line,
    records,
    make_video_line,
)
from tests.comparing import collect_sorted_rows


def run(command):
    main(command.split())


def parse_command(command):
    return build_parser().parse_args(command.split())


@pytest.mark.parametrize(
    ("command", "topic", "group", "batch_cap"),
    [
        ("mastery", "qz_log", "qz_point_group", 300),
        ("pages --ip-ranges r", "page_topic", "page_groupid", 300),
        ("land --archive a --topic t", "t", "raw_groupid", 60),
        ("mastery --topic t --group g --batch-seconds 10 --rate-cap 7", "t", "g", 70),
        ("mastery --rate-cap 0", "qz_log", "qz_point_group", None),
    ],
)
def test_consumer_commands_resolve_topic_group_and_batch_cap(
    command, topic, group, batch_cap
):
    args = parse_command(
        f"{command} --brokers b:1 --kafka-option minPartitions=40 --tables t"
    )
    assert options.topic_from_args(args) == KafkaTopic(
        topic, "b:1", None, {"minPartitions": "40"}
    )
    assert (args.group, options.settings_from_args(args).batch_cap) == (
        group,
        batch_cap,
    )


def test_reads_arguments_from_file(tmp_path):
    (tmp_path / "site").write_text("--brokers=b:1\n--tables=t\n", encoding="utf-8")
    assert parse_command(f"mastery @{tmp_path}/site").brokers == "b:1"


def test_database_credentials_load_from_env_and_repr_hides_password(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("LEARNFLOW_DB_USER", "teacher")
    monkeypatch.setenv("LEARNFLOW_DB_PASSWORD", "made-up")
    database = options.database_from_args(
        parse_command("mastery --brokers b:1 --tables t --jdbc-url jdbc:x")
    )
    assert database.properties == {"user": "teacher", "password": "made-up"}
    assert "made-up" not in repr(database)


@pytest.mark.parametrize(
    "command",
    [
        "mastery --tables t",
        "land --brokers b:1 --tables t --archive a",
        "compact --archive a --topic t --first-day yesterday",
        "run no_such_job --data d",
        "run qz_parse --data d --set places=3",
        "view-to-attempt --topic-path p --tables t",
    ],
)
def test_exits_on_invalid_arguments(command):
    with pytest.raises(SystemExit):
        run(command)


def test_replay_land_compact_audit_and_reprocess_end_to_end(spark, tmp_path):
    (tmp_path / "page.log").write_text(f"{make_page_line()}\njunk\n", encoding="utf-8")
    topic_args = f"--topic-path {tmp_path}/topic"
    archive_args = f"--archive {tmp_path}/raw --topic page_topic"
    for _ in range(2):
        run(f"replay-pages {tmp_path}/page.log {topic_args}")
        run(f"land {topic_args} {archive_args} --tables {tmp_path}/offsets --drain")
    run(f"compact {archive_args}")
    run(f"audit {topic_args} {archive_args} --save {tmp_path}/audit")
    run(
        f"audit {topic_args} {archive_args} --last-day 2024-01-01 --save {tmp_path}/earlier"
    )
    run(
        f"reprocess {archive_args} --first-day 2024-01-01 --tables {tmp_path}/t --save {tmp_path}/out"
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit").groupBy().sum()
    ) == [(4, 4, 0, 0)]
    assert spark.read.parquet(f"{tmp_path}/earlier").isEmpty()
    archive = Archive(spark, f"{tmp_path}/raw", "page_topic")
    assert {len(archive.files_of(day)) for day in archive.days()} == {1}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").groupBy("page_id").sum("num")
    ) == [(1, 2)]


def test_replayed_video_events_populate_progress_table(tmp_path, capsys):
    (tmp_path / "video.log").write_text(make_video_line(pe=4321), encoding="utf-8")
    run(f"replay-videos {tmp_path}/video.log --topic-path {tmp_path}/topic")
    run(f"video-progress --topic-path {tmp_path}/topic --tables {tmp_path}/t --drain")
    run(f"table {tmp_path}/t")
    assert capsys.readouterr().out.split() == ["video_progress"]
    run(f"table {tmp_path}/t video_progress")
    assert "4321" in capsys.readouterr().out


def test_tail_prints_first_ten_values_per_window_in_order_without_tables(
    tmp_path, capsys
):
    window_starts = [BASE_TIME + timedelta(seconds=3 * (n // 12)) for n in range(36)]
    write_input_tables(
        tmp_path,
        qz_log=[(0, n, window_starts[n], None, f"v{n}") for n in reversed(range(36))],
    )
    run(f"tail --topic-path {tmp_path}/qz_log.parquet --drain")
    expected_lines = [
        f"{window_starts[n]}\t{n % 12 + 1}\t0\t{n}\tv{n}"
        for n in range(36)
        if n % 12 < 10
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines


def test_landing_replayed_log_respects_default_batch_cap(spark, tmp_path):
    (tmp_path / "page.log").write_text(
        "".join(f"{n}\n" for n in range(6500)), encoding="utf-8"
    )
    run(f"replay-pages {tmp_path}/page.log --topic-path {tmp_path}/topic")
    args = parse_command(
        f"land --topic t --archive a --tables {tmp_path}/t --topic-path {tmp_path}/topic"
    )
    settings = replace(options.settings_from_args(args), drain=True)
    partition_sizes = []

    def record_partition_sizes(_, batch_df):
        partition_sizes.extend(
            Counter(record.partition_id for record in batch_df.collect()).values()
        )

    rate_limited_df = options.topic_from_args(args).stream(
        spark, {}, settings.batch_cap
    )
    StreamJob(rate_limited_df, record_partition_sizes, settings).wait()
    assert (sum(partition_sizes), max(partition_sizes)) == (6500, 60)


def test_lists_and_runs_job_with_parameters(spark, tmp_path, capsys):
    run("jobs")
    assert "weakest_points(places=3)" in capsys.readouterr().out
    write_input_tables(
        tmp_path, qz_log=records(make_exercise_line(point=point) for point in range(5))
    )
    run(f"run weakest_points --data {tmp_path} --set places=2 --save {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_marker_file_stops_job_gracefully(spark, tmp_path):
    job = Mock(store=Mock(spark=spark))
    (tmp_path / "stop").touch()
    run_until_stopped(job, str(tmp_path / "stop"))
    job.stop.assert_called_once()


def test_sigterm_stops_job_gracefully():
    def raise_sigterm_and_stay_active():
        signal.raise_signal(signal.SIGTERM)
        yield from repeat(True)

    job = Mock()
    original_handler = signal.getsignal(signal.SIGTERM)
    type(job.query).isActive = PropertyMock(side_effect=raise_sigterm_and_stay_active())
    run_until_stopped(job)
    job.stop.assert_called_once()
    assert signal.getsignal(signal.SIGTERM) == original_handler
