"""Tests for consumer job startup, rate limiting, quarantine and shutdown."""

import threading
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import TaskContext

from learnflow.plans.mastery import mastery_bootstrap
from learnflow.schemas import EXERCISE_TOPIC, INPUT_TABLES, MASTERY_GROUP
from learnflow.sources.topics import FolderTopic
from learnflow.state.mirror import import_tables
from learnflow.state.offsets import UnappliedRecordsError, stored_positions
from learnflow.state.tables import DETAIL, EXERCISE_QUARANTINE, HISTORY, OFFSETS
from learnflow.storage.store import Snapshot, Store
from learnflow.streaming.deduplicated_mastery import MASTERY, start_deduplicated_mastery
from learnflow.streaming.ip_bursts import BURSTS, start_ip_bursts
from learnflow.streaming.landing import start_landing
from learnflow.streaming.mastery import mastery_stream_job, start_mastery
from learnflow.streaming.pages import start_pages
from learnflow.streaming.recovery import InjectedCrash, crash_after
from learnflow.streaming.runner import JobSettings
from learnflow.streaming.view_to_attempt import ATTEMPT_TIMES, start_view_to_attempt
from tests.building import (
    BASE_TIME,
    make_exercise_line,
    make_df,
    make_page_line,
    make_records_df,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(
        EXERCISE_TOPIC, str(tmp_path / "topic"), partitions=1, records_per_file=3
    )


@pytest.fixture
def settings(tmp_path):
    """Return job settings capped at one record per second (three per batch)."""
    return JobSettings(
        str(tmp_path / "tables"), rate_cap=1, drain=True, clock=lambda: "now"
    )


def send(topic, lines, **record_options):
    topic.append(make_records_df(lines, **record_options).coalesce(1))


def read_progress(store):
    """Return the total attempt count and the stored offsets."""
    attempt_count = sum(row.qz_sum for row in store.read(DETAIL).collect())
    return attempt_count, stored_positions(
        store.snapshot(), MASTERY_GROUP, EXERCISE_TOPIC
    )


def test_rate_cap_splits_backlog_into_batches_that_write_offsets_last(
    spark, topic, settings
):
    send(topic, [make_exercise_line()] * 5)
    written_tables = []
    store = start_mastery(
        spark, topic, replace(settings, on_write=written_tables.append)
    ).wait()
    assert [table == OFFSETS.name for table in written_tables] == [
        False,
        False,
        False,
        True,
    ] * 2
    assert read_progress(store) == (5, {0: 5})
    assert store.read(DETAIL).first().updatetime == "now"


def test_failed_write_rolls_back_batch_and_retry_quarantines_invalid_records_once(
    spark, topic, settings
):
    send(
        topic,
        [
            make_exercise_line(),
            make_exercise_line(),
            None,
            make_exercise_line(),
            "short",
        ],
    )
    with pytest.raises(InjectedCrash):
        start_mastery(
            spark, topic, replace(settings, on_write=crash_after(DETAIL, 2))
        ).wait()
    assert read_progress(Store(spark, settings.folder)) == (2, {0: 3})

    store = start_mastery(spark, topic, settings).wait()
    assert read_progress(store) == (3, {0: 5})
    quarantined_rows = collect_sorted_rows(store.read(EXERCISE_QUARANTINE))
    assert quarantined_rows == [(0, 2, "arity", None), (0, 4, "arity", "short")]


def test_job_resumes_from_stored_offsets_without_checkpoint(
    spark, topic, settings, tmp_path
):
    send(topic, [make_exercise_line()] * 2)
    start_mastery(spark, topic, settings).wait()
    send(topic, [make_exercise_line()], first_offset=10)
    restart_settings = replace(
        settings, checkpoint=str(tmp_path / "new"), rate_cap=None
    )
    assert read_progress(start_mastery(spark, topic, restart_settings).wait()) == (
        3,
        {0: 11},
    )


@pytest.mark.parametrize("start", [start_mastery, start_pages, start_landing])
def test_resume_does_not_skip_out_of_order_files(
    spark, topic, settings, tmp_path, start
):
    send(topic, [make_exercise_line()] * 3, first_offset=3)
    send(topic, [make_exercise_line()] * 3)
    ip_ranges_df = make_df(INPUT_TABLES["ip_range"], [])
    archive_path = str(tmp_path / "archive")
    extra_args = {start_pages: [ip_ranges_df], start_landing: [archive_path]}.get(
        start, []
    )

    def run_job(**overrides):
        return start(spark, topic, *extra_args, replace(settings, **overrides)).wait()

    with pytest.raises(InjectedCrash):
        run_job(on_write=crash_after(OFFSETS, 2))
    with pytest.raises(UnappliedRecordsError, match="3 records below offset 6"):
        run_job(checkpoint=str(tmp_path / "new"))
    import_tables(Store(spark, settings.folder), None, OFFSETS)
    run_job()
    snapshot = run_job(checkpoint=str(tmp_path / "newer")).snapshot()
    assert snapshot.read(snapshot.tables[OFFSETS.name]).first().n_applied == 6


def test_mastery_job_does_not_read_stored_totals_after_seeding(
    spark, topic, settings, monkeypatch
):
    send(topic, [make_exercise_line(question="b", time="second")])
    start_mastery(spark, topic, settings).wait()
    send(
        topic,
        [make_exercise_line(question="a", time="first"), make_exercise_line(user=9)],
        first_offset=1,
    )
    original_scan = Snapshot._scan

    def scan_without_totals(snapshot, table, layers):
        return original_scan(
            snapshot, table, [] if table in (HISTORY, DETAIL) else layers
        )

    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "_scan", scan_without_totals)
        store = start_mastery(spark, topic, settings).wait()
    assert read_progress(store) == (3, {0: 3})
    assert collect_sorted_rows(
        store.read(HISTORY).select("questionids", "createtime", "updatetime")
    ) == [
        ("a,b", "second", "now"),
        ("q", str(BASE_TIME), str(BASE_TIME)),
    ]


def test_attempts_older_than_max_lateness_are_evicted(spark, topic, settings, tmp_path):
    page_topic = replace(topic, path=str(tmp_path / "pages"))
    noon = BASE_TIME + timedelta(hours=3)
    for offset, start_time in enumerate([BASE_TIME, noon]):
        send(topic, [make_exercise_line()], first_offset=offset, start=start_time)
        send(
            page_topic, [make_page_line(page=2)], first_offset=offset, start=start_time
        )
    streams = [
        source.stream(spark, batch_cap=settings.batch_cap)
        for source in (page_topic, topic)
    ]
    store = start_view_to_attempt(*streams, settings, max_lateness="1 hour").wait()
    assert collect_sorted_rows(store.read(ATTEMPT_TIMES).select("arrived_at")) == [
        (noon,)
    ]


def test_batch_and_streaming_jobs_can_alternate_on_same_tables(spark, tmp_path):
    log_path = tmp_path / "qz_log.parquet"
    output_dir = str(tmp_path / "output")
    for offset, job in enumerate([mastery_bootstrap, mastery_stream_job] * 2):
        make_records_df([make_exercise_line()], first_offset=offset).write.parquet(
            str(log_path), mode="append"
        )
        job(spark, str(tmp_path), output_dir)
    assert read_progress(Store(spark, f"{output_dir}/mastery")) == (4, {0: 4})


@pytest.mark.parametrize("wrong", [{"batch_seconds": 0}, {"rate_cap": -1}])
def test_rejects_non_positive_batch_interval_or_rate_cap(wrong):
    with pytest.raises(ValueError, match="positive"):
        JobSettings("tables", **wrong)


def test_stop_commits_in_flight_batch_without_starting_another(spark, topic, settings):
    send(topic, [make_exercise_line()] * 9)
    write_started = threading.Event()
    live_settings = replace(
        settings, drain=False, on_write=lambda _: write_started.set()
    )
    job = start_mastery(spark, topic, live_settings)
    assert write_started.wait(timeout=120)
    job.stop()
    assert read_progress(job.wait()) == (3, {0: 3})


def test_task_retries_do_not_double_count(spark, topic, settings):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    send(topic, [make_exercise_line(question=question) for question in "abcabd"])
    records_df = topic.stream(spark, batch_cap=settings.batch_cap)
    flaky_df = records_df.mapInArrow(fail_on_first_attempt, records_df.schema)
    mastery_df = start_deduplicated_mastery(flaky_df, settings).wait().read(MASTERY)
    assert collect_sorted_rows(mastery_df.select("qz_sum", "qz_count")) == [(4, 4)]


def test_drops_only_records_exceeding_max_lateness(spark, topic, settings):
    noon = BASE_TIME + timedelta(hours=3)
    for offset, start_time in enumerate([BASE_TIME, noon, noon, BASE_TIME]):
        send(
            topic,
            [make_page_line(device_id=str(offset))],
            first_offset=offset,
            start=start_time,
        )
    records_df = topic.stream(spark, batch_cap=settings.batch_cap)
    job = start_ip_bursts(records_df, settings, min_views=1, max_lateness="1 hour")
    bursts_df = job.wait().read(BURSTS).select("minute_start", "n_views", "n_devices")
    assert collect_sorted_rows(bursts_df) == [(BASE_TIME, 1, 1), (noon, 2, 2)]
