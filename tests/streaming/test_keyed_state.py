"""Tests that keys stay isolated while sharing a bounded number of state buckets."""

from datetime import timedelta

import pytest

from learnflow.sources.topics import FolderTopic
from learnflow.streaming import keyed_state
from learnflow.streaming.milestones import MILESTONES, start_milestones
from learnflow.streaming.runner import JobSettings
from learnflow.streaming.video_progress import PROGRESS, start_video_progress
from tests.building import (
    BASE_TIME,
    make_exercise_line,
    make_records_df,
    make_video_line,
)
from tests.comparing import collect_sorted_rows

BUCKETS = 3
USERS = range(40)


@pytest.fixture
def catch_up(spark, tmp_path, monkeypatch):
    """Return a helper that appends records to a topic and restarts a job to process them."""
    monkeypatch.setattr(keyed_state, "STATE_BUCKETS", BUCKETS)
    topic = FolderTopic("lines", str(tmp_path / "topic"))
    settings = JobSettings(str(tmp_path / "tables"), rate_cap=None, drain=True)

    def append_and_run(start_job, records_df, **options):
        topic.append(records_df)
        job = start_job(topic.stream(spark), settings, **options)
        job.wait()
        return job

    return append_and_run


def count_updated_state_rows(job):
    return sum(
        progress.stateOperators[0].numRowsUpdated
        for progress in job.query.recentProgress
    )


def read_last_written_users(spark, job, table):
    layer = job.store.snapshot().layers[table.name][-1]
    return {
        row.userid
        for row in spark.read.parquet(f"{job.store.folder}/{layer.path}").collect()
    }


def test_milestone_state_is_bucketed_and_survives_restart(spark, catch_up):
    # Synthetic IDs that could be mistaken for delimiters or collide with each other.
    question_ids = ["", "\n", "\\n", '"', "\u2028", "é", "1", "01", "},{", " "]
    lines = [
        make_exercise_line(user, question=question)
        for user in USERS
        for question in question_ids
    ]
    reached_at = {user: BASE_TIME + timedelta(seconds=10 * user + 9) for user in USERS}
    job = catch_up(start_milestones, make_records_df(lines))
    assert count_updated_state_rows(job) == BUCKETS
    assert collect_sorted_rows(job.store.read(MILESTONES)) == [
        (n, 2, 3, 10, reached_at[n]) for n in USERS
    ]

    late_lines = [make_exercise_line(7, question=" ")]
    yesterday = BASE_TIME - timedelta(days=1)
    job = catch_up(
        start_milestones, make_records_df(late_lines, partition=1, start=yesterday)
    )
    reached_at[7] -= timedelta(seconds=1)
    assert count_updated_state_rows(job) == 1
    assert read_last_written_users(spark, job, MILESTONES) == {7}

    job = catch_up(start_milestones, make_records_df(lines, partition=2))
    assert count_updated_state_rows(job) == 0
    assert collect_sorted_rows(job.store.read(MILESTONES)) == [
        (n, 2, 3, 10, reached_at[n]) for n in USERS
    ]


def test_watched_intervals_are_isolated_per_key_within_a_bucket(catch_up):
    first_df = make_records_df(
        make_video_line(userId=user, ps=0, pe=user + 1) for user in USERS
    )
    second_df = make_records_df(
        (make_video_line(userId=user, ps=20, pe=50) for user in USERS), partition=1
    )
    for records_df in (first_df, second_df):
        job = catch_up(start_video_progress, records_df, line="msg_value")
        assert count_updated_state_rows(job) == BUCKETS
    progress_df = job.store.read(PROGRESS).select("userid", "covered_s", "n_stretches")
    assert collect_sorted_rows(progress_df) == [
        (n, n + 31, 2) if n < 19 else (n, 50, 1) for n in USERS
    ]
