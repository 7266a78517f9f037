"""Tests for scans and micro-batching in crash recovery jobs, using synthetic logs."""

from pyspark.sql.functions import assert_true, isnull

from learnflow.session import session_defaults
from learnflow.sources.topics import FolderTopic
from learnflow.streaming.recovery import mastery_cold_start_job
from learnflow.streaming.runner import StreamJob
from tests.building import write_input_tables, make_exercise_line, records
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_recovery_replays_failed_batch_without_extra_topic_scan(
    spark, tmp_path, monkeypatch
):
    original_read = FolderTopic.read
    original_apply = StreamJob._apply
    batch_ids = []

    def read_and_fail_on_scan(topic, session):
        return original_read(topic, session).filter(
            assert_true(isnull("msg_offset")).isNull()
        )

    def record_and_apply(job, batch_df, batch_id):
        batch_ids.append(batch_id)
        original_apply(job, batch_df, batch_id)

    monkeypatch.setattr(FolderTopic, "read", read_and_fail_on_scan)
    monkeypatch.setattr(StreamJob, "_apply", record_and_apply)
    lines = [
        make_exercise_line(question=""),
        make_exercise_line(question="a,b", istrue="0"),
        None,
        "",
    ] * 3
    result_df = mastery_cold_start_job(
        spark, write_input_tables(tmp_path, qz_log=records(lines))
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, 3, 6, 2, 3, 0.5, 2 / 30 * 0.5, ",a,b")
    ]
    assert batch_ids == [0, 1, 1, 2]


def test_overview_scans_and_shuffles_each_batch_output_once(spark, tmp_path):
    lines = [make_exercise_line(user) for user in (1, 2, 3, 1, 2, 4, 1, 4, 5)]
    result_df = mastery_cold_start_job(
        spark, write_input_tables(tmp_path, qz_log=records(lines))
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        attempts_by_user = {row.userid: row.qz_sum for row in result_df.collect()}
    assert attempts_by_user == {1: 3, 2: 2, 3: 1, 4: 2, 5: 1}
    assert get_physical_plan(result_df).count("FileScan") == 6
    assert get_physical_plan(result_df).count("Exchange") == 4
