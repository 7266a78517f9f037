from unittest.mock import Mock

from learnflow.sources.topics import FolderTopic
from learnflow.streaming import replay
from tests.comparing import collect_sorted_rows

LINES = ["", " padded\t", "é", "twice", "twice"]


def write_log_file(directory):
    path = directory / "sign-ups.log"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return str(path)


def test_replay_publishes_and_archives_all_lines(spark, tmp_path):
    logs = [
        replay.LogReplay(
            write_log_file(tmp_path), FolderTopic("log", str(tmp_path / "topic"))
        )
    ]
    metrics_df = replay.replay_to_archive(
        spark, logs, str(tmp_path), now="2024-04-01 00:00:00"
    )
    assert collect_sorted_rows(metrics_df) == [("log", "20240401", 5, 5, 4, 20)]
    messages_df = replay.read_published_messages(spark, logs)
    assert collect_sorted_rows(messages_df) == [
        ("log", None, line) for line in sorted(LINES)
    ]


def test_reconcile_reports_unarchived_log_as_missing(spark, tmp_path):
    logs = [
        replay.LogReplay(
            write_log_file(tmp_path), FolderTopic("log", str(tmp_path / "topic"))
        )
    ]
    metrics_df = replay.reconcile(spark, logs, str(tmp_path / "archive"))
    assert collect_sorted_rows(metrics_df) == [("log", None, 5, 0, 0, 0)]


def test_exercise_and_video_topics_use_acks_all_and_others_use_leader_ack(
    spark, tmp_path
):
    expected_acks = {
        "qz_log": "-1",
        "course_learn": "-1",
        "page_topic": "1",
        "register_topic": "1",
    }
    for name, acks in expected_acks.items():
        topic = Mock()
        topic.name = name
        replay.publish_logs(spark, [replay.LogReplay(write_log_file(tmp_path), topic)])
        assert topic.publish.call_args.args[1] == acks
