import json
from datetime import UTC, datetime
from unittest.mock import MagicMock, Mock

import pytest

from learnflow.schemas import RECORD_DDL
from learnflow.sources.text_files import read_lines, write_file_per_task, write_lines
from learnflow.sources.topics import LEADER_ONLY, FolderTopic, KafkaTopic
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.odd_rows import EDGE_CASE_LINES

LINES = sorted((line,) for line in EDGE_CASE_LINES * 2 if line is not None)
KAFKA_TOPIC = KafkaTopic("log", "broker.example:9092", partitions=3)


def test_kafka_topic_starts_from_earliest_without_stored_offsets():
    assert KAFKA_TOPIC.consumer_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "log",
        "startingOffsets": "earliest",
    }


def test_starting_offsets_cover_exactly_the_existing_partitions():
    options = KAFKA_TOPIC.consumer_options(start={0: 2**33, 2: 7, 99: 1}, batch_cap=300)
    assert json.loads(options["startingOffsets"]) == {
        "log": {"0": 2**33, "1": -2, "2": 7}
    }
    assert options["maxOffsetsPerTrigger"] == "900"


def test_stream_discovers_partitions_from_brokers_and_sets_consumer_group(monkeypatch):
    monkeypatch.setattr(
        "learnflow.sources.topics.kafka_records", lambda _: make_df(RECORD_DDL, [])
    )
    mock_spark = MagicMock()
    admin_client = mock_spark._jvm.org.apache.kafka.clients.admin.AdminClient.create()
    admin_client.describeTopics().allTopicNames().get()[
        "log"
    ].partitions.return_value = ["a", "b"]

    KafkaTopic("log", "broker.example:9092").stream(
        mock_spark, {1: 7, 5: 9}, 300, "group"
    )

    options = mock_spark.readStream.format().options.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {"log": {"0": -2, "1": 7}}
    assert (options["maxOffsetsPerTrigger"], options["kafka.group.id"]) == (
        "600",
        "group",
    )
    admin_client.close.assert_called_once()


def test_file_exceeding_batch_cap_is_logged(spark, odd_dir, caplog):
    FolderTopic("log", f"{odd_dir}/qz_log.parquet", 1, records_per_file=5).stream(
        spark, {}, 5
    )
    assert "exceed their cap of 5" in caplog.text


def test_producer_options_configure_batching_and_acks():
    topic = KafkaTopic("log", "broker.example:9092", options={"kafka.linger.ms": "0"})
    assert topic.producer_options(LEADER_ONLY) == {
        "topic": "log",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "0",
        "kafka.buffer.memory": "33554432",
    }


def test_kafka_stream_converts_messages_to_records_and_skips_offsets_before_start():
    timestamp = datetime(2024, 3, 10, 2, 30)
    mock_spark = Mock()
    mock_spark.readStream.format("kafka").options().load.return_value = make_df(
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [
            (None, "é".encode(), 2, offset, timestamp.replace(tzinfo=UTC))
            for offset in (6, 2**33)
        ],
    )
    records_df = KAFKA_TOPIC.stream(mock_spark, start={2: 7})
    assert records_df.dtypes == make_df(RECORD_DDL, []).dtypes
    assert collect_sorted_rows(records_df) == [(2, 2**33, timestamp, None, "é")]


def test_folder_topic_publishes_all_lines_with_contiguous_offsets(spark, tmp_path):
    topic = FolderTopic("log", str(tmp_path / "log"), partitions=3)
    topic.publish(make_df("line string", LINES))
    first_batch = set(topic.read(spark).collect())
    topic.publish(make_df("line string", LINES))
    all_records = set(topic.read(spark).collect())

    assert sorted((record.msg_value,) for record in all_records) == sorted(LINES * 2)
    assert len({record[:2] for record in all_records}) == len(all_records)
    for partition in range(3):
        old_offsets, new_offsets = (
            sorted(r[1] for r in batch if r[0] == partition)
            for batch in (first_batch, all_records - first_batch)
        )
        assert old_offsets and old_offsets + new_offsets == list(
            range(len(old_offsets + new_offsets))
        )


def test_streaming_missing_folder_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTopic("log", str(tmp_path / "typo")).stream(spark)


@pytest.mark.parametrize("write", [write_lines, write_file_per_task])
def test_text_files_round_trip_with_at_least_ten_partitions(spark, tmp_path, write):
    write(make_df("line string", LINES).repartition(50, "line"), str(tmp_path / "log"))
    lines_df = read_lines(spark, str(tmp_path / "log"))
    assert collect_sorted_rows(lines_df) == LINES
    assert lines_df.rdd.getNumPartitions() >= 10
