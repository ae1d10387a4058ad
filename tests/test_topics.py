"""Tests for folder topics and for Kafka topic behaviour that does not require a broker."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from plumeline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from plumeline.streaming.runner import (
    StreamSettings,
    append_sink,
    read_sink,
    topic_sink,
    await_termination,
)
from tests.samples import START, make_df


def publish_payloads(topic: FolderTopic, *payloads: bytes) -> None:
    messages_df = make_df(
        topic.spark, "key binary, value binary", [(None, x) for x in payloads]
    )
    topic.publish(messages_df.coalesce(1))


def consume(topic: FolderTopic, work_dir, **options) -> list[bytes]:
    settings = StreamSettings(str(work_dir / "checkpoint"), drain=True, **options)
    await_termination(
        append_sink(settings.subscribe(topic), str(work_dir / "sink"), settings)
    )
    return sorted(
        row.value for row in read_sink(topic.spark, str(work_dir / "sink")).collect()
    )


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.create()
    return topic


def test_offsets_are_contiguous_and_in_publish_order(topic):
    publish_payloads(topic, b"c", b"b")
    publish_payloads(topic, b"a")
    published_df = topic.read().select("partition_id", "msg_offset", "value")
    assert sorted(published_df.collect()) == [(0, 0, b"c"), (0, 1, b"b"), (0, 2, b"a")]


def test_new_subscriber_starts_at_latest_offset_and_resumes_from_checkpoint(
    topic, tmp_path
):
    publish_payloads(topic, b"old")
    assert consume(topic, tmp_path) == []
    publish_payloads(topic, b"new", b"new")
    assert consume(topic, tmp_path) == [b"new", b"new"]
    assert consume(topic, tmp_path) == [b"new", b"new"]


def test_subscriber_to_empty_topic_receives_all_messages(topic, tmp_path):
    assert consume(topic, tmp_path) == []
    publish_payloads(topic, b"first")
    assert consume(topic, tmp_path) == [b"first"]


def test_starting_offsets_apply_only_to_new_checkpoint(topic, tmp_path):
    publish_payloads(topic, b"a")
    assert consume(topic, tmp_path, starting_offsets="earliest") == [b"a"]
    publish_payloads(topic, b"b")
    assert consume(topic, tmp_path, starting_offsets="latest") == [b"a", b"b"]


def test_invalid_starting_offsets_are_rejected(topic, tmp_path):
    with pytest.raises(ValueError, match="newest"):
        topic.subscribe(str(tmp_path), "newest")


def test_folder_topic_rejects_mixed_batch_and_streaming_writes(spark, topic, tmp_path):
    publish_payloads(topic, b"a")
    mirror = FolderTopic(spark, str(tmp_path / "mirror"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), "earliest", drain=True)
    await_termination(topic_sink(settings.subscribe(topic), mirror, settings))
    with pytest.raises(ValueError, match="a stream feeds"):
        publish_payloads(mirror, b"b")
    with pytest.raises(ValueError, match="batches feed"):
        topic.stream_writer(settings.subscribe(mirror))


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://a:9092,b:9092/readings")
    assert topic == KafkaTopic(spark, "readings", "a:9092,b:9092")
    expected_reader_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "readings",
    }
    assert topic.reader_options("latest").items() >= expected_reader_options.items()
    assert topic.reader_options("latest")["startingOffsets"] == "latest"
    assert topic.reader_options(START)["startingTimestamp"] == "1706054400000"
    assert (
        topic.writer_options().items()
        >= {"topic": "readings", "kafka.acks": "all"}.items()
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:9092")


def test_origin_round_trips_through_kafka_header(spark, topic):
    origin = "named_struct('run_id', 5L, 'page', 2, 'pos', 0) AS origin"
    sent_df = spark.sql(
        f"SELECT CAST(NULL AS BINARY) AS key, X'7B7D' AS value, {origin}"
    )
    kafka_metadata = {
        "partition": lit(3),
        "offset": lit(9).cast("long"),
        "timestamp": lit(START),
    }
    received_df = from_kafka(to_kafka(sent_df).withColumns(kafka_metadata))
    assert received_df.dtypes == topic.read().dtypes
    assert received_df.select(*sent_df.columns).collect() == sent_df.collect()
