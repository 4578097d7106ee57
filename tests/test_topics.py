"""Tests for message round trips through the broker record format and for delivery to sinks."""

from datetime import UTC

import pytest
from pyspark.sql.functions import col, lit

from aqcast.operators.messages import decode_messages, encode_messages
from aqcast.plans.requests import hot_cities_approx
from aqcast.settings import Endpoint, StreamSettings
from aqcast.sources.schemas import REQUEST_KEY_DDL
from aqcast.sources.store import Store
from aqcast.sources.topics import (
    BROKER_RECORD_SCHEMA,
    Topic,
    from_broker_records,
    to_broker_records,
)
from aqcast.streaming.coordinator import coordinator_stream, request_stamp
from tests.builders import MONDAY, collect_sorted

ARRIVAL = MONDAY.replace(tzinfo=UTC)


def test_request_time_is_set_from_broker_timestamp(spark, tmp_path):
    # The second value is deliberately truncated.
    values = [b'{"status": "START", "id_location": 7}', b'{"status": "STA']
    records = [
        (None, value, "input", 0, offset, ARRIVAL)
        for offset, value in enumerate(values)
    ]
    records.append((None, values[0], "starter", 0, 0, ARRIVAL))
    spark.createDataFrame(records, BROKER_RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/records"
    )
    archive = Endpoint(
        "parquet", {"path": f"{tmp_path}/records"}, archived_records=True
    )
    settings = StreamSettings({"forecast_requests": archive})
    requests_df = request_stamp(spark, tmp_path, settings, output_dir=tmp_path)
    assert collect_sorted(requests_df, "request_time", "id_location", "status") == [
        (MONDAY, 7, "START"),
        (MONDAY, None, None),
    ]

    # The output table can be used as a regular input by both batch and streaming jobs.
    assert collect_sorted(hot_cities_approx(spark, tmp_path), "id_location") == [7]
    (tmp_path / "prior_forecasts").mkdir()
    assert collect_sorted(coordinator_stream(spark, tmp_path), "route") == [
        "starter",
        "rejected",
    ]


def test_messages_round_trip_through_broker_records(spark):
    requests_df = spark.createDataFrame([(2**40, MONDAY)], REQUEST_KEY_DDL)
    messages_df = encode_messages(requests_df, "starter", lit(1)).withColumn(
        "topic", lit("starter")
    )
    topic, key, value = to_broker_records(messages_df).first()
    partition_offsets = [(0, 1), (1, 0), (1, 1)]
    records = [
        (key.encode(), value.encode(), topic, *position, ARRIVAL)
        for position in partition_offsets
    ]
    decoded_df = decode_messages(
        from_broker_records(spark.createDataFrame(records, BROKER_RECORD_SCHEMA))
    )
    assert (
        collect_sorted(decoded_df, "id_location", "request_time", "verdict")
        == [(2**40, MONDAY, "ok")] * 3
    )
    assert len(set(collect_sorted(decoded_df, "message_id"))) == 3


def test_rerun_delivers_unsent_messages_after_failure(spark, tmp_path, stopping):
    def make_start_messages(*city_ids: int):
        requests_df = spark.createDataFrame(
            [(city_id, MONDAY) for city_id in city_ids], REQUEST_KEY_DDL
        )
        return encode_messages(requests_df, "starter", col("id_location"))

    sink = Endpoint("json", {"path": f"{tmp_path}/sink"})
    topic = Topic(Store(spark, tmp_path / "out"), "starter", sink)
    with stopping("sink/starter"):
        topic.publish_new(make_start_messages(1, 2))
    for _ in range(2):
        topic.publish_new(make_start_messages(2, 3))
    assert collect_sorted(spark.read.json(f"{tmp_path}/sink/starter"), "key") == [
        "1",
        "2",
        "3",
    ]


def test_batch_is_resent_to_non_transactional_sink_until_delivered(spark, tmp_path):
    requests_df = spark.createDataFrame([(1, MONDAY)], REQUEST_KEY_DDL)
    messages_df = encode_messages(requests_df, "starter", lit(1))
    store = Store(spark, tmp_path)
    failing_topic = Topic(store, "starter", Endpoint("no_such_format"))
    with pytest.raises(Exception, match="no_such_format"):
        failing_topic.publish(messages_df, "batch")
    Topic(store, "starter", Endpoint("noop")).publish(messages_df, "batch")
    failing_topic.publish(messages_df, "batch")
    assert failing_topic.log.read().count() == 1
