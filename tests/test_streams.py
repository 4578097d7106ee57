"""Tests for what streaming jobs store and publish, including recovery from a failure between writes."""

import json
import math
from collections import Counter

import pytest

from aqcast.settings import Endpoint, StreamSettings
from aqcast.sources.schemas import FEEDS
from aqcast.sources.store import Store
from aqcast.streaming.coordinator import coordinator_stream
from aqcast.streaming.forecasts import (
    band_alert_stream,
    latest_forecast_upsert,
    live_accuracy_stream,
    reply_publish,
)
from aqcast.streaming.ingest import feed_ingest_stream
from aqcast.streaming.monitoring import (
    bundles_table,
    feed_bundle_stream,
    request_tracking_stream,
    service_health_stream,
)
from aqcast.streaming.report import reply_report_stream
from aqcast.streaming.sampler import congestion_watch_stream, traffic_sampler_stream
from aqcast.streaming.service import live_broker_service
from aqcast.streaming.worker import forecast_worker_stream
from tests.builders import (
    HOUR,
    MINUTE,
    MONDAY,
    city,
    make_ready_feeds,
    make_request,
    collect_sorted,
    sample,
    write_tables,
)
from tests.compare import (
    assert_tables_equal,
    published,
    request_keys,
    run_sql_statement,
    read_committed_rows,
)
from tests.plain_service import ReferenceService, key_of
from tests.rough_data import generate_dirty_tables
from tests.running import running


def where(rows: list[dict], column: str, *values: object) -> list[dict]:
    return [row for row in rows if row[column] in values]


def replace_non_finite(values: list | None) -> list | None:
    return values and [
        x if x is not None and math.isfinite(x) else None for x in values
    ]


def rerun_and_verify(spark, job, data_dir: str, output_dir, **settings) -> list[dict]:
    """Rerun a job, assert that its result matches the reference SQL, and return the expected rows."""
    expected = run_sql_statement(job.__name__, data_dir)
    assert_tables_equal(job(spark, data_dir, output_dir, **settings), expected)
    return expected.to_pylist()


@pytest.mark.parametrize(
    ("job", "last_write"),
    [
        (traffic_sampler_stream, "quarantine/samples"),
        (traffic_sampler_stream, "seen/sampler"),
        (congestion_watch_stream, "congestion_spells"),
        (reply_report_stream, "quarantine/replies"),
        (feed_bundle_stream, "released_requests"),
        (band_alert_stream, "city_bands"),
        (latest_forecast_upsert, "latest_forecasts"),
        (live_accuracy_stream, "accuracy"),
        (request_tracking_stream, "request_outcomes"),
        (service_health_stream, "topic_health"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, rough_dir, tmp_path, stopping, job, last_write
):
    with stopping(last_write):
        job(spark, rough_dir, tmp_path)
    rerun_and_verify(spark, job, rough_dir, tmp_path)


def test_coordinator_sends_one_message_per_request(
    spark, rough_dir, tmp_path, stopping
):
    with stopping("topics/starter"):
        coordinator_stream(spark, rough_dir, tmp_path)
    routes = rerun_and_verify(spark, coordinator_stream, rough_dir, tmp_path)

    start_messages = published(tmp_path, "starter")
    assert request_keys(start_messages) == request_keys(
        where(routes, "route", "starter")
    )
    assert {message["status"] for message in start_messages} == {"START"}
    forecasts_by_id = {
        row["doc_id"]: row for row in generate_dirty_tables()["prior_forecasts"]
    }
    replies = {
        row["message_id"]: row["payload"]
        for row in read_committed_rows(tmp_path, "topics/output")
    }
    assert len(replies) == len(published(tmp_path, "output")) > 0
    for cache_hit in where(routes, "route", "output"):
        assert json.loads(replies.pop(cache_hit["request_id"])) == {
            "request_time": cache_hit["request_time"].isoformat(),
            "id_location": cache_hit["id_location"],
            "status": "GREAT",
            "predictions": replace_non_finite(
                forecasts_by_id[cache_hit["source_doc_id"]]["predictions"]
            ),
            "exp_traffic": forecasts_by_id[cache_hit["source_doc_id"]]["exp_traffic"],
        }
    assert not replies
    assert len(read_committed_rows(tmp_path, "quarantine/requests")) == len(
        where(routes, "route", "rejected")
    )


def test_ingest_acknowledges_only_after_all_feeds_are_stored(
    spark, rough_dir, tmp_path, stopping
):
    output_dir = tmp_path / "out"
    external_dir = write_tables(tmp_path / "store", **generate_dirty_tables())
    external_store = Endpoint("parquet", {"path": f"{external_dir}/raw_air.parquet"})
    settings = StreamSettings(stores={"raw_air": external_store})
    with stopping("raw_weather"):
        feed_ingest_stream(spark, rough_dir, output_dir, settings)
    assert published(output_dir, "data_status") == []
    outcomes = rerun_and_verify(
        spark, feed_ingest_stream, rough_dir, output_dir, settings=settings
    )

    stored_keys = request_keys(where(outcomes, "outcome", "stored"))
    for feed in FEEDS:
        assert (
            request_keys(read_committed_rows(output_dir, f"raw_{feed}")) == stored_keys
        )
    ingested = where(outcomes, "outcome", "stored", "already_stored")
    assert request_keys(published(output_dir, "data_status")) == request_keys(ingested)
    assert len(read_committed_rows(output_dir, "quarantine/failed_ingests")) == len(
        outcomes
    ) - len(ingested)
    initial_count = len(generate_dirty_tables()["raw_air"])
    assert spark.read.parquet(
        external_store.options["path"]
    ).count() == initial_count + len(stored_keys)


def test_worker_publishes_only_stored_forecasts(spark, rough_dir, tmp_path, stopping):
    with stopping("prepared_air"):
        forecast_worker_stream(spark, rough_dir, tmp_path)
    assert published(tmp_path, "output") == []
    outcomes = rerun_and_verify(spark, forecast_worker_stream, rough_dir, tmp_path)

    published_keys = request_keys(where(outcomes, "outcome", "published"))
    for table in (
        "forecasts",
        "topics/output",
        *(f"prepared_{feed}" for feed in FEEDS),
    ):
        assert request_keys(read_committed_rows(tmp_path, table)) == published_keys
    stored_predictions = sorted(
        row["predictions"] for row in read_committed_rows(tmp_path, "forecasts")
    )
    assert (
        sorted(reply["predictions"] for reply in published(tmp_path, "output"))
        == stored_predictions
    )
    decoded = where(
        run_sql_statement("message_decode", rough_dir).to_pylist(),
        "topic",
        "data_status",
    )
    reason_counts = Counter(
        row["reason"] for row in read_committed_rows(tmp_path, "quarantine/messages")
    )
    assert reason_counts == Counter(
        row["verdict"] for row in decoded if row["verdict"] != "ok"
    )


def test_complete_bundles_are_released_exactly_once(spark, rough_dir, tmp_path):
    tables = generate_dirty_tables()
    for table_names in (["raw_air", "raw_weather"], ["raw_traffic"], ["raw_traffic"]):
        data_dir = write_tables(
            tmp_path / "in", **{name: tables[name] for name in table_names}
        )
        feed_bundle_stream(spark, data_dir, tmp_path / "out")
    expected = run_sql_statement("feed_bundle_stream", rough_dir)
    assert_tables_equal(
        bundles_table(Store(spark, tmp_path / "out")).read().drop(*FEEDS), expected
    )
    complete_bundles = where(expected.to_pylist(), "missing_feeds", "")
    assert request_keys(
        read_committed_rows(tmp_path / "out", "released_requests")
    ) == request_keys(complete_bundles)


def test_replies_round_trip_and_reach_sink_exactly_once(
    spark, rough_dir, tmp_path, stopping
):
    settings = StreamSettings(sink=Endpoint("json", {"path": str(tmp_path / "sink")}))
    with stopping("sink/output"):
        reply_publish(spark, rough_dir, tmp_path / "out", settings)
    replies = sorted(
        reply_publish(spark, rough_dir, tmp_path / "out", settings).collect()
    )

    for reply, stored_forecast in zip(
        replies, generate_dirty_tables()["prior_forecasts"], strict=True
    ):
        predictions = replace_non_finite(stored_forecast["predictions"])
        finite_values = [value for value in predictions or [] if value is not None]
        assert json.loads(reply.payload) == {
            "request_time": stored_forecast["request_time"].isoformat(),
            "id_location": stored_forecast["id_location"],
            "status": "GREAT",
            "predictions": predictions,
            "exp_traffic": stored_forecast["exp_traffic"],
        }
        assert reply.request_text == stored_forecast["request_time"].isoformat()
        assert reply.n_predictions == (
            None if predictions is None else len(predictions)
        )
        assert reply.aqi_sum == (
            pytest.approx(sum(finite_values)) if finite_values else None
        )
    sink_df = spark.read.json(str(tmp_path / "sink" / "output"))
    assert sorted(row.value for row in sink_df.collect()) == sorted(
        row.payload for row in replies
    )


def test_sampler_respects_time_range_with_small_batches(spark, tmp_path):
    for hour in range(4):
        data_dir = write_tables(
            tmp_path, traffic_samples=[sample(hour, MONDAY + hour * HOUR)]
        )
    one_file_per_batch = StreamSettings(max_bytes_per_batch=1)
    readings_df = traffic_sampler_stream(
        spark,
        data_dir,
        settings=one_file_per_batch,
        start=MONDAY + HOUR,
        end=MONDAY + 2 * HOUR,
    )
    assert collect_sorted(readings_df, "sample_id") == [1, 2]


def test_chained_jobs_answer_all_serviceable_requests(spark, rough_dir, tmp_path):
    request_traces = (
        live_broker_service(spark, rough_dir, tmp_path / "out").toArrow().to_pylist()
    )

    routes = (
        run_sql_statement("cache_routing", rough_dir)
        .select(["request_id", "route"])
        .to_pylist()
    )
    assert sorted(
        (row["request_id"], row["route"]) for row in request_traces
    ) == sorted((row["request_id"], row["route"]) for row in routes)
    verdicts = ReferenceService(rough_dir, tmp_path / "merged").verdicts
    ingested = where(request_traces, "ingest_outcome", "stored", "already_stored")
    assert {row["ingest_outcome"] for row in ingested} == {"stored", "already_stored"}
    for row in ingested:
        assert row["compute_outcome"] == verdicts[key_of(row)].replace(
            "ready", "published"
        )
    computed_keys = set(
        request_keys(where(request_traces, "compute_outcome", "published"))
    )
    for row in request_traces:
        is_served = (
            row["route"] == "output"
            or (row["id_location"], row["follows"]) in computed_keys
        )
        assert row["answered"] == (is_served or row["compute_outcome"] == "published")
        assert (
            is_served or row["route"] == "rejected" or row["ingest_outcome"] is not None
        )


def test_running_service_serves_newly_computed_forecast_from_cache(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_tables(data_dir, cities=[city(2, 1)], **make_ready_feeds(MONDAY))
    with running(live_broker_service, spark, data_dir, output_dir) as service:
        for request_number in (1, 2):
            requests = [
                make_request(
                    request_number, MONDAY + (request_number - 1) * 10 * MINUTE
                )
            ]
            write_tables(data_dir, forecast_requests=requests)
            service.wait_for(
                lambda: len(published(output_dir, "output")), request_number
            )
    assert collect_sorted(service.result(), "route", "answered") == [
        ("starter", True),
        ("output", True),
    ]
