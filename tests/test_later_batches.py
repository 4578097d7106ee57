"""Test how streaming jobs handle rows that arrive in a later batch or while the job is running."""

import os
from datetime import UTC
from pathlib import Path

import pytest

from aqcast.settings import Endpoint, StreamSettings
from aqcast.sources.store import Store
from aqcast.sources.topics import BROKER_RECORD_SCHEMA
from aqcast.streaming.coordinator import coordinator_stream, request_stamp
from aqcast.streaming.forecasts import (
    band_alert_stream,
    latest_forecast_upsert,
    live_accuracy_stream,
)
from aqcast.streaming.ingest import feed_ingest_stream
from aqcast.streaming.monitoring import (
    bundles_table,
    feed_bundle_stream,
    request_outcomes_table,
    request_tracking_stream,
    service_health_stream,
)
from aqcast.streaming.sampler import congestion_watch_stream, traffic_sampler_stream
from aqcast.streaming.service import forecast_service_stream, live_broker_service
from aqcast.streaming.worker import forecast_worker_stream
from tests.builders import (
    HOUR,
    MINUTE,
    MONDAY,
    air,
    city,
    document,
    forecast,
    make_ready_feeds,
    make_request,
    collect_sorted,
    sample,
    make_valid_message,
    write_tables,
)
from tests.compare import published, read_committed_rows
from tests.running import running


def count_rows_by_table(out_dir: Path) -> dict[str, int]:
    tables = {
        str(commit.parent.relative_to(out_dir)) for commit in out_dir.rglob("commit=*")
    }
    return {table: len(read_committed_rows(out_dir, table)) for table in tables}


@pytest.mark.parametrize(
    ("job", "table", "row", "resend"),
    [
        (traffic_sampler_stream, "traffic_samples", sample(1, MONDAY), {}),
        (
            congestion_watch_stream,
            "traffic_samples",
            sample(1, MONDAY, current=5.0),
            {},
        ),
        (coordinator_stream, "forecast_requests", make_request(1, MONDAY), {}),
        (forecast_service_stream, "forecast_requests", make_request(1, MONDAY), {}),
        (
            service_health_stream,
            "topic_messages",
            make_valid_message(1, "starter", MONDAY),
            {},
        ),
        (
            feed_ingest_stream,
            "topic_messages",
            make_valid_message(1, "starter", MONDAY),
            {"message_id": 2},
        ),
        (
            forecast_worker_stream,
            "topic_messages",
            make_valid_message(1, "data_status", MONDAY),
            {"message_id": 2, "sent_at": MONDAY + 2000 * HOUR},
        ),
    ],
)
def test_duplicates_in_later_batch_are_ignored(
    spark, tmp_path, job, table, row, resend
):
    tables = {"cities": [city(2, 1)], table: [row], **make_ready_feeds(MONDAY)}
    data_dir = write_tables(tmp_path / "in", **tables)
    settings = StreamSettings(
        {table: Endpoint("parquet", {"path": f"{data_dir}/{table}.parquet"})}
    )
    out_dir = tmp_path / "out"
    result = sorted(job(spark, data_dir, out_dir, settings).collect())
    row_counts = count_rows_by_table(out_dir)
    write_tables(tmp_path / "in", **{table: [row, row | resend]})
    assert sorted(job(spark, data_dir, out_dir, settings).collect()) == result != []
    assert count_rows_by_table(out_dir) == row_counts
    assert not list(out_dir.glob("checkpoints/*/state"))


@pytest.mark.parametrize("starts_live", [False, True])
def test_switching_between_backlog_and_live_source_does_not_duplicate_responses(
    spark, tmp_path, starts_live
):
    data_dir = write_tables(
        tmp_path / "in", cities=[city(2, 1)], **make_ready_feeds(MONDAY)
    )
    file_source = Endpoint("parquet", {"path": f"{data_dir}/forecast_requests.parquet"})
    for request_id, is_live in ((1, starts_live), (2, not starts_live)):
        write_tables(
            tmp_path / "in",
            forecast_requests=[make_request(request_id, MONDAY + request_id * MINUTE)],
        )
        settings = StreamSettings({"forecast_requests": file_source} if is_live else {})
        responses_df = forecast_service_stream(
            spark, data_dir, tmp_path / "out", settings
        )
    assert collect_sorted(responses_df, "request_id") == [1, 2]


def test_source_switch_is_rejected_until_interrupted_batch_completes(
    spark, tmp_path, stopping
):
    data_dir = write_tables(
        tmp_path / "in", prior_forecasts=[forecast(1, MONDAY, [60.0] * 2)]
    )
    file_source = Endpoint("parquet", {"path": f"{data_dir}/prior_forecasts.parquet"})
    live_settings = StreamSettings({"prior_forecasts": file_source})
    out_dir = tmp_path / "out"
    with stopping("city_bands"):
        band_alert_stream(spark, data_dir, out_dir)
    with pytest.raises(RuntimeError, match="stopped within a batch"):
        band_alert_stream(spark, data_dir, out_dir, live_settings)
    band_alert_stream(spark, data_dir, out_dir)
    assert collect_sorted(
        band_alert_stream(spark, data_dir, out_dir, live_settings), "doc_id"
    ) == [1]


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", traffic_samples=[sample(1, MONDAY)])
    traffic_sampler_stream(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path / "in", traffic_samples=[sample(2, MONDAY)])
    os.utime(f"{data_dir}/traffic_samples.parquet/part-1.parquet", (1e9, 1e9))
    assert collect_sorted(
        traffic_sampler_stream(spark, data_dir, tmp_path / "out"), "n_samples"
    ) == [2]


def test_requests_from_multiple_broker_partitions_are_all_answered(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", cities=[city(2, 1)], **make_ready_feeds(MONDAY)
    )
    archive = Endpoint(
        "parquet", {"path": f"{tmp_path}/records"}, archived_records=True
    )
    broker_settings = StreamSettings({"forecast_requests": archive})
    stamped_options = {"path": f"{tmp_path}/stamped/forecast_requests"}
    settings = StreamSettings(
        stores={"forecast_requests": Endpoint("parquet", stamped_options)}
    )
    for partition, offset in ((0, 100), (1, 5)):
        arrival_time = (MONDAY + partition * MINUTE).replace(tzinfo=UTC)
        record = (
            b"1",
            b'{"status": "START"}',
            "input",
            partition,
            offset,
            arrival_time,
        )
        records_df = spark.createDataFrame([record], BROKER_RECORD_SCHEMA)
        records_df.write.parquet(archive.options["path"], mode="append")
        request_stamp(spark, data_dir, broker_settings, tmp_path / "stamped")
        responses_df = forecast_service_stream(
            spark, data_dir, tmp_path / "out", settings
        )
    assert collect_sorted(responses_df, "outcome") == ["cached", "computed"]


def test_later_forecast_with_lower_id_still_triggers_alert(spark, tmp_path):
    for doc_id, hours, aqi in ((9, 0, 60.0), (1, 1, 160.0)):
        new_forecast = forecast(doc_id, MONDAY + hours * HOUR, [aqi] * 2)
        data_dir = write_tables(tmp_path / "in", prior_forecasts=[new_forecast])
        alerts_df = band_alert_stream(spark, data_dir, tmp_path / "out")
    assert collect_sorted(alerts_df, "doc_id", "previous_band", "band") == [
        (1, 1, 4),
        (9, 0, 1),
    ]


def test_backlog_processing_respects_max_rows_per_batch(spark, tmp_path):
    backlog = [
        forecast(i, MONDAY + i * HOUR, [0.0, 60.0 + 50 * (i % 2)]) for i in range(6)
    ]
    data_dir = write_tables(tmp_path / "in", prior_forecasts=backlog)
    out_dir = tmp_path / "out"
    assert (
        band_alert_stream(
            spark, data_dir, out_dir, StreamSettings(max_rows_per_batch=2)
        ).count()
        == 6
    )
    assert len(list(out_dir.glob("band_alerts/commit=*"))) == 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (latest_forecast_upsert, "latest_forecasts"),
        (band_alert_stream, "city_bands"),
        (live_accuracy_stream, "city_accuracy"),
        (request_tracking_stream, "request_outcomes"),
    ],
)
def test_single_city_batch_writes_one_row(spark, tmp_path, job, table):
    for ids in (range(60), [60]):
        data_dir = write_tables(
            tmp_path / "in",
            prior_forecasts=[forecast(i, MONDAY, [60.0, 70.0], i % 60) for i in ids],
            raw_air=[
                document(i, MONDAY + HOUR, air(MONDAY + HOUR, [65]), i % 60)
                for i in ids
            ],
            topic_messages=[
                make_valid_message(i, "starter", MONDAY, id_location=i % 60)
                for i in ids
            ],
        )
        job(spark, data_dir, tmp_path / "out")
    assert len(read_committed_rows(tmp_path / "out", table)) == 60 + 1


def test_running_job_reports_missing_feeds(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    write_tables(data_dir, raw_air=[document(9, MONDAY, None)])

    def read_bundles() -> list:
        return collect_sorted(
            bundles_table(Store(spark, out_dir)).read(), "missing_feeds", "air_doc_id"
        )

    with running(feed_bundle_stream, spark, data_dir, out_dir) as job:
        job.wait_for(read_bundles, [("traffic,weather", 9)])
        write_tables(data_dir, **make_ready_feeds(MONDAY))
        job.wait_for(read_bundles, [("", 0)])
    assert collect_sorted(job.result(), "missing_feeds", "air_doc_id") == read_bundles()


def test_running_job_merges_congestion_spells_across_midnight(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    evening, midnight, night = (MONDAY + hours * HOUR for hours in (5, 6, 7))

    def read_spells() -> list:
        rows = read_committed_rows(out_dir, "congestion_spells")
        return sorted(
            (row["n_samples"], row["start_time"], row["end_time"]) for row in rows
        )

    write_tables(
        data_dir, traffic_samples=[sample(1, evening, 5.0), sample(2, night, 5.0)]
    )
    unmerged_spells = [(1, evening, evening), (1, night, night)]
    with running(congestion_watch_stream, spark, data_dir, out_dir) as job:
        job.wait_for(read_spells, unmerged_spells)
        write_tables(data_dir, traffic_samples=[sample(3, midnight, 5.0)])
        job.wait_for(read_spells, [*unmerged_spells, (3, evening, night)])
    assert collect_sorted(job.result(), "n_samples", "start_time", "end_time") == [
        (3, evening, night)
    ]


def test_requests_in_same_period_share_one_forecast(spark, tmp_path, stopping):
    times = [MONDAY + 5 * i * MINUTE for i in range(3)]
    out_dir = tmp_path / "out"
    requests = [make_request(request_id, time) for request_id, time in enumerate(times)]
    data_dir = write_tables(
        tmp_path / "in",
        forecast_requests=requests,
        cities=[city(2, 1)],
        **make_ready_feeds(*times),
    )
    with stopping("leader_events"):
        live_broker_service(spark, data_dir, out_dir)
    write_tables(tmp_path / "in", forecast_requests=requests)
    traces_df = live_broker_service(spark, data_dir, out_dir)
    assert collect_sorted(traces_df, "follows", "answered") == [
        (None, True),
        *[(MONDAY, True)] * 2,
    ]
    assert (
        len(read_committed_rows(out_dir, "forecasts")),
        len(published(out_dir, "output")),
    ) == (1, 3)


def test_running_service_answers_follower_request(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    requests = [make_request(1, MONDAY), make_request(2, MONDAY + MINUTE)]
    write_tables(
        data_dir,
        forecast_requests=requests,
        cities=[city(2, 1)],
        **make_ready_feeds(MONDAY),
    )
    with running(live_broker_service, spark, data_dir, out_dir) as service:
        service.wait_for(lambda: len(published(out_dir, "output")), 2)
    assert (
        len(read_committed_rows(out_dir, "forecasts"))
        == len(published(out_dir, "starter"))
        == 1
    )


def test_leader_failure_is_recorded_and_followers_are_started(spark, tmp_path):
    requests = [make_request(1, MONDAY), make_request(2, MONDAY + MINUTE)]
    data_dir = write_tables(
        tmp_path,
        forecast_requests=requests,
        cities=[city(2, 1)],
        **make_ready_feeds(MONDAY + MINUTE),
    )
    traces_df = live_broker_service(spark, data_dir, tmp_path / "out")
    assert collect_sorted(traces_df, "ingest_outcome", "answered") == [
        ("missing_feed", False),
        ("already_stored", True),
    ]
    outcomes_df = request_outcomes_table(Store(spark, tmp_path / "out")).read()
    assert collect_sorted(outcomes_df, "outcome") == ["timed_out", "ok"]
