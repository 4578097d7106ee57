"""Tests for provider API calls, using stub transports. The URLs and API key are fake."""

import io
import json
import time
import urllib.error
from dataclasses import replace

import pytest
from aqcast.settings import Provider
from aqcast.streaming.ingest import feed_ingest_stream
from aqcast.streaming.service import live_broker_service
from tests.builders import (
    HOUR,
    MONDAY,
    air,
    city,
    make_ready_feeds,
    make_request,
    make_response,
    collect_sorted,
    make_valid_message,
    weather,
    write_tables,
)
from tests.compare import published, read_committed_rows

FAST_PROVIDER_OPTIONS = {"calls_per_second": 1000, "backoff_seconds": 0}
URL_TEMPLATES = {
    "traffic": "traffic/{lat}/{lon}",
    "air": "air/{lat}/{lon}",
    "weather": "weather/{id_location}/{n_days}/{lang}",
}


def make_providers(transport) -> dict[str, Provider]:
    return {
        feed: Provider(url, transport=transport, **FAST_PROVIDER_OPTIONS)
        for feed, url in URL_TEMPLATES.items()
    }


def test_skips_provider_calls_for_already_stored_data(spark, tmp_path):
    next_hour = MONDAY + HOUR
    output_dir = tmp_path / "out"
    existing_responses = [
        make_response(1, next_hour, "air", '{"data": []}'),
        make_response(2, next_hour, "weather", ""),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        topic_messages=[
            make_valid_message(1, "starter", MONDAY),
            make_valid_message(2, "starter", next_hour),
        ],
        feed_responses=existing_responses,
        cities=[city(2, 1)],
        **make_ready_feeds(MONDAY),
    )
    providers = make_providers(lambda url, timeout: (200, '{"flowSegmentData": {}}'))
    outcomes_df = feed_ingest_stream(spark, data_dir, output_dir, providers=providers)
    assert collect_sorted(outcomes_df, "outcome") == ["already_stored", "stored"]
    calls = [
        (row["request_time"], row["feed"])
        for row in read_committed_rows(output_dir, "feed_responses")
    ]
    assert sorted(calls) == [(next_hour, "traffic"), (next_hour, "weather")]


def test_answers_request_from_freshly_fetched_feeds(spark, tmp_path):
    bodies_by_url = {
        "traffic/45.1/9.2": {
            "flowSegmentData": {"currentSpeed": 40, "freeFlowSpeed": 50}
        },
        "air/45.1/9.2": {"data": air(MONDAY, [59, 70])},
        "weather/1/5/en": weather(MONDAY, {0: (0, 0, 10)}),
    }
    providers = make_providers(
        lambda url, timeout: (200, json.dumps(bodies_by_url[url]))
    )
    data_dir = write_tables(
        tmp_path, forecast_requests=[make_request(1, MONDAY)], cities=[city(2, 1)]
    )
    live_broker_service(spark, data_dir, tmp_path / "out", providers=providers)
    [reply] = published(tmp_path / "out", "output")
    assert reply["predictions"][:3] == pytest.approx([59, 61, 62.5])
