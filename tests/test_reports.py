"""Tests for report filtering by city and date, and for the streaming reply report."""

import pytest

from aqcast.plans.messages import reply_report
from aqcast.plans.outlook import forecast_report
from aqcast.streaming.report import reply_report_stream, report_lookup
from tests.builders import (
    HOUR,
    MONDAY,
    forecast,
    collect_sorted,
    make_valid_message,
    write_tables,
)
from tests.compare import read_committed_rows
from tests.running import running

TIMES = [MONDAY + 24 * days * HOUR for days in range(3)]
REQUESTS = [(city, time) for city in (0, 1) for time in TIMES]
TUESDAY = TIMES[1].date()


def reply(message_id: int, request_time, predictions: list, city: int = 1) -> dict:
    return make_valid_message(
        message_id,
        "output",
        request_time,
        city,
        predictions=predictions,
        exp_traffic=[0, 0],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = write_tables(
        tmp_path_factory.mktemp("reports"),
        topic_messages=[
            reply(i, time, [50], city) for i, (city, time) in enumerate(REQUESTS)
        ],
        prior_forecasts=[
            forecast(i, time, [50], city) for i, (city, time) in enumerate(REQUESTS)
        ],
    )
    reply_report_stream(spark, data_dir, data_dir, n_batches=1)
    return data_dir


@pytest.mark.parametrize(
    ("asked", "expected"),
    [
        ({}, REQUESTS),
        ({"city": 0}, REQUESTS[:3]),
        ({"city": 1, "first_date": TUESDAY}, REQUESTS[4:]),
        ({"first_date": TUESDAY, "last_date": TUESDAY}, REQUESTS[1::3]),
        ({"city": 7}, []),
    ],
)
def test_reports_filter_by_city_and_date_range(spark, folder, asked, expected):
    for report in (reply_report, report_lookup):
        assert (
            collect_sorted(
                report(spark, folder, **asked), "id_location", "request_time"
            )
            == expected
        )
    latest_keys = collect_sorted(
        forecast_report(spark, folder, **asked), "id_location", "request_time"
    )
    assert latest_keys == list(dict(expected).items())


def test_report_updates_incrementally_without_duplicates_after_restart(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def read_report() -> list:
        return collect_sorted(
            report_lookup(spark, output_dir, city=1), "message_id", "aqi_shown"
        )

    initial_replies = [reply(1, MONDAY, []), reply(2, MONDAY, [50.9, 51])]
    write_tables(data_dir, topic_messages=initial_replies)
    with running(reply_report_stream, spark, data_dir, output_dir) as job:
        job.wait_for(read_report, [(2, 50), (2, 51)])
    write_tables(
        data_dir,
        topic_messages=[
            *initial_replies,
            reply(3, MONDAY, [7]),
            reply(4, MONDAY - HOUR, [8]),
        ],
    )
    with running(reply_report_stream, spark, data_dir, output_dir) as job:
        job.wait_for(read_report, [(4, 8), (2, 50), (2, 51)])
    assert [
        row["message_id"]
        for row in read_committed_rows(output_dir, "quarantine/replies")
    ] == [1]
