"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from aqcast.functions.air import POLLUTANTS
from aqcast.plans.history import aqi_quantiles_approx
from aqcast.plans.messages import reply_latency_approx
from aqcast.plans.requests import active_cities_approx
from tests.compare import run_sql_statement
from tests.plain_service import key_of


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    result_df, groups: dict, probabilities: tuple, rank_error: float
) -> None:
    actual = {tuple(row[:2]): row[2:] for row in result_df.collect()}
    assert actual.keys() == groups.keys()
    for group, values in groups.items():
        count, max_value, *estimates = actual[group]
        assert (count, max_value) == (len(values), max(values))
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + rank_error) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - rank_error) * count
            )


def test_air_quantiles_within_error_bounds(spark, data_dir):
    cities = run_sql_statement("listed_cities", data_dir).to_pylist()
    provinces = {
        row["id_location"]: row["province"]
        for row in cities
        if row["province"] is not None
    }
    groups = defaultdict(list)
    for reading in run_sql_statement("air_history_merge", data_dir).to_pylist():
        for measure in ("aqi", *POLLUTANTS):
            if reading[measure] is not None:
                groups[provinces.get(reading["id_location"], "?"), measure].append(
                    reading[measure]
                )
                groups["*", measure].append(reading[measure])
    assert_quantiles(
        aqi_quantiles_approx(spark, data_dir), groups, (0.5, 0.9, 0.99), 0.01
    )


def test_reply_latency_quantiles_within_error_bounds(spark, data_dir):
    sent_times = defaultdict(lambda: defaultdict(list))
    for message in run_sql_statement("message_decode", data_dir).to_pylist():
        if message["verdict"] == "ok":
            sent_times[key_of(message)][message["topic"]].append(message["sent_at"])
    groups = defaultdict(list)
    for (_, request_time), times_by_topic in sent_times.items():
        if times_by_topic["output"] and min(times_by_topic["output"]) >= request_time:
            latency = (min(times_by_topic["output"]) - request_time) // timedelta(
                microseconds=1
            )
            groups[
                request_time.date(),
                "computed" if times_by_topic["starter"] else "cached",
            ].append(latency)
    assert_quantiles(
        reply_latency_approx(spark, data_dir), groups, (0.5, 0.95, 0.99), 0.005
    )


def test_active_city_counts_within_error_bounds(spark, data_dir):
    cities_by_date = defaultdict(list)
    for row in run_sql_statement("well_formed_requests", data_dir).to_pylist():
        cities_by_date[row["request_time"].date()].append(row["id_location"])
    estimates = active_cities_approx(spark, data_dir).collect()
    assert sorted(row.request_date for row in estimates) == sorted(cities_by_date)
    for day, n_requests, daily_estimate, weekly_estimate in estimates:
        weekly_cities = {
            city
            for lag in range(7)
            for city in cities_by_date.get(day - timedelta(days=lag), [])
        }
        assert n_requests == len(cities_by_date[day])
        assert daily_estimate == pytest.approx(
            len(set(cities_by_date[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_cities), rel=0.05, abs=2)
