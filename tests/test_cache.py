"""Tests that both cache replay strategies match a sequential reference implementation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from aqcast.operators.cache import SCAN_LIMIT, replay_cache
from aqcast.plans.requests import cache_replay, cache_routing
from aqcast.settings import MAX_CACHE_AGE
from tests.builders import (
    MINUTE,
    MONDAY,
    city,
    forecast,
    make_request,
    collect_sorted,
    write_tables,
)

MICROSECOND = timedelta(microseconds=1)
SCHEMA = (
    "request_id bigint, id_location bigint, request_time timestamp_ntz, ready boolean"
)


def reference_cache_replay(requests: list[tuple]) -> list[tuple]:
    latest_by_city, results = {}, []
    for _, id_location, time, ready in requests:
        cached_time = latest_by_city.get(id_location)
        hit = cached_time is not None and abs(time - cached_time) < MAX_CACHE_AGE
        results.append((hit, cached_time if hit else time if ready else None))
        if ready and not hit:
            latest_by_city[id_location] = max(time, cached_time or time)
    return results


def make_skewed_requests(seed: int) -> list[tuple]:
    """Generate requests for three cities, heavily skewed toward one.

    Includes late arrivals, tied timestamps and gaps of exactly 30 minutes.
    """
    rng = random.Random(seed)
    clock = MONDAY
    requests = []
    for request_id in range(500):
        clock += rng.choice([0, 1, 1, 2, 5] * 10 + [30, 90]) * MINUTE
        time = clock - rng.choice([0] * 8 + [20, 45]) * MINUTE
        time -= rng.choice([0, 0, 1]) * MICROSECOND
        requests.append(
            (request_id, rng.choice([1] * 8 + [2, 3]), time, rng.random() < 0.7)
        )
    return requests


@pytest.mark.parametrize(
    "scan_limit", [SCAN_LIMIT, 100], ids=["scanned", "busy city doubled"]
)
def test_replay_in_arrival_order(spark, scan_limit):
    requests = make_skewed_requests(seed=1)
    requests_df = spark.createDataFrame(requests, SCHEMA)
    replayed_df = replay_cache(
        requests_df, MAX_CACHE_AGE, col("request_id"), col("ready"), scan_limit
    )
    assert collect_sorted(
        replayed_df, "hit", "source_request_time"
    ) == reference_cache_replay(requests)


@pytest.mark.parametrize("scan_limit", [SCAN_LIMIT, 0], ids=["scanned", "all doubled"])
def test_replay_in_event_time_order(spark, scan_limit):
    distinct_keys = sorted(
        {
            (time, id_location)
            for _, id_location, time, _ in make_skewed_requests(seed=2)
        }
    )
    requests = [
        (i, id_location, time, True)
        for i, (time, id_location) in enumerate(distinct_keys)
    ]
    requests_df = spark.createDataFrame(requests[::-1], SCHEMA)
    replayed_df = replay_cache(requests_df, MAX_CACHE_AGE, scan_limit=scan_limit)
    assert collect_sorted(
        replayed_df, "hit", "source_request_time"
    ) == reference_cache_replay(requests)


def test_cache_hits_do_not_extend_ttl(spark, tmp_path):
    requests = [
        make_request(minute, MONDAY + minute * MINUTE) for minute in (0, 20, 40, 69, 70)
    ]
    data_dir = write_tables(tmp_path, forecast_requests=requests, cities=[city(2, 1)])
    assert collect_sorted(cache_replay(spark, data_dir), "hit") == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_routing_checks_only_latest_forecast_with_exclusive_ttl(spark, tmp_path):
    ages = [MAX_CACHE_AGE - MICROSECOND, MAX_CACHE_AGE, -10 * MINUTE, -115 * MINUTE]
    requests = [make_request(i, MONDAY + age) for i, age in enumerate(ages)]
    forecasts = [forecast(1, MONDAY, None), forecast(2, MONDAY - 120 * MINUTE, [1.0])]
    data_dir = write_tables(
        tmp_path, forecast_requests=requests, prior_forecasts=forecasts
    )
    assert (
        collect_sorted(cache_routing(spark, data_dir), "route")
        == ["output", "starter"] * 2
    )
