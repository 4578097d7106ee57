"""Test that skew-aware operators return exact results and distribute hot keys across tasks."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import ceil, col, lit, when

from aqcast.functions.times import time_literal
from aqcast.operators.cities import listed_cities
from aqcast.operators.history import join_by_city_hour
from aqcast.operators.keyed import join_by_city
from aqcast.operators.ordering import (
    with_preceding_max,
    compute_slice_bounds,
    get_values_at_ranks,
    with_position,
)
from aqcast.sources.inputs import Inputs
from tests.builders import MONDAY
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Return skewed rows: half have key 0, and most positions fall within a narrow range."""
    rng = random.Random(3)
    positions = [-(2**63), *range(2**60, 2**60 + 900_000, 1000), 2**63 - 1]
    return [
        (
            rng.choice([0, rng.randrange(60)]),
            position,
            rng.choice([None, rng.randrange(i + 1)]),
        )
        for i, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def rows(spark, entries):
    return spark.createDataFrame(entries[::-1], "key int, at bigint, value int")


def test_ranges_are_balanced_for_skewed_positions(rows, entries):
    range_sizes = with_position(rows, col("at")).groupBy("range_no").count().collect()
    assert max(size for _, size in range_sizes) < len(entries) / 8


def test_with_preceding_max_matches_python_loop(rows, entries):
    max_by_key, expected = {}, {}
    for key, position, value in entries:
        expected[position] = max_by_key.get(key)
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, value))
    actual_df = with_preceding_max(
        with_position(rows, col("at")), ["key"], col("value"), "before"
    )
    assert dict(actual_df.select("at", "before").collect()) == expected


def test_get_values_at_ranks_matches_sorted_groups(rows, entries):
    values_by_key = defaultdict(list)
    for key, _, value in entries:
        values_by_key[key].append(value or 0)
    ranks = {"lowest": lambda n: lit(1), "high": lambda n: ceil(9 * n / 10)}
    actual_df = get_values_at_ranks(rows.fillna(0), ["key"], col("value"), **ranks)
    assert sorted(actual_df.collect()) == [
        (
            key,
            len(values),
            min(values),
            sorted(values)[math.ceil(9 * len(values) / 10) - 1],
        )
        for key, values in sorted(values_by_key.items())
    ]


def test_slice_bounds_cover_pending_rows_without_overlap(spark):
    ids_df = spark.range(0, 100, 3)
    bounds = compute_slice_bounds(ids_df.where("id > 9"), col("id"), 3)
    assert len(bounds) == 3
    assert [i for first, last in bounds for i in range(first, last + 1)] == list(
        range(12, 100)
    )
    assert compute_slice_bounds(ids_df.where("id > 99"), col("id"), 3) == []
    assert len(compute_slice_bounds(ids_df, col("id"), 3, max_rows=5)) == 7


def test_large_city_table_uses_salted_join(spark, rough_dir, monkeypatch, capsys):
    inputs = Inputs(spark, rough_dir)
    requests_df = inputs.read("forecast_requests")
    cities_df = listed_cities(inputs.read("cities"))
    broadcast_df = join_by_city(requests_df, cities_df, "request_id")
    monkeypatch.setattr("aqcast.operators.keyed._BROADCAST_BYTES", 0)
    salted_df = join_by_city(requests_df, cities_df, "request_id")
    salted_df.explain()
    assert "salt" in capsys.readouterr().out
    assert_tables_equal(salted_df, broadcast_df)
    assert_tables_equal(salted_df, requests_df.join(cities_df, "id_location", "left"))


def test_aqe_splits_skewed_city_hour_partition(spark, capsys):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    city_id = when(col("id") % 4 > 0, 0).otherwise(col("id"))
    skewed_df = session.range(100_000, numPartitions=8).select(
        "id", city_id.alias("id_location"), time_literal(MONDAY).alias("hour_ts")
    )
    joined_df = join_by_city_hour(
        skewed_df, "hour_ts", skewed_df.groupBy("id_location", "hour_ts").count()
    )
    assert joined_df.toArrow().num_rows == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
