"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from aqcast.cli import find_jobs
from aqcast.operators.messages import filter_valid_messages
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import REQUEST_KEY_DDL
from aqcast.sources.store import Store
from tests.builders import HOUR, MONDAY, document, write_tables
from tests.compare import assert_tables_equal, run_sql_statement
from tests.rough_data import START

JOBS = find_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Treat every input table as large enough for Spark to split into partitions on read."""
    monkeypatch.setattr("aqcast.sources.inputs._SMALLEST_SPLIT_BYTES", 0)


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_forecast_has_one_shuffle_and_no_joins_or_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["aqi_forecast"](spark, sample_dir))
    assert count_nodes(plan, "Exchange") == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_backtest_computes_forecast_once_and_prunes_pollutant_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["forecast_backtest"](spark, sample_dir))
    assert plan.count("* 15.0") == 1
    assert "pm25" not in "".join(re.findall("ReadSchema: .*", plan))


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        filter_valid_messages(
            Inputs(spark, sample_dir).read("topic_messages"), "starter"
        )
    )
    assert "EqualTo(topic,starter)" in plan
    assert plan.count("from_json(") == 1


def test_daily_ranking_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["worst_cities_daily"](spark, sample_dir))
    assert count_nodes(plan, "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    [
        "forecast_as_of",
        "forecast_revision_drift",
        "late_arrival_audit",
        "topic_offset_audit",
    ],
)
def test_ordered_windows_split_each_key_into_ranges(spark, sample_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("range_no" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_time_range_is_pushed_down_as_doc_id_range(spark, sample_dir, plan_of):
    plan = plan_of(
        Inputs(spark, sample_dir).during(MONDAY, MONDAY + 24 * HOUR).read("raw_weather")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(doc_id.*LessThanOrEqual\(doc_id", plan
    )


def test_late_request_adds_only_its_own_hour_to_pushed_id_ranges(
    spark, tmp_path, plan_of
):
    documents = [
        document(doc_id, MONDAY + doc_id // 2 * HOUR, None) for doc_id in range(200)
    ]
    data_dir = tmp_path / "all tables"
    inputs = Inputs(spark, write_tables(data_dir, raw_air=documents))
    batch_df = spark.createDataFrame(
        [(1, MONDAY + HOUR), (1, MONDAY + 99 * HOUR)], REQUEST_KEY_DDL
    )

    def get_pushed_bounds() -> list[int]:
        [pushed_filters] = re.findall(
            "PushedFilters: .*", plan_of(inputs.around(batch_df).read("raw_air"))
        )
        return sorted(map(int, re.findall(r"OrEqual\(doc_id,(\d+)", pushed_filters)))

    assert get_pushed_bounds() == [2, 3, 198, 199]
    write_tables(data_dir, raw_air=[document(200, MONDAY + 99 * HOUR, None)])
    # Corrupt an already indexed file to verify that it is not rescanned when the index is updated.
    (data_dir / "raw_air.parquet" / "part-0.parquet").write_bytes(b"unreadable")
    assert get_pushed_bounds() == [2, 3, 198, 200]


def test_forecast_points_join_episodes_with_splittable_inner_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["pollution_episodes"](spark, sample_dir))
    assert re.findall(r"Right keys .*hour_no.*\nJoin type: (\w+)", plan) == ["Inner"]


def test_time_range_prunes_date_partitions(spark, rough_dir, tmp_path, plan_of):
    source_inputs = Inputs(spark, rough_dir)
    time_range = (START + 30 * HOUR, START + 40 * HOUR)
    Store(spark, tmp_path).raw("traffic").append(source_inputs.read("raw_traffic"))
    traffic_df = Inputs(spark, tmp_path).during(*time_range).read("raw_traffic")
    assert re.search(
        r"PartitionFilters: .*request_date#\d+ >= 2024-03-29", plan_of(traffic_df)
    )
    assert_tables_equal(
        traffic_df, source_inputs.during(*time_range).read("raw_traffic")
    )


@pytest.mark.parametrize(
    "name",
    [
        "air_history_merge",
        "coordinator_stream",
        "forecast_backfill",
        "forecast_worker_stream",
    ],
)
def test_large_table_read_path_does_not_change_results(spark, rough_dir, name):
    assert_tables_equal(
        JOBS[name](spark, rough_dir), run_sql_statement(name, rough_dir)
    )
