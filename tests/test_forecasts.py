"""Test the forecast models against hand-calculated expected values."""

from dataclasses import replace
from datetime import datetime

import pytest

from aqcast.plans.forecasts import (
    aqi_forecast,
    aqi_forecast_additive,
    aqi_forecast_corrected,
    aqi_forecast_weather_only,
    local_day_outlook,
)
from aqcast.plans.series import forecast_readiness, prepare_series, prepared_series_scan
from aqcast.plans.traffic import traffic_profile_build
from aqcast.settings import (
    ADDITIVE_MODEL,
    CORRECTED_MODEL,
    WEATHER_ONLY_MODEL,
    Coefficients,
    Model,
)
from aqcast.sources.store import Store
from tests.builders import (
    HOUR,
    MONDAY,
    air,
    document,
    make_ready_feeds,
    collect_sorted,
    sample,
    speeds,
    weather,
    write_tables,
)
from tests.compare import read_committed_rows

THURSDAY_MORNING = datetime(2024, 3, 28, 7, 30)
STORM_THEN_BREEZE = {0: (2, 80, 10), 1: (0, 0, 5)}


def test_short_horizon_forecast_matches_expected_values(spark, tmp_path):
    weather_by_lead = {lead: (0, 0, wind) for lead, wind in enumerate([6, 4, 2, 5])}
    data_dir = write_tables(
        tmp_path, **make_ready_feeds(MONDAY, seed=59, by_lead=weather_by_lead)
    )
    forecast_df = aqi_forecast(spark, data_dir, Model(horizon=3))
    assert collect_sorted(forecast_df, "aqi") == pytest.approx(
        [59, 61.4, 62.5, 62.3, 61.8]
    )
    assert collect_sorted(forecast_df, "exp_traffic") == [0.2, 0.2, 0.1, 0, 0]
    assert collect_sorted(forecast_df, "forecast_ts") == [
        datetime(2024, 3, 25, h) for h in range(18, 23)
    ]


@pytest.mark.parametrize(
    ("job", "model", "expected"),
    [
        (aqi_forecast, Model(), [5, 1, 2]),
        (aqi_forecast, Model(floor=None), [5, -1, 0]),
        (aqi_forecast, Model(floor=10), [5, 10, 11]),
        (aqi_forecast, Model(Coefficients(10, 0, 1)), [5, 17, 23]),
        (aqi_forecast_additive, ADDITIVE_MODEL, [5, 2.6]),
        (aqi_forecast_weather_only, WEATHER_ONLY_MODEL, [50, 29, 26.5]),
        (aqi_forecast_corrected, CORRECTED_MODEL, [6.92]),
    ],
)
def test_model_variants_apply_rain_and_wind_effects(
    spark, tmp_path, job, model, expected
):
    data_dir = write_tables(
        tmp_path, **make_ready_feeds(MONDAY, seed=5, by_lead=STORM_THEN_BREEZE)
    )
    assert collect_sorted(
        job(spark, data_dir, replace(model, horizon=1)), "aqi"
    ) == pytest.approx(expected)


def test_thursday_is_a_rest_day_by_default(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_ready_feeds(THURSDAY_MORNING, seed=0))
    default_model = Model(horizon=1)
    sunday_only_model = Model(horizon=1, rest_days=("Sunday",))
    assert collect_sorted(aqi_forecast(spark, data_dir, default_model), "aqi") == [
        0,
        3,
        3,
    ]
    assert collect_sorted(aqi_forecast(spark, data_dir, sunday_only_model), "aqi") == [
        0,
        3,
        7.5,
    ]


def test_forecast_readiness_reports_each_failure_reason(spark, tmp_path):
    times = [MONDAY + hours * HOUR for hours in range(7)]
    tables = make_ready_feeds(*times)
    del tables["raw_air"][6]
    tables["raw_weather"][1]["request_data"] = weather(times[1], {-3: (0, 0, "n/a")})
    tables["raw_traffic"][2]["request_data"] = speeds(free_flow=0)
    tables["raw_air"][3]["request_data"] = air(times[3], [None, 40])
    tables["raw_air"].append(document(99, times[3], air(times[3], [40])))
    tables["raw_weather"][4]["request_data"] = weather(times[4], n_days=4)
    tables["raw_weather"][5]["request_data"] = weather(times[5], {96: (None, 0, 0)})
    assert collect_sorted(
        forecast_readiness(spark, write_tables(tmp_path, **tables)), "verdict"
    ) == [
        "ready",
        "bad_weather",
        "bad_traffic",
        "missing_seed",
        "short_weather",
        "bad_weather",
        "missing_feed",
    ]


def test_dst_start_day_has_23_hours(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_ready_feeds(datetime(2024, 3, 29, 23, 10)))
    assert collect_sorted(local_day_outlook(spark, data_dir), "n_hours") == [
        24,
        23,
        24,
        24,
        3,
    ]


def test_custom_traffic_profile_overrides_shared_profile(spark, tmp_path):
    samples = [sample(1, MONDAY + HOUR, current=25)]
    data_dir = write_tables(
        tmp_path / "in", traffic_samples=samples, **make_ready_feeds(MONDAY)
    )
    traffic_profile_build(spark, data_dir, tmp_path / "out")
    model = Model(
        horizon=2, profile_path=Store(spark, tmp_path / "out").latest("traffic_profile")
    )
    assert collect_sorted(aqi_forecast(spark, data_dir, model), "exp_traffic") == [
        0.2,
        0.2,
        0.5,
        0,
    ]


def test_prepare_series_rerun_appends_only_new_requests(spark, tmp_path):
    tables = make_ready_feeds(MONDAY, MONDAY + 24 * HOUR)
    out_dir = tmp_path / "out"
    write_tables(tmp_path / "in", raw_air=[document(50, MONDAY - HOUR, None)])
    for batch_index in (0, 1):
        data_dir = write_tables(
            tmp_path / "in",
            **{name: [rows[batch_index]] for name, rows in tables.items()}
        )
        summary_df = prepare_series(spark, data_dir, out_dir)
    assert collect_sorted(summary_df, "feed") == ["air", "traffic", "weather"] * 2
    quarantined_rows = read_committed_rows(out_dir, "quarantine/unready_requests")
    assert [row["reason"] for row in quarantined_rows] == ["missing_feed"]
    single_request_df = prepared_series_scan(
        spark, data_dir, out_dir, request=(1, MONDAY)
    )
    assert collect_sorted(single_request_df, "request_time") == [MONDAY] * (1 + 97 + 97)


def test_model_rejects_invalid_settings():
    with pytest.raises(ValueError, match="horizon"):
        Model(horizon=0)
    with pytest.raises(ValueError, match="Someday"):
        Model(rest_days=("Someday",))
