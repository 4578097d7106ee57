"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from aqcast.cli import find_jobs, build_job_arguments, main
from aqcast.settings import (
    ADDITIVE_MODEL,
    Coefficients,
    Endpoint,
    Model,
    StreamSettings,
)
from tests.builders import MONDAY, make_ready_feeds, write_tables
from tests.compare import read_committed_rows

JOBS = find_jobs()


def test_settings_are_parsed_into_typed_arguments():
    file_config = """
        max_age = { minutes = 15 }
        model = { floor = "none", rest_days = ["Sunday"], coefficients = { rain = -1 } }
        settings.sources.forecast_requests = { format = "json", options = { path = "/requests" } }
    """
    source = Endpoint("json", {"path": "/requests"})
    toml_documents = [file_config, "model.coefficients.traffic = 12"]
    assert build_job_arguments(JOBS["forecast_service_stream"], toml_documents) == {
        "max_age": timedelta(minutes=15),
        "model": Model(Coefficients(12.0, -1.0), floor=None, rest_days=("Sunday",)),
        "settings": StreamSettings(sources={"forecast_requests": source}),
    }


def test_settings_override_job_defaults():
    horizon_args = build_job_arguments(
        JOBS["aqi_forecast_additive"], ["model.horizon = 24"]
    )
    assert horizon_args == {"model": replace(ADDITIVE_MODEL, horizon=24)}
    cutoff_args = build_job_arguments(
        JOBS["forecast_intervals"], ["cutoff = 2024-03-20"]
    )
    assert cutoff_args == {"cutoff": datetime(2024, 3, 20)}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["aqi_forecast", "--set", "model.horison = 24"], "has no setting horison"),
        (["aqi_forecast", "--set", "model.horizon = 0"], "at least 1 hour"),
        (["request_stamp"], "missing a required argument: 'settings'"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--input", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_job_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aqcast.cli.build_session", lambda master: spark)
    data_dir = write_tables(tmp_path / "in", **make_ready_feeds(MONDAY))
    out = str(tmp_path / "out")
    main(
        [
            "aqi_forecast",
            "--input",
            data_dir,
            "--output",
            out,
            "--set",
            "model.horizon = 2",
        ]
    )
    assert sorted(
        row["step"] for row in read_committed_rows(out, "results/aqi_forecast")
    ) == [0, 1, 2, 3]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
