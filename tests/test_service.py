"""End-to-end tests of the batch and streaming service against a sequential reference implementation."""

from datetime import date

import pyarrow as pa

from aqcast.functions.display import BAND_COLOURS
from aqcast.plans.outlook import current_outlook
from aqcast.plans.requests import cache_routing
from aqcast.plans.service import forecast_backfill, forecast_service
from aqcast.settings import Endpoint, StreamSettings
from aqcast.streaming.service import forecast_service_stream
from tests.builders import (
    HOUR,
    MONDAY,
    forecast,
    make_ready_feeds,
    make_request,
    collect_sorted,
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


def expected_report(data_dir: str, scratch_dir) -> list[dict]:
    validation_rows = run_sql_statement("request_gate", data_dir).to_pylist()
    city_names = {
        key_of(row): row["city_name"]
        for row in validation_rows
        if row["verdict"] == "accepted"
    }
    requests, report = sorted(city_names), []
    responses = ReferenceService(data_dir, scratch_dir).answer(requests)
    for key, (outcome, source_time, steps) in zip(requests, responses):
        id_location, request_time = key
        base_row = {
            "id_location": id_location,
            "request_time": request_time,
            "outcome": outcome,
        }
        if not steps:
            report.append(base_row | {"step": -1})
        for step in steps:
            days, hour = divmod(request_time.hour + step["step"] + 2, 24)
            band = sum(step["aqi"] > limit for limit in (50, 70, 100, 150, 200))
            display_fields = {
                "source_request_time": source_time,
                "city_name": "Aula 16" if city_names[key] is None else city_names[key],
                "label": f"{hour}.00 {request_time.day + days}/{request_time.month}/{request_time.year}",
                "aqi_shown": int(step["aqi"]),
                "colour": BAND_COLOURS[band],
            }
            report.append(step | base_row | display_fields)
    return report


def expected_answers(data_dir: str, scratch_dir) -> list[dict]:
    validation_rows = (
        run_sql_statement("request_gate", data_dir).sort_by("request_id").to_pylist()
    )
    accepted = [row for row in validation_rows if row["verdict"] == "accepted"]
    answers = [
        row | {"outcome": row["verdict"]}
        for row in validation_rows
        if row["verdict"] != "accepted"
    ]
    responses = ReferenceService(data_dir, scratch_dir).answer(map(key_of, accepted))
    for row, (outcome, source_time, steps) in zip(accepted, responses):
        aqi_values = [step["aqi"] for step in steps] or [None]
        summary = {
            "source_request_time": source_time,
            "peak_aqi": max(aqi_values),
            "final_aqi": aqi_values[-1],
        }
        answers.append(row | summary | {"outcome": outcome})
    return answers


def assert_rows_equal(actual_df, expected: list[dict]) -> None:
    table = actual_df.toArrow()
    assert_tables_equal(table, pa.Table.from_pylist(expected, table.schema))


def filter_by_outcome(rows: list[dict], *outcomes: str) -> list[dict]:
    return [row for row in rows if row["outcome"] in outcomes]


def test_batch_service_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    assert_rows_equal(
        forecast_service(spark, sample_dir), expected_report(sample_dir, tmp_path)
    )


def test_service_stream_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    assert_rows_equal(
        forecast_service_stream(spark, sample_dir),
        expected_answers(sample_dir, tmp_path),
    )


def test_service_stream_preserves_cache_across_restart(
    spark, rough_dir, tmp_path, stopping
):
    output_dir = tmp_path / "out"
    expected = expected_answers(rough_dir, tmp_path / "merged")
    with stopping("topics/output"):
        forecast_service_stream(spark, rough_dir, output_dir, n_batches=2)
    assert_rows_equal(
        forecast_service_stream(spark, rough_dir, output_dir, n_batches=2), expected
    )

    answered = filter_by_outcome(expected, "cached", "computed")
    assert request_keys(published(output_dir, "output")) == request_keys(answered)
    computed_keys = set(request_keys(filter_by_outcome(expected, "computed")))
    assert request_keys(read_committed_rows(output_dir, "forecasts")) == sorted(
        computed_keys
    )
    assert len(read_committed_rows(output_dir, "quarantine/requests")) == len(
        expected
    ) - len(answered)


def test_service_stream_matches_reference_on_live_source(spark, rough_dir, tmp_path):
    requests = generate_dirty_tables()["forecast_requests"]
    source = Endpoint("parquet", {"path": f"{tmp_path}/live/forecast_requests.parquet"})
    settings = StreamSettings(sources={"forecast_requests": source})
    for batch in (requests[:120], requests[100:]):
        write_tables(tmp_path / "live", forecast_requests=batch)
        answers_df = forecast_service_stream(
            spark, rough_dir, tmp_path / "out", settings
        )
    assert_rows_equal(answers_df, expected_answers(rough_dir, tmp_path / "merged"))


def test_backfill_resumes_without_duplicates(spark, rough_dir, tmp_path, stopping):
    partial_df = forecast_backfill(
        spark, rough_dir, tmp_path, last_date=date(2024, 3, 29)
    )
    assert max(row.request_date for row in partial_df.collect()) == date(2024, 3, 29)
    with stopping("backfilled_dates"):
        forecast_backfill(spark, rough_dir, tmp_path, dates_per_step=2)
    expected = run_sql_statement("forecast_backfill", rough_dir)
    assert_tables_equal(forecast_backfill(spark, rough_dir, tmp_path), expected)

    prior_ids = {row["doc_id"] for row in generate_dirty_tables()["prior_forecasts"]}
    stored_ids = [row["doc_id"] for row in read_committed_rows(tmp_path, "forecasts")]
    assert prior_ids <= set(stored_ids)
    assert len(stored_ids) == len(prior_ids) + sum(expected["n_added"].to_pylist())


def test_backfilled_forecasts_supersede_invalid_ones(spark, tmp_path):
    times = [MONDAY + hours * HOUR for hours in (0, 100, 200)]
    output_dir = tmp_path / "out"
    invalid_forecasts = [
        forecast(2**60 + i, time, [1.0]) for i, time in enumerate(times)
    ]
    data_dir = write_tables(
        tmp_path / "in", prior_forecasts=invalid_forecasts, **make_ready_feeds(*times)
    )
    for _ in range(2):
        forecast_backfill(spark, data_dir, output_dir)
    assert len(list(output_dir.glob("backfilled_dates/commit=*"))) == 3

    stored = sorted(
        read_committed_rows(output_dir, "forecasts"), key=lambda row: row["doc_id"]
    )
    assert [row["request_time"] for row in stored] == times * 2
    requests = [make_request(1, times[-1])]
    backfilled_dir = write_tables(
        tmp_path / "store", prior_forecasts=stored, forecast_requests=requests
    )
    assert current_outlook(spark, backfilled_dir).count() == 3 * 98
    assert collect_sorted(cache_routing(spark, backfilled_dir), "source_doc_id") == [
        stored[-1]["doc_id"]
    ]
