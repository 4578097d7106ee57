"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from aqcast.cli import find_jobs
from tests.builders import write_tables
from tests.compare import STATEMENTS, assert_tables_equal, run_sql_statement
from tests.rough_data import generate_dirty_tables

JOBS = {name: job for name, job in find_jobs().items() if name in STATEMENTS}

# Input tables that receive new rows between a job's first run and its restart.
STREAMED_TABLES_BY_JOB = {
    "band_alert_stream": ["prior_forecasts"],
    "congestion_watch_stream": ["traffic_samples"],
    "coordinator_stream": ["forecast_requests"],
    "feed_bundle_stream": ["raw_air", "raw_traffic", "raw_weather"],
    "feed_ingest_stream": ["topic_messages"],
    "forecast_worker_stream": ["topic_messages"],
    "latest_forecast_upsert": ["prior_forecasts"],
    "live_accuracy_stream": ["prior_forecasts", "raw_air"],
    "reply_report_stream": ["topic_messages"],
    "request_tracking_stream": ["topic_messages"],
    "service_health_stream": ["topic_messages"],
    "store_archive": ["prior_forecasts", "raw_air"],
    "traffic_sampler_stream": ["traffic_samples"],
    "weather_history_merge": ["raw_weather"],
}
ORDER_SENSITIVE_JOBS = {"band_alert_stream", "reply_report_stream"}

CASES = [(name, data) for data in ("sample", "rough") for name in JOBS]


def run_with_restart(spark, job_name: str, work_dir: Path) -> pa.Table:
    """Run a job on half of the dirty data, then append the rest and restart it.

    Rows arrive out of order unless the job is order-sensitive.
    """
    tables = generate_dirty_tables()
    streamed_tables = {
        table: tables.pop(table) for table in STREAMED_TABLES_BY_JOB[job_name]
    }
    data_dir = write_tables(work_dir / "in", **tables)
    for half in (0, 1):
        for table, rows in streamed_tables.items():
            ordered_halves = (rows[: len(rows) // 2], rows[len(rows) // 2 :])
            batch = (
                ordered_halves[half]
                if job_name in ORDER_SENSITIVE_JOBS
                else rows[1 - half :: 2]
            )
            write_tables(work_dir / "in", **{table: batch})
        result_df = JOBS[job_name](spark, data_dir, str(work_dir / "out"))
    return result_df.toArrow()


@pytest.fixture(scope="module")
def folders(sample_dir, rough_dir) -> dict[str, str]:
    return {"sample": sample_dir, "rough": rough_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since fixed overhead dominates job runtime on small data."""

    def run_case(job_name: str, dataset: str) -> pa.Table:
        if dataset == "rough" and job_name in STREAMED_TABLES_BY_JOB:
            return run_with_restart(spark, job_name, tmp_path_factory.mktemp(job_name))
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(results, folders, name, data):
    expected = run_sql_statement(name, folders[data])
    assert expected.num_rows > 0
    assert_tables_equal(results[name, data].result(), expected)
