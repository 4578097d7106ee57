"""Tests for moving documents between the live and archive tiers."""

from datetime import datetime

from aqcast.plans.archive import ARCHIVE, LIVE, read_tier, store_archive
from aqcast.plans.requests import cache_routing
from aqcast.sources.inputs import Inputs
from aqcast.sources.store import Store
from tests.builders import (
    HOUR,
    MONDAY,
    SECOND,
    document,
    forecast,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_tables_equal, run_sql_statement
from tests.rough_data import generate_dirty_tables


def test_archiving_is_lossless_and_idempotent_after_interrupted_earlier_cutoff(
    spark, rough_dir, tmp_path, stopping
):
    out = tmp_path / "out"
    inputs = Inputs(spark, rough_dir)
    with stopping("tiers/raw_air"):
        store_archive(spark, rough_dir, out, cutoff=datetime(2024, 3, 30, 12))
    store_archive(spark, rough_dir, out)
    commits = sorted(out.glob("tiers/*/commit=*"))
    assert_tables_equal(
        store_archive(spark, rough_dir, out),
        run_sql_statement("store_archive", rough_dir),
    )
    assert sorted(out.glob("tiers/*/commit=*")) == commits

    for name in ("raw_air", "raw_traffic", "raw_weather", "prior_forecasts"):
        live_df, archive_df = (
            read_tier(Store(spark, out), name, tier) for tier in (LIVE, ARCHIVE)
        )
        combined_df = live_df.union(archive_df).sort("doc_id")
        original_df = inputs.read(name).sort("doc_id")
        assert repr(combined_df.collect()) == repr(original_df.collect())
        n_dates = archive_df.selectExpr("CAST(request_time AS DATE)").distinct().count()
        assert len(archive_df.inputFiles()) == n_dates

    live_only_dir = write_tables(
        tmp_path / "live",
        prior_forecasts=live_df.toArrow().to_pylist(),
        forecast_requests=generate_dirty_tables()["forecast_requests"],
    )
    assert_tables_equal(
        cache_routing(spark, live_only_dir),
        run_sql_statement("cache_routing", rough_dir),
    )


def test_documents_change_tier_when_latest_forecast_changes(spark, tmp_path):
    out = tmp_path / "out"
    old_time = MONDAY - 100 * HOUR
    times = [old_time, old_time + HOUR, MONDAY - SECOND, MONDAY]
    documents = [document(doc_id, time, None) for doc_id, time in enumerate(times)]

    def archive_and_collect_ids(data_dir: str) -> list:
        store_archive(spark, data_dir, out, cutoff=MONDAY)
        store = Store(spark, out)
        return [
            collect_sorted(read_tier(store, "raw_air", tier), "doc_id")
            for tier in (LIVE, ARCHIVE)
        ]

    forecasts = [forecast(1, old_time, None)]
    initial_dir = write_tables(
        tmp_path / "1", raw_air=documents, prior_forecasts=forecasts
    )
    assert archive_and_collect_ids(initial_dir) == [[0, 3], [1, 2]]
    incremental_dir = write_tables(
        tmp_path / "2", prior_forecasts=[forecast(2, old_time + HOUR, None)]
    )
    assert archive_and_collect_ids(incremental_dir) == [[1, 3], [0, 2]]
