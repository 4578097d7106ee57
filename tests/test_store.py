"""Tests for output tables and the batch jobs that update them incrementally."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from aqcast.operators.keyed import keep_last
from aqcast.plans.history import air_history_merge, weather_history_merge
from aqcast.plans.messages import message_decode, reply_report
from aqcast.sources.folders import new_run_folder
from aqcast.sources.store import Partitioning, Store, UpsertTable
from tests.builders import (
    MONDAY,
    document,
    make_message,
    collect_sorted,
    weather,
    write_tables,
)
from tests.compare import assert_tables_equal, run_sql_statement, read_committed_rows
from tests.rough_data import generate_dirty_tables

BY_TENS = Partitioning("tens", "id div 10")


def test_commit_is_atomic_and_idempotent(spark, tmp_path, stopping):
    table = Store(spark, tmp_path).table("numbers", "id bigint", BY_TENS)
    assert table.read().isEmpty()
    with stopping("numbers"):
        table.commit(spark.range(100, 120), "first")
    assert table.read().isEmpty()
    table.commit(spark.range(8, 12), "first")
    table.commit(spark.range(50), "first")
    table.append_new(spark.range(10, 14), ["id"])
    assert collect_sorted(table.read(), "id") == list(range(8, 14))
    assert collect_sorted(table.read(partitions=[0]), "id") == [8, 9]


def test_upsert_writes_only_incoming_rows_until_compaction(spark, tmp_path):
    base_table = Store(spark, tmp_path).table(
        "numbers", "id bigint, edition int", BY_TENS
    )
    table = UpsertTable(
        base_table, partial(keep_last, key=["id"], order=["edition"]), compact_every=3
    )
    table.upsert(spark.range(8, 12).withColumn("edition", lit(2)), "new")
    table.upsert(spark.range(11, 13).withColumn("edition", lit(1)), "late")
    table.upsert(spark.range(30).withColumn("edition", lit(3)), "new")
    assert collect_sorted(table.read(), "edition") == [2, 2, 2, 2, 1]
    assert collect_sorted(base_table.read_commit(base_table.commits()[-1]), "id") == [
        11,
        12,
    ]

    for _ in range(2):
        table.upsert(spark.range(10, 11).withColumn("edition", lit(4)), "third")
    assert collect_sorted(table.read(), "edition") == [2, 2, 4, 2, 1]
    assert collect_sorted(base_table.read_commit(base_table.commits()[-1]), "id") == [
        10,
        11,
        12,
    ]
    assert [len(folders) for folders in base_table.live_folders().values()] == [1, 1]


def test_save_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.latest("numbers")
    first_version_df = store.save("numbers", spark.range(2))
    store.save("numbers", spark.range(5))
    assert (
        first_version_df.count(),
        spark.read.parquet(store.latest("numbers")).count(),
    ) == (2, 5)


def test_default_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_run_folder(spark)
    second_dir = new_run_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert first_dir.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [(air_history_merge, "raw_air"), (weather_history_merge, "raw_weather")],
)
def test_history_merge_is_independent_of_increment_order(
    spark, rough_dir, tmp_path, stopping, job, table
):
    documents = generate_dirty_tables()[table]
    output_dir = tmp_path / "out"
    # Split into alternating documents so that some requests receive theirs out of order.
    first_dir, second_dir = (
        write_tables(tmp_path / str(start), **{table: documents[start::2]})
        for start in (1, 0)
    )
    with stopping(job.__name__.removesuffix("_merge"), after=1):
        job(spark, first_dir, output_dir, n_increments=2)
    for data_dir in (first_dir, second_dir, rough_dir):
        history_df = job(spark, data_dir, output_dir, n_increments=1)
    assert_tables_equal(history_df, run_sql_statement(job.__name__, rough_dir))


def test_late_arriving_first_document_retracts_rows_from_second(spark, tmp_path):
    for doc_id, n_days in ((2, 5), (1, 1)):
        payload = weather(MONDAY, {0: (0, 0, doc_id)}, n_days)
        data_dir = write_tables(
            tmp_path / "in", raw_weather=[document(doc_id, MONDAY, payload)]
        )
        history_df = weather_history_merge(spark, data_dir, tmp_path / "out")
    assert collect_sorted(history_df, "wind", "n_forecasts") == [(1, 1), *[(0, 1)] * 5]


@pytest.mark.parametrize("job", [air_history_merge])
def test_history_merge_is_idempotent(spark, rough_dir, tmp_path, job):
    job(spark, rough_dir, tmp_path)
    assert_tables_equal(
        job(spark, rough_dir, tmp_path), run_sql_statement(job.__name__, rough_dir)
    )


def test_invalid_messages_are_quarantined_once_with_raw_payload(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        decoded_df = message_decode(spark, rough_dir, tmp_path)
    payloads = {
        row["message_id"]: row["payload"]
        for row in generate_dirty_tables()["topic_messages"]
    }
    invalid_ids = collect_sorted(decoded_df.where("verdict <> 'ok'"), "message_id")
    quarantined = [
        (row["message_id"], row["payload"])
        for row in read_committed_rows(tmp_path, "quarantine/messages")
    ]
    assert sorted(quarantined) == [
        (message_id, payloads[message_id]) for message_id in invalid_ids
    ]


def test_invalid_replies_are_quarantined(spark, tmp_path):
    base_payload = {
        "request_time": MONDAY.isoformat(),
        "status": "GREAT",
        "exp_traffic": [0.5],
    }
    prediction_arrays = [[], [1, 2], ["1"], [50.9]]
    replies = [
        make_message(i, "output", base_payload | {"predictions": values})
        for i, values in enumerate(prediction_arrays)
    ]
    report_df = reply_report(
        spark, write_tables(tmp_path, topic_messages=replies), tmp_path / "out"
    )
    assert collect_sorted(report_df, "city_name", "label", "aqi_shown", "colour") == [
        ("Aula 16", "20.00 25/3/2024", 50, "rgb(101, 207, 15)")
    ]
    reasons = sorted(
        row["reason"]
        for row in read_committed_rows(tmp_path / "out", "quarantine/replies")
    )
    assert reasons == ["no_predictions", "not_number_arrays", "short_traffic"]
