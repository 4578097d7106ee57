"""Test that payload shuffles are minimized and key-only deduplication returns the same rows.

All documents, responses and replies in this module are synthetic.
"""

import json
import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql.functions import spark_partition_id

from aqcast.operators.documents import select_document_ids, get_first_documents
from aqcast.operators.payloads import join_payloads
from aqcast.plans.service import forecast_service
from aqcast.sources.inputs import Inputs
from aqcast.sources.store import Store
from aqcast.streaming.report import reply_report_stream
from tests.builders import (
    HOUR,
    MONDAY,
    SECOND,
    air,
    city,
    document,
    make_message,
    make_ready_feeds,
    make_request,
    make_response,
    collect_sorted,
    make_valid_message,
    write_tables,
)
from tests.compare import read_committed_rows

DAY = 24 * HOUR


@pytest.fixture
def shuffles_of(spark, monkeypatch) -> Callable[..., Counter]:
    """Return a function that runs a job with large-table plans and counts shuffles per column."""
    monkeypatch.setattr("aqcast.sources.inputs._SMALLEST_SPLIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Spark ignores rebalance hints when AQE is disabled, so repartition to expose that shuffle.
    monkeypatch.setattr(
        type(spark.range(0)), "hint", lambda df, _, *cols: df.repartition(8, *cols)
    )
    status_store = session._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        session.range(1).count()
        session._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def count_shuffles(job: Callable, *args, **kwargs) -> Counter:
        start_id = get_latest_execution_id()
        job(session, *args, **kwargs).collect()
        executions = [
            status_store.execution(i)
            for i in range(start_id, get_latest_execution_id())
        ]
        plans = "".join(
            execution.get().physicalPlanDescription() for execution in executions
        )
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
        return Counter(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))

    return count_shuffles


def make_air_response(
    response_id: int, request_time, values: list, **overrides
) -> dict:
    body = json.dumps({"data": air(MONDAY, values)})
    return make_response(
        response_id, MONDAY, "air", body, request_time=request_time, **overrides
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents with duplicates, a reused ID, null IDs and keys, and null/empty payloads."""
    keys = [
        (2, 1, MONDAY),
        (1, 1, MONDAY),
        (2, 2, MONDAY),
        (None, 2, MONDAY),
        (None, 3, MONDAY),
    ]
    keys += [
        (4, None, MONDAY),
        (3, None, MONDAY),
        (6, 1, None),
        (5, 1, None),
        (7, None, None),
    ]
    rows = [
        document(doc_id, MONDAY, air(MONDAY, [aqi]), id_location)
        | {"request_time": time}
        for aqi, (doc_id, id_location, time) in enumerate(keys)
    ]
    return [
        *rows,
        *rows,
        document(8, MONDAY + DAY, None),
        document(9, MONDAY + 2 * DAY, []),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_key_only_deduplication_matches_full_row_deduplication(spark, tmp_path, rows):
    documents_df = Inputs(spark, write_tables(tmp_path, raw_air=rows)).read("raw_air")
    expected_df = get_first_documents(documents_df)
    actual_df = join_payloads(
        get_first_documents(select_document_ids(documents_df)), documents_df, "doc_id"
    )
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize("apart", [0 * SECOND, SECOND])
def test_hot_request_or_city_is_sharded_and_small_partition_is_one_file(
    spark, tmp_path, monkeypatch, apart
):
    monkeypatch.setattr("aqcast.operators.payloads._shard_rows", lambda session: 100)
    times = [MONDAY + i * apart for i in range(400)] + [MONDAY + DAY] * 30
    rows = [document(doc_id, time, []) for doc_id, time in enumerate(times)]
    documents_df = Inputs(spark, write_tables(tmp_path / "in", raw_air=rows)).read(
        "raw_air"
    )
    joined_df = join_payloads(select_document_ids(documents_df), documents_df, "doc_id")
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )

    Store(spark, tmp_path).raw("air").append(joined_df, arranged=True)
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("raw_air/*/*/*.parquet")
    )
    assert file_counts == {"request_date=2024-03-25": 4, "request_date=2024-03-26": 1}


def make_service_tables(*times) -> dict:
    """Build tables of forecastable requests; the last has air data only in ``feed_responses``."""
    feeds = make_ready_feeds(*times)
    return feeds | {
        "raw_air": feeds["raw_air"][:-1],
        "feed_responses": [make_air_response(1, times[-1], [70])] * 2,
        "forecast_requests": [
            make_request(request_id, time) for request_id, time in enumerate(times)
        ],
        "cities": [city(1, 1)],
    }


def test_service_shuffles_series_once_for_all_output_tables(shuffles_of, tmp_path):
    data_dir = write_tables(tmp_path, **make_service_tables(MONDAY, MONDAY + DAY))
    shuffles = shuffles_of(forecast_service, data_dir)
    assert shuffles["air"] == shuffles["weather"] == shuffles["predictions"] == 1
    assert shuffles["traffic"] == shuffles["entries"] == shuffles["request_date"] == 0


def test_incremental_service_run_adds_one_file_per_date_partition(spark, tmp_path):
    times = [MONDAY + hours * HOUR for hours in range(12)]
    out_dir = tmp_path / "out"
    for n_requests in (3, 12):
        data_dir = write_tables(
            tmp_path / str(n_requests), **make_service_tables(*times[:n_requests])
        )
        assert forecast_service(spark, data_dir, out_dir).count() == 98 * n_requests
    times_by_id = {
        row["doc_id"]: row["request_time"]
        for row in read_committed_rows(out_dir, "forecasts")
    }
    times_in_id_order = [times_by_id[doc_id] for doc_id in sorted(times_by_id)]
    assert sorted(times_in_id_order[:3]) + sorted(times_in_id_order[3:]) == times
    for table in ("forecasts", "prepared_weather"):
        assert len(list(out_dir.glob(f"{table}/*/*/*.parquet"))) == 3


def reply(
    message_id: int, predictions: list | None, id_location: int | None = 1
) -> dict:
    arrays = {"predictions": predictions, "exp_traffic": [0, 0]}
    return make_valid_message(message_id, "output", MONDAY, id_location, **arrays)


def test_report_rows_are_exploded_after_last_shuffle(shuffles_of, tmp_path):
    data_dir = write_tables(
        tmp_path, topic_messages=[reply(1, [50, 51])], cities=[city(1, 1)]
    )
    shuffles = shuffles_of(reply_report_stream, data_dir, n_batches=1)
    assert (shuffles["predictions"], shuffles["label"]) == (1, 0)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_report_skips_invalid_replies_with_salted_or_broadcast_join(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("aqcast.operators.keyed._BROADCAST_BYTES", broadcast_bytes)
    replies = [
        reply(1, []),
        reply(2, None),
        reply(3, [50, 51]),
        reply(4, [7]),
        reply(5, [8], None),
    ]
    replies += [make_message(6, "output", None), reply(7, [9], 2), reply(8, [10], 3)]
    data_dir = write_tables(
        tmp_path, topic_messages=replies * 2, cities=[city(1, 1), city(2, 2, None)]
    )
    report_df = reply_report_stream(spark, data_dir, tmp_path / "out", n_batches=1)
    assert collect_sorted(report_df, "message_id", "city_name", "aqi_shown") == [
        (3, "Valdoria", 50),
        (3, "Valdoria", 51),
        (7, "Aula 16", 9),
        (8, "Aula 16", 10),
    ]
    assert len(list(tmp_path.glob("out/live_report/*/*/*.parquet"))) == 1
