"""Streaming job that maintains the user-facing report from replies, and a lookup by city."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aqcast.operators.documents import filter_unstored_documents
from aqcast.operators.report import (
    filter_by_city_and_dates,
    get_invalid_replies,
    get_first_valid_replies,
    judged_replies,
    build_report_rows,
)
from aqcast.session import run_concurrently
from aqcast.settings import StreamSettings
from aqcast.sources.schemas import REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import BY_REQUEST_DATE, Store, Table
from aqcast.sources.topics import OUTPUT
from aqcast.streaming.job import Identity, StreamJob

_REPORT_SCHEMA = f"""{REQUEST_KEY_DDL}, step int, message_id bigint, city_name string, label string,
    aqi_shown bigint, colour string, exp_traffic double"""
_ARRAY_COLUMNS = ["predictions", "exp_traffic"]


def _report_table(store: Store) -> Table:
    return store.table(
        "live_report",
        _REPORT_SCHEMA,
        replace(BY_REQUEST_DATE, order=(*REQUEST_KEY, "step")),
    )


def reply_report_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    zone: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Append the first valid reply for each request to ``live_report`` as it arrives.

    All rows of a reply are written in one commit, and resent replies are deduplicated however late
    they arrive. Replies with invalid arrays go to ``quarantine/replies``. Returns the full report.
    """
    job = StreamJob("report", spark, data_dir, output_dir, settings)
    report_table = _report_table(job.store)

    def process_batch(replies: DataFrame, commit_id: str) -> None:
        existing_rows = report_table.read(BY_REQUEST_DATE.values_in(replies)).where(
            col("step") == 0
        )
        new_replies = filter_unstored_documents(
            get_first_valid_replies(replies.drop(*_ARRAY_COLUMNS)), existing_rows
        )
        reply_arrays = replies.select(*REQUEST_KEY, "message_id", *_ARRAY_COLUMNS)
        report_rows = build_report_rows(
            new_replies, job.inputs.read("cities"), zone, reply_arrays
        )
        run_concurrently(
            spark,
            partial(report_table.commit, report_rows, commit_id, arranged=True),
            partial(job.quarantine, "replies", get_invalid_replies(replies), commit_id),
        )

    job.run_in_order(
        "topic_messages",
        "message_id",
        n_batches,
        process_batch,
        narrow=judged_replies,
        once_per=Identity.by_id("message_id"),
        topics=[OUTPUT],
    )
    return report_table.read()


def report_lookup(
    spark: SparkSession,
    report_dir: str,
    city: int | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the rows written by ``reply_report_stream``, filtered by city and request date range.

    ``report_dir`` is that job's output directory. Both dates are inclusive, and unset filters are
    not applied. Only the matching date partitions are read, and their files are sorted by city.
    """
    report_rows = _report_table(Store(spark, report_dir)).read_between(
        first_date, last_date
    )
    return filter_by_city_and_dates(report_rows, city, first_date, last_date)
