"""Batch jobs that run the end-to-end forecast service and backfill the forecast store."""

import uuid
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, forall, lit

from aqcast.functions.arrays import array_sum
from aqcast.functions.numbers import is_finite
from aqcast.functions.traffic import WeeklyTrafficProfile
from aqcast.operators.answers import (
    COMPUTED,
    resolve_request_outcomes,
    is_answered,
    with_served_forecast,
)
from aqcast.operators.bundles import (
    READY,
    bundle_feeds,
    extract_feed_series,
    select_ready_bundles,
    unready_requests,
    with_readiness,
)
from aqcast.operators.cities import ACCEPTED, select_accepted_requests, gate_requests
from aqcast.operators.documents import (
    filter_unstored_documents,
    filter_by_requests,
    union_stored_and_landed,
)
from aqcast.operators.forecasts import (
    build_forecast_documents,
    request_message_id,
    with_forecast_no,
)
from aqcast.operators.keyed import union_by_name
from aqcast.operators.messages import encode_messages
from aqcast.operators.payloads import join_payloads
from aqcast.operators.prepared import build_prepared_documents
from aqcast.operators.report import REPORT_COLUMNS, build_named_report_rows
from aqcast.operators.responses import (
    landed_documents,
    parse_responses,
    unusable_responses,
    usable_documents,
)
from aqcast.plans.common import ForecastWriter, last_forecast_id, read_raw_document_keys
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, MAX_CACHE_AGE, Endpoint, Model
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, REQUEST_KEY
from aqcast.sources.store import BY_REQUEST_DATE, Store
from aqcast.sources.topics import OUTPUT, Topic

_DOCUMENT_KEY = [*REQUEST_KEY, "doc_id"]
_FINISHED_DATES_SCHEMA = """request_date date, n_requests bigint, n_kept bigint, n_added bigint,
    n_rejected bigint"""


@dataclass(frozen=True)
class _BundledFeeds:
    """Bundles without their large array columns, plus the series and profile to restore them."""

    bundles: DataFrame
    series: dict[str, DataFrame]
    usual: WeeklyTrafficProfile


def _ingest_and_bundle(inputs: Inputs, store: Store, model: Model) -> _BundledFeeds:
    """Append new responses to the raw tables, and bundle the feeds of every request."""
    parsed = checkpointed(parse_responses(inputs.read_for_parsing("feed_responses")))

    def ingest_feed(feed: str) -> None:
        new_ids = filter_unstored_documents(
            landed_documents(parsed, feed, ids_only=True), inputs.read(f"raw_{feed}")
        )
        new_documents = join_payloads(new_ids, usable_documents(parsed, feed), "doc_id")
        store.raw(feed).append_new(new_documents, REQUEST_KEY, arranged=True)

    run_concurrently(
        inputs.spark,
        partial(
            store.quarantine, "responses", unusable_responses(parsed), ["response_id"]
        ),
        *[partial(ingest_feed, feed) for feed in FEEDS],
    )
    documents = {
        feed: union_stored_and_landed(stored, store.raw(feed).read())
        for feed, stored in inputs.raw_documents().items()
    }
    extracted_series = extract_feed_series(documents, model)
    traffic_profile = inputs.usual_traffic(model)
    checkpoint_actions = [
        partial(checkpointed, extracted_series[feed]) for feed in FEEDS
    ]
    series = dict(zip(FEEDS, run_concurrently(inputs.spark, *checkpoint_actions)))
    bundles = bundle_feeds(series, traffic_profile, model, reduced=True).select(
        *REQUEST_KEY,
        "air_doc_id",
        "weather_doc_id",
        "seed_aqi",
        "live_level",
        "verdict",
    )
    return _BundledFeeds(checkpointed(bundles), series, traffic_profile)


def _validate_requests(inputs: Inputs, store: Store) -> DataFrame:
    """Return the distinct accepted requests with their city names, and quarantine the rest."""
    validated = gate_requests(inputs.read("forecast_requests"), inputs.read("cities"))
    rejected = validated.where(col("verdict") != ACCEPTED).select(
        "request_id", *REQUEST_KEY, col("verdict").alias("reason")
    )
    store.quarantine("requests", rejected, ["request_id"])
    return select_accepted_requests(validated, "city_name")


def _prepare_and_forecast(
    feeds: _BundledFeeds, requests: DataFrame, after_id: int, model: Model
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build the prepared documents and forecasts of ready requests, partitioned for writing."""
    bundles = checkpointed(
        with_forecast_no(filter_by_requests(feeds.bundles, requests))
    )
    with_air = join_payloads(
        bundles, feeds.series["air"].drop("seed_aqi"), "air_doc_id"
    )
    with_weather = join_payloads(bundles, feeds.series["weather"], "weather_doc_id")
    traffic = feeds.usual.projected(
        col("request_time"), col("live_level"), model.horizon
    )
    columns = [
        *REQUEST_KEY,
        "forecast_no",
        "verdict",
        "seed_aqi",
        "weather",
        traffic.alias("traffic"),
    ]
    ready_bundles = select_ready_bundles(checkpointed(with_weather.select(*columns)))
    prepared = build_prepared_documents(with_air, model, ["air"])
    prepared |= build_prepared_documents(ready_bundles, model, ["traffic", "weather"])
    return prepared, build_forecast_documents(ready_bundles, after_id, model)


def forecast_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_age: timedelta = MAX_CACHE_AGE,
    model: Model = CORE_MODEL,
    sink: Endpoint | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Answer every accepted request with a labelled, colour-coded forecast, cached or computed.

    Writes newly landed documents to ``raw_<feed>``, the series and forecast of each computed
    request to ``prepared_<feed>`` and ``forecasts``, all replies to ``topics/output``, and
    rejected records to ``quarantine``. Writes and publishing are idempotent across reruns.

    Returns the report rows of every answer. A request that cannot be answered has one row, with
    step -1 and the reason as its outcome.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    feeds, accepted, last_id = run_concurrently(
        spark,
        partial(_ingest_and_bundle, inputs, store, model),
        partial(_validate_requests, inputs, store),
        partial(last_forecast_id, inputs, store),
    )
    outcomes = checkpointed(
        resolve_request_outcomes(with_readiness(accepted, feeds.bundles), max_age)
    )
    failed = outcomes.where(~is_answered()).drop("city_name")
    unready = failed.select(*REQUEST_KEY, col("outcome").alias("reason"))
    computed = outcomes.where(col("outcome") == COMPUTED)
    prepared, forecasts = _prepare_and_forecast(feeds, computed, last_id, model)
    run_concurrently(
        spark,
        partial(store.forecasts().append_new, forecasts, REQUEST_KEY, arranged=True),
        partial(store.quarantine, "unready_requests", unready, REQUEST_KEY),
        *[
            partial(
                store.prepared(feed).append_new,
                prepared[feed],
                REQUEST_KEY,
                arranged=True,
            )
            for feed in FEEDS
        ],
    )

    replies = checkpointed(with_served_forecast(outcomes, store.forecasts().read()))
    Topic(store, OUTPUT, sink).publish_new(
        encode_messages(replies, OUTPUT, request_message_id())
    )
    report = build_named_report_rows(replies, zone)
    return union_by_name(report, failed.withColumn("step", lit(-1))).select(
        *REQUEST_KEY, "step", "outcome", "source_request_time", *REPORT_COLUMNS
    )


def _backfill_dates(
    inputs: Inputs,
    store: Store,
    writer: ForecastWriter,
    dates: tuple[date, ...],
    model: Model,
) -> DataFrame:
    """Write the missing forecasts for ``dates`` and return request counts per date."""
    time_range = datetime.combine(dates[0], time.min), datetime.combine(
        dates[-1], time.max
    )
    inputs, request_date = inputs.during(*time_range), col("request_time").cast("date")
    date_filter = request_date.isin(*dates)
    documents = {
        feed: df.where(date_filter) for feed, df in inputs.raw_documents().items()
    }
    predictions = col("predictions")
    is_complete = (array_size(predictions) == model.n_slots + 1) & forall(
        predictions, is_finite
    )
    existing_keys = (
        inputs.read("prior_forecasts")
        .where(date_filter & is_complete)
        .select(*REQUEST_KEY, lit(True).alias("kept"))
        .distinct()
    )
    bundles = checkpointed(
        bundle_feeds(documents, inputs.usual_traffic(model), model)
        .select(*REQUEST_KEY, "seed_aqi", "traffic", "weather", "verdict")
        .join(existing_keys, REQUEST_KEY, "left")
    )
    needs_forecast = col("kept").isNull()
    is_ready = col("verdict") == READY
    candidates = bundles.where(needs_forecast)
    # An interrupted run may have written some of these without marking their dates as finished.
    pending = select_ready_bundles(
        filter_unstored_documents(
            candidates, store.forecasts().read(dates).where(is_complete)
        )
    )
    run_concurrently(
        inputs.spark,
        partial(writer.commit, pending, model, f"backfill-{uuid.uuid4().hex}"),
        partial(
            store.quarantine,
            "unready_requests",
            unready_requests(candidates),
            REQUEST_KEY,
        ),
    )
    return bundles.groupBy(request_date.alias("request_date")).agg(
        count("*").alias("n_requests"),
        count("kept").alias("n_kept"),
        count_if(needs_forecast & is_ready).alias("n_added"),
        count_if(needs_forecast & ~is_ready).alias("n_rejected"),
    )


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
    dates_per_step: int = 1,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Backfill ``forecasts`` for every ingested request that lacks a complete forecast.

    All prior documents are also copied to the store. New documents get higher ids than any prior
    one, so readers prefer them to incomplete ones. Dates are processed in order, ``dates_per_step``
    at a time, and recorded in ``backfilled_dates``, so an interrupted run resumes at its first
    unfinished date and reruns are idempotent. Returns counts per date and a checksum of the added
    forecasts.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    prior_forecasts = inputs.read("prior_forecasts")
    progress_table = store.table("backfilled_dates", _FINISHED_DATES_SCHEMA)
    _, ingested_dates = run_concurrently(
        spark,
        partial(store.forecasts().append_new, prior_forecasts, _DOCUMENT_KEY),
        partial(BY_REQUEST_DATE.values_in, read_raw_document_keys(inputs)),
    )
    unfinished_dates = set(ingested_dates) - {
        row.request_date for row in progress_table.read().collect()
    }
    pending_dates = sorted(
        day for day in unfinished_dates if first_date <= day <= last_date
    )
    writer = ForecastWriter(inputs, store)
    for dates in batched(pending_dates, dates_per_step):
        progress_table.append(_backfill_dates(inputs, store, writer, dates, model))

    checksums = (
        store.forecasts()
        .read()
        .join(prior_forecasts, _DOCUMENT_KEY, "left_anti")
        .groupBy(col("request_time").cast("date").alias("request_date"))
        .agg(F.sum(array_sum(col("predictions"))).alias("added_aqi_sum"))
    )
    return (
        progress_table.read()
        .where(
            col("request_date").between(first_date.isoformat(), last_date.isoformat())
        )
        .join(checksums, "request_date", "left")
        .fillna({"added_aqi_sum": 0.0})
    )
