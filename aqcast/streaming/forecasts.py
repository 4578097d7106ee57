"""Streaming jobs that consume stored forecasts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    struct,
    when,
)

from aqcast.functions.arrays import array_sum, pushdown_barrier
from aqcast.functions.display import aqi_band
from aqcast.functions.numbers import finite_max, mean_absolute_error
from aqcast.functions.times import lead_day, parse_hour_key
from aqcast.operators.forecasts import explode_forecast_steps, latest_per_city
from aqcast.operators.history import with_observed_aqi
from aqcast.operators.keyed import (
    join_by_city,
    keep_first_per_key,
    keep_last,
    union_by_name,
)
from aqcast.operators.messages import encode_messages
from aqcast.operators.ordering import MIN_ID_SENTINEL, with_preceding_max, with_position
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, StreamSettings
from aqcast.sources.schemas import (
    CITY_HOUR_KEY,
    FORECAST_SCHEMA,
    REQUEST_KEY,
    REQUEST_KEY_DDL,
)
from aqcast.sources.store import (
    BY_CITY_BUCKET,
    BY_HOUR_DATE,
    BY_REQUEST_DATE,
    Partitioning,
    Store,
    UpsertTable,
)
from aqcast.sources.topics import OUTPUT
from aqcast.streaming.job import StreamJob

_LATEST_FORECAST_SCHEMA = f"{FORECAST_SCHEMA}, n_documents bigint"
_PEAK_SCHEMA = f"doc_id bigint, {REQUEST_KEY_DDL}, peak_aqi double, band int"
_OBSERVATION_SCHEMA = (
    "doc_id bigint, id_location bigint, hour_ts timestamp_ntz, aqi int"
)
_ACCURACY_SCHEMA = """observed_date date, lead_day int, n_pairs bigint, mae double, max_abs_error double,
    batch string"""
_CITY_ACCURACY_SCHEMA = f"id_location bigint, {_ACCURACY_SCHEMA}"
_BY_OBSERVED_MONTH = Partitioning("observed_month", "trunc(observed_date, 'MONTH')")
_BY_OBSERVED_DATE = Partitioning("day", "observed_date")


def reply_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Publish every stored forecast to ``output`` as a losslessly encoded JSON reply.

    Returns each published payload with a summary of its decoded fields.
    """
    job = StreamJob("replies", spark, data_dir, output_dir, settings)
    topic = job.topic(OUTPUT)
    messages_df = encode_messages(job.source("prior_forecasts"), OUTPUT, col("doc_id"))
    job.run(messages_df, topic.publish, single_pass=True)
    payload_json = col("payload").cast("string")
    reply_schema = """request_time string, id_location bigint,
        predictions array<double>, exp_traffic array<double>"""
    return (
        topic.log.read()
        .withColumn("reply", pushdown_barrier(from_json(payload_json, reply_schema)))
        .select(
            col("message_id").alias("doc_id"),
            payload_json.alias("payload"),
            "reply.id_location",
            col("reply.request_time").alias("request_text"),
            array_size("reply.predictions").alias("n_predictions"),
            array_size("reply.exp_traffic").alias("n_traffic"),
            array_sum(col("reply.predictions")).alias("aqi_sum"),
        )
    )


def latest_forecasts_table(store: Store) -> UpsertTable:
    """Return the table of each city's latest forecast document and total document count."""
    merge_fn = partial(latest_per_city, n_documents=F.sum("n_documents"))
    return UpsertTable(
        store.table("latest_forecasts", _LATEST_FORECAST_SCHEMA, BY_CITY_BUCKET),
        merge_fn,
    )


def latest_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each city's latest document, including both arrays, into ``latest_forecasts``.

    Each batch writes only the cities it contains. A late-arriving older document is counted but
    does not replace the current one. Returns a summary of the table.
    """
    job = StreamJob("latest", spark, data_dir, output_dir, settings)
    latest_table = latest_forecasts_table(job.store)

    def process_batch(documents_df: DataFrame, commit_name: str) -> None:
        latest_table.upsert(
            latest_per_city(documents_df, n_documents=count("*")), commit_name
        )

    job.run(job.source("prior_forecasts"), process_batch, single_pass=True)
    return latest_table.read().select(
        "id_location",
        "doc_id",
        "request_time",
        array_size("predictions").alias("n_values"),
        finite_max(col("predictions")).alias("peak_aqi"),
        "n_documents",
    )


def _detect_band_changes(peaks_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return documents that are their city's latest on arrival and change its AQI band.

    ``state_df`` holds each city's latest document from before ``peaks_df``.
    """
    combined_df = union_by_name(
        peaks_df.withColumn("arrival", col("doc_id")),
        state_df.withColumn("arrival", lit(MIN_ID_SENTINEL)),
    )
    recency_key = struct(
        "request_time", bitwise_not("arrival").alias("earliness"), "band"
    )
    previous, band = col("before"), col("band")
    is_latest = previous.isNull() | (col("request_time") > previous["request_time"])
    previous_band = coalesce(previous["band"], lit(0))
    return (
        with_preceding_max(
            with_position(combined_df, col("arrival")),
            ["id_location"],
            recency_key,
            "before",
        )
        .where((col("arrival") == col("doc_id")) & is_latest & (band != previous_band))
        .withColumn("previous_band", previous_band)
        .withColumn(
            "direction", when(band > previous_band, "worse").otherwise("better")
        )
    )


def band_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    n_batches: int = 1,
) -> DataFrame:
    """Alert when a new forecast changes the band of a city's peak AQI over the next 24 hours.

    Cities start in band 0, and late or duplicate forecasts are ignored. Each alert is appended to
    ``band_alerts`` exactly once, and ``city_bands`` stores each city's current band.
    """
    job = StreamJob("alerts", spark, data_dir, output_dir, settings)
    alerts_table = job.store.table(
        "band_alerts", f"{_PEAK_SCHEMA}, previous_band int, direction string"
    )
    keep_latest = partial(
        keep_last, key=["id_location"], order=["request_time", bitwise_not("doc_id")]
    )
    bands_table = UpsertTable(
        job.store.table("city_bands", _PEAK_SCHEMA, BY_CITY_BUCKET), keep_latest
    )

    def compute_peaks(documents_df: DataFrame) -> DataFrame:
        peak_aqi = pushdown_barrier(finite_max(F.slice("predictions", 2, 24)))
        return (
            documents_df.select("doc_id", *REQUEST_KEY, peak_aqi.alias("peak_aqi"))
            .where(col("peak_aqi").isNotNull())
            .withColumn("band", aqi_band(col("peak_aqi")))
        )

    def process_batch(peaks_df: DataFrame, commit_name: str) -> None:
        cities_df = peaks_df.select("id_location").distinct()
        state_df = bands_table.read(BY_CITY_BUCKET.values_in(peaks_df), keys=cities_df)
        alerts_table.commit(_detect_band_changes(peaks_df, state_df), commit_name)
        bands_table.upsert(keep_latest(peaks_df), commit_name)

    job.run_in_order(
        "prior_forecasts", "doc_id", n_batches, process_batch, narrow=compute_peaks
    )
    return alerts_table.read()


def _city_accuracy_table(store: Store) -> UpsertTable:
    keep_latest = partial(
        keep_last, key=["id_location", "observed_date", "lead_day"], order=["batch"]
    )
    return UpsertTable(
        store.table("city_accuracy", _CITY_ACCURACY_SCHEMA, _BY_OBSERVED_DATE),
        keep_latest,
    )


def accuracy_table(store: Store) -> UpsertTable:
    """Return the table of error metrics for all stored forecasts, by observed date and lead day."""
    keep_latest = partial(keep_last, key=["observed_date", "lead_day"], order=["batch"])
    return UpsertTable(
        store.table("accuracy", _ACCURACY_SCHEMA, _BY_OBSERVED_MONTH), keep_latest
    )


def live_accuracy_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update ``accuracy`` with forecast error against incoming air readings, by date and lead day.

    An hour's observation is the first entry of the earliest air document starting at that hour.
    Forecasts and observations can arrive in either order and arbitrarily late, so both are stored
    in date-partitioned tables. Each batch recomputes metrics only for affected cities and dates.
    """
    job = StreamJob("accuracy", spark, data_dir, output_dir, settings)
    forecast_schema = f"{REQUEST_KEY_DDL}, predictions array<double>"
    forecasts = job.store.table("accuracy_forecasts", forecast_schema, BY_REQUEST_DATE)
    observations = job.store.table(
        "accuracy_observations", _OBSERVATION_SCHEMA, BY_HOUR_DATE
    )
    city_accuracy = _city_accuracy_table(job.store)
    accuracy = accuracy_table(job.store)
    day_offsets = [timedelta(days=days) for days in range(CORE_MODEL.horizon // 24 + 1)]
    readings_df = (
        job.source("raw_air")
        .select(
            "doc_id",
            "id_location",
            parse_hour_key(get("request_data.datetime", 0)).alias("hour_ts"),
            get("request_data.aqi", 0).alias("aqi"),
        )
        .dropna()
    )

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        new_forecasts_df = batch_df.where(col("predictions").isNotNull())
        new_readings_df = batch_df.where(col("aqi").isNotNull()).select(
            *readings_df.columns
        )
        request_dates, observed_dates, *_ = run_concurrently(
            spark,
            partial(BY_REQUEST_DATE.values_in, new_forecasts_df),
            partial(BY_HOUR_DATE.values_in, new_readings_df),
            partial(forecasts.commit, new_forecasts_df, commit_name),
            partial(
                observations.commit,
                keep_first_per_key(new_readings_df, CITY_HOUR_KEY, ["doc_id"]),
                commit_name,
            ),
        )
        affected_dates = {
            *observed_dates,
            *(day + offset for day in request_dates for offset in day_offsets),
        }
        cities_df = batch_df.select("id_location").distinct()
        lookback_dates = {
            day - offset for day in affected_dates for offset in day_offsets
        }
        candidates_df = union_by_name(
            forecasts.read(lookback_dates), observations.read(affected_dates)
        )
        affected_df = join_by_city(candidates_df, cities_df, "request_time", "inner")
        steps_df = explode_forecast_steps(
            affected_df.select(*forecasts.schema.names).dropna()
        )
        observed_df = keep_first_per_key(
            affected_df.select(*readings_df.columns).dropna(), CITY_HOUR_KEY, ["doc_id"]
        )
        error = col("aqi") - col("observed_aqi")
        city_metrics_df = (
            with_observed_aqi(
                steps_df.where(col("step").between(1, CORE_MODEL.horizon)), observed_df
            )
            .groupBy(
                "id_location",
                col("forecast_ts").cast("date").alias("observed_date"),
                lead_day(col("step")).alias("lead_day"),
            )
            .agg(
                count("*").alias("n_pairs"),
                mean_absolute_error(error).alias("mae"),
                F.max(F.abs(error)).alias("max_abs_error"),
            )
        )
        city_accuracy.upsert(
            city_metrics_df.withColumn("batch", lit(commit_name)), commit_name
        )
        overall_metrics_df = (
            city_accuracy.read(affected_dates)
            .groupBy("observed_date", "lead_day")
            .agg(
                F.sum("n_pairs").alias("n_pairs"),
                (F.sum(col("mae") * col("n_pairs")) / F.sum("n_pairs")).alias("mae"),
                F.max("max_abs_error").alias("max_abs_error"),
            )
        )
        accuracy.upsert(
            overall_metrics_df.withColumn("batch", lit(commit_name)), commit_name
        )

    job.run(
        union_by_name(
            job.source("prior_forecasts").select(*REQUEST_KEY, "predictions"),
            readings_df,
        ),
        process_batch,
    )
    return accuracy.read().drop("batch")
