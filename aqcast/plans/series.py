"""Jobs that convert raw documents into hourly series and check their readiness for forecasting."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    get,
    posexplode,
    transform,
    when,
)

from aqcast.functions.air import get_latest_reading
from aqcast.functions.recurrence import paired_by_hour, paired_by_position
from aqcast.functions.times import day_name, epoch_hours, parse_hour_key, time_literal
from aqcast.functions.traffic import day_type
from aqcast.operators.bundles import select_ready_bundles, unready_requests
from aqcast.operators.documents import get_first_documents
from aqcast.operators.prepared import (
    flatten_prepared,
    build_prepared_documents,
    summarise_prepared,
)
from aqcast.operators.responses import flatten_weather
from aqcast.operators.series import (
    extract_air_arrays,
    extract_air_rows,
    request_hour_plus,
    extract_live_traffic_levels,
    project_traffic,
    extract_weather_arrays,
    extract_weather_rows,
)
from aqcast.plans.common import ready_requests, load_stored_bundles
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, Model
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, REQUEST_KEY
from aqcast.sources.store import Store


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each request's weather document into one typed row per entry, to debug rejections."""
    return flatten_weather(
        get_first_documents(Inputs(spark, data_dir).read_for_parsing("raw_weather"))
    )


def weather_series(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Return precipitation and wind over each request's horizon (inclusive), in stored order.

    A document with a null list, or with any entry that lacks a valid hour or wind, yields no rows.
    """
    return extract_weather_rows(
        Inputs(spark, data_dir).read_for_parsing("raw_weather"), model.horizon
    )


def traffic_series(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Project congestion over each request's horizon: the live level, then the day-type profile."""
    inputs = Inputs(spark, data_dir)
    requests = extract_live_traffic_levels(inputs.read_for_parsing("raw_traffic"))
    hour_ts = col("hour_ts")
    return project_traffic(requests, inputs.usual_traffic(model), model.horizon).select(
        *REQUEST_KEY,
        "slot",
        hour_ts,
        day_name(hour_ts).alias("day_name"),
        day_type(hour_ts, model.rest_days).alias("day_type"),
        "traffic",
    )


def air_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's AQI history in stored order, flagging the latest reading by time."""
    return extract_air_rows(Inputs(spark, data_dir).read_for_parsing("raw_air"))


def seed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading that seeds each request's forecast, alongside its latest reading by time.

    The seed is the first stored entry, so it is days old when a provider sends the oldest first.
    """
    seed = get("air", 0)
    return (
        extract_air_arrays(Inputs(spark, data_dir).read_for_parsing("raw_air"))
        .withColumn("seed_hour", parse_hour_key(seed["hour_key"]))
        .withColumn("newest", get_latest_reading(col("air")))
        .select(
            *REQUEST_KEY,
            seed["aqi"].alias("seed_aqi"),
            "seed_hour",
            col("newest.aqi").alias("newest_aqi"),
            col("newest.hour_ts").alias("newest_hour"),
            (epoch_hours(col("request_time")) - epoch_hours(col("seed_hour"))).alias(
                "seed_age_hours"
            ),
        )
    )


def forecast_readiness(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Return per-feed document counts and a readiness verdict for each request with raw data."""
    return load_stored_bundles(Inputs(spark, data_dir), model).select(
        *REQUEST_KEY, "n_traffic", "n_air", "n_weather", "verdict"
    )


def _explode_paired_series(
    bundles: DataFrame, pair_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    exploded_pairs = posexplode(pair_fn(col("weather"), col("traffic"))).alias(
        "slot", "at"
    )
    return bundles.select(*REQUEST_KEY, "request_hour", exploded_pairs).select(
        *REQUEST_KEY,
        "slot",
        request_hour_plus(col("at.lead")).alias("weather_ts"),
        *[f"at.{name}" for name in ("traffic", "precip", "precip_prob", "wind")],
    )


def align_by_position(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Pair each ready request's traffic and weather by slot, exactly as the core model does."""
    return _explode_paired_series(
        ready_requests(Inputs(spark, data_dir), model), paired_by_position
    )


def align_by_hour(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Pair each request's weather with the traffic for the same hour, in chronological order."""
    return _explode_paired_series(
        load_stored_bundles(Inputs(spark, data_dir), model), paired_by_hour
    )


def alignment_audit(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Return the requests whose weather has missing, duplicate or misaligned hours.

    The core model pairs series by position, so it would apply their weather to the wrong hour.
    """
    shifts = col("shifts")
    n_slots = array_size("weather")
    shifted_slots = array_compact(
        transform(shifts, lambda shift, slot: when(shift > 0, slot))
    )
    n_distinct_hours = array_size(array_distinct("weather.lead"))
    return (
        extract_weather_arrays(
            Inputs(spark, data_dir).read_for_parsing("raw_weather"), model.horizon
        )
        .withColumn(
            "shifts", transform("weather.lead", lambda lead, slot: F.abs(lead - slot))
        )
        .where((n_slots > 0) & ((n_slots != model.n_slots) | (array_max(shifts) > 0)))
        .select(
            *REQUEST_KEY,
            n_slots.alias("n_slots"),
            array_size(shifted_slots).alias("n_shifted"),
            array_min(shifted_slots).alias("first_shifted_slot"),
            array_max(shifts).alias("max_shift_hours"),
            (model.n_slots - n_distinct_hours).alias("n_missing"),
            (n_slots - n_distinct_hours).alias("n_repeated"),
        )
    )


def _write_prepared_series(inputs: Inputs, store: Store, model: Model) -> None:
    bundles = checkpointed(load_stored_bundles(inputs, model))
    documents = build_prepared_documents(select_ready_bundles(bundles), model)
    run_concurrently(
        inputs.spark,
        partial(
            store.quarantine, "unready_requests", unready_requests(bundles), REQUEST_KEY
        ),
        *[
            partial(store.prepared(feed).append_new, documents[feed], REQUEST_KEY)
            for feed in FEEDS
        ],
    )


def prepare_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Store the three hourly series of every ready request, and summarise the stored documents.

    Writes ``prepared_<feed>`` and ``quarantine/unready_requests``. A rerun adds only new requests.
    """
    store = Store(spark, output_dir)
    _write_prepared_series(Inputs(spark, data_dir), store, model)
    return summarise_prepared({feed: store.prepared(feed).read() for feed in FEEDS})


def prepared_series_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: tuple[int, datetime] | None = None,
    model: Model = CORE_MODEL,
) -> DataFrame:
    """Read the prepared tables in ``output_dir`` as hourly rows with date part columns.

    The tables are built first if any is missing. Passing ``request`` as ``(city, request_time)``
    filters to that request and prunes the scan to its date partition.
    """
    store = Store(spark, output_dir)
    tables = {feed: store.prepared(feed) for feed in FEEDS}
    if not all(table.commits() for table in tables.values()):
        _write_prepared_series(Inputs(spark, data_dir), store, model)
    if request is None:
        return flatten_prepared({feed: table.read() for feed, table in tables.items()})
    city, request_time = request
    request_filter = (col("id_location") == city) & (
        col("request_time") == time_literal(request_time)
    )
    return flatten_prepared(
        {
            feed: table.read([request_time.date()]).where(request_filter)
            for feed, table in tables.items()
        }
    )
