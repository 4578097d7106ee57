"""Jobs over user requests: validation, cache replay and demand metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from aqcast.functions.arrays import literal_array
from aqcast.functions.times import epoch_micros, epoch_hours, to_micros, micros_between
from aqcast.operators.cache import (
    is_fresh,
    replay_cache,
    route_requests,
    source_age_micros,
)
from aqcast.operators.cities import (
    select_accepted_requests,
    gate_requests,
    is_well_formed,
)
from aqcast.operators.keyed import union_by_name
from aqcast.operators.ordering import with_preceding_max, with_position
from aqcast.plans.common import read_raw_document_keys
from aqcast.settings import MAX_CACHE_AGE
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, REQUEST_KEY

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4 percent.
_SKETCH_BITS = 16


def request_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, adding a verdict and, if accepted, its city's name and coordinates."""
    inputs = Inputs(spark, data_dir)
    return gate_requests(inputs.read("forecast_requests"), inputs.read("cities"))


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the raw document id per feed that each accepted request's forecast would use."""
    accepted = select_accepted_requests(request_gate(spark, data_dir))
    first_doc_ids = [
        F.min(when(col("feed") == feed, col("doc_id"))).alias(f"{feed}_doc_id")
        for feed in FEEDS
    ]
    doc_lookup = (
        read_raw_document_keys(Inputs(spark, data_dir))
        .groupBy(*REQUEST_KEY)
        .agg(*first_doc_ids)
    )
    return accepted.join(doc_lookup, REQUEST_KEY, "left")


def cache_routing(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_CACHE_AGE
) -> DataFrame:
    """Route each request to a cached reply or to ingestion, given the current forecast store."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read("forecast_requests").distinct()
    return route_requests(requests, inputs.read("prior_forecasts"), max_age)


def cache_replay(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_CACHE_AGE
) -> DataFrame:
    """Simulate the cache, marking each accepted request as a hit or miss with its source request.

    Requests are replayed in time order, starting from an empty cache. A miss creates an entry with
    a TTL of ``max_age``, and hits do not extend it.
    """
    accepted = select_accepted_requests(request_gate(spark, data_dir))
    return replay_cache(accepted, max_age).withColumn("age_micros", source_age_micros())


def cache_age_sweep(
    spark: SparkSession,
    data_dir: str,
    ages_minutes: tuple[int, ...] = (5, 15, 30, 60, 120, 360),
) -> DataFrame:
    """Compare daily provider calls and staleness across candidate cache TTLs.

    ``n_shifted`` counts hits served in a later clock hour than their source request, which makes
    their hour labels incorrect.
    """
    if min(ages_minutes) <= 0:
        raise ValueError(f"cache lifetimes must be positive, not {ages_minutes}")
    requests_with_ttl = select_accepted_requests(
        request_gate(spark, data_dir)
    ).withColumn(
        "max_age_minutes", explode(literal_array(sorted(set(ages_minutes)), "int"))
    )
    max_age_micros = col("max_age_minutes").cast("bigint") * to_micros(
        timedelta(minutes=1)
    )
    is_hit = col("hit")
    is_shifted = epoch_hours(col("request_time")) != epoch_hours(
        col("source_request_time")
    )
    return (
        replay_cache(requests_with_ttl, max_age_micros)
        .groupBy(
            "max_age_minutes", col("request_time").cast("date").alias("request_date")
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(is_hit).alias("n_hits"),
            (count_if(~is_hit) * len(FEEDS)).alias("provider_calls"),
            (avg(when(is_hit, source_age_micros())) / 1e6).alias(
                "mean_hit_age_seconds"
            ),
            count_if(is_shifted).alias("n_shifted"),
        )
    )


def _read_well_formed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = Inputs(spark, data_dir).read("forecast_requests")
    return requests.where(is_well_formed()).drop("status").distinct()


def forecast_as_of(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_CACHE_AGE
) -> DataFrame:
    """As-of join each past request to the latest forecast already stored at its request time.

    Forecast writes and requests are unioned into one timeline per city, with writes ordered before
    requests at the same timestamp, and the latest forecast is forward-filled.
    """
    forecast_writes = (
        Inputs(spark, data_dir)
        .read("prior_forecasts")
        .groupBy("id_location", (2 * epoch_micros(col("stored_at"))).alias("moment"))
        .agg(F.max(struct("request_time", "doc_id")).alias("forecast"))
    )
    requests = _read_well_formed_requests(spark, data_dir).withColumn(
        "moment", 2 * epoch_micros(col("request_time")) + 1
    )
    timeline = with_position(union_by_name(requests, forecast_writes), col("moment"))
    age_micros = micros_between(col("held.request_time"), col("request_time"))
    return (
        with_preceding_max(timeline, ["id_location"], col("forecast"), "held")
        .where(col("request_id").isNotNull())
        .select(
            "request_id",
            *REQUEST_KEY,
            "held.doc_id",
            age_micros.alias("age_micros"),
            is_fresh(age_micros, max_age).alias("fresh"),
        )
    )


def active_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests and estimate distinct cities per day and per trailing 7-day window.

    Each day's HyperLogLog sketch is built once and merged into the seven windows that include it.
    """
    daily_sketches = (
        _read_well_formed_requests(spark, data_dir)
        .groupBy(col("request_time").cast("date").alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("id_location", _SKETCH_BITS).alias("cities"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("request_date"))
        .agg(
            F.max(when(is_same_day, col("n"))).alias("n_requests"),
            F.max(when(is_same_day, hll_sketch_estimate("cities"))).alias("cities_day"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("cities_week"),
        )
        .where(col("n_requests").isNotNull())
    )


def hot_cities_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return cities with at least ``1 / one_in`` of all requests, as candidates for precomputing.

    Deduplication already requires a shuffle, after which exact counts cost no more than a sketch,
    so ``est_requests`` is exact.
    """
    counts = (
        _read_well_formed_requests(spark, data_dir)
        .groupBy("id_location")
        .agg(count("*").alias("est_requests"))
    )
    n_total = counts.agg(F.sum("est_requests")).scalar()
    return counts.withColumn("n_total", n_total).where(
        col("est_requests") * one_in >= col("n_total")
    )
