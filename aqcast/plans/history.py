"""Jobs that build and report on each city's observed history."""

from datetime import timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from aqcast.functions.air import POLLUTANTS
from aqcast.functions.display import BAD_AQI_THRESHOLD
from aqcast.functions.times import epoch_micros, floor_hour, epoch_hours, add_hours
from aqcast.functions.weather import parse_horizon_weather
from aqcast.operators.cities import with_province
from aqcast.operators.documents import get_latest_documents
from aqcast.operators.forecasts import explode_forecast_steps
from aqcast.operators.history import (
    extract_air_readings,
    city_hour_window,
    explode_weather_series,
    join_by_city_hour,
    merge_air,
    with_hour_no,
)
from aqcast.operators.keyed import join_by_city, keep_last
from aqcast.plans.common import load_observed_air, load_observed_facts
from aqcast.settings import CORE_MODEL
from aqcast.sources.folders import checkpointed
from aqcast.sources.increments import ProcessedIdLedger
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import CITY_HOUR_KEY, REQUEST_KEY
from aqcast.sources.store import (
    BY_HOUR_DATE,
    BY_REQUEST_DATE,
    Store,
    Table,
    UpsertTable,
)

_ROLLUP_ALL = "*"


def air_history_table(store: Store) -> UpsertTable:
    """Return the upsert table holding the latest reading per city and hour."""
    schema = f"""id_location bigint, hour_ts timestamp_ntz, aqi int,
        {"".join(f"{name} double, " for name in POLLUTANTS)}
        doc_id bigint, request_time timestamp_ntz, pos int, n_reports bigint"""
    return UpsertTable(store.table("air_history", schema, BY_HOUR_DATE), merge_air)


def weather_history_table(store: Store) -> UpsertTable:
    """Return the upsert table holding the latest weather forecast per city and hour.

    An hour whose forecasts have all been retracted remains as a tombstone with ``n_forecasts`` 0.
    """
    schema = """id_location bigint, hour_ts timestamp_ntz, precip double, precip_prob double,
        wind double, source_request_time timestamp_ntz, lead_hours int, n_forecasts bigint,
        increment string"""
    keep_latest = partial(keep_last, key=CITY_HOUR_KEY, order=["increment"])
    return UpsertTable(
        store.table("weather_history", schema, BY_HOUR_DATE), keep_latest
    )


def air_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_increments: int = 3,
) -> DataFrame:
    """Upsert air documents into ``air_history``, keeping the latest reading per city and hour.

    Unprocessed documents are loaded in increments by ``stored_at``, regardless of age. A
    late-arriving older document is counted but does not overwrite newer readings.
    """
    store = Store(spark, output_dir)
    documents = Inputs(spark, data_dir).read_for_parsing("raw_air")
    history = air_history_table(store)
    ledger = ProcessedIdLedger(store, "air_history", "doc_id")
    stored_at = epoch_micros(col("stored_at"))
    committed = history.increments()
    for name, increment in ledger.increments(
        documents, stored_at, committed, n_increments
    ):
        history.upsert(merge_air(extract_air_readings(increment, POLLUTANTS)), name)
    return history.read().drop("request_time", "pos")


def _recompute_affected_weather(
    series_table: Table, new_series: DataFrame
) -> DataFrame:
    """Recompute every hour of the city-days affected by newly loaded weather series."""
    offsets = [timedelta(days=days) for days in range(CORE_MODEL.horizon // 24 + 1)]
    request_date = col("request_time").cast("date")
    days = explode(sequence(request_date, date_add(request_date, offsets[-1].days)))
    affected_days = new_series.select("id_location", days.alias("day")).distinct()
    partition_dates = {
        day + lookahead - lookback
        for day in BY_REQUEST_DATE.values_in(new_series)
        for lookahead, lookback in product(offsets, offsets)
    }
    cities = new_series.select("id_location").distinct()
    candidates = join_by_city(
        series_table.read(partition_dates), cities, "request_time", "inner"
    )
    is_first = col("doc_id") == F.min("doc_id").over(Window.partitionBy(*REQUEST_KEY))
    forecasts = (
        explode_weather_series(
            candidates.withColumn("is_first", is_first), counts=col("is_first")
        )
        .withColumn("day", col("hour_ts").cast("date"))
        .join(affected_days, ["id_location", "day"], "left_semi")
    )
    priority_columns = ["n_forecasts", "source_request_time"]
    return keep_last(
        forecasts, CITY_HOUR_KEY, priority_columns, n_forecasts=F.sum("n_forecasts")
    )


def weather_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_increments: int = 3,
) -> DataFrame:
    """Upsert weather forecasts into ``weather_history``, keeping the latest per city and hour.

    Unprocessed documents are loaded in increments by ``doc_id``. Only a request's first document
    is used, even if it arrives out of order. Every document's hourly series is therefore retained
    in ``weather_forecasts``, so affected hours can be recomputed when a document is superseded.
    """
    store = Store(spark, output_dir)
    documents = Inputs(spark, data_dir).read_for_parsing("raw_weather")
    request_time = col("request_time")
    parsed = documents.select(
        "doc_id",
        *REQUEST_KEY,
        floor_hour(request_time).alias("request_hour"),
        parse_horizon_weather(
            col("request_data"), request_time, CORE_MODEL.horizon
        ).alias("weather"),
    )
    series_table = store.table("weather_forecasts", parsed.schema, BY_REQUEST_DATE)
    history = weather_history_table(store)
    ledger = ProcessedIdLedger(store, "weather_history", "doc_id")
    committed = history.increments()
    for name, increment in ledger.increments(
        parsed, col("doc_id"), committed, n_increments
    ):
        series_table.commit(increment, name)
        updates = _recompute_affected_weather(
            series_table, series_table.read_commit(name)
        )
        history.upsert(updates.withColumn("increment", lit(name)), name)
    return history.read().where(col("n_forecasts") > 0).drop("increment")


def air_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``air_versions``: each hourly AQI's versions and their validity periods (SCD Type 2).

    Each city-hour is reported by three days of requests, which skews the window for busy cities.
    Consecutive equal values are therefore collapsed within each request hour first, so the
    city-hour window only processes the resulting runs.
    """
    reports = (
        extract_air_readings(Inputs(spark, data_dir).read_for_parsing("raw_air"))
        .groupBy(*REQUEST_KEY, "doc_id", "hour_ts")
        .agg(min_by("aqi", "pos").alias("aqi"), lit(1).alias("n_reports"))
        .withColumn("request_hour", epoch_hours(col("request_time")))
    )

    def collapse_runs(df: DataFrame, key: list[str], tiebreaker: str) -> DataFrame:
        window = Window.partitionBy(*key).orderBy("request_time", tiebreaker)
        changed = ~col("aqi").eqNullSafe(lag("aqi").over(window))
        return (
            df.withColumn("changed", changed)
            .withColumn("version_no", count_if("changed").over(window).cast("int"))
            .groupBy(*key, "version_no", "aqi")
            .agg(
                F.min("request_time").alias("request_time"),
                F.sum("n_reports").alias("n_reports"),
            )
        )

    runs = collapse_runs(reports, [*CITY_HOUR_KEY, "request_hour"], "doc_id")
    next_start = lead("request_time").over(
        Window.partitionBy(*CITY_HOUR_KEY).orderBy("version_no")
    )
    versions = collapse_runs(runs, CITY_HOUR_KEY, "version_no").select(
        *CITY_HOUR_KEY,
        "version_no",
        "aqi",
        col("request_time").alias("valid_from"),
        next_start.alias("valid_to"),
        "n_reports",
    )
    return Store(spark, output_dir).save("air_versions", versions)


def city_hour_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed city-hour with its weather, sampled traffic and the next hour's AQI."""
    return load_observed_facts(Inputs(spark, data_dir))


def air_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based rolling means of pollutants and AQI for each observed city-hour."""

    def rolling(aggregate: Column, hours: int) -> Column:
        return aggregate.over(city_hour_window().rangeBetween(1 - hours, 0))

    return with_hour_no(
        load_observed_air(Inputs(spark, data_dir), ["o3", "pm10", "pm25"])
    ).select(
        *CITY_HOUR_KEY,
        rolling(avg("o3"), 8).alias("o3_8h"),
        rolling(avg("pm10"), 24).alias("pm10_24h"),
        rolling(avg("pm25"), 24).alias("pm25_24h"),
        rolling(avg("aqi"), 72).alias("aqi_72h"),
        rolling(F.max("aqi"), 72).alias("max_aqi_72h"),
        rolling(count("*"), 72).cast("int").alias("n_72h"),
    )


def air_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each city's AQI hourly, linearly interpolating short gaps and flagging long ones."""
    window = city_hour_window()
    aqi = col("aqi").cast("double")
    gap = col("gap")
    offset = col("offset")
    is_observed = offset == 0
    is_fillable = gap <= max_gap_hours
    origin = (
        when(is_observed, "observed").when(is_fillable, "filled").otherwise("missing")
    )
    interpolated = aqi + (col("next_aqi") - aqi) * offset / (gap + 1)
    return (
        with_hour_no(load_observed_air(Inputs(spark, data_dir)))
        .withColumn("next_aqi", lead("aqi").over(window))
        .withColumn("gap", lead("hour_no").over(window) - col("hour_no") - 1)
        .withColumn("offset", explode(sequence(lit(0), coalesce(gap, lit(0)))))
        .select(
            "id_location",
            add_hours(col("hour_ts"), offset).alias("hour_ts"),
            when(is_observed, aqi).when(is_fillable, interpolated).alias("aqi"),
            origin.alias("origin"),
            when(is_observed, 0).otherwise(gap).alias("gap_hours"),
        )
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive AQI exceedances and count the stored forecasts predicting each."""
    inputs = Inputs(spark, data_dir)
    exceeds_threshold = col("aqi") > BAD_AQI_THRESHOLD
    exceedances = checkpointed(
        with_hour_no(load_observed_air(inputs).where(exceeds_threshold))
        .withColumn("run", col("hour_no") - row_number().over(city_hour_window()))
        .withColumn(
            "start_ts", F.min("hour_ts").over(Window.partitionBy("id_location", "run"))
        )
    )
    prior_forecasts = inputs.read("prior_forecasts").select(
        "doc_id", *REQUEST_KEY, "predictions"
    )
    warnings = (
        explode_forecast_steps(get_latest_documents(prior_forecasts))
        .where(exceeds_threshold)
        .select(*REQUEST_KEY, "forecast_ts")
    )
    episode_key = ["id_location", "start_ts"]
    # Use an inner join: only then can a skewed city's forecasts be split across tasks.
    warning_stats = (
        join_by_city_hour(
            warnings, "forecast_ts", exceedances.select(*CITY_HOUR_KEY, "start_ts")
        )
        .where(col("request_time") < col("start_ts"))
        .groupBy(*episode_key)
        .agg(
            count_distinct("request_time").alias("n_warnings"),
            F.min("request_time").alias("first_warning_time"),
        )
    )
    episodes = exceedances.groupBy(*episode_key).agg(
        F.max("hour_ts").alias("end_ts"),
        count("*").cast("int").alias("n_hours"),
        F.max("aqi").alias("peak_aqi"),
    )
    return episodes.join(warning_stats.hint("merge"), episode_key, "left").fillna(
        {"n_warnings": 0}
    )


def province_air_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed air quality by province and day, with subtotals and a grand total.

    Readings are pre-aggregated by city and day so the cube's four grouping sets expand fewer rows.
    """
    inputs = Inputs(spark, data_dir)
    city_days = (
        load_observed_air(inputs, ["pm25"])
        .groupBy("id_location", col("hour_ts").cast("date").alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum("aqi").alias("aqi_sum"),
            F.max("aqi").alias("aqi_max"),
            count_if(col("aqi") > BAD_AQI_THRESHOLD).alias("n_bad"),
            count("pm25").alias("n_pm25"),
            F.sum("pm25").alias("pm25_sum"),
        )
    )
    scope = get(
        lit(["province_day", "province", "day", "total"]), grouping_id().cast("int")
    )
    metrics = {
        "n_readings": F.sum("n"),
        "n_cities": count_distinct("id_location"),
        "mean_aqi": F.sum("aqi_sum") / F.sum("n"),
        "max_aqi": F.max("aqi_max"),
        "hours_over_100": F.sum("n_bad"),
        "mean_pm25": try_divide(F.sum("pm25_sum"), F.sum("n_pm25")),
    }
    return (
        with_province(city_days, inputs.read("cities"), "day")
        .cube("province", "day")
        .agg(
            scope.alias("scope"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(
            "scope",
            coalesce("province", lit(_ROLLUP_ALL)).alias("province"),
            coalesce(col("day").cast("string"), lit(_ROLLUP_ALL)).alias("day_text"),
            *metrics,
        )
    )


def aqi_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 of AQI and each pollutant, per province and overall (``*``).

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """

    def summarize(measure: str) -> Column:
        value = col(measure).cast("double")
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n_values"),
            F.max(value).alias("max_value"),
            percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        )

    inputs = Inputs(spark, data_dir)
    return (
        with_province(
            load_observed_air(inputs, POLLUTANTS), inputs.read("cities"), "hour_ts"
        )
        .withColumn(
            "province", explode(array_distinct(array("province", lit(_ROLLUP_ALL))))
        )
        .groupBy("province")
        .agg(array(*map(summarize, ("aqi", *POLLUTANTS))).alias("figures"))
        .select("province", inline("figures"))
        .where(col("n_values") > 0)
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(("p50", "p90", "p99"))}
        )
        .drop("quantiles")
    )
