"""Jobs over the traffic sampler's log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    hour,
    lag,
    lit,
    when,
)

from aqcast.functions.numbers import snap_to_zero
from aqcast.functions.times import day_name, add_hours, zero_pad_hour
from aqcast.functions.traffic import PROFILE_REST_DAY, PROFILE_WORKING_DAY, is_rest_day
from aqcast.operators.history import city_hour_window, with_hour_no
from aqcast.operators.keyed import union_by_name
from aqcast.operators.samples import city_profiles, is_valid_sample, with_traffic_level
from aqcast.operators.series import extract_live_traffic_levels, project_traffic
from aqcast.plans.common import load_sampled_traffic
from aqcast.settings import CALENDAR_REST_DAYS, CORE_MODEL, Model
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.profile import build_profile_document
from aqcast.sources.schemas import CITY_HOUR_KEY
from aqcast.sources.store import Store


def traffic_profile_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the shared traffic profile: the mean sampled level per day type and hour, 0 if none.

    Writes it to ``traffic_profile`` in the JSON format expected at ``Model.profile_path``.
    """
    readings = load_sampled_traffic(Inputs(spark, data_dir)).withColumns(
        {
            "rest": is_rest_day(col("hour_ts"), CALENDAR_REST_DAYS),
            "hour": hour("hour_ts"),
        }
    )
    profile_grid = spark.range(24, numPartitions=1).select(
        col("id").cast("int").alias("hour"), explode(lit([False, True])).alias("rest")
    )
    day_type = when(col("rest"), PROFILE_REST_DAY).otherwise(PROFILE_WORKING_DAY)
    profile = checkpointed(
        union_by_name(readings, profile_grid)
        .groupBy(
            day_type.alias("day_type"), zero_pad_hour(col("hour")).alias("hour_text")
        )
        .agg(
            coalesce(avg("traffic_level"), lit(0.0)).alias("traffic_level"),
            count("id_location").alias("n_readings"),
            count_distinct("id_location").alias("n_cities"),
        )
    )
    Store(spark, output_dir).save(
        "traffic_profile", build_profile_document(profile), format="text"
    )
    return profile


def city_traffic_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``city_profiles``: each city's typical and heavy traffic level by day type and hour."""
    profiles = city_profiles(load_sampled_traffic(Inputs(spark, data_dir)))
    return Store(spark, output_dir).save("city_profiles", profiles)


def traffic_profile_error(
    spark: SparkSession, data_dir: str, model: Model = CORE_MODEL
) -> DataFrame:
    """Compare the projected traffic used in forecasts with observed levels, by weekday and hour."""
    inputs = Inputs(spark, data_dir)
    requests = extract_live_traffic_levels(inputs.read_for_parsing("raw_traffic"))
    return (
        project_traffic(requests, inputs.usual_traffic(model), model.horizon)
        .where((col("slot") > 0) & col("traffic").isNotNull())
        .groupBy(*CITY_HOUR_KEY)
        .agg(count("*").alias("n"), first("traffic").alias("traffic"))
        .join(load_sampled_traffic(inputs), CITY_HOUR_KEY)
        .groupBy(
            day_name(col("hour_ts")).alias("day_name"),
            hour("hour_ts").alias("hour_of_day"),
        )
        .agg(
            F.sum("n").alias("n_pairs"),
            _mean_by_request(col("traffic")).alias("mean_projected"),
            _mean_by_request(col("traffic_level")).alias("mean_observed"),
            _mean_by_request(F.abs(col("traffic") - col("traffic_level"))).alias("mae"),
        )
    )


def _mean_by_request(value: Column) -> Column:
    """Return the mean over city-hours, weighted by the ``n`` requests sharing each projection."""
    return snap_to_zero(F.sum(value * col("n")) / F.sum("n"))


def sampler_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's gaps of hours with no valid sample, and count invalid samples per gap."""
    samples = (
        Inputs(spark, data_dir).read("traffic_samples").where("id_location IS NOT NULL")
    )
    city_window = city_hour_window()

    def diff_from_previous(column_name: str) -> Column:
        return col(column_name) - lag(column_name).over(city_window)

    invalid_sample_id = when(~is_valid_sample(), col("sample_id"))
    n_invalid_in_gap = when(col("covered"), 0).otherwise(col("n_invalid"))
    return (
        with_traffic_level(samples)
        .groupBy(*CITY_HOUR_KEY)
        .agg(
            bool_or(is_valid_sample()).alias("covered"),
            count_distinct(invalid_sample_id).alias("n_invalid"),
        )
        .transform(with_hour_no)
        .withColumn("invalid_so_far", F.sum(n_invalid_in_gap).over(city_window))
        .where("covered")
        .withColumn("n_hours", diff_from_previous("hour_no") - 1)
        .withColumn("n_invalid", diff_from_previous("invalid_so_far"))
        .where(col("n_hours") > 0)
        .select(
            "id_location",
            add_hours(col("hour_ts"), -col("n_hours")).alias("gap_start"),
            add_hours(col("hour_ts"), lit(-1)).alias("gap_end"),
            "n_hours",
            "n_invalid",
        )
    )
