"""Per-city traffic profiles with an AR(1) model of the residuals.

A profile has 48 cells: 24 hours for working days, then 24 for non-working days. Each city uses the
global mean profile, scaled to its overall congestion, as a prior. Each cell converges to the mean
of the city's own readings as they accumulate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    least,
    lit,
    map_from_entries,
    regr_slope,
    struct,
    transform,
    try_element_at,
    when,
)

from aqcast.functions.arrays import let, literal_array
from aqcast.functions.numbers import finite
from aqcast.functions.traffic import profile_index
from aqcast.operators.history import city_hour_window, with_hour_no
from aqcast.operators.keyed import join_by_city
from aqcast.sources.folders import checkpointed
from aqcast.sources.store import Store

_N_CELLS = 48

# Prior weights of the global profile: a pseudo-count per cell, and regularization of the scale.
_PRIOR_READINGS = 0.5
_PRIOR_SCALE = 0.05

_CITY_PROFILES_PATH = "models/traffic_outlook/cities"
_SHARED_MODEL_PATH = "models/traffic_outlook/shared"


@dataclass(frozen=True)
class TrafficOutlook:
    """A fitted traffic forecast model.

    Attributes:
        shared: The global mean profile, used as the fallback for cities with no readings.
        cities: One row per ``id_location``, with its profile in ``levels``.
        persistence: AR(1) coefficient: the fraction of a residual that remains after one hour.
    """

    shared: list[float]
    cities: DataFrame
    persistence: float

    def save(self, store: Store) -> None:
        """Write the model to the store."""
        store.save(_CITY_PROFILES_PATH, self.cities)
        shared_params = store.spark.range(1, numPartitions=1).select(
            literal_array(self.shared, "double").alias("levels"),
            lit(self.persistence).alias("persistence"),
        )
        store.save(_SHARED_MODEL_PATH, shared_params)

    @classmethod
    def load(cls, store: Store) -> "TrafficOutlook":
        """Load the most recently saved model."""
        reader = store.spark.read
        shared_reader = reader.schema("levels array<double>, persistence double")
        levels, persistence = shared_reader.parquet(
            store.latest(_SHARED_MODEL_PATH)
        ).first()
        city_reader = reader.schema("id_location bigint, levels array<double>")
        return cls(
            levels, city_reader.parquet(store.latest(_CITY_PROFILES_PATH)), persistence
        )

    def with_outlook(self, requests: DataFrame) -> DataFrame:
        """Add the city's profile as ``levels`` and the ``live_level`` residual as ``departure``."""
        levels = coalesce("levels", literal_array(self.shared, "double"))
        baseline_level = col("levels")[profile_index(col("request_time"))]
        return (
            join_by_city(requests, self.cities, "request_time")
            .withColumn("levels", levels)
            .withColumn("departure", col("live_level") - baseline_level)
        )

    def predicted_level(self, hour_ts: Column, hours_ahead: Column) -> Column:
        """Predict a future hour's traffic level from ``with_outlook`` columns, capped at 1."""
        decayed_residual = col("departure") * F.pow(lit(self.persistence), hours_ahead)
        level = finite(col("levels")[profile_index(hour_ts)] + decayed_residual)
        return least(coalesce(level, lit(0.0)), lit(1.0))


def _fit_city_profiles(readings: DataFrame, global_profile: Column) -> DataFrame:
    baseline = global_profile[col("cell")]
    n = col("n")
    total = col("total")
    scale = (F.sum(baseline * total) + _PRIOR_SCALE) / (
        F.sum(baseline * baseline * n) + _PRIOR_SCALE
    )

    def build_profile(cells: Column) -> Column:
        def smooth_level(global_level: Column, cell: Column) -> Column:
            prior = global_level * col("scale")
            stats = try_element_at(cells, cell)
            smoothed = (stats["total"] + _PRIOR_READINGS * prior) / (
                stats["n"] + _PRIOR_READINGS
            )
            return coalesce(smoothed, prior)

        return transform(global_profile, smooth_level)

    stats_by_cell = map_from_entries(collect_list(struct("cell", struct(n, total))))
    return (
        readings.groupBy("id_location", "cell")
        .agg(count("*").alias("n"), F.sum("traffic_level").alias("total"))
        .groupBy("id_location")
        .agg(scale.alias("scale"), stats_by_cell.alias("cells"))
        .select("id_location", let(col("cells"), build_profile).alias("levels"))
    )


def _fit_persistence(readings: DataFrame, city_profiles: DataFrame) -> float:
    """Regress each residual on the previous hour's and return the slope, clamped to [0, 1]."""
    window = city_hour_window()
    is_consecutive = lag("hour_no").over(window) == col("hour_no") - 1
    slope = (
        with_hour_no(readings.join(city_profiles, "id_location"))
        .withColumn("departure", col("traffic_level") - col("levels")[col("cell")])
        .withColumn("before", when(is_consecutive, lag("departure").over(window)))
        .agg(finite(regr_slope("departure", "before")))
        .first()[0]
    )
    return min(max(slope or 0.0, 0.0), 1.0)


def train(hourly_levels: DataFrame) -> TrafficOutlook:
    """Fit the model in three passes over hourly readings. With no readings, it predicts 0."""
    readings = hourly_levels.withColumn("cell", profile_index(col("hour_ts")))
    cell_means = dict(
        readings.groupBy("cell").agg(finite(avg("traffic_level"))).collect()
    )
    global_profile = [cell_means.get(cell) or 0.0 for cell in range(_N_CELLS)]
    city_profiles = checkpointed(
        _fit_city_profiles(readings, literal_array(global_profile, "double"))
    )
    return TrafficOutlook(
        global_profile, city_profiles, _fit_persistence(readings, city_profiles)
    )
