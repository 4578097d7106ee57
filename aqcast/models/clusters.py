"""K-means clustering of cities by their working-day traffic pattern.

MLlib's k-means fails when there are fewer distinct patterns than clusters, and may stop before
every city is assigned to its nearest cluster. Here each iteration is one aggregation over the
cities, and only the cluster centres are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    log,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from aqcast.functions.arrays import array_sum, literal_array

Centres = list[list[float]]

# If no centre moves by more than this fraction of any city's distance to its second-nearest
# centre, each city's distance to its assigned centre is within 1% of that to its nearest one.
_CONVERGENCE_TOLERANCE = 0.004


def working_day_patterns(profiles: DataFrame) -> DataFrame:
    """Return each city's 24 mean working-day levels as ``pattern``, dropping incomplete cities."""
    hours = sort_array(collect_list(struct("hour_of_day", "mean_level")))
    return (
        profiles.where(col("day_type") == "working")
        .groupBy("id_location")
        .agg(hours["mean_level"].alias("pattern"))
        .where(array_size("pattern") == 24)
    )


def _distances_to_centres(centres: Centres) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        return sqrt(
            array_sum(zip_with("pattern", centre, lambda a, b: (a - b) * (a - b)))
        )

    return transform(literal_array(centres, "array<double>"), euclidean_distance)


def _add_missing_centres(patterns: DataFrame, centres: Centres, k: int) -> Centres:
    """Add patterns as centres until there are ``k`` or no distinct patterns remain.

    As in k-means++, cities are sampled with probability proportional to the squared distance to
    their nearest centre. Sampling uses a hash of the city id, so the clusters are deterministic.
    """
    while len(centres) < k:
        min_distance = (
            array_min(_distances_to_centres(centres)) if centres else lit(1.0)
        )
        uniform_draw = xxhash64("id_location", lit(len(centres))) / 2.0**64 + 0.5
        sampled_pattern = min_by(
            "pattern", -log(uniform_draw) / (min_distance * min_distance)
        )
        pattern = patterns.where(min_distance > 1e-12).agg(sampled_pattern).first()[0]
        if pattern is None:
            break
        centres = [*centres, pattern]
    return centres


def cluster_patterns(patterns: DataFrame, k: int) -> tuple[DataFrame, Centres]:
    """Group cities into ``k`` clusters, or one per distinct pattern if there are fewer.

    Returns the cities with ``cluster_no``, ``cluster_size`` and ``distance``, and the centres.
    Clusters are numbered in order of their smallest city id.
    """
    nearest_index = array_position("distances", array_min("distances")) - 1
    aggregates = [
        F.min("id_location").alias("first"),
        count("*").alias("size"),
        array(*[avg(col("pattern")[hour]) for hour in range(24)]).alias("mean"),
        F.min(get(sort_array("distances"), 1)).alias("runner_up"),
    ]
    means, converged = [], False
    while not converged:
        centres = _add_missing_centres(patterns, means, k)
        distances_df = patterns.withColumn("distances", _distances_to_centres(centres))
        clusters = (
            distances_df.groupBy(nearest_index.alias("nearest"))
            .agg(*aggregates)
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.first)
        means = [cluster.mean for cluster in clusters]
        tolerance = _CONVERGENCE_TOLERANCE * min(
            (cluster.runner_up or math.inf for cluster in clusters), default=0
        )
        converged = len(clusters) == len(centres) and all(
            math.dist(cluster.mean, centres[cluster.nearest]) <= tolerance
            for cluster in clusters
        )

    centre_order = literal_array([cluster.nearest for cluster in clusters], "bigint")
    sizes = literal_array([cluster.size for cluster in clusters], "bigint")
    cluster_no = array_position(centre_order, nearest_index).cast("int") - 1
    assignments_df = distances_df.select(
        *patterns.columns,
        cluster_no.alias("cluster_no"),
        sizes[cluster_no].alias("cluster_size"),
        _distances_to_centres(means)[cluster_no].alias("distance"),
    )
    return assignments_df, means
