"""Ordered scans over keys that are too large for a single task.

A window partitioned by key sends all of that key's rows to one task. These operators first split
the sort order into ranges of roughly equal size. Each range is scanned independently, and only one
summary row per range goes through the per-key window.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exists,
    greatest,
    lit,
    percentile_approx,
    try_element_at,
    when,
)

from aqcast.functions.arrays import literal_array, pushdown_barrier
from aqcast.operators.keyed import get_shuffle_partitions
from aqcast.settings import MAX_ROWS_PER_STEP
from aqcast.sources.folders import Folder, new_run_folder

# Sentinel position for state carried over into a batch.
MIN_ID_SENTINEL = -(2**63)

# A partitioned write of a table costs roughly as much as this many full scans.
_SCANS_PER_SPLIT = 6


def with_position(df: DataFrame, position: Column) -> DataFrame:
    """Add a numeric ``position`` and a ``range_no`` that is non-decreasing in that position.

    Range boundaries are approximated in one pass. They only affect load balancing, never results.
    """
    df = df.withColumn("position", position)
    n_ranges = 2 * get_shuffle_partitions(df)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = literal_array(
        df.approxQuantile("position", probabilities, 0.25 / n_ranges), "double"
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        reaches_boundary = try_element_at(boundaries, index + stride) <= col("position")
        return when(reaches_boundary, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(n_ranges.bit_length()))]
    range_no = aggregate(literal_array(strides, "int"), lit(0), binary_search_step)
    return df.withColumn("range_no", pushdown_barrier(range_no))


def _preceding_rows_window(key: Sequence[str], order: str):
    return (
        Window.partitionBy(*key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_max(
    positioned_df: DataFrame, key: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of each key, or null if there is none.

    Expects the output of ``with_position``. A row that provides a value must not have the same
    key and position as a row that looks it up.
    """
    range_key = [*key, "range_no"]
    preceding_max_df = (
        positioned_df.groupBy(*range_key)
        .agg(F.max(value).alias("greatest"))
        .select(
            *range_key,
            F.max("greatest")
            .over(_preceding_rows_window(key, "range_no"))
            .alias("carried"),
        )
    )
    return (
        positioned_df.withColumn(
            output_col, F.max(value).over(_preceding_rows_window(range_key, "position"))
        )
        .join(preceding_max_df, range_key)
        .withColumn(output_col, greatest(output_col, "carried"))
        .drop("carried", "range_no")
    )


def get_values_at_ranks(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return the count ``n_values`` and the exact values at the given 1-based ranks for each key.

    Each rank is given as a function of ``n_values``. Only ranges that contain a target rank are
    sorted. ``df`` is scanned three times, and ``value`` must not be null.
    """
    positioned_df = with_position(df, value)
    range_key = [*key, "range_no"]
    target_ranks = {
        name: rank_fn(col("n_values")) for name, rank_fn in rank_fns.items()
    }
    rank_offset = col("below")
    row_count = col("count")
    target_ranges_df = (
        positioned_df.groupBy(*range_key)
        .count()
        .withColumn(
            "below",
            coalesce(
                F.sum(row_count).over(_preceding_rows_window(key, "range_no")), lit(0)
            ),
        )
        .withColumn("n_values", F.sum(row_count).over(Window.partitionBy(*key)))
        .where(
            exists(
                array(*target_ranks.values()),
                lambda rank: rank.between(rank_offset + 1, rank_offset + row_count),
            )
        )
        .drop("count")
    )
    last_rank = rank_offset + F.sum(row_count).over(
        Window.partitionBy(*range_key).orderBy("position")
    )
    rank_aggs = [
        F.min(when(col("last_rank") >= rank, col("position"))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        positioned_df.groupBy(*range_key, "position")
        .count()
        .join(target_ranges_df, range_key)
        .withColumn("last_rank", last_rank)
        .groupBy(*key, "n_values")
        .agg(*rank_aggs)
    )


def compute_slice_bounds(
    df: DataFrame, position: Column, n_slices: int, max_rows: int = MAX_ROWS_PER_STEP
) -> list[tuple[int, int]]:
    """Split integer positions into contiguous slices with roughly equal row counts.

    Returns the inclusive bounds of each slice, in order. Equal positions fall in the same slice.
    Uses more than ``n_slices`` if needed to limit each slice to about ``max_rows`` rows.
    """
    n_slices = max(n_slices, math.ceil(df.count() / max_rows))
    probabilities = [i / n_slices for i in range(1, n_slices + 1)]
    quantiles = percentile_approx(position, probabilities, max(10_000, 10 * n_slices))
    min_position, max_position, boundaries = df.agg(
        F.min(position), F.max(position), quantiles
    ).first()
    if min_position is None:
        return []
    upper_bounds = sorted({*boundaries[:-1], max_position})
    return list(
        zip([min_position, *(upper + 1 for upper in upper_bounds)], upper_bounds)
    )


def split_by_bounds(
    df: DataFrame, position: Column, slice_bounds: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], DataFrame]:
    """Split a table that is not sorted by ``position`` into the slices from ``compute_slice_bounds``.

    Filtering such a table for one slice takes a full scan. When there are many slices, the table
    is therefore written once to the shared folder, partitioned by slice.
    """
    if len(slice_bounds) <= _SCANS_PER_SPLIT:
        return {bounds: df.where(position.between(*bounds)) for bounds in slice_bounds}
    spark = df.sparkSession
    folder = new_run_folder(spark)
    (
        df.where(position.between(slice_bounds[0][0], slice_bounds[-1][1]))
        .withColumn("span_start", _slice_lower_bound(position, slice_bounds))
        .write.parquet(folder, partitionBy="span_start", compression="zstd")
    )

    def read_slice(lower_bound: int) -> DataFrame:
        path = f"{folder}/span_start={lower_bound}"
        if not Folder(spark, path).exists():
            return df.limit(0)
        return spark.read.schema(df.schema).parquet(path)

    return {bounds: read_slice(bounds[0]) for bounds in slice_bounds}


def _slice_lower_bound(
    position: Column, slice_bounds: Sequence[tuple[int, int]]
) -> Column:
    if len(slice_bounds) == 1:
        return lit(slice_bounds[0][0])
    left = slice_bounds[: len(slice_bounds) // 2]
    right = slice_bounds[len(slice_bounds) // 2 :]
    left_branch = when(position < right[0][0], _slice_lower_bound(position, left))
    return left_branch.otherwise(_slice_lower_bound(position, right))
