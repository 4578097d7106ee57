"""Deduplication and join helpers that tolerate skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    max_by,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from aqcast.sources.folders import checkpointed

_BROADCAST_BYTES = 64 * 2**20


def _deduplicate_by_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence,
    totals: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*key, *totals)]
    sort_key = struct(*order) if len(order) > 1 else order[0]
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    return (
        rows.groupBy(*key)
        .agg(agg_func(struct(*value_columns), sort_key).alias("kept"), *aggregates)
        .select(*key, "kept.*", *totals)
    )


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Return each key's first row by ``order``, plus the ``totals`` aggregates over all its rows.

    Unlike a window function, this uses partial aggregation to reduce each key to one row per task
    before the shuffle.
    """
    return _deduplicate_by_key(min_by, rows, key, order, totals)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Return each key's last row by ``order``. See ``keep_first_per_key``."""
    return _deduplicate_by_key(max_by, rows, key, order, totals)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_by_city(
    rows: DataFrame, city_lookup: DataFrame, salt_column: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per city.

    The lookup table grows with the data, so it is materialized and measured first, and broadcast
    only if it is small. Otherwise the join is salted with a hash of ``salt_column``, which spreads
    a hot city across all tasks. Each lookup row is replicated only for the salts its city uses.
    """
    city_lookup = checkpointed(city_lookup)
    n_bytes = city_lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if n_bytes <= _BROADCAST_BYTES:
        return rows.join(broadcast(city_lookup), "id_location", how)
    salt = pmod(xxhash64(salt_column), get_shuffle_partitions(rows))
    salted_rows = checkpointed(rows.withColumn("salt", salt))
    salted_lookup = (
        salted_rows.select("id_location", "salt")
        .distinct()
        .join(city_lookup, "id_location")
    )
    return salted_rows.join(salted_lookup, ["id_location", "salt"], how).drop("salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result by key combines many tables with one shuffle and no joins.
    """
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
