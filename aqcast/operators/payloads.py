"""Shuffle wide rows only once when writing to a table partitioned by request date.

Selecting rows requires a shuffle by request, and writing them requires another by date. Jobs
therefore select on keys alone, then join the payloads in a shuffle partitioned to suit the write.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    first,
    get,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from aqcast.functions.arrays import literal_array
from aqcast.operators.keyed import union_by_name
from aqcast.sources.schemas import REQUEST_KEY

# Approximate shuffle size of one request's payload (about 100 hourly entries).
_PAYLOAD_BYTES = 3000
# Lower limit on the target shard size, to avoid writing small files.
_MIN_SHARD_ROWS = 1000


def join_payloads(
    selected_df: DataFrame, payloads_df: DataFrame, *id_cols: str
) -> DataFrame:
    """Left join the payload columns onto the selected rows by request key and ``id_cols``.

    Duplicates in ``payloads_df`` are collapsed. The request key is matched null-safely, as in a
    group-by, while a null id yields null payload columns. Each output partition holds a bounded
    shard of one request date, so the result can be written as ``arranged``. ``payloads_df`` is
    scanned twice, the first time only for its request times.
    """
    shard, n_shards = _compute_date_shards(
        payloads_df, xxhash64(*REQUEST_KEY, *id_cols)
    )
    combined_df = union_by_name(
        selected_df.withColumn("is_chosen", lit(True)),
        payloads_df.dropna(subset=id_cols),
    )
    value_cols = combined_df.drop(*REQUEST_KEY, *id_cols).columns
    return (
        combined_df.withColumn("shard", shard)
        .repartitionById(n_shards, "shard")
        .groupBy("shard", *REQUEST_KEY, *id_cols)
        .agg(*[first(name, ignorenulls=True).alias(name) for name in value_cols])
        .where("is_chosen")
        .drop("shard", "is_chosen")
    )


def _compute_date_shards(df: DataFrame, row_hash: Column) -> tuple[Column, int]:
    """Return the shard id column and total shard count, allocating shards by each date's row count."""
    day = coalesce(unix_date(col("request_time").cast("date")), lit(0))
    row_counts = dict(df.groupBy(day).count().collect())
    rows_per_shard = _shard_rows(df.sparkSession)
    shard_counts = [math.ceil(count / rows_per_shard) for count in row_counts.values()]
    *offsets, n_shards = accumulate(shard_counts, initial=0)
    day_index = array_position(literal_array(row_counts, "int"), day).cast("int") - 1
    offset, shard_count = (
        get(literal_array(by_day, "int"), day_index)
        for by_day in (offsets, shard_counts)
    )
    return (offset + pmod(row_hash, shard_count)).cast("int"), max(n_shards, 1)


def _shard_rows(spark: SparkSession) -> int:
    """Return the target rows per shard, based on the session's advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    n_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(n_bytes // _PAYLOAD_BYTES, _MIN_SHARD_ROWS)
