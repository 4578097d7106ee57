"""Helpers for sharing data between Spark jobs via materialized tables and bounded-size values."""

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqcast.sources.folders import new_run_folder

BROADCAST_ROWS = 500_000
CELLS_SCHEMA = "cell long, amount double"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so it survives executor loss.

    Writing truncates the lineage, so upstream shuffle files are cleaned up immediately.
    Readers load thousands of rows per batch, so use a small ``rows_per_file`` for very large rows.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows for a join, with a broadcast hint if there are few.

    Otherwise the join shuffles two plain scans, a plan that lets Spark split skewed keys.
    """
    table = stored(df)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def count_required_blocks(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` needed to hold the rows, at least one."""
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_size))


def broadcast_model[Value](spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size model and return a getter for tasks to call.

    Each Python worker deserializes the model once, so later tasks reuse anything it memoizes.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]

    return get_model


def to_sparse_cells(array: np.ndarray) -> pa.RecordBatch:
    """Convert the non-zero cells of a task's partial model to ``CELLS_SCHEMA`` rows."""
    cells = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": cells, "amount": array.ravel()[cells].astype(np.float64)}
    )


def sum_sparse_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum all tasks' cells in Spark and collect only the totals, as a fixed-shape array."""
    totals = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    array = np.zeros(shape)
    array.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return array
