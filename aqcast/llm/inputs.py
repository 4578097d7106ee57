"""Read corpus tables and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aqcast.sources.folders import Folder

# Spark's default minimum split size for a file scan.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
# Minimum amount of compressed text that justifies the overhead of a task.
_TASK_BYTES = 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under 8 MB, unless the session already sets a limit.

    With Spark's default of 64 MB, each task holds several buffers of that size off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "7m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if it is too small for Spark to split across cores."""
    limit_arrow_batch_size(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    n_bytes = Folder(spark, path).size()
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * _TASK_BYTES <= n_bytes < n_cores * _SMALLEST_SPLIT_BYTES:
        return df.repartition(min(n_cores, n_bytes // _TASK_BYTES), df.columns[0])
    return df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
