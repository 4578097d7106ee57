"""Readers for user-supplied files: the city CSV and whole-file JSON exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from aqcast.sources.schemas import INPUT_SCHEMAS

# Standard CSV, preserving whitespace, commas, quotes and line breaks inside values.
CITY_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_city_csv(
    spark: SparkSession, path: str, has_line_numbers: bool = True
) -> DataFrame:
    """Read city CSV files using the ``cities`` table schema.

    If ``has_line_numbers`` is true, the first column is ``line_no`` and the catalog may span
    multiple files. Otherwise it must be a single file, and rows are numbered in file order.
    """
    schema = StructType.fromDDL(INPUT_SCHEMAS["cities"])
    reader = spark.read.options(**CITY_CSV_OPTIONS)
    if has_line_numbers:
        return reader.schema(schema).csv(path)
    cities_df = reader.schema(schema[1:]).csv(path)
    if len(cities_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} holds several files, so their lines need a line_no column"
        )
    first_data_line = 2
    return cities_df.select(
        (monotonically_increasing_id() + first_data_line).alias("line_no"), "*"
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``(file_name, body)`` row. Spark skips empty files."""
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return spark.read.text(path, wholetext=True).select(
        url_decode(escaped_name).alias("file_name"), col("value").alias("body")
    )
