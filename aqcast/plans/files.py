"""Jobs that load the city CSV and folders of exported JSON files.

Each export folder has a manifest: a DataFrame mapping each ``file_name`` to its
``id_location``. An optional ``stored_as`` column gives the file's name on disk, if it differs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, isnull, lit, posexplode, when

from aqcast.functions.air import POLLUTANTS
from aqcast.functions.arrays import let
from aqcast.functions.json_values import (
    json_string,
    parse_json_fields,
    parse_json_strict,
    mask_string_elements,
)
from aqcast.functions.numbers import parse_number
from aqcast.functions.times import at_hour, parse_date, parse_hour, parse_iso_time
from aqcast.operators.cities import city_catalog
from aqcast.operators.responses import air_values
from aqcast.session import run_concurrently
from aqcast.sources.files import read_city_csv, read_whole_files
from aqcast.sources.folders import checkpointed
from aqcast.sources.schemas import AIR_READING_TYPE
from aqcast.sources.store import Store

# One hourly weather entry. Fields are strings so quoted and unquoted numbers parse the same way.
_EXPORTED_HOUR_SCHEMA = (
    "data string, hour string, precipitazioni string, prob_prec string, wind string"
)


def load_city_catalog(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Load the city CSV into ``city_catalog``, deduplicating by id and keeping the last line.

    Cities with invalid coordinates are kept and flagged. Lines without an id are written to
    ``quarantine/city_lines``. See ``read_city_csv`` for ``numbered``.
    """
    lines = read_city_csv(spark, csv_path, numbered)
    store = Store(spark, output_dir)
    rejected = lines.where(col("id_localita").isNull()).withColumn(
        "reason", lit("missing_id")
    )
    catalog, _ = run_concurrently(
        spark,
        partial(store.save, "city_catalog", city_catalog(lines)),
        partial(store.quarantine, "city_lines", rejected, ["line_no"]),
    )
    return catalog


def _load_manifest_files(
    manifest: DataFrame,
    folder: str,
    store: Store,
    table_name: str,
    content: Column,
    flatten: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse each manifest file's ``body`` once and save it, quarantining null ``content``."""
    if "stored_as" not in manifest.columns:
        manifest = manifest.withColumn("stored_as", col("file_name"))
    parsed = read_whole_files(store.spark, folder).select(
        col("file_name").alias("stored_as"),
        content.alias("content"),
        lit(True).alias("found"),
    )
    files = checkpointed(manifest.join(parsed.hint("merge"), "stored_as", "left"))
    reason = when(col("found"), "bad_content").otherwise("empty_or_absent")
    rejected = files.where(col("content").isNull()).select(
        "file_name", "id_location", reason.alias("reason")
    )
    saved, _ = run_concurrently(
        store.spark,
        partial(store.save, table_name, flatten(files)),
        partial(store.quarantine, table_name, rejected, ["file_name"]),
    )
    return saved


def load_air_files(
    manifest: DataFrame, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load air exports into ``air_exports``: one typed row per reading, in file order.

    Files that are not a single valid JSON object with a ``data`` array go to
    ``quarantine/air_exports``.
    """
    body = mask_string_elements(col("body"))
    content = let(
        parse_json_strict(body, "struct<city_name: variant, data: array<string>>"),
        lambda export: when(export["data"].isNotNull(), export),
    )

    def flatten(files: DataFrame) -> DataFrame:
        reading = col("reading")
        file_columns = ["file_name", "pos", "id_location", "city_name"]
        return (
            files.withColumn("city_name", json_string(col("content.city_name")))
            .select("*", posexplode("content.data").alias("pos", "text"))
            .withColumn("reading", parse_json_fields(col("text"), AIR_READING_TYPE))
            .withColumn(
                "local_ts", parse_iso_time(reading["timestamp_local"], fraction=False)
            )
            .select(*file_columns, "local_ts", *air_values(reading))
            .select(*file_columns, "hour_ts", "local_ts", "aqi", *POLLUTANTS)
        )

    store = Store(manifest.sparkSession, output_dir)
    return _load_manifest_files(
        manifest, folder, store, "air_exports", content, flatten
    )


def load_weather_files(
    manifest: DataFrame, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load weather exports into ``weather_exports``: one typed row per day and hour.

    Files that are not a single valid JSON array of arrays go to ``quarantine/weather_exports``.
    """
    content = let(
        parse_json_strict(mask_string_elements(col("body")), "array<array<string>>"),
        lambda days: when(~exists(days, isnull), days),
    )

    def flatten(files: DataFrame) -> DataFrame:
        entry = col("entry")
        return (
            files.select("*", posexplode("content").alias("day_pos", "day"))
            .select("*", posexplode("day").alias("hour_pos", "text"))
            .withColumn("entry", parse_json_fields(col("text"), _EXPORTED_HOUR_SCHEMA))
            .select(
                "file_name",
                "day_pos",
                "hour_pos",
                "id_location",
                at_hour(parse_date(entry["data"]), parse_hour(entry["hour"])).alias(
                    "hour_ts"
                ),
                parse_number(entry["precipitazioni"]).alias("precip"),
                parse_number(entry["prob_prec"]).alias("precip_prob"),
                parse_number(entry["wind"]).alias("wind"),
            )
        )

    store = Store(manifest.sparkSession, output_dir)
    return _load_manifest_files(
        manifest, folder, store, "weather_exports", content, flatten
    )


def load_exports(
    spark: SparkSession,
    folder: str,
    feed: str,
    manifest_csv: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load ``air`` or ``weather`` exports using a CSV manifest of file names and city ids."""
    loaders = {"air": load_air_files, "weather": load_weather_files}
    if feed not in loaders:
        raise ValueError(f"feed must be one of {sorted(loaders)}, not {feed!r}")
    manifest = spark.read.csv(
        manifest_csv, "file_name string, id_location bigint", header=True
    )
    return loaders[feed](manifest, folder, output_dir)
