"""Keep the append-only stores small by splitting each into a live tier and an archive tier."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from aqcast.functions.times import time_literal
from aqcast.functions.weather import extract_weather_days
from aqcast.operators.keyed import join_by_city, union_by_name
from aqcast.session import run_concurrently
from aqcast.sources.folders import Folder, checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, INPUT_SCHEMAS, REQUEST_KEY
from aqcast.sources.store import BY_REQUEST_DATE, Store

LIVE, ARCHIVE = "live", "archive"
ARCHIVE_CUTOFF = datetime(2024, 4, 1)

_TIERS = (LIVE, ARCHIVE)
_FORECASTS_TABLE = "prior_forecasts"
_DOCUMENT_TABLES = (_FORECASTS_TABLE, *(f"raw_{feed}" for feed in FEEDS))
_BY_DATE_AND_TIER = replace(
    BY_REQUEST_DATE, subfolders=("tier",), order=tuple(REQUEST_KEY)
)


def read_tier(store: Store, name: str, tier: str) -> DataFrame:
    """Read the documents in one tier of an input table, using that table's schema."""
    table = store.table(f"tiers/{name}", INPUT_SCHEMAS[name])
    folders = [f"{folder}/tier={tier}" for (folder,) in table.live_folders().values()]
    return table.load(
        [folder for folder in folders if Folder(store.spark, folder).exists()]
    )


def _read_all_documents(inputs: Inputs, store: Store, name: str) -> DataFrame:
    """Union both tiers with the new input documents; ``held_in`` is the current tier, or null if new."""
    tier_dfs = (
        read_tier(store, name, tier).withColumn("held_in", lit(tier)) for tier in _TIERS
    )
    existing_df = union_by_name(*tier_dfs)
    return union_by_name(
        existing_df,
        inputs.read(name).join(existing_df, ["doc_id", *REQUEST_KEY], "left_anti"),
    )


def _rewrite_tiers(
    inputs: Inputs, store: Store, name: str, latest: DataFrame, cutoff: datetime
) -> None:
    """Overwrite, in one commit, both tiers of each date partition with new or re-tiered documents."""
    request_time = col("request_time")
    is_live = (request_time >= time_literal(cutoff)) | (
        request_time == col("latest_time")
    )
    documents_df = join_by_city(
        _read_all_documents(inputs, store, name), latest, "doc_id"
    )
    documents_df = documents_df.withColumn(
        "tier", when(is_live, LIVE).otherwise(ARCHIVE)
    )
    changed_df = documents_df.where(~col("tier").eqNullSafe(col("held_in")))
    if affected_dates := BY_REQUEST_DATE.values_in(changed_df):
        schema = f"{INPUT_SCHEMAS[name]}, tier string"
        tiered_table = store.table(f"tiers/{name}", schema, _BY_DATE_AND_TIER)
        tiered_table.replace_partitions(
            documents_df.where(request_time.cast("date").isin(*affected_dates))
        )


def store_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Split the forecasts and raw documents into a live tier and a compact archive.

    A request stays live if it is at or after the cutoff, or is its city's latest forecast, so cache
    lookups give the same results on the live tier as on the full store. Each table is written to
    ``tiers/<table>``, partitioned by request date, and can be read with ``read_tier``. The inputs
    are not modified. Documents move between tiers atomically, in a single commit, and are retained
    even if they are removed from the input.

    Returns document, request and array entry counts per table, tier and date.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    forecasts_by_city = _read_all_documents(inputs, store, _FORECASTS_TABLE).groupBy(
        "id_location"
    )
    latest_df = checkpointed(
        forecasts_by_city.agg(F.max("request_time").alias("latest_time"))
    )
    rewrite_tasks = [
        partial(_rewrite_tiers, inputs, store, name, latest_df, cutoff)
        for name in _DOCUMENT_TABLES
    ]
    run_concurrently(spark, *rewrite_tasks)

    payload = col("request_data")
    n_entries_by_table = {
        _FORECASTS_TABLE: array_size("predictions"),
        "raw_air": array_size(payload),
        "raw_traffic": lit(0),
        "raw_weather": array_size(extract_weather_days(payload)),
    }
    tier_dfs = [
        read_tier(store, name, tier)
        .select(
            *REQUEST_KEY, coalesce(n_entries_by_table[name], lit(0)).alias("n_entries")
        )
        .withColumns({"store": lit(name), "tier": lit(tier)})
        for name in _DOCUMENT_TABLES
        for tier in _TIERS
    ]
    return (
        union_by_name(*tier_dfs)
        .groupBy(
            "store", "tier", col("request_time").cast("date").alias("request_date")
        )
        .agg(
            count("*").alias("n_documents"),
            count_distinct(*REQUEST_KEY).alias("n_requests"),
            F.sum("n_entries").alias("n_entries"),
        )
    )
