"""Streaming jobs that consume traffic samples."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, window

from aqcast.functions.times import to_micros, time_literal
from aqcast.operators.documents import time_span
from aqcast.operators.samples import (
    earliest_of_hour,
    is_valid_sample,
    with_traffic_level,
)
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, Model, StreamSettings
from aqcast.sources.schemas import TRAFFIC_SPEEDS_TYPE
from aqcast.sources.store import BY_HOUR_DATE, Partitioning, Store, UpsertTable
from aqcast.streaming.job import Identity, StreamJob

_READING_SCHEMA = f"""id_location bigint, hour_ts timestamp_ntz, sample_id bigint, traffic_level double,
    n_samples bigint, request_time timestamp_ntz, request_data {TRAFFIC_SPEEDS_TYPE}"""
_SPELL_SCHEMA = """id_location bigint, start_time timestamp_ntz, end_time timestamp_ntz,
    n_samples bigint, max_excess double"""
_BY_END_DATE = Partitioning("end_date", "CAST(end_time AS DATE)")


def traffic_readings_table(store: Store) -> UpsertTable:
    """Return the upsert table that holds the earliest valid sample per city and hour."""
    merge = partial(earliest_of_hour, n_samples=F.sum("n_samples"))
    return UpsertTable(
        store.table("traffic_readings", _READING_SCHEMA, BY_HOUR_DATE), merge
    )


def congestion_spells_table(store: Store) -> UpsertTable:
    """Return the upsert table of congestion spells.

    An extended spell is rewritten in full and supersedes the spells that it contains.
    """

    def drop_superseded_spells(spells: DataFrame) -> DataFrame:
        city_window = Window.partitionBy("id_location").orderBy(
            "start_time", desc("n_samples")
        )
        prev_max_end = F.max("end_time").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_covered = (col("end_time") <= prev_max_end).eqNullSafe(True)
        return spells.withColumn("covered", is_covered).where(~col("covered"))

    return UpsertTable(
        store.table("congestion_spells", _SPELL_SCHEMA, _BY_END_DATE),
        drop_superseded_spells,
    )


def traffic_sampler_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Upsert the earliest valid sample per city and hour into ``traffic_readings``.

    Only samples from ``start`` to ``end``, inclusive, are processed. A late-arriving sample can
    still replace its hour's reading. Invalid samples go to ``quarantine/samples``.
    """
    job = StreamJob("sampler", spark, data_dir, output_dir, settings)
    readings_table = traffic_readings_table(job.store)
    samples = job.source("traffic_samples")
    if start:
        samples = samples.where(col("request_time") >= time_literal(start))
    if end:
        samples = samples.where(col("request_time") <= time_literal(end))

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        with_levels = with_traffic_level(batch)
        hourly_readings = earliest_of_hour(
            with_levels.where(is_valid_sample()), n_samples=count("*")
        )
        reason = when(col("id_location").isNull(), "missing_location").otherwise(
            "bad_speeds"
        )
        invalid_samples = with_levels.where(~is_valid_sample()).select(
            *batch.columns, reason.alias("reason")
        )
        run_concurrently(
            spark,
            partial(readings_table.upsert, hourly_readings, commit_id),
            partial(job.quarantine, "samples", invalid_samples, commit_id),
        )

    job.run(samples, process_batch, once_per=Identity.by_id("sample_id"))
    return readings_table.read().drop("request_time", "request_data")


def _spell_aggregates() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_samples").alias("n_samples"),
        F.max("max_excess").alias("max_excess"),
    ]


def _merge_spells(intervals: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each city's intervals into spells if they overlap or are within ``max_pause``."""
    city_window = Window.partitionBy("id_location").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("start_time") - prev_max_end > lit(max_pause)
        )
        .withColumn("spell_no", count_if("after_pause").over(city_window))
        .groupBy("id_location", "spell_no")
        .agg(*_spell_aggregates())
        .select(*intervals.columns)
    )


def congestion_watch_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    model: Model = CORE_MODEL,
    min_excess: float = 0.15,
    max_pause: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Detect spells in which a city's traffic is well above the profile that forecasts assume.

    Samples that exceed the profile by more than ``min_excess`` are sessionized into spells, with a
    maximum gap of ``max_pause``. Each batch upserts into ``congestion_spells`` the full spells that
    its samples start, extend or merge, including those that are still open.
    """
    job = StreamJob("congestion", spark, data_dir, output_dir, settings)
    spells_table = congestion_spells_table(job.store)
    event_time = col("request_time")
    excess = col("traffic_level") - job.inputs.usual_traffic(model).at(event_time)
    congested_samples = (
        with_traffic_level(job.source("traffic_samples"))
        .where(is_valid_sample() & (excess > min_excess))
        .select("sample_id", "id_location", event_time, excess.alias("max_excess"))
    )

    def process_batch(samples: DataFrame, commit_id: str) -> None:
        # Samples in one tumbling window of this length always belong to the same spell.
        # Pre-aggregating them leaves a few rows per city and day, whatever the sampling rate.
        tumbling_window = window(event_time, f"{to_micros(max_pause)} microseconds")
        new_intervals = (
            samples.withColumns(
                {"start_time": event_time, "end_time": event_time, "n_samples": lit(1)}
            )
            .groupBy("id_location", tumbling_window)
            .agg(*_spell_aggregates())
            .drop("window")
        )
        min_end_date = str((time_span(samples)[0] - max_pause).date())
        end_dates = [
            day for day in spells_table.parts.live_folders() if day >= min_end_date
        ]
        existing = spells_table.read(
            end_dates, keys=samples.select("id_location").distinct()
        )
        spells_table.upsert(
            _merge_spells(existing.unionByName(new_intervals), max_pause).subtract(
                existing
            ),
            commit_id,
        )

    job.run(congested_samples, process_batch, once_per=Identity.by_id("sample_id"))
    return spells_table.read()
