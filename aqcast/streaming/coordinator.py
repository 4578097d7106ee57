"""Coordinator job: serves each request from the forecast cache or triggers a new forecast."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from aqcast.operators.cache import route_requests
from aqcast.operators.cities import has_start_status, is_well_formed
from aqcast.operators.documents import time_span
from aqcast.operators.messages import encode_messages
from aqcast.session import run_concurrently
from aqcast.settings import MAX_CACHE_AGE, StreamSettings
from aqcast.sources.schemas import INPUT_SCHEMAS, REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import Store, Table
from aqcast.sources.topics import OUTPUT, STARTER
from aqcast.streaming.job import Identity, StreamJob
from aqcast.streaming.relay import coalesce_cache_misses


def routes_table(store: Store) -> Table:
    """Return the table that logs the routing decision for each request."""
    schema = f"""request_id bigint, {REQUEST_KEY_DDL}, route string, source_doc_id bigint,
        source_request_time timestamp_ntz, age_micros bigint"""
    return store.table("routes", schema)


def start_coordinator(
    job: StreamJob, max_age: timedelta, relayed: bool = False
) -> StreamingQuery:
    """Start the request routing query. See ``coordinator_stream``.

    If ``relayed``, only a city's first cache miss in each ``max_age`` period triggers a forecast,
    and the relay serves the rest.
    """
    routes = routes_table(job.store)

    def read_recent_forecasts(requests_df: DataFrame) -> DataFrame:
        """Read stored forecasts, pruning those too stale to serve any request in the batch."""
        cutoff = time_span(requests_df)[0] - max_age
        forecasts_df = job.inputs.during(cutoff, datetime.max).read("prior_forecasts")
        if "prior_forecasts" in job.settings.stores:
            return forecasts_df
        return forecasts_df.unionByName(job.store.forecasts().read_since(cutoff.date()))

    def process_batch(requests_df: DataFrame, commit_name: str) -> None:
        forecasts_df = read_recent_forecasts(requests_df)
        # The store may have new forecasts on replay, so build messages from the committed routes.
        routes.commit(route_requests(requests_df, forecasts_df, max_age), commit_name)
        routed_df = routes.read_commit(commit_name)
        cached_df = forecasts_df.withColumnsRenamed(
            {"doc_id": "source_doc_id", "request_time": "source_request_time"}
        )
        misses_df = routed_df.where(col("route") == STARTER)
        dfs_by_topic = {
            OUTPUT: routed_df.join(
                cached_df, ["id_location", "source_request_time", "source_doc_id"]
            ),
            STARTER: (
                coalesce_cache_misses(misses_df, job.store, max_age, commit_name)
                if relayed
                else misses_df
            ),
        }
        reason = when(has_start_status(), "missing_location").otherwise("bad_status")
        rejected_df = requests_df.where(~is_well_formed()).select(
            "request_id", *REQUEST_KEY, reason.alias("reason")
        )

        def publish(topic: str) -> None:
            messages_df = encode_messages(dfs_by_topic[topic], topic, col("request_id"))
            job.topic(topic).publish(messages_df, commit_name)

        run_concurrently(
            job.spark,
            partial(job.quarantine, "requests", rejected_df, commit_name),
            *[partial(publish, topic) for topic in dfs_by_topic],
        )

    return job.start(
        job.source("forecast_requests"), process_batch, Identity.by_id("request_id")
    )


def coordinator_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    max_age: timedelta = MAX_CACHE_AGE,
) -> DataFrame:
    """Route each incoming request based on the age of its city's latest stored forecast.

    On a cache hit, the forecast is published to ``output`` with the new request's timestamp. On a
    miss, a message is published to ``starter``. Malformed requests go to ``quarantine/requests``.
    Returns all routing decisions.
    """
    job = StreamJob("coordinator", spark, data_dir, output_dir, settings)
    start_coordinator(job, max_age).awaitTermination()
    return routes_table(job.store).read().drop("source_request_time")


def request_stamp(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings,
    output_dir: str | None = None,
) -> DataFrame:
    """Persist the input topic to the ``forecast_requests`` table for the batch jobs to read.

    ``settings`` must configure the broker, or an archive of its records, as that table's source.
    Each request is timestamped with the time the broker received it.
    """
    job = StreamJob("stamp", spark, data_dir, output_dir, settings)
    requests_table = job.store.table(
        "forecast_requests", INPUT_SCHEMAS["forecast_requests"]
    )
    job.run(job.source("forecast_requests"), requests_table.commit, single_pass=True)
    return requests_table.read()
