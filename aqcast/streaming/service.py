"""The forecast service, run as a single streaming job or as several jobs linked by topics."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, try_element_at, when
from pyspark.sql.streaming import StreamingQuery

from aqcast.operators.answers import (
    COMPUTED,
    resolve_request_outcomes,
    is_answered,
    with_served_forecast,
)
from aqcast.operators.bundles import (
    READY,
    bundle_feeds,
    select_ready_bundles,
    with_readiness,
)
from aqcast.operators.cities import ACCEPTED, gate_requests
from aqcast.operators.documents import (
    filter_unstored_documents,
    filter_by_requests,
    union_stored_and_landed,
    time_span,
)
from aqcast.operators.keyed import union_by_name
from aqcast.operators.messages import encode_messages
from aqcast.operators.ordering import MIN_ID_SENTINEL
from aqcast.operators.responses import parse_responses, usable_documents
from aqcast.plans.common import ForecastWriter
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, MAX_CACHE_AGE, Model, Provider, StreamSettings
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import Store
from aqcast.sources.topics import DATA_STATUS, OUTPUT, STARTER, Topic
from aqcast.streaming.coordinator import routes_table, start_coordinator
from aqcast.streaming.ingest import ingest_outcomes_table, start_ingest
from aqcast.streaming.job import Identity, StreamJob, log_source
from aqcast.streaming.monitoring import start_tracker
from aqcast.streaming.relay import cache_misses_table, start_relay
from aqcast.streaming.worker import start_worker, worker_outcomes_table

_ANSWER_SCHEMA = f"""request_id bigint, {REQUEST_KEY_DDL}, outcome string,
    source_request_time timestamp_ntz"""


def _build_request_bundles(
    requests: DataFrame, inputs: Inputs, model: Model
) -> DataFrame:
    """Build the requests' feed bundles from stored documents, falling back to landed responses."""
    inputs = inputs.around(requests)
    responses = filter_by_requests(inputs.read_for_parsing("feed_responses"), requests)
    parsed = checkpointed(parse_responses(responses))
    documents = {
        feed: union_stored_and_landed(
            filter_by_requests(stored, requests), usable_documents(parsed, feed)
        )
        for feed, stored in inputs.raw_documents().items()
    }
    bundles = bundle_feeds(documents, inputs.usual_traffic(model), model)
    return checkpointed(
        bundles.select(*REQUEST_KEY, "seed_aqi", "traffic", "weather", "verdict")
    )


def _resolve_requests(
    validated_requests: DataFrame,
    bundles: DataFrame,
    cache: DataFrame,
    max_age: timedelta,
) -> DataFrame:
    """Resolve the outcome of each request in a batch.

    Each city's latest cached forecast is replayed as a synthetic request ahead of all the others.
    """
    verdict = col("verdict")
    requests = with_readiness(validated_requests, bundles).select(
        "request_id",
        *REQUEST_KEY,
        when(verdict == ACCEPTED, col("readiness"))
        .otherwise(verdict)
        .alias("readiness"),
        when(verdict != ACCEPTED, verdict).alias("refusal"),
    )
    latest_cached = cache.groupBy("id_location").agg(
        F.max("request_time").alias("request_time"), lit(READY).alias("readiness")
    )
    arrival_order = coalesce("request_id", lit(MIN_ID_SENTINEL))
    source_time = when(col("refusal").isNull(), col("source_request_time"))
    return (
        resolve_request_outcomes(
            union_by_name(requests, latest_cached), max_age, arrival_order
        )
        .where(col("request_id").isNotNull())
        .withColumns(
            {
                "outcome": coalesce("refusal", "outcome"),
                "source_request_time": source_time,
            }
        )
    )


def forecast_service_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    max_age: timedelta = MAX_CACHE_AGE,
    model: Model = CORE_MODEL,
    n_batches: int = 3,
) -> DataFrame:
    """Serve requests in arrival order, reusing each city's latest forecast while it is fresh.

    Appends computed forecasts to ``forecasts``, which doubles as a cache that survives restarts.
    Publishes cached and computed replies on ``output``, and sends the other requests to
    ``quarantine/requests``. Returns each request's outcome and a summary of the forecast served.
    """
    job = StreamJob("service", spark, data_dir, output_dir, settings)
    answers_table = job.store.table("answers", _ANSWER_SCHEMA)
    forecasts_table = job.store.forecasts()
    writer = ForecastWriter(job.inputs, job.store)

    def process_batch(requests: DataFrame, commit_id: str) -> None:
        bundles, validated_requests, (min_request_time, _) = run_concurrently(
            spark,
            partial(_build_request_bundles, requests, job.inputs, model),
            partial(gate_requests, requests, job.inputs.read("cities")),
            partial(time_span, requests),
        )
        oldest_fresh_date = (min_request_time - max_age).date()
        cache = forecasts_table.read_since(oldest_fresh_date)
        # Commit outcomes first: on a replay, the cache may already hold this batch's own forecasts.
        answers_table.commit(
            _resolve_requests(validated_requests, bundles, cache, max_age), commit_id
        )
        outcomes = answers_table.read_commit(commit_id)
        # A late request may be recomputed under a second id, but is stored only once.
        to_compute = filter_unstored_documents(
            outcomes.where(col("outcome") == COMPUTED), cache
        )
        ready_bundles = select_ready_bundles(filter_by_requests(bundles, to_compute))
        rejected = outcomes.where(~is_answered()).select(
            "request_id", *REQUEST_KEY, col("outcome").alias("reason")
        )
        run_concurrently(
            spark,
            partial(writer.commit, ready_bundles, model, commit_id),
            partial(job.quarantine, "requests", rejected, commit_id),
        )
        replies = with_served_forecast(
            outcomes, forecasts_table.read_since(oldest_fresh_date)
        )
        job.topic(OUTPUT).publish(
            encode_messages(replies, OUTPUT, col("request_id")), commit_id
        )

    dedup_key = Identity.by_id("request_id")
    job.run_in_order(
        "forecast_requests", "request_id", n_batches, process_batch, once_per=dedup_key
    )
    return with_served_forecast(
        answers_table.read(), forecasts_table.read(), "left"
    ).select(
        *answers_table.schema.names,
        array_max("predictions").alias("peak_aqi"),
        try_element_at("predictions", lit(-1)).alias("final_aqi"),
    )


def _run_until_any_terminates(*start_fns: Callable[[], StreamingQuery]) -> None:
    queries = []
    try:
        for start_query in start_fns:
            queries.append(start_query())
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def live_broker_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    max_age: timedelta = MAX_CACHE_AGE,
    model: Model = CORE_MODEL,
    providers: Mapping[str, Provider] | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Run the coordinator, the ingest manager and the compute manager, linked by their topics.

    If a broker is both the sink and the source of ``topic_messages``, the jobs communicate through
    it. Otherwise each tails the upstream job's topic log; older messages are not replayed. A relay
    answers requests that arrive while their city's forecast is in flight, and a tracker maintains
    ``request_outcomes``, which exposes stuck requests. With a trigger interval, all five jobs run
    concurrently until one terminates; without one, they run sequentially to drain the backlog.

    Returns each request's route and per-stage outcomes, the time of the leader request that it
    ``follows``, and whether a reply was published.
    """
    store = Store(spark, output_dir)

    def create_job(name: str, log_path: str = "topics") -> StreamJob:
        default_sources = {"topic_messages": log_source(spark, store.path(log_path))}
        job_settings = replace(
            settings, sources={**default_sources, **settings.sources}
        )
        return StreamJob(name, spark, data_dir, store.root, job_settings)

    coordinator = partial(
        start_coordinator, create_job("coordinator"), max_age, relayed=True
    )
    ingest = partial(start_ingest, create_job("ingest", f"topics/{STARTER}"), providers)
    worker = partial(
        start_worker, create_job("worker", f"topics/{DATA_STATUS}"), model, registry_dir
    )
    relay = partial(start_relay, create_job("relay"))
    tracker = partial(start_tracker, create_job("tracking"))
    if settings.trigger_interval:
        _run_until_any_terminates(coordinator, ingest, worker, relay, tracker)
    else:
        # Ingest and worker run again for the requests that the relay starts when their leader fails.
        for start_query in (
            coordinator,
            ingest,
            worker,
            relay,
            ingest,
            worker,
            tracker,
        ):
            start_query().awaitTermination()

    ingest_outcomes = (
        ingest_outcomes_table(store)
        .read()
        .select(*REQUEST_KEY, col("outcome").alias("ingest"))
    )
    compute_outcomes = (
        worker_outcomes_table(store).read().withColumnRenamed("outcome", "compute")
    )
    replies = (
        Topic(store, OUTPUT)
        .log.read()
        .select(*REQUEST_KEY, lit(True).alias("answered"))
    )
    was_started = col("route") == STARTER
    was_answered = col("route").isin(STARTER, OUTPUT) & col("answered").isNotNull()
    return (
        routes_table(store)
        .read()
        .join(
            cache_misses_table(store).read().select("request_id", "follows"),
            "request_id",
            "left",
        )
        .join(ingest_outcomes, REQUEST_KEY, "left")
        .join(compute_outcomes, REQUEST_KEY, "left")
        .join(replies.distinct(), REQUEST_KEY, "left")
        .select(
            "request_id",
            *REQUEST_KEY,
            "route",
            "follows",
            when(was_started, col("ingest")).alias("ingest_outcome"),
            when(was_started, col("compute")).alias("compute_outcome"),
            was_answered.alias("answered"),
        )
    )
