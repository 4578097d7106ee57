"""The compute manager, which computes a forecast for each request whose feeds are acknowledged."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    get,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aqcast.functions.arrays import array_sum
from aqcast.models.registry import ModelRegistry
from aqcast.operators.bundles import (
    READY,
    bundle_feeds,
    select_ready_bundles,
    with_readiness,
)
from aqcast.operators.documents import filter_by_requests, union_stored_and_landed
from aqcast.operators.messages import OK, encode_messages, filter_rejected_messages
from aqcast.operators.prepared import build_prepared_documents
from aqcast.plans.common import ForecastWriter
from aqcast.session import run_concurrently
from aqcast.settings import CORE_MODEL, Model, StreamSettings
from aqcast.sources.folders import checkpointed
from aqcast.sources.schemas import FEEDS, REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import Store, Table
from aqcast.sources.topics import DATA_STATUS, OUTPUT
from aqcast.streaming.job import Identity, StreamJob

PUBLISHED = "published"


def worker_outcomes_table(store: Store) -> Table:
    """Return the table that records the outcome of each acknowledged request."""
    return store.table("worker_outcomes", f"{REQUEST_KEY_DDL}, outcome string")


def start_worker(
    job: StreamJob, model: Model, registry_dir: str | None = None
) -> StreamingQuery:
    """Start the worker's streaming query. See ``forecast_worker_stream``."""
    store = job.store
    outcomes_table = worker_outcomes_table(store)
    forecasts_table = store.forecasts()
    writer = ForecastWriter(job.inputs, store)

    def load_serving_model() -> Model:
        if registry_dir is None:
            return model
        state = ModelRegistry(
            Store(job.spark, registry_dir), model.coefficients
        ).state()
        return replace(model, coefficients=state.serving.coefficients)

    def process_batch(messages: DataFrame, commit_id: str) -> None:
        requests = messages.where(col("verdict") == OK).select(*REQUEST_KEY)
        inputs = job.inputs.around(requests)
        ingested = {feed: store.raw(feed).read(inputs.dates()) for feed in FEEDS}
        documents = {
            feed: filter_by_requests(
                union_stored_and_landed(stored, ingested[feed]), requests
            )
            for feed, stored in inputs.raw_documents().items()
        }
        bundles = checkpointed(
            bundle_feeds(documents, inputs.usual_traffic(model), model)
        )
        readiness = col("readiness")
        outcome = col("outcome")
        batch_outcomes = with_readiness(requests, bundles).withColumn(
            "outcome", when(readiness == READY, PUBLISHED).otherwise(readiness)
        )
        # Commit outcomes first: more documents may have arrived by the time the batch is replayed.
        outcomes_table.commit(batch_outcomes, commit_id)
        committed_outcomes = outcomes_table.read_commit(commit_id)
        ready_bundles = select_ready_bundles(
            filter_by_requests(bundles, committed_outcomes.where(outcome == PUBLISHED))
        )
        prepared = build_prepared_documents(ready_bundles, model)
        unready_requests = committed_outcomes.where(
            outcome != PUBLISHED
        ).withColumnRenamed("outcome", "reason")
        run_concurrently(
            job.spark,
            partial(writer.commit, ready_bundles, load_serving_model(), commit_id),
            *[
                partial(store.prepared(feed).commit, prepared[feed], commit_id)
                for feed in FEEDS
            ],
            partial(
                job.quarantine,
                "messages",
                filter_rejected_messages(messages),
                commit_id,
            ),
            partial(job.quarantine, "unready_requests", unready_requests, commit_id),
        )
        replies = encode_messages(
            forecasts_table.read_commit(commit_id), OUTPUT, col("doc_id")
        )
        job.topic(OUTPUT).publish(replies, commit_id)

    return job.start(
        job.decoded_messages(DATA_STATUS), process_batch, Identity.of_messages()
    )


def forecast_worker_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    model: Model = CORE_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """For each acknowledgement, prepare the series, compute and store a forecast, and publish it.

    Appends to ``prepared_<feed>`` and ``forecasts`` and then publishes the reply on ``output``.
    Invalid messages and unready requests go to ``quarantine``. If ``registry_dir`` is set, each
    batch uses the serving coefficients that ``model_retrain_promote`` has registered there. Returns
    each request's outcome with a summary of its stored forecast.
    """
    job = StreamJob("worker", spark, data_dir, output_dir, settings)
    start_worker(job, model, registry_dir).awaitTermination()
    predictions = col("predictions")
    summaries = (
        job.store.forecasts()
        .read()
        .select(
            *REQUEST_KEY,
            array_size(predictions).alias("n_values"),
            get(predictions, 0).alias("seed_aqi"),
            try_element_at(predictions, lit(-1)).alias("final_aqi"),
            array_max(predictions).alias("peak_aqi"),
            array_sum(predictions).alias("aqi_sum"),
            array_sum(col("exp_traffic")).alias("traffic_sum"),
        )
    )
    return worker_outcomes_table(job.store).read().join(summaries, REQUEST_KEY, "left")
