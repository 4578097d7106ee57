"""Ingest job: stores the three provider responses for each started request."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, least, size, when
from pyspark.sql.streaming import StreamingQuery

from aqcast.operators.cities import listed_cities
from aqcast.operators.documents import filter_unstored_documents, filter_by_requests
from aqcast.operators.forecasts import request_message_id
from aqcast.operators.keyed import join_by_city, union_by_name
from aqcast.operators.messages import OK, encode_messages, filter_rejected_messages
from aqcast.operators.responses import landed_documents, parse_responses, provider_calls
from aqcast.plans.common import read_raw_document_keys
from aqcast.session import run_concurrently
from aqcast.settings import Provider, StreamSettings
from aqcast.sources.folders import checkpointed
from aqcast.sources.providers import call_providers
from aqcast.sources.schemas import FEEDS, REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import Store, Table
from aqcast.sources.topics import DATA_STATUS, STARTER
from aqcast.streaming.job import Identity, StreamJob

STORED = "stored"
ALREADY_STORED = "already_stored"


def ingest_outcomes_table(store: Store) -> Table:
    """Return the table that logs the ingest outcome of each start message."""
    schema = f"""{REQUEST_KEY_DDL}, outcome string,
        traffic_response_id bigint, air_response_id bigint, weather_response_id bigint"""
    return store.table("ingest_outcomes", schema)


def _compute_ingest_outcomes(
    started_df: DataFrame,
    cities_df: DataFrame,
    parsed_df: DataFrame,
    stored_keys_df: DataFrame,
) -> DataFrame:
    """Compute each started request's outcome from its parsed responses and stored raw documents."""

    def is_present_for_all_feeds(col_name: str) -> Column:
        feed_counts = [
            count(when(col("feed") == feed, col(col_name))) for feed in FEEDS
        ]
        return least(*feed_counts) > 0

    response_id_cols = {
        f"{feed}_response_id": F.min(
            when((col("feed") == feed) & col("usable"), col("response_id"))
        )
        for feed in FEEDS
    }
    outcome = (
        when(is_present_for_all_feeds("doc_id"), ALREADY_STORED)
        .when(count("n_lines") == 0, "unknown_location")
        .when(~is_present_for_all_feeds("response_id"), "missing_feed")
        .when(
            greatest(
                *[response_id.isNull() for response_id in response_id_cols.values()]
            ),
            "bad_body",
        )
        .otherwise(STORED)
    )
    known_cities_df = listed_cities(cities_df).select("id_location", "n_lines")
    responses_df = parsed_df.select(*REQUEST_KEY, "feed", "response_id", "usable")
    return (
        union_by_name(
            join_by_city(started_df, known_cities_df, "request_time"),
            responses_df,
            stored_keys_df,
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            outcome.alias("outcome"),
            *[expr.alias(name) for name, expr in response_id_cols.items()],
        )
        .withColumns(
            {
                name: when(col("outcome") == STORED, col(name))
                for name in response_id_cols
            }
        )
    )


def _get_required_provider_calls(
    started_df: DataFrame,
    cities_df: DataFrame,
    parsed_df: DataFrame,
    stored_keys_df: DataFrame,
) -> DataFrame:
    """Return the calls to make, skipping fully stored requests and feeds with a usable response."""
    n_feeds = size(collect_set("feed")).alias("n_feeds")
    complete_df = (
        stored_keys_df.groupBy(*REQUEST_KEY)
        .agg(n_feeds)
        .where(col("n_feeds") == len(FEEDS))
    )
    calls_df = provider_calls(
        filter_unstored_documents(started_df, complete_df), cities_df
    )
    return calls_df.join(parsed_df.where("usable"), [*REQUEST_KEY, "feed"], "left_anti")


def start_ingest(
    job: StreamJob, providers: Mapping[str, Provider] | None = None
) -> StreamingQuery:
    """Start the ingest query. See ``feed_ingest_stream``."""
    outcomes_table = ingest_outcomes_table(job.store)

    def process_batch(messages_df: DataFrame, commit_name: str) -> None:
        started_df = messages_df.where(col("verdict") == OK).select(*REQUEST_KEY)
        inputs = job.inputs.around(started_df)
        responses_df = filter_by_requests(
            inputs.read_for_parsing("feed_responses"), started_df
        )
        stored_keys_df = filter_by_requests(read_raw_document_keys(inputs), started_df)
        cities_df = inputs.read("cities")
        parsed_df = checkpointed(parse_responses(responses_df))
        if providers:
            responses_table = job.store.responses()
            calls_df = _get_required_provider_calls(
                started_df, cities_df, parsed_df, stored_keys_df
            )
            responses_table.commit(
                call_providers(checkpointed(calls_df), providers), commit_name
            )
            parsed_df = parsed_df.unionByName(
                checkpointed(parse_responses(responses_table.read_commit(commit_name)))
            )
        # Commit outcomes first so that, on replay, requests stored by this batch are not
        # misclassified as already stored.
        outcomes_table.commit(
            _compute_ingest_outcomes(started_df, cities_df, parsed_df, stored_keys_df),
            commit_name,
        )
        outcomes_df = outcomes_table.read_commit(commit_name)
        outcome = col("outcome")
        to_store_df = filter_by_requests(
            parsed_df, outcomes_df.where(outcome == STORED)
        )
        is_complete = outcome.isin(STORED, ALREADY_STORED)
        failed_df = outcomes_df.where(~is_complete).select(
            *REQUEST_KEY, outcome.alias("reason")
        )
        run_concurrently(
            job.spark,
            *[
                partial(
                    job.store.raw(feed).commit,
                    landed_documents(to_store_df, feed),
                    commit_name,
                )
                for feed in FEEDS
            ],
            partial(
                job.quarantine,
                "messages",
                filter_rejected_messages(messages_df),
                commit_name,
            ),
            partial(job.quarantine, "failed_ingests", failed_df, commit_name),
        )
        acks_df = encode_messages(
            outcomes_df.where(is_complete), DATA_STATUS, request_message_id()
        )
        job.topic(DATA_STATUS).publish(acks_df, commit_name)

    return job.start(
        job.decoded_messages(STARTER), process_batch, Identity.of_messages()
    )


def feed_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    providers: Mapping[str, Provider] | None = None,
) -> DataFrame:
    """Store each started request's three responses, all or none, and send an acknowledgement.

    Uses responses that have already landed and fetches any missing ones from ``providers``.
    Appends to ``raw_<feed>`` and then publishes to ``data_status``. Invalid messages and requests
    that cannot be stored go to ``quarantine``. Returns the outcome of every started request.
    """
    job = StreamJob("ingest", spark, data_dir, output_dir, settings)
    start_ingest(job, providers).awaitTermination()
    return ingest_outcomes_table(job.store).read()
