"""Request coalescing: serves requests from a forecast that is still in flight when they arrive.

Only a city's first cache miss within one cache TTL, the *leader*, triggers a forecast. Later
misses are its *followers*. Once the leader's forecast is stored, the relay serves the followers
from it. If the leader fails, the relay starts a forecast for every follower, so coalescing never
causes a request to go unanswered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from aqcast.operators.answers import with_served_forecast
from aqcast.operators.cache import replay_cache
from aqcast.operators.documents import filter_by_requests, time_span
from aqcast.operators.keyed import union_by_name
from aqcast.operators.messages import encode_messages
from aqcast.operators.ordering import MIN_ID_SENTINEL
from aqcast.sources.schemas import REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import BY_REQUEST_DATE, Store, Table
from aqcast.sources.topics import OUTPUT, STARTER
from aqcast.streaming.ingest import ALREADY_STORED, STORED, ingest_outcomes_table
from aqcast.streaming.job import StreamJob
from aqcast.streaming.worker import PUBLISHED, worker_outcomes_table


def cache_misses_table(store: Store) -> Table:
    """Return the table of cache misses. ``follows`` is the leader's request time, if any."""
    schema = f"request_id bigint, {REQUEST_KEY_DDL}, follows timestamp_ntz"
    return store.table("misses", schema, BY_REQUEST_DATE)


def coalesce_cache_misses(
    misses_df: DataFrame, store: Store, max_age: timedelta, commit_name: str
) -> DataFrame:
    """Log a batch's cache misses and return those with no leader in this or an earlier batch."""
    misses_table = cache_misses_table(store)
    is_leader = col("follows").isNull()
    if not misses_table.holds(commit_name):
        latest_leaders_df = (
            misses_table.read_since((time_span(misses_df)[0] - max_age).date())
            .where(is_leader)
            .groupBy("id_location")
            .agg(F.max("request_time").alias("request_time"))
        )
        requests_df = union_by_name(
            misses_df.select("request_id", *REQUEST_KEY), latest_leaders_df
        )
        replayed_df = replay_cache(
            requests_df, max_age, coalesce("request_id", lit(MIN_ID_SENTINEL))
        )
        leader_time = when(col("hit"), col("source_request_time"))
        misses_table.commit(
            replayed_df.dropna(subset="request_id").withColumn("follows", leader_time),
            commit_name,
        )
    return misses_table.read_commit(commit_name).where(is_leader)


def start_relay(job: StreamJob) -> StreamingQuery:
    """Start resolving each follower exactly once, when both it and its leader's outcome arrive."""
    store = job.store
    followers_df = (
        job.follow(cache_misses_table(store))
        .where(col("follows").isNotNull())
        .select(
            "id_location",
            col("follows").alias("request_time"),
            struct("request_id", "request_time").alias("follower"),
        )
    )
    outcomes_df = union_by_name(
        *map(job.follow, (ingest_outcomes_table(store), worker_outcomes_table(store)))
    )
    failed_df = outcomes_df.where(
        ~col("outcome").isin(STORED, ALREADY_STORED, PUBLISHED)
    )
    # An outcome is logged before its forecast is stored, so only the forecast confirms success.
    stream_df = union_by_name(
        followers_df,
        failed_df.select(*REQUEST_KEY, lit(False).alias("succeeded")),
        job.follow(store.forecasts()).select(
            *REQUEST_KEY, lit(True).alias("succeeded")
        ),
    )
    events_table = store.table("leader_events", stream_df.schema, BY_REQUEST_DATE)

    def join_leader_outcomes(
        follower_events_df: DataFrame, outcome_events_df: DataFrame
    ) -> DataFrame:
        leader_outcomes_df = outcome_events_df.select(
            *REQUEST_KEY, "succeeded"
        ).dropna()
        return (
            follower_events_df.select(*REQUEST_KEY, "follower")
            .dropna()
            .join(leader_outcomes_df, REQUEST_KEY)
        )

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        dates = BY_REQUEST_DATE.values_in(batch_df)
        prior_df = filter_by_requests(
            events_table.read(dates, without=commit_name), batch_df
        )
        resolved_df = union_by_name(
            join_leader_outcomes(batch_df, union_by_name(batch_df, prior_df)),
            join_leader_outcomes(prior_df, batch_df),
        ).select(
            "id_location",
            "follower.*",
            col("request_time").alias("source_request_time"),
            "succeeded",
        )
        dfs_by_topic = {
            OUTPUT: with_served_forecast(
                resolved_df.where("succeeded"), store.forecasts().read(dates)
            ),
            STARTER: resolved_df.where(~col("succeeded")),
        }
        for topic, df in dfs_by_topic.items():
            job.topic(topic).publish(
                encode_messages(df, topic, col("request_id")), commit_name
            )
        events_table.commit(batch_df, commit_name)

    return job.start(stream_df, process_batch)
