"""Streaming jobs that monitor the running service."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from aqcast.functions.times import to_micros, micros_between
from aqcast.operators.bundles import format_feed_names
from aqcast.operators.documents import filter_by_requests
from aqcast.operators.keyed import keep_last, union_by_name
from aqcast.operators.messages import OK, decode_messages
from aqcast.settings import StreamSettings
from aqcast.sources.schemas import FEEDS, REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import BY_REQUEST_DATE, Partitioning, Store, UpsertTable
from aqcast.sources.topics import DATA_STATUS, OUTPUT, STARTER
from aqcast.streaming.job import Identity, StreamJob

REPLY_DEADLINE = timedelta(seconds=120)

_EVENT_SCHEMA = f"""{REQUEST_KEY_DDL}, topic string, verdict string, sent_at timestamp_ntz,
    message_id bigint"""
_REQUEST_OUTCOME_SCHEMA = f"""{REQUEST_KEY_DDL}, started_at timestamp_ntz, ack_micros bigint, reply_micros bigint,
    outcome string, batch string"""
_TOPIC_HEALTH_SCHEMA = """topic string, window_start timestamp_ntz, n_messages bigint, n_ok bigint,
    n_malformed bigint, n_bad_status bigint, alarm boolean"""
_BUNDLE_SCHEMA = f"""{REQUEST_KEY_DDL}, traffic_doc_id bigint, air_doc_id bigint, weather_doc_id bigint,
    missing_feeds string, ready_at timestamp_ntz"""
_COUNTED_VERDICTS = (OK, "malformed", "bad_status")
_BY_WINDOW_MONTH = Partitioning(
    "window_month", "trunc(CAST(window_start AS DATE), 'MONTH')"
)


def _compute_request_outcomes(events_df: DataFrame, deadline: timedelta) -> DataFrame:
    """Compute each started request's outcome from messages sent within ``deadline`` of its start."""
    topic = col("topic")
    latency_micros = micros_between(col("started_at"), col("sent_at"))
    started_at = F.min("sent_at").alias("started_at")
    starts_df = events_df.where(topic == STARTER).groupBy(*REQUEST_KEY).agg(started_at)
    ack = struct(latency_micros.alias("micros"), "message_id", "verdict")
    outcome = (
        when(col("ack.verdict") != OK, "failed")
        .when(col("ack").isNotNull() & col("reply_micros").isNotNull(), OK)
        .otherwise("timed_out")
    )
    return (
        events_df.join(starts_df, REQUEST_KEY)
        .where(latency_micros.between(0, to_micros(deadline)))
        .groupBy(*REQUEST_KEY, "started_at")
        .agg(
            F.min(when(topic == DATA_STATUS, ack)).alias("ack"),
            F.min(when(topic == OUTPUT, latency_micros)).alias("reply_micros"),
        )
        .withColumns({"ack_micros": col("ack.micros"), "outcome": outcome})
        .drop("ack")
    )


def request_outcomes_table(store: Store) -> UpsertTable:
    """Return the table of each started request's current outcome."""
    keep_latest = partial(keep_last, key=REQUEST_KEY, order=["batch"])
    return UpsertTable(
        store.table("request_outcomes", _REQUEST_OUTCOME_SCHEMA, BY_REQUEST_DATE),
        keep_latest,
    )


def start_tracker(
    job: StreamJob, deadline: timedelta = REPLY_DEADLINE
) -> StreamingQuery:
    """Start the request tracking query. See ``request_tracking_stream``."""
    events_table = job.store.table("request_events", _EVENT_SCHEMA, BY_REQUEST_DATE)
    outcomes_table = request_outcomes_table(job.store)

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        events_table.commit(batch_df.distinct(), commit_name)
        events_df = filter_by_requests(
            events_table.read(BY_REQUEST_DATE.values_in(batch_df)), batch_df
        )
        outcomes_table.upsert(
            _compute_request_outcomes(events_df, deadline).withColumn(
                "batch", lit(commit_name)
            ),
            commit_name,
        )

    verdict = col("verdict")
    is_tracked = (verdict == OK) | (
        (verdict == "bad_status") & (col("topic") == DATA_STATUS)
    )
    messages_df = decode_messages(job.source("topic_messages")).where(is_tracked)
    return job.start(messages_df.select(*events_table.schema.names), process_batch)


def request_tracking_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    deadline: timedelta = REPLY_DEADLINE,
) -> DataFrame:
    """Upsert each started request into ``request_outcomes`` as ok, failed or timed out.

    Outcomes depend on when messages were sent (event time), not when they arrive. Messages are
    therefore stored by request date, and each batch recomputes only the requests it references. A
    request is reported as timed out until its acknowledgement and reply arrive.
    """
    job = StreamJob("tracking", spark, data_dir, output_dir, settings)
    start_tracker(job, deadline).awaitTermination()
    return request_outcomes_table(job.store).read().drop("batch")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    n_failed = col("n_messages") - col("n_ok")
    return (
        counts.groupBy("topic", "window_start")
        .agg(
            *[
                F.sum(f"n_{metric}").alias(f"n_{metric}")
                for metric in ("messages", *_COUNTED_VERDICTS)
            ]
        )
        .withColumn("alarm", (n_failed >= 3) & (5 * n_failed > col("n_messages")))
    )


def topic_health_table(store: Store) -> UpsertTable:
    """Return the table of message counts and alarm status per topic and window."""
    return UpsertTable(
        store.table("topic_health", _TOPIC_HEALTH_SCHEMA, _BY_WINDOW_MONTH),
        _sum_window_counts,
    )


def service_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update ``topic_health`` with per-topic counts over 1-hour windows sliding every 15 minutes.

    A window raises an alarm if at least three of its messages, and more than 20%, are not ok.
    Late messages are always counted in their windows.
    """
    job = StreamJob("health", spark, data_dir, output_dir, settings)
    health_table = topic_health_table(job.store)
    verdict_flags = {
        f"n_{verdict}": (col("verdict") == verdict).cast("int")
        for verdict in _COUNTED_VERDICTS
    }
    window_start = window("sent_at", "1 hour", "15 minutes")["start"]

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        counts_df = batch_df.withColumns({"n_messages": lit(1), **verdict_flags})
        health_table.upsert(
            _sum_window_counts(counts_df.withColumn("window_start", window_start)),
            commit_name,
        )

    decoded_df = decode_messages(job.source("topic_messages"))
    messages_df = decoded_df.select("message_id", "topic", "sent_at", "verdict")
    job.run(
        messages_df, process_batch, once_per=Identity.by_id("message_id", "sent_at")
    )
    return health_table.read()


def _merge_bundles(arrivals: DataFrame) -> DataFrame:
    """Keep each request's first document per feed. Associative, so partial results can be merged."""

    def is_missing(feed: str) -> Column:
        return col(feed).isNull()

    last_stored_at = greatest(*[col(feed)["stored_at"] for feed in FEEDS])
    return (
        arrivals.groupBy(*REQUEST_KEY)
        .agg(*[F.min(feed).alias(feed) for feed in FEEDS])
        .withColumns({f"{feed}_doc_id": col(feed)["doc_id"] for feed in FEEDS})
        .withColumn("missing_feeds", format_feed_names(is_missing))
        .withColumn("ready_at", when(col("missing_feeds") == "", last_stored_at))
    )


def bundles_table(store: Store) -> UpsertTable:
    """Return the table of each request's documents received so far and its missing feeds."""
    document_fields = [
        f"{feed} struct<doc_id: bigint, stored_at: timestamp_ntz>" for feed in FEEDS
    ]
    schema = ", ".join([_BUNDLE_SCHEMA, *document_fields])
    return UpsertTable(store.table("bundles", schema, BY_REQUEST_DATE), _merge_bundles)


def feed_bundle_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    deadline: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Upsert each request's three feed documents, or its missing feeds, into ``bundles``.

    Only documents stored within ``deadline`` of their request are included. The batch that
    completes a bundle also appends its request to ``released_requests``, exactly once. Returns
    ``bundles``.
    """
    job = StreamJob("bundles", spark, data_dir, output_dir, settings)
    is_on_time = col("stored_at") - col("request_time") <= lit(deadline)
    document = when(is_on_time, struct("doc_id", "stored_at"))
    stream_df = union_by_name(
        *[
            job.source(f"raw_{feed}").select(*REQUEST_KEY, document.alias(feed))
            for feed in FEEDS
        ]
    )
    bundles = bundles_table(job.store)
    released_requests = job.store.table(
        "released_requests", REQUEST_KEY_DDL, BY_REQUEST_DATE
    )

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        bundles.upsert(_merge_bundles(batch_df), commit_name)
        dates = BY_REQUEST_DATE.values_in(batch_df)
        affected_df = bundles.read(dates, keys=batch_df.select(*REQUEST_KEY))
        complete_df = affected_df.where(col("ready_at").isNotNull())
        released_requests.commit(
            released_requests.unseen(complete_df, REQUEST_KEY, dates), commit_name
        )

    job.run(stream_df, process_batch)
    return bundles.read().drop(*FEEDS)
