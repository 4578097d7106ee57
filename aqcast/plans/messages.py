"""Jobs over the broker's message log: decoding, reporting, recovery and audits."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from aqcast.functions.times import epoch_micros, to_micros, micros_between
from aqcast.operators.bundles import format_feed_names
from aqcast.operators.keyed import union_by_name
from aqcast.operators.messages import (
    OK,
    decode_messages,
    filter_valid_messages,
    filter_rejected_messages,
)
from aqcast.operators.ordering import with_preceding_max, with_position
from aqcast.operators.report import (
    REPORT_COLUMNS,
    filter_by_city_and_dates,
    get_invalid_replies,
    get_first_valid_replies,
    judged_replies,
    build_report_rows,
)
from aqcast.plans.common import read_raw_document_keys
from aqcast.session import run_concurrently
from aqcast.sources.folders import checkpointed
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import FEEDS, REQUEST_KEY
from aqcast.sources.store import Store
from aqcast.sources.topics import DATA_STATUS, INTERNAL_TOPICS, OUTPUT, STARTER

# Maps each input stream to its id column (increasing in arrival order) and event-time column.
_STREAM_ID_TIME_COLUMNS = {
    "forecast_requests": ("request_id", "request_time"),
    "topic_messages": ("message_id", "sent_at"),
    "traffic_samples": ("sample_id", "request_time"),
}


def message_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the internal topics' messages, recording errors in ``verdict`` instead of raising.

    Messages that are not ``ok`` are also written to ``quarantine/messages`` with their raw payload.
    """
    messages = Inputs(spark, data_dir).read_for_parsing("topic_messages")
    columns = [
        "message_id",
        "topic",
        "sent_at",
        *REQUEST_KEY,
        "status",
        "n_predictions",
        "verdict",
    ]
    rejected_payload = when(col("verdict") != OK, col("payload")).alias("payload")
    decoded = checkpointed(
        decode_messages(messages, count_predictions=True)
        .select(*columns, rejected_payload)
        .distinct()
    )
    Store(spark, output_dir).quarantine(
        "messages", filter_rejected_messages(decoded), ["message_id"]
    )
    return decoded.drop("payload")


def reply_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str | None = None,
    city: int | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write ``report``: each request's first valid reply as labelled, colour-coded hourly rows.

    Covers all cities and request dates unless filtered by ``city`` or a date range. Replies with
    invalid arrays are written to ``quarantine/replies``. Labels use a fixed UTC offset unless a
    time ``zone`` is given.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    validated_replies = judged_replies(inputs.read_for_parsing("topic_messages"))
    replies = checkpointed(
        filter_by_city_and_dates(validated_replies, city, first_date, last_date)
    )
    report_rows = build_report_rows(
        get_first_valid_replies(replies), inputs.read("cities"), zone
    )
    report_rows = report_rows.select(*REQUEST_KEY, "step", *REPORT_COLUMNS)
    report, _ = run_concurrently(
        spark,
        partial(store.save, "report", report_rows),
        partial(
            store.quarantine, "replies", get_invalid_replies(replies), ["message_id"]
        ),
    )
    return report


def _first_sent_at(topic: str) -> Column:
    return F.min(when(col("topic") == topic, col("sent_at")))


def recovery_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``worklist``: each started request without a reply, and the stage to resume it from."""
    inputs = Inputs(spark, data_dir)
    messages = filter_valid_messages(
        inputs.read_for_parsing("topic_messages"), *INTERNAL_TOPICS
    )
    events = union_by_name(
        messages.select(*REQUEST_KEY, "topic", "sent_at"),
        read_raw_document_keys(inputs),
        inputs.read("feed_responses")
        .where(col("http_status") == 200)
        .select(*REQUEST_KEY, "feed"),
        inputs.read("prior_forecasts").select(
            *REQUEST_KEY, lit(True).alias("is_forecast")
        ),
    )

    def has_event(condition: Column) -> Column:
        return count_if(condition) > 0

    is_document = col("doc_id").isNotNull()
    all_feeds_stored = least(
        *[has_event((col("feed") == feed) & is_document) for feed in FEEDS]
    )
    missing_feeds = format_feed_names(lambda feed: ~has_event(col("feed") == feed))
    next_action = (
        when(has_event(col("is_forecast")), "publish")
        .when(all_feeds_stored & has_event(col("topic") == DATA_STATUS), "forecast")
        .when(all_feeds_stored, "acknowledge")
        .when(missing_feeds == "", "ingest")
        .otherwise("fetch")
    )
    worklist = (
        events.groupBy(*REQUEST_KEY)
        .agg(
            _first_sent_at(STARTER).alias("started_at"),
            _first_sent_at(OUTPUT).alias("answered_at"),
            missing_feeds.alias("missing_feeds"),
            next_action.alias("next_action"),
        )
        .where(col("started_at").isNotNull() & col("answered_at").isNull())
        .drop("answered_at")
    )
    return Store(spark, output_dir).save("worklist", worklist)


def reply_latency_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily percentiles of first-reply latency for cached and computed forecasts.

    Percentiles come from mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    messages = Inputs(spark, data_dir).read_for_parsing("topic_messages")
    reply_kind = when(_first_sent_at(STARTER).isNull(), "cached").otherwise("computed")
    quantiles = percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (
        filter_valid_messages(messages, STARTER, OUTPUT)
        .groupBy(*REQUEST_KEY)
        .agg(
            _first_sent_at(OUTPUT).alias("answered_at"), reply_kind.alias("reply_kind")
        )
        .withColumn("latency", micros_between(col("request_time"), col("answered_at")))
        .where(col("latency") >= 0)
        .groupBy(col("request_time").cast("date").alias("request_date"), "reply_kind")
        .agg(
            count("*").alias("n_replies"),
            F.max("latency").alias("max_micros"),
            *[
                quantiles[i].alias(f"p{percentile}_micros")
                for i, percentile in enumerate((50, 95, 99))
            ],
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost and redelivered offsets per topic partition, and a safe offset to replay from."""
    partition_key = ["topic", "partition_no"]
    messages = Inputs(spark, data_dir).read("topic_messages")
    offset = col("position")
    gap_size = col("lost_before")
    offset_counts = (
        with_position(messages, col("offset_no"))
        .groupBy(*partition_key, "range_no", "position")
        .agg(count("*").alias("n_copies"))
    )
    offset_before_first_gap = F.min(when(gap_size > 0, col("previous")))
    return (
        with_preceding_max(offset_counts, partition_key, offset, "previous")
        .withColumn("lost_before", coalesce(offset - col("previous") - 1, lit(0)))
        .groupBy(*partition_key)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_offsets"),
            F.sum(col("n_copies") - 1).alias("n_redelivered"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(gap_size > 0).alias("n_gaps"),
            F.sum(gap_size).alias("n_lost"),
            F.max(gap_size).alias("longest_gap"),
            (coalesce(offset_before_first_gap, F.max(offset)) + 1).alias(
                "resume_offset"
            ),
        )
    )


def late_arrival_audit(
    spark: SparkSession,
    data_dir: str,
    watermark_minutes: tuple[int, ...] = (1, 10, 60, 360, 1440),
) -> DataFrame:
    """Count the rows of each input stream that each watermark threshold would have dropped.

    A row's delay is how far its event time lags the maximum event time seen before it arrived.
    """
    inputs = Inputs(spark, data_dir)
    events = union_by_name(
        *[
            inputs.read(table).select(
                lit(table).alias("source_table"),
                col(id_column).alias("arrival"),
                epoch_micros(col(time_column)).alias("at"),
            )
            for table, (id_column, time_column) in _STREAM_ID_TIME_COLUMNS.items()
        ]
    )
    arrivals = with_position(events, col("arrival")).drop("arrival").distinct()
    delays = with_preceding_max(arrivals, ["source_table"], col("at"), "newest").select(
        "source_table", greatest(col("newest") - col("at"), lit(0)).alias("delay")
    )
    all_sources = spark.range(1, numPartitions=1).select(
        explode(lit(list(_STREAM_ID_TIME_COLUMNS))).alias("source_table")
    )
    late_counts = [
        struct(
            lit(minutes).alias("wait_minutes"),
            count_if(col("delay") > to_micros(timedelta(minutes=minutes))).alias(
                "n_late"
            ),
        )
        for minutes in watermark_minutes
    ]
    return (
        union_by_name(delays, all_sources)
        .groupBy("source_table")
        .agg(
            count("delay").alias("n_rows"),
            coalesce(F.max("delay"), lit(0)).alias("max_delay_micros"),
            array(*late_counts).alias("late"),
        )
        .select("*", inline("late"))
        .select("source_table", "wait_minutes", "n_rows", "n_late", "max_delay_micros")
    )
