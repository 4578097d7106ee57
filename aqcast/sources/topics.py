"""Message topics, logged in the output directory and optionally sent to a broker or other sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, current_timestamp, lit, shiftleft
from pyspark.sql.streaming import DataStreamReader

from aqcast.functions.arrays import literal_array
from aqcast.functions.times import to_utc_ntz
from aqcast.settings import Endpoint
from aqcast.sources.folders import Folder
from aqcast.sources.schemas import REQUEST_KEY, REQUEST_KEY_DDL
from aqcast.sources.store import Store, Table

# Topics in pipeline order, and the message status expected on each.
INPUT = "input"
STARTER = "starter"
DATA_STATUS = "data_status"
OUTPUT = "output"
EXPECTED_STATUS = {
    INPUT: "START",
    STARTER: "START",
    DATA_STATUS: "GREAT",
    OUTPUT: "GREAT",
}
INTERNAL_TOPICS = (STARTER, DATA_STATUS, OUTPUT)

_BROKER_FORMAT = "kafka"
_TOPIC_BITS, _PARTITION_BITS = 3, 15

BROKER_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp"""
_MESSAGE_LOG_SCHEMA = f"""message_id bigint, topic string, sent_at timestamp_ntz, {REQUEST_KEY_DDL},
    payload binary"""


def from_broker_records(records_df: DataFrame) -> DataFrame:
    """Convert broker records to the ``topic_messages`` schema.

    ``message_id`` packs the record's offset, topic and partition. It increases within a partition,
    and all of a city's messages share a partition because they are keyed by city.
    """
    topic_index = array_position(literal_array(EXPECTED_STATUS, "string"), col("topic"))
    topic_partition = shiftleft(topic_index, _PARTITION_BITS) + col("partition")
    return records_df.select(
        (shiftleft("offset", _TOPIC_BITS + _PARTITION_BITS) + topic_partition).alias(
            "message_id"
        ),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("key").cast("string").try_cast("bigint").alias("id_location"),
        col("value").alias("payload"),
    )


def to_broker_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to ``(topic, key, value)`` records, keyed by city."""
    return messages_df.select(
        "topic",
        col("id_location").cast("string").alias("key"),
        col("payload").cast("string").alias("value"),
    )


def is_broker_source(source: Endpoint) -> bool:
    """Return whether a source is a broker or an archive of broker records."""
    return source.format == _BROKER_FORMAT or source.archived_records


def subscribe(
    reader: DataStreamReader, source: Endpoint, topics: Sequence[str]
) -> DataFrame:
    """Stream the given topics. Broker sources start from the latest offsets by default."""
    if source.archived_records:
        reader = reader.schema(BROKER_RECORD_SCHEMA)
    else:
        reader = reader.options(subscribe=",".join(topics), startingOffsets="latest")
    records_df = reader.format(source.format).options(**source.options).load()
    return from_broker_records(records_df.where(col("topic").isin(*topics)))


class Topic:
    """Publishes messages to the topic's log, then forwards them to the sink if one is configured.

    A file sink (one with a ``path``) gets exactly-once delivery in its own format. A broker has no
    atomic commit, so a batch is resent if the job stops before its delivery is recorded.
    """

    def __init__(self, store: Store, name: str, sink: Endpoint | None = None):
        self.name = name
        self.log = store.table(f"topics/{name}", _MESSAGE_LOG_SCHEMA)
        self._store, self._sink = store, sink

    def publish(self, messages_df: DataFrame, commit: str) -> None:
        """Publish a named batch of messages, unless it has already been published."""
        self.log.commit(self._stamped(messages_df), commit)
        if self._sink:
            self._deliver(commit)

    def publish_new(self, messages_df: DataFrame) -> None:
        """Publish messages for requests not yet in the log, and retry any undelivered commits."""
        self.log.append_new(self._stamped(messages_df), REQUEST_KEY)
        if self._sink:
            for commit in self.log.commits():
                self._deliver(commit)

    def _stamped(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumns(
            {"topic": lit(self.name), "sent_at": to_utc_ntz(current_timestamp())}
        )

    def _deliver(self, commit: str) -> None:
        spark, sink = self._store.spark, self._sink
        delivery_marker = Folder(
            spark, self._store.path(f"delivered/{self.name}/{commit}")
        )
        if delivery_marker.exists():
            return
        records_df = to_broker_records(self.log.read_commit(commit))
        options = dict(sink.options)
        if path := options.pop("path", None):
            table = Table(
                spark, f"{path}/{self.name}", records_df.schema, sink.format, options
            )
            table.commit(records_df, commit)
        else:
            records_df.write.save(format=sink.format, mode="append", **options)
        delivery_marker.create()
