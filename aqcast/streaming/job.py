"""Shared infrastructure for streaming jobs: sources, checkpointing and the micro-batch loop.

Jobs process each micro-batch with the same operators as the batch jobs. Every commit is named
after its batch, which makes writes idempotent: when Spark replays an unfinished batch after a
restart, completed writes are skipped. State is kept in tables rather than Spark's state store, so
it never expires and late rows are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from aqcast.functions.times import epoch_micros
from aqcast.operators.messages import OK, decode_messages, to_forecast_requests
from aqcast.session import run_concurrently
from aqcast.settings import Endpoint, StreamSettings
from aqcast.sources.folders import Folder, checkpointed
from aqcast.sources.increments import ProcessedIdLedger
from aqcast.sources.inputs import Inputs
from aqcast.sources.schemas import INPUT_SCHEMAS
from aqcast.sources.store import Partitioning, Store, Table, create_empty_df
from aqcast.sources.topics import (
    INTERNAL_TOPICS,
    INPUT,
    Topic,
    is_broker_source,
    subscribe,
)

BatchHandler = Callable[[DataFrame, str], None]

_BY_EVENT_DATE = Partitioning("event_date", "day")
# By default, the file source ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Identity:
    """The columns used to deduplicate a stream.

    Attributes:
        key: The deduplication key.
        time: An event time shared by duplicates. Seen keys are partitioned by its date.
        position: A number shared by duplicates that closely tracks arrival order. Used to skip
            seen keys outside a batch's min/max range.
    """

    key: Column
    time: Column
    position: Column

    @classmethod
    def by_id(cls, id_col: str, time_col: str = "request_time") -> "Identity":
        """Deduplicate rows by an id column."""
        return cls(col(id_col), col(time_col), col(id_col))

    @classmethod
    def of_messages(cls) -> "Identity":
        """Deduplicate valid messages by request key and invalid messages by message id."""
        is_invalid = col("verdict") != OK
        event_time = when(is_invalid, col("sent_at")).otherwise(col("request_time"))
        invalid_id = when(is_invalid, col("message_id")).alias("bad_id")
        return cls(
            struct("id_location", "request_time", invalid_id),
            event_time,
            epoch_micros(event_time),
        )


def log_source(spark: SparkSession, path: str) -> Endpoint:
    """Return a file source that streams the commits of an append-only table."""
    Folder(spark, path).create()
    return Endpoint("parquet", {"path": path, "recursiveFileLookup": "true"})


class StreamJob:
    """A named streaming job with its inputs, output store and settings."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: StreamSettings,
    ):
        self.name = name
        self.spark = spark
        self.settings = settings
        self.inputs = Inputs(spark, data_dir, settings.stores)
        self.store = Store(spark, output_dir, settings.stores)

    def topic(self, name: str) -> Topic:
        """Return a topic for the job to publish to."""
        return Topic(self.store, name, self.settings.sink)

    def quarantine(self, name: str, rejected_df: DataFrame, commit_name: str) -> None:
        """Write a batch's rejected rows to ``quarantine/<name>`` for inspection."""
        self.store.table(f"quarantine/{name}", rejected_df.schema).commit(
            rejected_df.hint("rebalance"), commit_name
        )

    def source(self, table: str, topics: Sequence[str] = INTERNAL_TOPICS) -> DataFrame:
        """Stream an input table. A broker-backed message log subscribes only to ``topics``."""
        source = self.settings.sources.get(table) or self._files_of(table)
        reader = self._reader().option(
            "maxOffsetsPerTrigger", self.settings.max_rows_per_batch
        )
        if max_bytes := self.settings.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        if not is_broker_source(source):
            return reader.load(
                format=source.format, schema=INPUT_SCHEMAS[table], **source.options
            )
        if table == "topic_messages":
            return subscribe(reader, source, topics)
        if table == "forecast_requests":
            return to_forecast_requests(subscribe(reader, source, [INPUT]))
        raise ValueError(f"{table} is not a topic, so it cannot be read from a broker")

    def follow(self, table: Table) -> DataFrame:
        """Stream an append-only output table. A commit is never split across batches."""
        source = log_source(self.spark, table.path)
        return self._reader().load(
            format=source.format, schema=table.schema, **source.options
        )

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)

    def _files_of(self, table: str) -> Endpoint:
        path = self.inputs.path(table)
        if not path.endswith(".parquet"):
            return log_source(self.spark, path)
        if Folder(self.spark, path).is_file():
            # The file source requires a directory or a glob, so use a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return Endpoint("parquet", {"path": path})

    def decoded_messages(self, topic: str) -> DataFrame:
        """Stream a topic's decoded messages, keeping the raw payload only for invalid ones."""
        messages_df = self.source("topic_messages", [topic]).where(
            col("topic") == topic
        )
        payload = when(col("verdict") != OK, col("payload"))
        return decode_messages(messages_df).withColumn("payload", payload)

    def start(
        self,
        stream_df: DataFrame,
        handle: BatchHandler,
        once_per: Identity | None = None,
        single_pass: bool = False,
        phase: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handle(df, commit_name)`` for each micro-batch.

        With ``once_per``, rows are deduplicated across batches, however late a duplicate arrives.
        Each batch is materialized first, unless the handler reads it only once (``single_pass``).
        The checkpoint and commits are named after ``phase``, which defaults to the job name.
        """
        phase = phase or self.name

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A union uses the SparkSession of its left side. This moves the batch out of the
            # stream's own session, where adaptive query execution may be disabled.
            df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
            commit_name = f"{phase}-{batch_id:09d}"
            if once_per:
                self._handle_unseen(df, commit_name, handle, once_per)
            elif single_pass:
                handle(df, commit_name)
            elif not (df := checkpointed(df.hint("rebalance"))).isEmpty():
                handle(df, commit_name)

        interval = self.settings.trigger_interval
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.store.path(f"checkpoints/{phase}"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def _handle_unseen(
        self,
        batch_df: DataFrame,
        commit_name: str,
        handle: BatchHandler,
        identity: Identity,
    ) -> None:
        """Process one row for each key not yet in ``seen/<job>``, and record those keys there."""
        dedup_cols = {
            "key": identity.key,
            "day": identity.time.cast("date"),
            "at": identity.position,
        }
        deduped_df = checkpointed(
            batch_df.withColumns(dedup_cols).dropDuplicates(["key"])
        )
        seen_table = self.store.table(
            f"seen/{self.name}", deduped_df.select(*dedup_cols).schema, _BY_EVENT_DATE
        )
        if set(seen_table.commits()) - {commit_name}:
            dates, *position_range = deduped_df.agg(
                collect_set("day"), F.min("at"), F.max("at")
            ).first()
            seen_df = seen_table.read(dates, without=commit_name).where(
                col("at").between(*position_range)
            )
            deduped_df = checkpointed(deduped_df.join(seen_df, "key", "left_anti"))
        if not deduped_df.isEmpty():
            commit_seen_keys = partial(seen_table.commit, deduped_df, commit_name)
            run_concurrently(
                self.spark,
                partial(handle, deduped_df.select(*batch_df.columns), commit_name),
                commit_seen_keys,
            )

    def run(self, stream_df: DataFrame, handle: BatchHandler, **options) -> None:
        """Call ``start`` and block until the query terminates."""
        self.start(stream_df, handle, **options).awaitTermination()

    def is_live(self, table: str) -> bool:
        """Return whether a table is read from a live source rather than a stored backlog."""
        return (
            table in self.settings.sources or self.settings.trigger_interval is not None
        )

    def _phase(self, mode: str) -> str:
        """Return a phase name that is stable until ``mode`` changes and sorts after earlier ones.

        Spark cannot resume a checkpoint with a different source, so each mode change starts a new
        checkpoint.
        """

        def list_checkpoint_dir(subdir: str) -> list[str]:
            return Folder(self.spark, self.store.path(f"checkpoints/{subdir}")).names()

        phases = [
            name for name in list_checkpoint_dir("") if name.startswith(f"{self.name}-")
        ]
        if phases and phases[-1].endswith(mode):
            return phases[-1]
        for last_phase in phases[-1:]:
            uncommitted = set(list_checkpoint_dir(f"{last_phase}/offsets")) - set(
                list_checkpoint_dir(f"{last_phase}/commits")
            )
            if any(map(str.isdigit, uncommitted)):
                raise RuntimeError(
                    f"{last_phase} stopped within a batch; first run it again as before"
                )
        return f"{self.name}-{len(phases):03d}-{mode}"

    def run_in_order(
        self,
        table: str,
        arrival_id_col: str,
        n_batches: int,
        handle: BatchHandler,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
        once_per: Identity | None = None,
        topics: Sequence[str] = INTERNAL_TOPICS,
    ) -> None:
        """Run a job whose result depends on the order in which rows arrive.

        A live source is already in arrival order. A stored table's files may not be, so its new
        rows are staged through an inbox table in ``n_batches`` id ranges, or more for a large
        backlog. ``narrow`` first reduces the input to what the job needs. Both modes share the
        ``once_per`` deduplication state, so a job can process its backlog and then go live.
        """
        phase = self._phase("live" if self.is_live(table) else "backlog")
        run_query = partial(self.run, handle=handle, once_per=once_per, phase=phase)
        if self.is_live(table):
            run_query(narrow(self.source(table, topics)))
            return
        backlog_df = self.inputs.read(table)
        ledger = ProcessedIdLedger(self.store, self.name, arrival_id_col)
        inbox_table = self.store.table(f"inbox/{self.name}", narrow(backlog_df).schema)
        stream_df = self.follow(inbox_table)
        staged_commits = inbox_table.commits()
        if staged_commits:
            run_query(stream_df)
        batch_sizing = n_batches, self.settings.max_rows_per_batch
        for commit_name, increment_df in ledger.increments(
            backlog_df, col(arrival_id_col), staged_commits, *batch_sizing
        ):
            inbox_table.commit(narrow(increment_df), commit_name)
            run_query(stream_df)
