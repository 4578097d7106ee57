"""Job output storage: plain Parquet tables with atomic, idempotent commits.

Each write goes to a hidden staging directory, which is then renamed to ``<table>/commit=<name>``.
Readers never see a partial write, and a second write with the same name is skipped. Data is never
overwritten or deleted. As with Spark's streaming checkpoints, the file system must support atomic
renames.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from aqcast.settings import Endpoint
from aqcast.sources import schemas
from aqcast.sources.folders import Folder, checkpointed, new_run_folder

_COMMIT_PREFIX = "commit="
# Name suffix for a commit whose partitions supersede the same partitions in all earlier commits.
_REPLACES_MARKER = "-replaces"


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme.

    Attributes:
        name: Partition column name.
        expression: SQL expression that computes the partition value.
        subfolders: Additional partition columns, nested under the first.
        order: Sort columns within each file, so that lookups can skip most of the data.
    """

    name: str
    expression: str
    subfolders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def values_in(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``: at most one per date or bucket."""
        return [row[0] for row in df.selectExpr(self.expression).distinct().collect()]


BY_REQUEST_DATE = Partitioning("request_date", "CAST(request_time AS DATE)")
BY_HOUR_DATE = Partitioning("hour_date", "CAST(hour_ts AS DATE)")
BY_CITY_BUCKET = Partitioning("city_bucket", "pmod(xxhash64(id_location), 16)")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can recognize as empty."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_cols).where(lit(False))


@dataclass(frozen=True)
class Table:
    """An append-only table made of named commits.

    If ``mirror`` is set, rows are also appended to it just before they are committed. A failure
    between the two steps causes a resend, so delivery to the mirror is at-least-once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    mirror: Endpoint | None = None

    def folder(self, commit: str) -> str:
        """Return a commit's directory path."""
        return f"{self.path}/{_COMMIT_PREFIX}{commit}"

    def commits(self) -> list[str]:
        """Return the sorted names of all commits."""
        names = Folder(self.spark, self.path).names()
        return [
            name.removeprefix(_COMMIT_PREFIX)
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        ]

    def holds(self, commit: str) -> bool:
        """Return whether the commit exists."""
        return Folder(self.spark, self.folder(commit)).exists()

    def live_folders(
        self, partitions: Collection | None = None
    ) -> dict[str, list[str]]:
        """Map all or selected partitions to their directories, excluding superseded ones."""
        selected = None if partitions is None else set(map(str, partitions))
        paths, replaced = defaultdict(list), set()
        for commit in reversed(self.commits()):
            if replaced == selected:
                break
            for name in Folder(self.spark, self.folder(commit)).names():
                _, is_partition, value = name.partition("=")
                if (
                    is_partition
                    and value not in replaced
                    and (selected is None or value in selected)
                ):
                    paths[value].append(f"{self.folder(commit)}/{name}")
                    if commit.endswith(_REPLACES_MARKER):
                        replaced.add(value)
        return dict(paths)

    def load(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._scan(paths).select(*self.schema.names)

    def read(
        self, partitions: Collection | None = None, without: str | None = None
    ) -> DataFrame:
        """Read all or selected partitions. The result is empty if nothing has been written.

        A batch that may be a replay passes its own commit as ``without`` to read only earlier ones.
        """
        partition_filter = (
            None if partitions is None else lambda col: col.isin(*partitions)
        )
        return self._read(partition_filter, without)

    def read_since(self, start_partition: object) -> DataFrame:
        """Read all partitions greater than or equal to ``start_partition``."""
        return self.read_between(start_partition, None)

    def read_between(self, start: object | None, end: object | None) -> DataFrame:
        """Read an inclusive range of partitions; ``None`` leaves that side unbounded."""

        def in_range(col: Column) -> Column:
            return col.between(
                *(col if bound is None else lit(bound) for bound in (start, end))
            )

        return self._read(in_range)

    def read_commit(self, commit: str) -> DataFrame:
        """Read a single commit."""
        return self.load([self.folder(commit)])

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging directory and commit it if the block exits without error."""
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        yield staging_dir
        Folder(self.spark, staging_dir).rename_to(Folder(self.spark, self.folder(name)))

    def commit(self, df: DataFrame, name: str, arranged: bool = False) -> None:
        """Append rows as a named commit, unless that commit already exists.

        Rows are rebalanced by partition to avoid small files. Set ``arranged`` to skip this
        shuffle when they are already distributed that way.
        """
        if self.holds(name):
            return
        df = df.select(*self.schema.names)
        if spec := self.partitioning:
            partition_cols = [spec.name, *spec.subfolders]
            df = df.withColumn(spec.name, expr(spec.expression))
            if not arranged:
                df = df.hint("rebalance", *partition_cols)
            writer = df.sortWithinPartitions(
                *partition_cols, *spec.order
            ).write.partitionBy(*partition_cols)
        else:
            writer = df.write
        with self.staged(name) as staging_dir:
            writer.format(self.format).options(**self.options).save(staging_dir)
            if mirror := self.mirror:
                staged_df = self.load([staging_dir])
                staged_df.write.save(
                    format=mirror.format, mode="append", **mirror.options
                )

    def next_number(self) -> str:
        """Return the next sequence number, for tables whose commit names start with one."""
        sequence_numbers = (int(commit.partition("-")[0]) for commit in self.commits())
        return f"{max(sequence_numbers, default=-1) + 1:09d}"

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows as a new, uniquely named commit."""
        self.commit(df, f"run-{uuid.uuid4().hex}", arranged)

    def replace_partitions(self, df: DataFrame) -> None:
        """Commit rows that supersede the contents of their partitions; see ``live_folders``."""
        self.commit(df, self.next_number() + _REPLACES_MARKER)

    def unseen(
        self, df: DataFrame, key: Sequence[str], partitions: Collection | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is absent from the table or the given partitions."""
        return df.join(self.read(partitions), list(key), "left_anti")

    def append_new(
        self, df: DataFrame, key: Sequence[str], arranged: bool = False
    ) -> None:
        """Append only rows with new keys, so that reruns are idempotent.

        The key must determine the partition, since only the partitions in ``df`` are checked. The
        anti join shuffles the rows, so ``arranged`` only holds for an empty table; see ``commit``.
        """
        if self.partitioning and self.commits():
            df = checkpointed(df)
            self.append(self.unseen(df, key, self.partitioning.values_in(df)))
        else:
            self.append(self.unseen(df, key), arranged)

    def _read(
        self,
        partition_filter: Callable[[Column], Column] | None,
        without: str | None = None,
    ) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        df = self._scan([self.path])
        # A table with only empty commits has no partition column yet.
        if partition_filter and self.partitioning.name in df.columns:
            df = df.where(partition_filter(F.col(self.partitioning.name)))
        if without and "commit" in df.columns:
            df = df.where(F.col("commit") != without)
        return df.select(*self.schema.names)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.options)
        return reader.schema(self.schema).load(list(paths))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by named increments.

    An upsert only appends its own rows; readers merge them by key. After every ``compact_every``
    increments, partitions that span multiple commits are compacted. ``merge`` reduces each key's
    rows to one, and must give the same result when some of them have already been merged.
    """

    parts: Table
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 24

    def increments(self) -> list[str]:
        """Return the names of the increments applied so far, oldest first."""
        commits = self.parts.commits()
        return [
            commit.split("-", 1)[1]
            for commit in commits
            if not commit.endswith(_REPLACES_MARKER)
        ]

    def read(
        self, partitions: Collection | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions or keys."""
        paths = [*chain.from_iterable(self.parts.live_folders(partitions).values())]
        df = self.parts.load(paths)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        if len({path.rpartition("/")[0] for path in paths}) > 1:
            df = self.merge(df)
        return df.select(*self.parts.schema.names)

    def upsert(self, df: DataFrame, increment: str) -> None:
        """Upsert rows, one per key, unless this increment has already been applied."""
        if increment not in self.increments():
            self.parts.commit(df, f"{self.parts.next_number()}-{increment}")
        if len(self.increments()) % self.compact_every == 0:
            live_paths = self.parts.live_folders()
            if fragmented := [
                value for value, paths in live_paths.items() if len(paths) > 1
            ]:
                self.parts.replace_partitions(self.read(fragmented))


class Store:
    """The tables under one output directory, which defaults to a new path in shared storage.

    ``mirrors`` maps input table names to external stores that also receive new documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        mirrors: Mapping[str, Endpoint] | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_run_folder(spark)).rstrip("/")
        self._mirrors = mirrors or {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the output directory."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str | StructType,
        partitioning: Partitioning | None = None,
        **kwargs,
    ) -> Table:
        """Return an append-only table; ``kwargs`` are passed to ``Table``."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return Table(
            self.spark, self.path(name), schema, partitioning=partitioning, **kwargs
        )

    def responses(self) -> Table:
        """Return the table of responses fetched from the providers."""
        return self.table("feed_responses", schemas.INPUT_SCHEMAS["feed_responses"])

    def raw(self, feed: str) -> Table:
        """Return the table of newly ingested documents for a feed."""
        name = f"raw_{feed}"
        return self.table(
            name,
            schemas.RAW_SCHEMAS[feed],
            BY_REQUEST_DATE,
            mirror=self._mirrors.get(name),
        )

    def prepared(self, feed: str) -> Table:
        """Return the table of hourly series documents for a feed."""
        name = f"prepared_{feed}"
        schema = schemas.PREPARED_SCHEMAS[feed]
        return self.table(name, schema, BY_REQUEST_DATE, mirror=self._mirrors.get(name))

    def forecasts(self) -> Table:
        """Return the table of forecast documents."""
        mirror = self._mirrors.get("prior_forecasts")
        return self.table(
            "forecasts", schemas.FORECAST_SCHEMA, BY_REQUEST_DATE, mirror=mirror
        )

    def quarantine(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Quarantine rejected rows for inspection, without duplicating them on reruns."""
        self.table(f"quarantine/{name}", df.schema).append_new(
            df.hint("rebalance"), key
        )

    def save(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Write a full snapshot as the next version of a table, and read it back."""
        table = self.table(name, df.schema, format=format)
        version = table.next_number()
        table.commit(df, version)
        return table.read_commit(version)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted MLlib model as a new version."""
        table = self.table(name, StructType())
        with table.staged(table.next_number()) as staging_dir:
            model.save(staging_dir)

    def latest(self, name: str) -> str:
        """Return the path of the latest version of a table or model."""
        table = self.table(name, StructType())
        if not table.commits():
            raise FileNotFoundError(f"nothing has been saved at {table.path}")
        return table.folder(table.commits()[-1])
