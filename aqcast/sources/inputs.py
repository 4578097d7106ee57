"""Readers for the input tables, always using their declared schemas."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import reduce
from heapq import nlargest
from itertools import accumulate, batched, chain
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit
from pyspark.sql.types import StructType

from aqcast.functions.arrays import literal_array
from aqcast.functions.times import EPOCH, epoch_hours, time_literal
from aqcast.functions.traffic import WeeklyTrafficProfile
from aqcast.settings import CORE_MODEL, Endpoint, Model
from aqcast.sources.folders import Folder
from aqcast.sources.profile import read_profile_file, usual_traffic
from aqcast.sources.schemas import FEEDS, INPUT_SCHEMAS, REQUEST_KEY
from aqcast.sources.store import BY_REQUEST_DATE

# Spark's default minimum input split size for a scan task.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
# Maximum ID ranges in a scan filter. Beyond this, ranges are merged across the smallest gaps.
_MAX_ID_RANGES = 16


class _HourIndex:
    """Index of a table's min and max row ID per request hour. Each file is scanned only once."""

    def __init__(self):
        self._files: set[str] = set()
        self._spans: dict[int, tuple[int, int]] = {}

    def holding(self, df: DataFrame, hours: Collection[int]) -> Column:
        """Return a predicate on the ID column alone that covers all rows in the given hours."""
        row_id = col(df.columns[0])
        if new_files := set(df.inputFiles()) - self._files:
            reader = df.sparkSession.read.schema(df.schema)
            new_df = reader.parquet(*map(unquote, new_files))
            by_hour = new_df.groupBy(epoch_hours(col("request_time")))
            for hour, *bounds in by_hour.agg(F.min(row_id), F.max(row_id)).collect():
                bounds += self._spans.get(hour, ())
                self._spans[hour] = min(bounds), max(bounds)
            self._files |= new_files
        id_ranges = sorted(self._spans[hour] for hour in hours if hour in self._spans)
        if not id_ranges:
            return lit(False)
        running_max = list(accumulate((max_id for _, max_id in id_ranges), max))
        gaps = [
            (start - end, end, start)
            for end, (start, _) in zip(running_max, id_ranges[1:])
        ]
        largest_gaps = [
            bounds for size, *bounds in nlargest(_MAX_ID_RANGES - 1, gaps) if size > 1
        ]
        bounds = sorted(
            [id_ranges[0][0], *chain.from_iterable(largest_gaps), running_max[-1]]
        )
        return reduce(
            or_, (row_id.between(*id_range) for id_range in batched(bounds, 2))
        )


@dataclass(frozen=True)
class Inputs:
    """Provides read access to the input tables.

    Attributes:
        spark: The session used for reading.
        data_dir: Directory containing each table as a ``<name>.parquet`` file or directory, or as
            ``<name>`` if a job appended it there.
        stores: Tables held in external stores, such as a document database.
        period: Inclusive ``request_time`` range to read, for tables that have that column.
        hours: Request hours, as epoch hours, that further restrict reads within the period.
    """

    spark: SparkSession
    data_dir: str
    stores: Mapping[str, Endpoint] = field(default_factory=dict)
    period: tuple[datetime, datetime] | None = None
    hours: tuple[int, ...] | None = None
    # Indexes of tables known to be large (tables never shrink). Shared with derived instances.
    _large: dict[str, _HourIndex] = field(default_factory=dict, repr=False)

    def during(self, start: datetime, end: datetime) -> "Inputs":
        """Return a copy restricted to an inclusive range of request times."""
        return replace(self, period=(start, end), hours=None)

    def around(self, requests_df: DataFrame) -> "Inputs":
        """Return a copy restricted to the requests' hours. A late request adds only its hour."""
        time = col("request_time")
        hour_bounds = (
            requests_df.groupBy(epoch_hours(time))
            .agg(F.min(time), F.max(time))
            .collect()
        )
        hours, min_times, max_times = (
            zip(*hour_bounds) if hour_bounds else ((), [EPOCH], [EPOCH])
        )
        return replace(self, period=(min(min_times), max(max_times)), hours=hours)

    def dates(self) -> set[date]:
        """Return the dates of the hours selected by ``around``."""
        return {(EPOCH + timedelta(hours=hour)).date() for hour in self.hours}

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.stores or Folder(self.spark, self.path(name)).exists()

    def path(self, name: str) -> str:
        """Return a table's path in the input directory."""
        parquet_path = f"{self.data_dir}/{name}.parquet"
        append_path = f"{self.data_dir}/{name}"
        found = (
            path
            for path in (parquet_path, append_path)
            if Folder(self.spark, path).exists()
        )
        return next(found, parquet_path)

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table's rows within the period, optionally filtered by ``predicate``.

        Spark cannot skip Parquet row groups on a ``timestamp_ntz`` column, but it can on the ID,
        which correlates closely with time. For a large table, a narrow scan therefore finds the
        matching ID range first, so payloads outside it are never read. When filtering by hour, that
        scan is cached as an index for the next batch. Request date partitions are also pruned.
        """
        schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        source = self.stores.get(name) or Endpoint("parquet", {"path": self.path(name)})
        df = self.spark.read.load(format=source.format, schema=schema, **source.options)
        unfiltered_df = df
        is_partitioned = BY_REQUEST_DATE.name in df.columns
        has_time_filter = self.period is not None and "request_time" in schema.names
        if has_time_filter:
            df = df.where(self._is_wanted(is_partitioned))
        if predicate is not None:
            df = df.where(predicate)
        if (
            df is not unfiltered_df
            and name not in self.stores
            and self._fills_all_cores(name)
        ):
            if has_time_filter and self.hours is not None and not is_partitioned:
                df = df.where(self._large[name].holding(unfiltered_df, self.hours))
            else:
                row_id = col(schema.names[0])
                df = df.where(
                    row_id.between(*df.agg(F.min(row_id), F.max(row_id)).first())
                )
        return df.select(*schema.names)

    def read_for_parsing(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Like ``read``, but for a table whose payloads will be parsed or exploded.

        Payloads compress so well that a table too small for Spark to split can still take seconds
        to process. Only such tables are repartitioned across all cores first. Larger tables are
        parsed in the scan stage, so only the much smaller result is shuffled.
        """
        df = self.read(name, predicate)
        if name in self.stores or self._fills_all_cores(name):
            return df
        partition_cols = ["message_id"] if name == "topic_messages" else REQUEST_KEY
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )

    def raw_documents(self) -> dict[str, DataFrame]:
        """Return the stored raw documents, keyed by feed."""
        return {feed: self.read_for_parsing(f"raw_{feed}") for feed in FEEDS}

    def usual_traffic(self, model: Model = CORE_MODEL) -> WeeklyTrafficProfile:
        """Expand the shared traffic profile to a full week using the model's rest days."""
        if model.profile_path:
            return usual_traffic(
                read_profile_file(self.spark, model.profile_path), model.rest_days
            )
        return usual_traffic(self.read("traffic_profile"), model.rest_days)

    def _is_wanted(self, is_partitioned: bool) -> Column:
        time = col("request_time")
        partition_col = col(BY_REQUEST_DATE.name)
        time_filter = time.between(*map(time_literal, self.period))
        if self.hours is None:
            partition_filter = partition_col.between(
                *(bound.date() for bound in self.period)
            )
        else:
            time_filter &= array_contains(
                literal_array(self.hours, "bigint"), epoch_hours(time)
            )
            partition_filter = partition_col.isin(*self.dates())
        return time_filter & partition_filter if is_partitioned else time_filter

    def _fills_all_cores(self, name: str) -> bool:
        min_bytes = self.spark.sparkContext.defaultParallelism * _SMALLEST_SPLIT_BYTES
        if (
            name not in self._large
            and Folder(self.spark, self.path(name)).size() >= min_bytes
        ):
            self._large[name] = _HourIndex()
        return name in self._large
