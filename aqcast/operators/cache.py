"""Replay requests through the per-city forecast cache.

A city's cache holds its latest forecast. A request less than ``max_age`` away from it is a hit.
A miss computes a new forecast, which replaces the cached one if it is newer. Each cache *entry*
therefore determines its successor: the first request to arrive that can be forecast and is at
least ``max_age`` later. Window functions cannot express this chain, and a hot city is too large to
scan in one task, so the chain is computed with one of two exact algorithms:

* A city with at most ``scan_limit`` candidates is collected into one array and scanned.
* For a larger city, every candidate is linked to its successor and the links are traversed by
  pointer doubling: each iteration of distributed joins doubles the known length of every chain.

Entries are at least ``max_age`` apart, so requests are matched to them with an equi-join on time
buckets.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from aqcast.functions.arrays import fold_array_in_chunks
from aqcast.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    micros_between,
)
from aqcast.operators.cities import is_well_formed
from aqcast.operators.forecasts import latest_per_city
from aqcast.operators.keyed import join_by_city, keep_first_per_key, union_by_name
from aqcast.operators.ordering import with_preceding_max, with_position
from aqcast.sources.folders import checkpointed
from aqcast.sources.schemas import REQUEST_KEY
from aqcast.sources.topics import OUTPUT, STARTER

SCAN_LIMIT = 1_000_000
REJECTED = "rejected"

_CACHE_KEYS = ["id_location", "max_age"]


def source_age_micros() -> Column:
    """Return the microseconds from ``source_request_time`` to ``request_time``."""
    return micros_between(col("source_request_time"), col("request_time"))


def is_fresh(age_micros: Column, max_age: timedelta) -> Column:
    """Return whether a forecast's absolute age is below ``max_age``; false for a null age."""
    return (F.abs(age_micros) < to_micros(max_age)).eqNullSafe(True)


def route_requests(
    requests: DataFrame, stored_forecasts: DataFrame, max_age: timedelta
) -> DataFrame:
    """Route each request by checking it against only the latest stored forecast for its city.

    ``route`` is the request's destination topic, or ``rejected``. Cache hits also get the stored
    forecast's id, request time and age.
    """
    latest_forecasts = latest_per_city(
        stored_forecasts.select("doc_id", *REQUEST_KEY)
    ).select(
        "id_location",
        col("doc_id").alias("source_doc_id"),
        col("request_time").alias("source_request_time"),
    )
    route = (
        when(~is_well_formed(), REJECTED)
        .when(is_fresh(col("age_micros"), max_age), OUTPUT)
        .otherwise(STARTER)
    )
    source_columns = [
        when(route == OUTPUT, col(name)).alias(name)
        for name in ("source_doc_id", "source_request_time", "age_micros")
    ]
    return (
        join_by_city(requests, latest_forecasts, "request_id")
        .withColumn("age_micros", source_age_micros())
        .select("request_id", *REQUEST_KEY, route.alias("route"), *source_columns)
    )


def replay_cache(
    requests: DataFrame,
    max_age: timedelta | Column,
    arrival_order: Column | None = None,
    can_forecast: Column | bool = True,
    scan_limit: int = SCAN_LIMIT,
) -> DataFrame:
    """Add ``hit`` and ``source_request_time``, the time of the request whose forecast is served.

    On a miss, the source is the request itself, or null if it cannot be forecast.

    Args:
        requests: Rows with ``id_location`` and ``request_time``.
        max_age: The cache TTL. A column of microseconds replays a separate cache per value.
        arrival_order: A numeric sort key, unique among a city's requests. Defaults to the request
            time, which must then be unique within each city.
        can_forecast: Whether a miss produces a forecast.
        scan_limit: Maximum number of one city's requests that a single task may hold.
    """
    if isinstance(max_age, timedelta):
        if max_age <= timedelta(0):
            raise ValueError(f"max_age must be positive, not {max_age}")
        max_age = lit(to_micros(max_age))
    request_micros = epoch_micros(col("request_time"))
    prepared_requests = checkpointed(
        requests.withColumns(
            {
                "max_age": max_age.cast("bigint"),
                "at": request_micros,
                "arrival": request_micros if arrival_order is None else arrival_order,
                "can_forecast": lit(can_forecast),
            }
        )
    )
    candidates = prepared_requests.where("can_forecast").select(
        *_CACHE_KEYS, "arrival", "at"
    )
    is_hit = col("entry_at").isNotNull()
    source_time = coalesce(
        from_epoch_micros(col("entry_at")),
        when(col("can_forecast"), col("request_time")),
    )
    return _with_cache_entry(
        prepared_requests, _find_cache_entries(candidates, scan_limit)
    ).select(
        *requests.columns, is_hit.alias("hit"), source_time.alias("source_request_time")
    )


def _find_cache_entries(candidates: DataFrame, scan_limit: int) -> DataFrame:
    hot_keys = candidates.groupBy(*_CACHE_KEYS).count().where(col("count") > scan_limit)
    if hot_keys.isEmpty():
        return _find_entries_by_scan(candidates)
    # Safe to broadcast: there is at most one hot key per ``scan_limit`` requests.
    hot_keys = broadcast(checkpointed(hot_keys))
    return _find_entries_by_scan(
        candidates.join(hot_keys, _CACHE_KEYS, "left_anti")
    ).unionByName(
        _find_entries_by_doubling(candidates.join(hot_keys, _CACHE_KEYS, "left_semi"))
    )


def _find_entries_by_scan(candidates: DataFrame) -> DataFrame:
    def append_if_expired(entries: Column, candidate: Column) -> Column:
        is_expired = candidate["at"] >= element_at(entries, -1)["at"] + col("max_age")
        return when(is_expired, array_append(entries, candidate)).otherwise(entries)

    queue = col("queue")
    return (
        candidates.groupBy(*_CACHE_KEYS)
        .agg(sort_array(collect_list(struct("arrival", "at"))).alias("queue"))
        .select(
            *_CACHE_KEYS,
            inline(
                fold_array_in_chunks(queue, queue[0], append_if_expired, chunk_size=256)
            ),
        )
    )


def _build_successor_links(candidates: DataFrame) -> DataFrame:
    """Link each candidate time ``at`` to ``target``, the candidate that would be the next entry.

    Computes a running minimum of ``arrival`` in descending time order and reads it at each
    candidate's expiry. Timestamps are doubled so that an expiry can sort between two consecutive
    microseconds.
    """
    candidate_events = candidates.select(
        *_CACHE_KEYS,
        (2 * col("at")).alias("moment"),
        struct(bitwise_not("arrival").alias("earliness"), "at").alias("offer"),
    )
    just_before_expiry = 2 * (col("at") + col("max_age")) - 1
    expiry_events = candidates.select(
        *_CACHE_KEYS, just_before_expiry.alias("moment"), "at"
    )
    events_desc = with_position(
        union_by_name(candidate_events, expiry_events), -col("moment")
    )
    target = struct(bitwise_not("best.earliness").alias("arrival"), "best.at")
    return (
        with_preceding_max(events_desc, _CACHE_KEYS, col("offer"), "best")
        .where(col("at").isNotNull() & col("best").isNotNull())
        .select(*_CACHE_KEYS, "at", target.alias("target"))
    )


def _find_entries_by_doubling(candidates: DataFrame) -> DataFrame:
    node_key = [*_CACHE_KEYS, "at"]
    candidates = checkpointed(
        candidates.groupBy(*node_key).agg(F.min("arrival").alias("arrival"))
    )
    entries = checkpointed(keep_first_per_key(candidates, _CACHE_KEYS, ["arrival"]))
    links = checkpointed(_build_successor_links(candidates))
    while True:
        new_entries = checkpointed(
            entries.join(links, node_key).select(*_CACHE_KEYS, "target.*")
        )
        if new_entries.isEmpty():
            return entries
        entries = entries.unionByName(new_entries)
        # Prune links: only link targets can become entries, and that set shrinks as chains merge.
        active_nodes = union_by_name(
            entries.select(*node_key), links.select(*_CACHE_KEYS, "target.at")
        ).distinct()
        links = links.join(active_nodes, node_key, "left_semi")
        first_hops = links.select(*_CACHE_KEYS, col("at").alias("origin"), "target.at")
        links = checkpointed(
            first_hops.join(links, node_key).select(
                *_CACHE_KEYS, col("origin").alias("at"), "target"
            )
        )


def _with_cache_entry(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``entry_at``, the time of the entry cached when the request arrived; null on a miss."""
    bucket = expr("(at - pmod(at, max_age)) div max_age")
    window = Window.partitionBy(*_CACHE_KEYS).orderBy("at")
    bucketed_entries = entries.select(
        col("id_location").alias("entry_city"),
        col("max_age").alias("entry_max_age"),
        col("at").alias("entry_at"),
        col("arrival").alias("entered"),
        lead("arrival").over(window).alias("replaced"),
        sequence(bucket - 1, bucket + 1).alias("bucket"),
    ).withColumn("bucket", explode("bucket"))
    join_conditions = [
        col("id_location") == col("entry_city"),
        col("max_age") == col("entry_max_age"),
        bucket == col("bucket"),
        F.abs(col("at") - col("entry_at")) < col("max_age"),
        col("arrival") > col("entered"),
        col("replaced").isNull() | (col("arrival") < col("replaced")),
    ]
    return requests.join(bucketed_entries, join_conditions, "left")
