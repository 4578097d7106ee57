"""Tiled top-k search over every pair of a data block and a query block."""

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, struct

from aqcast.llm.batches import iter_with_memory_release

# (query id, row ids, costs) for a query's top matches in one block. Lower costs are better.
Hits = tuple[int, np.ndarray, np.ndarray]

_HITS_SCHEMA = "query_id long, ids array<long>, costs array<double>"
_HITS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "costs": pa.list_(pa.float64()),
    }
)


def _to_record_batches(hits: Iterable[Hits]) -> Iterator[pa.RecordBatch]:
    for rows in batched(hits, 4096):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], _HITS_ARROW_SCHEMA
        )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Hits]:
    """Merge each query's hits from any number of blocks by streaming them through a size-k heap."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for query_id, group in groupby(rows, itemgetter(0)):
        if top_k := heapq.nsmallest(
            k, (hit for _, ids, costs in group for hit in zip(costs, ids))
        ):
            costs, ids = zip(*top_k)
            yield query_id, ids, costs


def search_tiles(
    blocks: DataFrame,
    query_blocks: DataFrame,
    search_func: Callable[[pa.StructArray, pa.StructArray], Iterable[Hits]],
    k: int,
) -> DataFrame:
    """Return each query's top-k rows as (query_id, rank, id, cost), breaking ties by smaller id.

    Both inputs are materialized tables with one bounded-size block per row. A *tile* pairs a data
    block with a query block, each passed to ``search_func`` as a single-element struct array. Tasks
    read their tiles directly from the two tables, so neither side is broadcast or shuffled. Only
    the top k hits per query and tile are shuffled.
    """

    def search_partition(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles:
            for row_index in iter_with_memory_release(range(len(batch))):
                yield from _to_record_batches(
                    search_func(*batch.slice(row_index, 1).columns)
                )

    query_side = query_blocks.select(struct("*").alias("queries")).hint(
        "shuffle_replicate_nl"
    )
    return (
        blocks.select(struct("*").alias("block"))
        .crossJoin(query_side)
        .mapInArrow(search_partition, _HITS_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _to_record_batches(_merge_top_k(batches, k)), _HITS_SCHEMA
        )
        .select("query_id", posexplode(arrays_zip("ids", "costs")))
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            col("col.ids").alias("id"),
            col("col.costs").alias("cost"),
        )
    )
