"""Exact nearest-neighbour search using a block matrix join on int8-quantised vectors.

Each tile multiplies the codes of a query block by those of a vector block. By the triangle
inequality, the true distance differs from the quantised distance by at most the sum of the two
quantisation errors. Only pairs that these bounds cannot prune are rescored in double precision, so
quantisation saves work without losing recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from aqcast.llm.batches import pack_binary, unpack_binary
from aqcast.llm.sharing import count_required_blocks, stored
from aqcast.llm.tiles import Hits, search_tiles

BLOCK_VALUES = 2**19

_BLOCK_SCHEMA = "ids binary, vectors binary, codes binary, scales binary, errors binary"
_MAX_QUANTISED_CODE = 127
# Number of pairs whose bounds are computed at once; small enough to fit in the CPU cache.
_PAIRS_PER_BATCH = 2**17
# Fraction of the vector's norm added to each error, to cover rounding in the bounds themselves.
_ROUNDING_MARGIN = 1e-6


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the k nearest vectors to each query as (query_id, rank, vec_id, score).

    The score is the double-precision Euclidean distance between the original vectors, and ties go
    to the smaller id. Vectors that are null, all zero, missing an id, or contain a null or
    non-finite value are skipped. Vectors of different dimensions are never compared. A query with
    fewer than k candidates returns all of them. Queries are deduplicated, but candidates are not.
    Other columns are ignored, and the result is empty if either input is empty. Each block holds at
    most ``block_values`` values, or a single vector if that vector is longer.
    """
    queries_df = stored(
        _filter_valid_vectors(queries_df, id_column, vector_column).distinct()
    )
    n_blocks = count_required_blocks(queries_df, size("vector"), block_values)
    query_blocks_df = _build_blocks(queries_df.repartition(n_blocks), block_values)
    blocks_df = _build_blocks(
        _filter_valid_vectors(vectors_df, id_column, vector_column), block_values
    )
    blocks_df = stored(
        blocks_df, rows_per_file=max(1, 16 * BLOCK_VALUES // block_values)
    )

    def search_tile(
        block: pa.StructArray, query_block: pa.StructArray
    ) -> Iterator[Hits]:
        return _nearest_in_tile(
            _Block.of(block), _Block.of(query_block), k, exclude_own_id
        )

    hits_df = search_tiles(blocks_df, stored(query_blocks_df), search_tile, k)
    return hits_df.toDF("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    )
    return typed_df.toDF("id", "vector").where(
        col("id").isNotNull() & (size("vector") > 0)
    )


def _build_blocks(df: DataFrame, block_values: int) -> DataFrame:
    def quantise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                values = dim_batch["vector"].flatten().to_numpy(zero_copy_only=False)
                vectors = values.reshape(-1, dim)
                is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                ids = dim_batch["id"].to_numpy()[is_valid]
                vectors = vectors[is_valid]
                n_rows = max(1, block_values // dim)
                for start in range(0, len(ids), n_rows):
                    yield _quantise_block(
                        ids[start : start + n_rows], vectors[start : start + n_rows]
                    )

    return df.mapInArrow(quantise_partition, _BLOCK_SCHEMA)


def _quantise_block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Quantise one block. Scales are per vector, so an outlier costs other vectors no precision."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * _MAX_QUANTISED_CODE
    codes = np.rint(scaled)
    scales = max_abs / _MAX_QUANTISED_CODE
    errors = np.linalg.norm(scaled - codes, axis=1)
    errors += _ROUNDING_MARGIN * np.linalg.norm(scaled, axis=1)
    return pa.record_batch(
        {
            "ids": pack_binary(ids),
            "vectors": pack_binary(vectors),
            "codes": pack_binary(codes.astype(np.int8)),
            "scales": pack_binary(scales),
            "errors": pack_binary(errors * scales),
        }
    )


@dataclass(frozen=True)
class _Block:
    """A deserialised block. Codes are upcast to a float type in which dot products are exact."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, row: pa.StructArray) -> "_Block":
        ids = unpack_binary(row.field("ids"), np.int64)[0]
        vectors, scales, errors = (
            unpack_binary(row.field(name), np.float64)[0]
            for name in ("vectors", "scales", "errors")
        )
        codes = unpack_binary(row.field("codes"), np.int8)[0].reshape(len(ids), -1)
        fits_float32 = codes.shape[1] * _MAX_QUANTISED_CODE**2 < 2**24
        codes = codes.astype(np.float32 if fits_float32 else np.float64)
        squared_norms = np.square(codes).sum(axis=1) * np.square(scales)
        return cls(
            ids, vectors.reshape(codes.shape), codes, scales, errors, squared_norms
        )


def _nearest_in_tile(
    block: _Block, queries: _Block, k: int, exclude_own_id: bool
) -> Iterator[Hits]:
    if block.vectors.shape[1] != queries.vectors.shape[1]:
        return
    batch_size = max(1, _PAIRS_PER_BATCH // len(block.ids))
    for start in range(0, len(queries.ids), batch_size):
        rows = slice(start, start + batch_size)
        is_excluded = (queries.ids[rows, None] == block.ids) & exclude_own_id
        candidate_masks = _prune_by_distance_bounds(
            block, queries, rows, is_excluded, k
        )
        for query_id, vector, mask in zip(
            queries.ids[rows], queries.vectors[rows], candidate_masks
        ):
            ids = block.ids[mask]
            diffs = block.vectors[mask] - vector
            distances = np.sqrt(np.square(diffs).cumsum(axis=1)[:, -1])
            top_k = np.lexsort((ids, distances))[:k]
            yield query_id, ids[top_k], distances[top_k]


def _prune_by_distance_bounds(
    block: _Block, queries: _Block, rows: slice, is_excluded: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of pairs whose lower bound is at most the query's k-th smallest upper bound."""
    dot_products = (
        (queries.codes[rows] @ block.codes.T)
        * block.scales
        * queries.scales[rows, None]
    )
    squared_distances = (
        queries.squared_norms[rows, None] + block.squared_norms - 2 * dot_products
    )
    approx_distances = np.sqrt(np.maximum(squared_distances, 0))
    max_errors = queries.errors[rows, None] + block.errors
    is_unbounded = ~np.isfinite(squared_distances)
    upper_bounds = np.where(
        is_excluded | is_unbounded, np.inf, approx_distances + max_errors
    )
    kth = min(k, len(block.ids)) - 1
    threshold = np.partition(upper_bounds, kth, axis=1)[:, kth, None]
    return ((approx_distances - max_errors <= threshold) | is_unbounded) & ~is_excluded
