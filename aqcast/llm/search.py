"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so document text is never shuffled. Each shard is
searched with block-max WAND using corpus-wide statistics, so per-shard scores are final and
merging the per-shard hits gives exact results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from aqcast.llm.batches import (
    sanitize_text,
    sizes_to_offsets,
    unique_counts,
    strings_to_bytes,
    pack_binary,
    iter_chunk_slices,
    iter_with_memory_release,
    unpack_binary,
)
from aqcast.llm.sharing import count_required_blocks, stored
from aqcast.llm.tiles import Hits, search_tiles
from aqcast.llm.wand import BlockMaxWand
from aqcast.llm.words import WORD, classify_bytes, split_runs

SHARD_BYTES = 28 * 2**20

# Postings are sorted by term, then document; ``list_sizes`` holds each term's posting list length.
_SHARD_SCHEMA = """
    ids binary, lengths binary, terms array<binary>, list_sizes array<int>,
    documents binary, counts binary, n_documents long, n_words long
"""
# Per-document overhead in a shard, excluding the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class SearchIndex:
    """A materialized table with one row per shard, plus corpus-wide statistics."""

    shards: DataFrame
    n_documents: int
    mean_length: float

    @classmethod
    def of(cls, shards: DataFrame) -> "SearchIndex":
        """Create an index from existing shards, which may come from several builds."""
        n_documents, n_words = shards.agg(
            F.sum("n_documents"), F.sum("n_words")
        ).first()
        return cls(shards, n_documents or 0, n_words / n_documents if n_words else 1.0)

    def document_frequencies(self) -> DataFrame:
        """Return the corpus-wide document frequency of each term."""
        return (
            self.shards.select(inline(arrays_zip("terms", "list_sizes")))
            .groupBy(col("terms").alias("term"))
            .agg(F.sum("list_sizes").alias("frequency"))
        )


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build a full-text inverted index with about ``shard_bytes`` of text per shard.

    Terms are lower-cased runs of letters, marks and numbers. A text without terms counts as a
    document but never matches. Rows with a null id are dropped, and duplicate rows are kept.
    Null text is treated as empty, other columns are ignored, and empty input gives an empty index.
    """
    shards = _build_shards(_texts(documents, id_column, text_column), shard_bytes)
    return SearchIndex.of(
        stored(shards, rows_per_file=max(1, 2 * SHARD_BYTES // shard_bytes))
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = SHARD_BYTES // 2,
) -> DataFrame:
    """Return the top-k documents for each query as (query_id, rank, doc_id, score).

    Each query is a full text whose terms are weighted by term frequency. A term's IDF is
    ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six decimals, and ties go to the
    smaller id. Only documents that share a term with the query are returned. A query with no terms
    or a null id yields no rows, as does an empty index. Queries with the same id share one ranking.
    """
    queries = stored(_texts(queries, id_column, text_column).distinct())
    n_blocks = count_required_blocks(
        queries, octet_length("text") + _ROW_BYTES, block_bytes
    )
    query_blocks = _build_shards(queries.repartition(n_blocks), 2 * block_bytes)
    query_blocks = stored(
        query_blocks.withColumn("block_no", monotonically_increasing_id())
    )
    mean_length = index.mean_length

    def search_shard(shard: pa.StructArray, block: pa.StructArray) -> Iterator[Hits]:
        searcher = _build_searcher(shard, mean_length, k1, b)
        for query_id, terms, weights in _iter_weighted_queries(
            block, shard.field("terms").flatten()
        ):
            ids, scores = searcher.top(terms, weights, k)
            yield query_id, ids, -scores

    hits = search_tiles(
        index.shards, stored(_with_idf(query_blocks, index)), search_shard, k
    )
    return hits.select(
        "query_id", "rank", col("id").alias("doc_id"), (-col("cost")).alias("score")
    )


def _texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = df.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    return texts.where(col("id").isNotNull())


def _build_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_bytes = [], 0
        for batch in iter_with_memory_release(batches):
            for row_slice in iter_chunk_slices(batch["text"], shard_bytes // 32):
                data, offsets = strings_to_bytes(
                    pc.utf8_lower(batch["text"][row_slice])
                )
                words, offsets = split_runs(data, offsets, classify_bytes(data) == WORD)
                ids = batch["id"][row_slice].to_numpy().copy()
                chunks.append((ids, np.diff(offsets), pc.dictionary_encode(words)))
                n_bytes += len(data) + _ROW_BYTES * len(ids)
                if n_bytes >= shard_bytes:
                    yield _build_inverted_shard(*zip(*chunks))
                    chunks, n_bytes = [], 0
        if chunks:
            yield _build_inverted_shard(*zip(*chunks))

    return texts.mapInArrow(index_partition, _SHARD_SCHEMA)


def _build_inverted_shard(
    ids: tuple[np.ndarray, ...],
    lengths: tuple[np.ndarray, ...],
    words: tuple[pa.Array, ...],
) -> pa.RecordBatch:
    """Build one shard, numbering documents longest first so impacts within a block are similar."""
    ids = np.concatenate(ids)
    lengths = np.concatenate(lengths)
    encoded_words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    order = np.argsort(-lengths, kind="stable")
    term_doc_keys = np.repeat(np.argsort(order), lengths)
    term_doc_keys += encoded_words.indices.to_numpy() * np.int64(len(ids))
    postings, counts = unique_counts(term_doc_keys)
    list_sizes = np.bincount(postings // len(ids)).astype(np.int32)
    return pa.record_batch(
        {
            "ids": pack_binary(ids[order]),
            "lengths": pack_binary(lengths[order].astype(np.int32)),
            "terms": pa.ListArray.from_arrays(
                [0, len(list_sizes)], encoded_words.dictionary
            ),
            "list_sizes": pa.ListArray.from_arrays([0, len(list_sizes)], list_sizes),
            "documents": _pack_smallest_dtype(postings % len(ids)),
            "counts": _pack_smallest_dtype(counts),
            "n_documents": [len(ids)],
            "n_words": [lengths.sum()],
        }
    )


def _pack_smallest_dtype(values: np.ndarray) -> pa.Array:
    """Pack values in the smallest unsigned dtype that fits. Readers infer it from byte length."""
    return pack_binary(values.astype(np.min_scalar_type(values.max(initial=0))))


def _with_idf(query_blocks: DataFrame, index: SearchIndex) -> DataFrame:
    """Add the corpus-wide IDF of each term to every query block.

    Terms are deduplicated within a block, so common terms do not skew the join.
    """
    doc_frequency = coalesce("frequency", lit(0))
    idf = log1p((index.n_documents - doc_frequency + 0.5) / (doc_frequency + 0.5))
    idf_by_block = (
        query_blocks.select("block_no", posexplode("terms").alias("term_no", "term"))
        .join(index.document_frequencies(), "term", "left")
        .groupBy("block_no")
        .agg(
            sort_array(collect_list(struct("term_no", idf.alias("idf")))).alias(
                "by_term"
            )
        )
        .select("block_no", "by_term.idf")
    )
    return query_blocks.join(idf_by_block.hint("merge"), "block_no")


def _unpack_postings(shard: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Return a shard's ids, posting list sizes, and each posting's document index and count."""
    list_sizes = shard.field("list_sizes").flatten().to_numpy()

    def unpack_field(name: str) -> np.ndarray:
        data, _ = strings_to_bytes(shard.field(name))
        return data.view(f"u{len(data) // list_sizes.sum()}") if len(data) else data

    ids, _ = unpack_binary(shard.field("ids"), np.int64)
    return ids, list_sizes, unpack_field("documents"), unpack_field("counts")


def _build_searcher(
    shard: pa.StructArray, mean_length: float, k1: float, b: float
) -> BlockMaxWand:
    ids, list_sizes, doc_indices, counts = _unpack_postings(shard)
    saturation = k1 * (
        1 - b + b * unpack_binary(shard.field("lengths"), np.int32)[0] / mean_length
    )
    impacts = counts * (k1 + 1.0) / (counts + saturation[doc_indices])
    return BlockMaxWand(ids, sizes_to_offsets(list_sizes), doc_indices, impacts)


def _iter_weighted_queries(
    block: pa.StructArray, vocabulary: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's id with the indices and weights of its terms found in ``vocabulary``."""
    ids, list_sizes, query_indices, counts = _unpack_postings(block)
    term_ids = (
        pc.index_in(block.field("terms").flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    terms = np.repeat(term_ids, list_sizes)
    weights = np.repeat(block.field("idf").flatten().to_numpy(), list_sizes) * counts
    by_query = np.flatnonzero(terms >= 0)
    by_query = by_query[np.argsort(query_indices[by_query], kind="stable")]
    offsets = sizes_to_offsets(np.bincount(query_indices[by_query], minlength=len(ids)))
    for query_id, (start, stop) in zip(ids, pairwise(offsets)):
        if start < stop:
            yield query_id, terms[by_query[start:stop]], weights[by_query[start:stop]]
