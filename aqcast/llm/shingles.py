"""Per-document word shingle sets, with document frequencies for rarest-first ordering.

A corpus has about as many shingles as words, too many to aggregate as individual rows. Instead,
documents are hash-partitioned into blocks, and each block's shingle counts are pre-aggregated,
packed and shuffled to hash buckets. Each bucket returns the frequencies of shingles that occur more
than once. This avoids skew: even a shingle in a third of all documents costs one entry per block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, pmod, xxhash64

from aqcast.llm.batches import (
    unique_counts,
    strings_to_bytes,
    pack_binary,
    iter_chunk_slices,
    release_memory,
    unpack_binary,
)
from aqcast.llm.sharing import count_required_blocks
from aqcast.llm.words import HASH_MULTIPLIER, hash_words, split_runs, translate_bytes
from aqcast.operators.keyed import get_shuffle_partitions

# (document id, distinct shingle hashes in ascending order, document frequency of each shingle)
ShingleSet = tuple[int, np.ndarray, np.ndarray]

_BLOCK_BYTES = 8 * 2**20
# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 200
_LOWERCASE_TABLE = bytes(range(256)).lower()
_IS_WORD_BYTE = bytes(not bytes([code]).isspace() for code in range(256))
_COUNTS_SCHEMA = "block long, bucket long, fingerprints binary, counts binary"


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``n_words`` words has a single shingle, and a text without words has none.
    """
    release_memory()
    for row_slice in iter_chunk_slices(texts):
        data, offsets = strings_to_bytes(texts[row_slice])
        data = translate_bytes(data, _LOWERCASE_TABLE)
        words, offsets = split_runs(data, offsets, translate_bytes(data, _IS_WORD_BYTE))
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        rolling_hashes = words = hash_words(words)
        for _ in range(1, n_words):
            prev_hashes = np.roll(rolling_hashes, 1)
            prev_hashes[text_starts] = 0
            rolling_hashes = (
                prev_hashes ^ prev_hashes >> np.uint64(32)
            ) * HASH_MULTIPLIER + words
        for start, stop in pairwise(offsets.tolist()):
            yield unique_counts(
                rolling_hashes[max(start, min(start + n_words, stop) - 1) : stop]
            )[0]


def map_shingle_sets(
    texts: DataFrame,
    n_words: int,
    func: Callable[[Iterable[ShingleSet]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the shingle sets of each block of (id, text) rows.

    Shingles are counted by bucket and 32-bit fingerprint. A rare collision overestimates a
    frequency, consistently across documents; frequencies are never underestimated.
    """
    n_buckets = count_required_blocks(
        texts, octet_length("text") + _ROW_BYTES, _BLOCK_BYTES
    )
    n_blocks = max(n_buckets, get_shuffle_partitions(texts))
    blocks = texts.withColumn("block", pmod(xxhash64("id", "text"), n_blocks)).groupBy(
        "block"
    )

    def to_keys(shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket and fingerprint into one 64-bit key."""
        high = shingles >> np.uint64(32)
        low = shingles & np.uint64(2**32 - 1)
        return (
            high * np.uint64(n_buckets) >> np.uint64(32) << np.uint64(32) | low
        ).view(np.int64)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        doc_shingles = shingle_sets(block["text"].combine_chunks(), n_words)
        keys, counts = unique_counts(to_keys(np.concatenate(list(doc_shingles))))
        buckets = unique_counts(keys >> 32)[0]
        offsets = np.append(np.searchsorted(keys, buckets << 32), len(keys))
        return pa.table(
            {
                "block": np.full(len(buckets), block["block"][0].as_py()),
                "bucket": buckets,
                "fingerprints": pack_binary(keys.astype(np.uint32), offsets),
                "counts": pack_binary(counts.astype(np.float32), offsets),
            }
        )

    def apply_to_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shared_counts = shared_counts.sort_by("bucket")
        fingerprints, offsets = unpack_binary(shared_counts["fingerprints"], np.uint32)
        buckets = np.repeat(shared_counts["bucket"].to_numpy(), np.diff(offsets))
        shared_keys = np.append(buckets << 32 | fingerprints, np.iinfo(np.int64).max)
        totals = np.append(unpack_binary(shared_counts["counts"], np.float32)[0], 0)

        def get_frequencies(shingles: np.ndarray) -> np.ndarray:
            keys = to_keys(shingles)
            positions = shared_keys.searchsorted(keys)
            return np.where(shared_keys[positions] == keys, totals[positions], 1)

        docs = zip(
            block["id"].to_pylist(),
            shingle_sets(block["text"].combine_chunks(), n_words),
        )
        return func(
            (doc_id, shingles, get_frequencies(shingles)) for doc_id, shingles in docs
        )

    counts = blocks.applyInArrow(count_block_shingles, _COUNTS_SCHEMA)
    shared_counts = counts.groupBy("bucket").applyInArrow(
        _find_shared_shingles, _COUNTS_SCHEMA
    )
    return blocks.cogroup(shared_counts.groupBy("block")).applyInArrow(
        apply_to_block, schema
    )


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return each block's shingles with a total above one."""
    release_memory()
    fingerprints, offsets = unpack_binary(bucket["fingerprints"], np.uint32)
    group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    totals = np.bincount(group_ids, unpack_binary(bucket["counts"], np.float32)[0])[
        group_ids
    ]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "fingerprints": pack_binary(fingerprints[shared_indices], offsets),
        "counts": pack_binary(totals[shared_indices].astype(np.float32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
