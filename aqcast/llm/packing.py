"""Packing of tokenised documents into training sequences with little padding.

``tokenise_into_pieces`` splits documents into pieces, ``pack_pieces`` assigns each piece a position
in a sequence, and ``assemble_sequences`` concatenates them. Token ids are stored as little-endian
uint32 values in binary columns, the format that training code memory-maps.
"""

import json
import math
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from aqcast.functions.arrays import literal_array
from aqcast.llm.batches import (
    sanitize_text,
    sizes_to_offsets,
    pack_binary,
    iter_chunk_slices,
    concat_ranges,
    iter_with_memory_release,
)
from aqcast.llm.packing_plan import Plan, plan_patterns
from aqcast.llm.sharing import broadcast_model, stored
from aqcast.llm.word_cache import LOOKUP_BYTES, WordCache, split_into_words
from aqcast.operators.keyed import get_shuffle_partitions

WINDOW = 1024

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"


def tokenise_into_pieces(
    documents_df: DataFrame,
    tokenizer_path: str | Path,
    window: int = WINDOW,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it into full windows and a remainder.

    Returns one row per piece with the document id, ``start``, ``length``, ``doc_tokens`` and
    ``ids``. A null or empty text gives one piece containing only ``eos_id``. Every row is
    processed, including duplicates and rows with a null id. The tokenizer is loaded from a
    ``tokenizers`` library file and adds no special tokens. Other columns are ignored, and empty
    input gives empty output.
    """
    get_encoder = broadcast_model(
        documents_df.sparkSession, _make_text_encoder(tokenizer_path)
    )
    texts_df = documents_df.select(
        id_column, sanitize_text(text_column).alias(text_column)
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_with_memory_release(
                iter_chunk_slices(batch[text_column], LOOKUP_BYTES)
            ):
                encoded = get_encoder()(batch[text_column][chunk])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                    _ID_TYPE
                )
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                n_pieces = -(-doc_lengths // window)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * window
                lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
                yield pa.record_batch(
                    {
                        id_column: batch[id_column][chunk].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": pack_binary(ids, sizes_to_offsets(lengths)),
                    }
                )

    return texts_df.mapInArrow(
        tokenise_partition,
        StructType([texts_df.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def pack_pieces(
    pieces_df: DataFrame, window: int = WINDOW, max_sizes: int = 512
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` there, leaving no gaps.

    A ``length`` outside 1 to ``window`` raises an error. For planning, lengths are rounded up into
    at most ``max_sizes`` size buckets, and only the bucket histogram is needed. Pieces then fill
    their bucket's slots in the plan in row-hash order, so the result does not depend on input
    order. Empty input gives empty output, and duplicate pieces each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.

    The ``ids`` column accounts for nearly all of a piece's bytes. Placements are computed without
    it and then joined back, so it is shuffled once and never sorted.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = stored(
        pieces_df.select(
            monotonically_increasing_id().alias("number"),
            xxhash64("*").alias("order"),
            struct("*").alias("piece"),
        )
    )
    metadata = struct(
        *(col("piece")[name].alias(name) for name in pieces_df.drop("ids").columns)
    )
    packed_df = _assign_placements(
        indexed_df.withColumn("piece", metadata), window, max_sizes
    )
    if "ids" in pieces_df.columns:
        placements_df = packed_df.select("number", "sequence_id", "offset")
        packed_df = indexed_df.join(placements_df.hint("shuffle_hash"), "number")
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens`` before padding, piece ``offsets`` and ``ids``.

    A sequence is padded to the window length unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, _ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(ids, padded_length * _ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def _assign_placements(pieces_df: DataFrame, window: int, max_sizes: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``piece`` and its ``order`` sort key."""
    bucket_width = math.ceil(window / max_sizes)
    n_buckets = window // bucket_width
    length = col("piece.length")
    bucket = when(
        length.between(1, window), least(ceil(length / bucket_width), lit(n_buckets))
    )
    bucketed_df = pieces_df.withColumn("size", bucket)
    bucket_counts = dict(bucketed_df.groupBy("size").count().collect())
    if None in bucket_counts:
        raise ValueError(f"every piece must have a length from 1 to {window}")
    histogram = np.array([bucket_counts.get(size, 0) for size in range(n_buckets + 1)])
    repeat_index = col("rank") - col("first_rank")
    sequence_window = Window.partitionBy("sequence_id").orderBy("place")
    return (
        _rank_within_size(bucketed_df, histogram)
        .join(
            broadcast(
                _build_pattern_slots(pieces_df.sparkSession, plan_patterns(histogram))
            ),
            "size",
        )
        .where((repeat_index >= 0) & (repeat_index < col("repeats")))
        .withColumn("sequence_id", col("first_sequence") + repeat_index)
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
    )


def _rank_within_size(bucketed_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its size bucket.

    Buckets can be heavily skewed: one size, such as the full window, may hold most pieces. Each
    bucket is therefore salted into partitions in proportion to its share of the rows, and only one
    count per partition is collected to the driver.
    """
    n_tasks = 4 * get_shuffle_partitions(bucketed_df)
    n_partitions = 1 + histogram * n_tasks // max(1, histogram.sum())

    def lookup(values: np.ndarray, index_column: str) -> Column:
        return get(
            literal_array(values.tolist(), "bigint"), col(index_column).cast("int")
        )

    salted_key = lookup(sizes_to_offsets(n_partitions), "size") + pmod(
        "order", lookup(n_partitions, "size")
    )
    bucketed_df = bucketed_df.withColumn("part", salted_key)
    counts = dict(bucketed_df.groupBy("part").count().collect())
    partition_offsets = sizes_to_offsets(
        [counts.get(key, 0) for key in range(n_partitions.sum())]
    )
    local_rank = (
        row_number().over(Window.partitionBy("part").orderBy("order", "piece")) - 1
    )
    global_rank = lookup(partition_offsets, "part") + local_rank
    return bucketed_df.withColumn(
        "rank", global_rank - lookup(sizes_to_offsets(histogram), "size")
    )


def _build_pattern_slots(spark: SparkSession, plan: Plan) -> DataFrame:
    """Return one row per pattern slot, mapping a size bucket's rank range to sequence ids."""
    rows, next_rank_by_size, n_sequences = [], {}, 0
    for pattern, repeats in plan:
        for slot, size in enumerate(pattern):
            rows.append(
                (size, next_rank_by_size.get(size, 0), repeats, n_sequences, slot)
            )
            next_rank_by_size[size] = next_rank_by_size.get(size, 0) + repeats
        n_sequences += repeats
    columns = list(np.array(rows, np.int64).reshape(-1, 5).T)
    column_names = ["size", "first_rank", "repeats", "first_sequence", "place"]
    return spark.createDataFrame(pa.table(columns, column_names))


def _make_text_encoder(path: str | Path) -> Callable[[pa.Array], pa.ListArray]:
    """Return a batch text encoder, which caches by word if that cannot change the token ids."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_words(words: list[str]) -> pa.ListArray:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = sizes_to_offsets(np.bincount(encoded.word_ids, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoded.ids, pa.int32())
        )

    return (
        WordCache(encode_words).encode
        if _supports_word_caching(tokenizer)
        else encode_texts
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = config["added_tokens"]
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        config["normalizer"] is None
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and len(split_into_words(added_texts)[0]) == len(added_tokens)
    )
