"""Linear-time byte-level BPE, by backtracking from the longest Aho-Corasick matches."""

import base64
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from aqcast.llm.batches import sanitize_text, make_text_udf
from aqcast.llm.merges import compute_merge_stages, is_compatible_pair
from aqcast.llm.sharing import broadcast_model
from aqcast.llm.word_cache import LOOKUP_BYTES, SPLIT_PATTERN, WordCache

_MAX_CACHED_PAIRS = 600_000
_DECODE_BATCH_ROWS = 256


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    documents: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the encoding of each row's full text, without special tokens.

    Each match of ``SPLIT_PATTERN`` is encoded independently. Null or empty text yields no ids.
    Merges of equal rank are applied leftmost first. Duplicate rows are preserved, and empty input
    gives empty output. Other columns pass through, but an existing ``token_ids`` is overwritten.
    """
    get_encoder = broadcast_model(
        documents.sparkSession, WordCache(BacktrackingEncoder(ranks).encode_words)
    )
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", LOOKUP_BYTES
    )
    return documents.withColumn("token_ids", encode_udf(sanitize_text(text_column)))


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each row's token ids.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    get_token_lookup = broadcast_model(df.sparkSession, _build_token_lookup(ranks))

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, get_token_lookup())

    ids = col(ids_column).cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids))


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Run ``encode_texts`` and ``decode_ids`` in one pass. If chained, Spark would encode twice."""
    cache = WordCache(BacktrackingEncoder(ranks).encode_words)
    get_model = broadcast_model(
        documents.sparkSession, (cache, _build_token_lookup(ranks))
    )
    output_columns = ["token_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, token_lookup = get_model()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_id_lists(ids, token_lookup)], output_columns
        )

    round_trip_udf = make_text_udf(
        encode_and_decode, "token_ids array<int>, decoded binary", LOOKUP_BYTES
    )
    result = round_trip_udf(sanitize_text(text_column))
    return documents.withColumns({name: result[name] for name in output_columns})


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array, with a trailing null sentinel for unknown ids."""
    tokens_by_id = dict(zip(ranks.values(), ranks))
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _decode_id_lists(id_lists: pa.ListArray, token_lookup: pa.Array) -> pa.Array:
    unknown_id = len(token_lookup) - 1
    decoded_batches = []
    for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
        batch = id_lists.slice(start, _DECODE_BATCH_ROWS)
        ids = batch.values[batch.offsets[0].as_py() : batch.offsets[-1].as_py()]
        ids = np.minimum(
            ids.fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        token_lists = pa.ListArray.from_arrays(
            offsets, token_lookup.take(ids), mask=batch.is_null()
        )
        decoded_batches.append(pc.binary_join(token_lists, b""))
    return pa.concat_arrays(decoded_batches)


class BacktrackingEncoder:
    """Finds the unique tokenisation whose adjacent tokens are all compatible, trying longest first.

    Bytes are stored as Latin-1 characters because the automaton matches strings. Such a tokenisation
    of a prefix is that prefix's BPE encoding, so the search visits each position at most once.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._stages = {}
        self._sizes = {}
        self._shorter = {}
        self._automaton = ahocorasick.Automaton()
        for token in sorted(self._ranks, key=len):
            if stages := compute_merge_stages(token, self._ranks):
                rank = self._ranks[token]
                prefix_ranks = (
                    self._ranks.get(token[:size])
                    for size in range(len(token) - 1, 0, -1)
                )
                self._shorter[rank] = next(
                    (p for p in prefix_ranks if p in self._stages), None
                )
                self._stages[rank], self._sizes[rank] = tuple(map(tuple, stages)), len(
                    token
                )
                self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._compatible = {}

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word into a list of token ids."""
        if len(self._compatible) > _MAX_CACHED_PAIRS:
            self._compatible.clear()
        return pa.array([self.encode(word) for word in words], pa.list_(pa.int32()))

    def encode(self, text: str) -> list[int]:
        """Encode one text into token ids."""
        ids = []
        for match in self._pattern.findall(text):
            piece = match.encode().decode("latin-1")
            ids += (
                [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
            )
        return ids

    def _backtrack(self, piece: str) -> list[int]:
        sizes = self._sizes
        longest_prefix = self._shorter
        pair_cache = self._compatible
        # Matches are ordered by end position, so each start position keeps its longest match.
        longest_match = {
            end - offset: rank for end, (offset, rank) in self._automaton.iter(piece)
        }
        ids, position, token = [], 0, longest_match[0]
        while True:
            is_compatible = True
            if (
                ids
                and (is_compatible := pair_cache.get(pair_key := ids[-1] << 32 | token))
                is None
            ):
                left = self._stages[ids[-1]]
                right = self._stages[token]
                is_compatible = pair_cache[pair_key] = is_compatible_pair(
                    left, right, self._ranks
                )
            if is_compatible:
                ids.append(token)
                position += sizes[token]
                if position == len(piece):
                    return ids
                token = longest_match[position]
            else:
                while longest_prefix[token] is None:
                    token = ids.pop()
                    position -= sizes[token]
                token = longest_prefix[token]
