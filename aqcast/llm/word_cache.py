"""Word-level encoding cache for byte-level tokenizers that never merge across words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aqcast.llm.batches import (
    sizes_to_offsets,
    bytes_to_strings,
    strings_to_bytes,
    iter_chunk_slices,
    release_memory,
)
from aqcast.llm.words import SPACE, classify_bytes, translate_bytes

# The pre-tokenization regex that these tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each lookup rehashes all cached words, so use large batches to amortize the cost.
LOOKUP_BYTES = 8 * 2**20

_IS_WHITESPACE = bytes(code in b" \t\r\n" for code in range(256))
_IS_PUNCTUATION = bytes(code in b".,;:!?" for code in range(256))
_IS_ASCII_WORD = bytes(bytes([code]).isalnum() for code in range(256))


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Splits only where ``SPLIT_PATTERN`` would split regardless of context: at the start of a
    whitespace run, and between an ASCII letter or digit and a punctuation mark.
    """
    data, offsets = strings_to_bytes(texts)
    starts_space = translate_bytes(data, _IS_WHITESPACE)[1:] & (
        classify_bytes(data)[:-1] != SPACE
    )
    ends_word = (
        translate_bytes(data, _IS_PUNCTUATION)[1:]
        & translate_bytes(data, _IS_ASCII_WORD)[:-1]
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = starts_space | ends_word
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Encodes batches of texts, calling ``encode_words`` only for uncached words.

    When the cache exceeds ``max_words``, the newer half is evicted, because the words seen first
    tend to be the most frequent.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_words: int = 800_000,
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        n_cached = len(self._words)
        dict_array, offsets = self._numbered_words(texts)
        release_memory()
        new_words = dict_array.dictionary[n_cached:]
        new_ids = [
            self._encode_words(new_words[chunk].to_numpy(zero_copy_only=False).tolist())
            for chunk in iter_chunk_slices(new_words)
        ]
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(dict_array.indices[n_cached:])
        while (
            len(self._words) > self._max_words
            or self._words.nbytes > 32 * self._max_words
        ):
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _numbered_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Dictionary-encode the cached words, then the texts' words; also return text offsets."""
        words, chunk_offsets = zip(
            *(split_into_words(texts[chunk]) for chunk in iter_chunk_slices(texts))
        )
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, *words]))
        return dict_array, sizes_to_offsets(
            np.concatenate([np.diff(offsets) for offsets in chunk_offsets])
        )
