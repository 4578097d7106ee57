"""Vectorized word splitting and hashing for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aqcast.llm.batches import sizes_to_offsets, bytes_to_strings

SPACE, WORD, SYMBOL = 0, 1, 2

# An odd 64-bit constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    return WORD if unicodedata.category(character)[0] in "LMN" else SYMBOL


_ASCII_KINDS = bytes(_classify_char(chr(code)) for code in range(128)).ljust(256, b"\0")


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Letters, marks and numbers are WORD."""
    char_classes = translate_bytes(data, _ASCII_KINDS)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = data[non_ascii_indices].tobytes().decode().encode("utf-32-le")
    dict_array = pc.dictionary_encode(np.frombuffer(code_points, "<u4"))
    distinct_chars = list(map(chr, dict_array.dictionary.to_pylist()))
    indices = dict_array.indices.to_numpy()
    class_lookup = np.array(
        [_classify_char(character) for character in distinct_chars], np.uint8
    )
    byte_lengths = np.array(
        [len(character.encode()) for character in distinct_chars], np.int64
    )
    char_classes[non_ascii_indices] = np.repeat(
        class_lookup[indices], byte_lengths[indices]
    )
    return char_classes


def split_runs(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal runs of same-class bytes, excluding class 0, and each text's offsets."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(char_classes[boundaries[:-1]])
    starts = boundaries[run_indices]
    runs = bytes_to_strings(
        np.compress(char_classes != 0, data),
        sizes_to_offsets(boundaries[run_indices + 1] - starts),
    )
    return runs, np.searchsorted(starts, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, hashing each distinct word only once."""
    dict_array = pc.dictionary_encode(words)
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[dict_array.indices.to_numpy()]
