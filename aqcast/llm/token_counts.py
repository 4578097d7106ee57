"""Count tokens without materializing them, using a transducer and a parallel prefix scan.

Texts are split into fixed-length chunks, and processing is vectorized across all chunks of a batch,
so one long text is as fast as many short ones. A chunk's *state map* maps each possible entry state
to its exit state and emitted token count. Maps compose associatively, so a prefix scan gives the
exact cumulative count at the end of every chunk.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from aqcast.llm.batches import (
    sanitize_text,
    sizes_to_offsets,
    to_code_points,
    make_text_udf,
)
from aqcast.llm.sharing import broadcast_model
from aqcast.llm.transducer import END_OF_TEXT, START, CountingTransducer

_CHUNK_SYMBOLS = 128
_LOOKBACK_SYMBOLS = 16
_MAX_CHUNK_BYTES = 2**21
# SentencePiece's marker for a space, which it also prepends to every text.
_SPACE_MARKER = "▁"
# Synthetic text whose token counts differ under other model types or normalization rules.
_PROBE_TEXT = (
    "  Unquestionably   ﬁne,\tthe Ａntidisestablishment tokenisers\n\U0001faf6 1234 "
)


def compile_tokenizer(model_path: str | Path) -> CountingTransducer:
    """Compile a SentencePiece BPE model that uses byte fallback and no text normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    transducer = CountingTransducer(ranks)
    transducer.symbols[ord(" ")] = transducer.symbols[ord(_SPACE_MARKER)]
    probes = [_PROBE_TEXT[:size] for size in range(len(_PROBE_TEXT) + 1)]
    if scan_token_counts(transducer, pa.array(probes)).tolist() != [
        len(model.encode(p)) for p in probes
    ]:
        raise ValueError(
            f"{model_path} is no BPE model with byte fallback and unchanged texts"
        )
    return transducer


def count_tokens(
    documents: DataFrame, transducer: CountingTransducer, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each row's full text.

    BOS and EOS tokens are not counted, and special token names are treated as ordinary text.
    Null or empty text has 0 tokens. Duplicate rows are kept, and empty input gives empty output.
    Other columns pass through, but an existing ``n_tokens`` column is overwritten.
    """
    get_transducer = broadcast_model(documents.sparkSession, transducer)
    count_udf = make_text_udf(
        lambda texts: pa.array(scan_token_counts(get_transducer(), texts)),
        "long",
        _MAX_CHUNK_BYTES,
    )
    return documents.withColumn("n_tokens", count_udf(sanitize_text(text_column)))


def scan_token_counts(transducer: CountingTransducer, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text."""
    transducer.trim()
    chunks, offsets = _to_symbol_chunks(transducer, texts)
    cumulative_counts = _prefix_scan(*_build_state_maps(transducer, chunks))
    return np.diff(np.append(0, cumulative_counts)[offsets])


def _to_symbol_chunks(
    transducer: CountingTransducer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol matrix with one row per chunk, and the chunk offsets of each text.

    Each non-empty text is prefixed with a space. Every text is padded to a chunk boundary with at
    least one ``END_OF_TEXT``.
    """
    code_points, offsets = to_code_points(texts)
    sizes = np.diff(offsets)
    n_chunks = (sizes + 1) // _CHUNK_SYMBOLS + 1
    layout = np.column_stack(
        [np.ones_like(sizes), sizes, n_chunks * _CHUNK_SYMBOLS - sizes - 1]
    )
    is_character = np.repeat(np.tile([False, True, False], len(sizes)), layout.ravel())
    symbols = np.full(len(is_character), END_OF_TEXT, np.uint16)
    symbols[is_character] = transducer.symbols[code_points]
    offsets = sizes_to_offsets(n_chunks)
    symbols[offsets[:-1][sizes > 0] * _CHUNK_SYMBOLS] = transducer.symbols[
        ord(_SPACE_MARKER)
    ]
    return symbols.reshape(-1, _CHUNK_SYMBOLS), offsets


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map each chunk and entry state to the next chunk's entry slot and the emitted count.

    The state depends mostly on recent input, so the previous chunk's suffix almost always predicts
    the entry state. Maps are extended until each covers every exit state of the previous chunk.
    Long repetitive runs cycle through a few states, so new states are also tried speculatively on
    later chunks.
    """
    n_chunks, stride = len(chunks), 2**32
    predicted_states, _ = transducer.run(
        np.full(n_chunks - 1, START), chunks[:-1, -_LOOKBACK_SYMBOLS:]
    )
    # Each entry is encoded as chunk index * stride + state.
    pending = np.arange(n_chunks) * stride + np.append(START, predicted_states)
    entries, exits, counts = np.empty((3, 0), np.int64)
    lookahead = 1
    while len(pending):
        states, emitted = transducer.run(pending % stride, chunks[pending // stride])
        reached = (pending // stride + 1) * stride + states
        entries, exits, counts = np.hstack(
            [[entries, exits, counts], [pending, reached, emitted]]
        )
        missing = np.setdiff1d(reached, entries)
        pending = np.setdiff1d(
            missing[:, None] + np.arange(lookahead) * stride, entries
        )
        pending = pending[pending < n_chunks * stride]
        lookahead = max(1, min(2 * lookahead, n_chunks // max(1, len(missing))))

    order = np.argsort(entries)
    entries = entries[order]
    exits = exits[order]
    counts = counts[order]
    chunk_indices = entries // stride
    slots = np.arange(len(entries)) - np.searchsorted(chunk_indices, chunk_indices)
    next_slots, token_counts = np.zeros((2, n_chunks, slots.max() + 1), np.int64)
    next_slots[chunk_indices, slots] = np.append(slots, 0)[
        np.searchsorted(entries, exits)
    ]
    token_counts[chunk_indices, slots] = counts
    return next_slots, token_counts


def _prefix_scan(next_slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative count at each chunk's end, composing maps by recursive doubling."""
    distance = 1
    while distance < len(counts):
        mid_slots = next_slots[:-distance]
        counts[distance:] = counts[:-distance] + np.take_along_axis(
            counts[distance:], mid_slots, axis=1
        )
        next_slots[distance:] = np.take_along_axis(
            next_slots[distance:], mid_slots, axis=1
        )
        distance *= 2
    return counts[:, 0]
