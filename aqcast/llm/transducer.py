"""A deterministic token-counting transducer compiled from a BPE vocabulary.

While scanning a text, the current token may have several possible start positions. Each is tracked
as a *candidate*: the prefix read since that position, plus the tokens that extend the prefix and
may follow the previous token. A state is a set of candidates, derived by subset construction. A
transition emits the token count common to all candidates, and the state stores the remainders.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

import numpy as np

from aqcast.llm.merges import MergeStage, compute_merge_stages

START = 1
# Symbols 0 to 4 represent characters that never merge; the symbol value is their token count.
END_OF_TEXT = 0

_FIRST_LETTER = 5
# A transition packs its count in these low bits and its target state above; 0 means not compiled.
_COUNT_BITS = 8
_LAST_CODE_POINT = 0x10FFFF


class CountingTransducer:
    """Token counter for BPE with byte fallback, using one table lookup per character.

    A corpus reaches only a small fraction of all states, so transitions are compiled lazily.

    Args:
        ranks: Merge rank of each vocabulary piece; lower ranks merge first.
        max_states: Number of states above which ``trim`` resets the transition table.
    """

    def __init__(self, ranks: Mapping[str, float], max_states: int = 100_000):
        self._ranks, self._max_states = ranks, max_states
        piece_stages = {
            piece: compute_merge_stages(piece, ranks)
            for piece in ranks
            if len(piece) > 1
        }
        self._letters = sorted({letter for piece in piece_stages for letter in piece})
        stages = {
            letter: compute_merge_stages(letter, ranks) for letter in self._letters
        } | piece_stages
        self._tokens = sorted(token for token in stages if stages[token])
        token_ids = {token: token_id for token_id, token in enumerate(self._tokens)}

        # All merge stages, stored as columns: token id, first part id, next rank, start and end.
        rows = [
            (token_id, token_ids[stage.first], stage.next_rank, *span)
            for token_id, token in enumerate(self._tokens)
            for stage, span in zip(stages[token], _spans(stages[token]))
        ]
        self._all_stages = [np.array(column) for column in zip(*rows)]
        self._merges_after = defaultdict(dict)
        for piece in piece_stages:
            for split in range(1, len(piece)):
                if piece[:split] in token_ids and piece[split:] in token_ids:
                    self._merges_after[piece[:split]][token_ids[piece[split:]]] = ranks[
                        piece
                    ]

        code_points = np.arange(_LAST_CODE_POINT + 1)
        self.symbols = (1 + np.digitize(code_points, [0x80, 0x800, 0x10000])).astype(
            np.uint16
        )
        self.symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self.symbols[list(map(ord, self._letters))] = _FIRST_LETTER + np.arange(
            len(self._letters)
        )
        self._width = _FIRST_LETTER + len(self._letters)
        self._clear()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all symbol rows in lockstep, each from its own state; return end states and counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            table_indices = states * np.int64(self._width) + column
            transitions = self._table.take(table_indices)
            if not transitions.all():
                for table_index in set(table_indices[transitions == 0].tolist()):
                    self._compile(table_index)
                transitions = self._table.take(table_indices)
            counts += transitions & (2**_COUNT_BITS - 1)
            states = transitions >> _COUNT_BITS
        return states, counts

    def trim(self) -> None:
        """Reset the table if it exceeds ``max_states``, invalidating all state ids but ``START``."""
        if len(self._states) > self._max_states:
            self._clear()

    def _clear(self) -> None:
        # A state is (last token if the text ended here, pending count in that case, candidates).
        self._states = [None, (None, 0, ())]
        self._numbers = {self._states[START]: START}
        self._followers = {None: 2 ** len(self._tokens) - 1}
        self._table = np.zeros(1024 * self._width, np.int32)

    def _compile(self, table_index: int) -> None:
        source = self._states[table_index // self._width]
        symbol = table_index % self._width
        if symbol < _FIRST_LETTER:
            target = self._states[START]
            emitted = source[1] + symbol
        else:
            target, emitted = self._after(source, self._letters[symbol - _FIRST_LETTER])
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            if len(self._states) * self._width > len(self._table):
                self._table = np.pad(self._table, (0, len(self._table) // 4))
        self._table[table_index] = self._numbers[target] << _COUNT_BITS | emitted

    def _after(self, state: tuple, letter: str) -> tuple[tuple, int]:
        """Return the next state and the count emitted after consuming ``letter``.

        A candidate holds its prefix, the id of the first token with that prefix, a bitmask of
        allowed tokens starting at that id, and the count of preceding tokens not yet emitted.
        """
        last_id, pending, candidates = state
        next_candidates = []
        for prefix, base_id, allowed, n_before in (
            *candidates,
            ("", 0, self._may_follow(last_id), pending),
        ):
            prefix += letter
            first_id = bisect_left(self._tokens, prefix, base_id)
            n_tokens = (
                bisect_left(self._tokens, prefix + chr(_LAST_CODE_POINT), first_id)
                - first_id
            )
            allowed = allowed >> (first_id - base_id) & ((1 << n_tokens) - 1)
            if allowed & 1 and self._tokens[first_id] == prefix:
                last_id = first_id
                pending = n_before + (
                    1 if prefix in self._ranks else len(prefix.encode())
                )
                allowed -= 1
            if allowed:
                next_candidates.append((prefix, first_id, allowed, n_before))
        emitted = min([pending, *(n_before for *_, n_before in next_candidates)])
        next_candidates = tuple(
            (*fields, n_before - emitted) for *fields, n_before in next_candidates
        )
        return (last_id, pending - emitted, next_candidates), emitted

    def _may_follow(self, left_id: int | None) -> int:
        """Return a bitmask of the tokens that can follow ``left_id`` without merging with it.

        A merge crosses the token boundary if a stage of each token is active at the same time and
        merging their adjacent parts takes priority over the next merge within either token.
        """
        if left_id not in self._followers:
            token_ids, first_ids, next_ranks, starts, ends = self._all_stages
            allowed = np.ones(len(self._tokens), bool)
            stages = compute_merge_stages(self._tokens[left_id], self._ranks)
            for stage, (start, end) in zip(stages, _spans(stages)):
                merges = self._merges_after.get(stage.last, {})
                boundary_ranks = np.full(len(self._tokens), math.inf)
                boundary_ranks[list(merges)] = list(merges.values())
                rows = np.flatnonzero((boundary_ranks < stage.next_rank)[first_ids])
                overlaps = (starts[rows] < end) & (start <= ends[rows])
                allowed[
                    token_ids[
                        rows[
                            overlaps
                            & (boundary_ranks[first_ids[rows]] <= next_ranks[rows])
                        ]
                    ]
                ] = False
            bitmask = np.packbits(allowed, bitorder="little")
            self._followers[left_id] = int.from_bytes(bitmask, "little")
        return self._followers[left_id]


def _spans(stages: tuple[MergeStage, ...]) -> list[tuple[float, float]]:
    """Return each stage's (start, end) interval, measured by the running maximum merge rank."""
    ends = list(accumulate((stage.next_rank for stage in stages), max))
    return list(zip([-math.inf, *ends], ends))
