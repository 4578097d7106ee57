"""Compatibility checks for adjacent tokens of a byte-pair encoding (BPE) vocabulary.

A token sequence is the encoding of its text if and only if re-encoding each adjacent pair gives the
same two tokens. This depends only on the merge history of each token, which lets an encoder work
from left to right.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple


class MergeStage(NamedTuple):
    """One stage of a token's merge history: its first and last parts and the next merge's rank."""

    first: str
    last: str
    next_rank: float


def compute_merge_stages(
    token: str, ranks: Mapping[str, float]
) -> tuple[MergeStage, ...]:
    """Return the stages that merge a token's characters into it, or ``()`` if it is unreachable.

    The lowest-ranked merge is applied first, and ties go to the leftmost pair.
    """
    parts, stages = list(token), []
    while True:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        min_rank = min(pair_ranks, default=math.inf)
        stages.append(MergeStage(sys.intern(parts[0]), sys.intern(parts[-1]), min_rank))
        if min_rank == math.inf:
            return tuple(stages) if len(parts) == 1 else ()
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


def is_compatible_pair(
    left: Sequence[MergeStage], right: Sequence[MergeStage], ranks: Mapping[str, float]
) -> bool:
    """Return whether two tokens, given as stages, form before any merge crosses their boundary."""
    i = j = 0
    while True:
        (_, last, left_rank), (first, _, right_rank) = left[i], right[j]
        boundary_rank = ranks.get(last + first, math.inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if left_rank == right_rank == math.inf:
            return True
        if left_rank <= right_rank:
            i += 1
        else:
            j += 1
