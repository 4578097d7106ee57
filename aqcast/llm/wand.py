"""Block-max WAND: exact top-k retrieval over one shard without scoring most of its documents."""

from itertools import pairwise

import numpy as np

from aqcast.llm.batches import sizes_to_offsets, concat_ranges, offsets_to_row_indices

# Round scores before ranking so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6

_BLOCK_SIZE = 64
_LONG_LIST_SHARE = 0.25
_WINDOW_GROWTH = 4


class BlockMaxWand:
    """A shard's posting lists, with the score upper bounds used to skip documents.

    The threshold is the k-th best score so far. Each step of the search

    1. sorts the cursors by document and accumulates their lists' maximum impacts. The *pivot* is
       the document at which that sum exceeds the threshold; all earlier documents are skipped;
    2. advances the short lists' cursors first, as in WAND, and bounds the long lists'
       contribution by their maximum impact in the document's block;
    3. reads the long lists only for documents whose upper bound still exceeds the threshold, and
       scores those documents in full.

    Each step processes a window of documents so that it can be vectorized with NumPy.
    Windows start small and grow, since the threshold rises fastest at first.

    Args:
        ids: Document ids, indexed by document number within the shard.
        offsets: The offsets of each term's posting list.
        documents: Each posting's document number.
        impacts: Each posting's positive score contribution, before query term weighting.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self._ids = ids
        self._documents = documents
        self._impacts = impacts
        self._list_maxima = np.maximum.reduceat(impacts, offsets[:-1])
        self._windows = [0]
        while self._windows[-1] < len(ids):
            self._windows.append(
                min(len(ids), self._windows[-1] * _WINDOW_GROWTH or _BLOCK_SIZE)
            )
        # Skip pointers: the offset of each list's first posting in each window, ordered by list.
        sizes = np.diff(offsets)
        n_windows = len(self._windows) - 1
        bucket_ids = (
            offsets_to_row_indices(offsets) * n_windows
            + offsets_to_row_indices(self._windows, np.int8)[documents]
        )
        self._skips = sizes_to_offsets(
            np.bincount(bucket_ids, minlength=len(sizes) * n_windows)
        )

        # Store long lists as dense arrays indexed by document, for constant-time lookups.
        long_terms = np.flatnonzero(sizes >= _LONG_LIST_SHARE * len(ids))
        self._long_list_of = np.full(len(sizes), -1)
        self._long_list_of[long_terms] = np.arange(len(long_terms))
        postings = concat_ranges(offsets[long_terms], sizes[long_terms])
        list_indices = np.repeat(np.arange(len(long_terms)), sizes[long_terms])
        self._long_impacts = np.zeros((len(long_terms), len(ids)))
        self._long_impacts[list_indices, documents[postings]] = impacts[postings]
        block_starts = np.arange(0, len(ids), _BLOCK_SIZE)
        self._block_maxima = np.maximum.reduceat(
            self._long_impacts, block_starts, axis=1
        )
        self.n_scored = 0

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top k documents matching any term; smaller ids win ties."""
        n_windows = len(self._windows) - 1
        cursors = self._skips[terms * n_windows + np.arange(n_windows + 1)[:, None]]
        list_bounds = weights * self._list_maxima[terms]
        is_short = self._long_list_of[terms] < 0
        long_lists = self._long_list_of[terms[~is_short]]
        long_weights = weights[~is_short]
        block_bounds = np.repeat(
            long_weights @ self._block_maxima[long_lists], _BLOCK_SIZE
        )

        top_docs = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        for window_end, (starts, ends) in zip(self._windows[1:], pairwise(cursors)):
            has_postings = starts < ends
            pivot = self._pivot(
                starts[has_postings], list_bounds[has_postings], threshold
            )
            if pivot is None:
                continue
            is_active_short = has_postings & is_short
            short_scores = self._walk(
                starts[is_active_short],
                ends[is_active_short],
                weights[is_active_short],
                window_end,
            )
            candidates = pivot + np.flatnonzero(
                short_scores[pivot:] + block_bounds[pivot:window_end] > threshold
            )
            long_impacts = self._long_impacts.take(
                long_lists[:, None] * len(self._ids) + candidates
            )
            self.n_scored += len(candidates)
            top_docs = np.concatenate([top_docs, candidates])
            scores = np.concatenate(
                [scores, short_scores[candidates] + long_weights @ long_impacts]
            )
            if len(top_docs) >= k:
                threshold = max(
                    0.0, np.partition(scores, -k)[-k] - 2 * 10.0**-SCORE_DECIMALS
                )
            top_docs = top_docs[scores > threshold]
            scores = scores[scores > threshold]

        ids = self._ids[top_docs]
        scores = scores.round(SCORE_DECIMALS)
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def _pivot(
        self, cursors: np.ndarray, list_bounds: np.ndarray, threshold: float
    ) -> int | None:
        """Return the first document whose cumulative upper bound exceeds the threshold, if any."""
        current_docs = self._documents[cursors]
        order = current_docs.argsort()
        pivot_index = list_bounds[order].cumsum().searchsorted(threshold, "right")
        return (
            int(current_docs[order[pivot_index]])
            if pivot_index < len(current_docs)
            else None
        )

    def _walk(
        self,
        cursors: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Sum the weighted impacts per document over the postings from each cursor to its end."""
        postings = concat_ranges(cursors, ends - cursors)
        weighted_impacts = np.repeat(weights, ends - cursors) * self._impacts.take(
            postings
        )
        return np.bincount(
            self._documents.take(postings), weighted_impacts, n_documents
        )
