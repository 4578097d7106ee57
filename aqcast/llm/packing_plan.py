"""Bin packing of pieces into windows, planned from the histogram of their lengths alone.

A *pattern* is a combination of lengths that fits in one window. Non-negative least squares (NNLS)
finds the repeat count of each pattern of up to three lengths that fills a window exactly, so that
together they match the histogram. The counts are rounded, and the remainder is packed greedily.
The cost depends only on the window length, not on the number of pieces.
"""

from collections import Counter, defaultdict

import numpy as np

Plan = list[tuple[tuple[int, ...], int]]


def plan_patterns(histogram: np.ndarray) -> Plan:
    """Return patterns and repeat counts that hold exactly ``histogram[n]`` pieces of each length n.

    The window length is the histogram's last index. No piece may have length 0.
    """
    window = len(histogram) - 1
    patterns = _enumerate_full_patterns(window)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    # Weight by length: leaving a long piece unmatched wastes more than leaving a short one.
    weights = np.sqrt(np.arange(window + 1) / window)
    repeats = non_negative_least_squares(patterns, weights, histogram)

    plan, remaining = [], histogram.tolist()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        max_repeats = min(
            remaining[length] // n_uses for length, n_uses in Counter(pattern).items()
        )
        if count := min(round(repeats[index]), max_repeats):
            plan.append((pattern, count))
            for length in pattern:
                remaining[length] -= count
    return plan + _best_fit_decreasing(remaining)


def _enumerate_full_patterns(window: int) -> np.ndarray:
    """Return all non-increasing length triples that sum to the window; 0 marks an empty slot."""
    first, second = np.tril_indices(window + 1)
    third = window - first - second
    return np.column_stack([first, second, third])[(third >= 0) & (third <= second)]


def non_negative_least_squares(
    patterns: np.ndarray, weights: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the repeats ``x >= 0`` that minimise ``|weights * (pieces used by x - histogram)|``.

    Uses the Lawson-Hanson active-set method. A pattern has at most three lengths, so the design
    matrix is never materialised. The inverse Gram matrix of the selected patterns is maintained
    with rank-one updates.
    """
    squared_weights = np.square(weights)
    tolerance = 1e-9 * max(1, histogram.max())
    selected, repeats, gram_inv = np.empty(0, np.int64), np.empty(0), np.empty((0, 0))

    def compute_weighted_residual() -> np.ndarray:
        fitted = np.bincount(
            patterns[selected].ravel(), np.repeat(repeats, 3), len(histogram)
        )
        return squared_weights * (histogram - fitted)

    lengths_by_slot = np.ascontiguousarray(patterns.T)
    for _ in range(10 * len(histogram)):
        neg_gradient = compute_weighted_residual()[lengths_by_slot].sum(axis=0)
        neg_gradient[selected] = 0
        if neg_gradient.max(initial=0) <= tolerance:
            break
        best_index = neg_gradient.argmax()
        column = squared_weights * np.bincount(
            patterns[best_index], minlength=len(histogram)
        )
        gram_column = column[patterns[selected]].sum(axis=1)
        direction = np.append(-gram_inv @ gram_column, 1)
        schur_complement = (
            column[patterns[best_index]].sum() + gram_column @ direction[:-1]
        )
        if schur_complement < 1e-10:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        selected, repeats = np.append(selected, best_index), np.append(repeats, 0)

        # Step towards the unconstrained optimum, each time dropping the first pattern to hit zero.
        while True:
            step = gram_inv @ compute_weighted_residual()[patterns[selected]].sum(
                axis=1
            )
            infeasible = np.flatnonzero(repeats + step < 0)
            if not len(infeasible):
                repeats = repeats + step
                break
            step_sizes = repeats[infeasible] / -step[infeasible]
            drop_index = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(selected)) != drop_index
            gram_inv -= np.outer(
                gram_inv[drop_index],
                gram_inv[drop_index] / gram_inv[drop_index, drop_index],
            )
            gram_inv = gram_inv[keep_mask][:, keep_mask]
            selected, repeats = (
                selected[keep_mask],
                np.maximum(repeats + step_sizes.min() * step, 0)[keep_mask],
            )
    return np.bincount(selected, repeats, len(patterns))


def _best_fit_decreasing(histogram: list[int]) -> Plan:
    """Pack the longest pieces first, each into the tightest bin. Equal lengths are batched."""
    window = len(histogram) - 1
    bins_by_space = defaultdict(list, {window: [((), sum(histogram))]})
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            space = next(
                space for space in range(length, window + 1) if bins_by_space[space]
            )
            pattern, n_bins = bins_by_space[space].pop()
            pieces_per_bin = min(space // length, remaining)
            n_filled = min(n_bins, remaining // pieces_per_bin)
            if n_filled < n_bins:
                bins_by_space[space].append((pattern, n_bins - n_filled))
            bins_by_space[space - pieces_per_bin * length].append(
                (pattern + (length,) * pieces_per_bin, n_filled)
            )
            remaining -= n_filled * pieces_per_bin
    return [entry for space in range(window) for entry in bins_by_space[space]]
