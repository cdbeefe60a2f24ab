"""Plan sequence packing using only the length histogram.

Plan size and planning cost depend on the sequence capacity, not on the number of pieces.

Uses the non-negative least squares histogram packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchline.llm.least_squares import solve_nonnegative

# Weight of a padding token in the least-squares objective, relative to an unassigned piece.
_PADDING_WEIGHT = 1e-3
# Round counts to nearest, floor, and floor minus one, which gives best-fit packing more freedom.
_ROUNDING_OFFSETS = (0.5, 1e-6, -1)


class Layout(NamedTuple):
    """A group of ``repeats`` sequences, each holding one piece per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[Layout]:
    """Return layouts with exactly ``histogram[n]`` slots for each length ``n`` up to the capacity.

    Pattern repeat counts are fitted to the histogram and rounded. Unassigned pieces and pieces from
    underfilled sequences are then packed with best-fit decreasing. Several rounding modes and
    padding thresholds are tried. When short pieces are common, three-piece patterns use up those
    needed to pair with long ones, so keeping only fully packed pairs is also tried.
    """
    capacity = len(histogram) - 1
    patterns = enumerate_full_patterns(capacity)
    repeats = fit_repeat_counts(patterns, histogram)

    def iter_candidate_plans() -> Iterator[list[Layout]]:
        for offset in _ROUNDING_OFFSETS:
            filled = list(
                _fill_slots(
                    patterns, np.floor(repeats + offset).astype(np.int64), histogram
                )
            )
            padding_limits = (0, capacity // 64, capacity // 16, capacity // 4)
            candidates = [
                [f for f in filled if capacity - sum(f.lengths) <= limit]
                for limit in padding_limits
            ]
            full_pairs = [
                layout for layout in candidates[0] if len(layout.lengths) <= 2
            ]
            for initial_layouts in (*candidates, full_pairs):
                residual = histogram.copy()
                for lengths, count in initial_layouts:
                    np.subtract.at(residual, list(lengths), count)
                yield pack_best_fit_decreasing(initial_layouts, residual)

    return min(
        iter_candidate_plans(),
        key=lambda layouts: sum(layout.repeats for layout in layouts),
    )


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """List all patterns of up to three lengths summing to ``capacity``, descending, zero-padded."""
    second, third = np.tril_indices(capacity // 2 + 1)
    patterns = np.stack([capacity - second - third, second, third], axis=1)
    return patterns[patterns[:, 0] >= second]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares.

    A slot can also hold a shorter piece. One slack variable per length counts the slots reassigned
    to the next shorter length, and one extra equation penalises the resulting padding.
    """
    lengths = np.arange(1, len(histogram))
    padding_row = len(histogram)
    slack_rows = np.column_stack(
        [lengths, lengths - 1, np.full_like(lengths, padding_row)]
    )
    rows = np.concatenate([patterns, slack_rows])
    values = np.ones(rows.shape)
    values[len(patterns) :] = -1, 1, _PADDING_WEIGHT**0.5
    values[rows == 0] = 0
    return solve_nonnegative(rows, values, np.append(histogram, 0))[: len(patterns)]


def _fill_slots(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Iterator[Layout]:
    """Greedily fill each slot with the longest remaining piece that fits."""
    remaining = histogram.copy()
    for pattern_index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats > 0)
    ]:
        num_unfilled = int(repeats[pattern_index])
        while num_unfilled:
            per_sequence = np.zeros_like(remaining)
            for slot_length in patterns[pattern_index]:
                per_sequence[
                    np.flatnonzero((remaining > per_sequence)[: slot_length + 1])[-1:]
                ] += 1
            (lengths,) = per_sequence.nonzero()
            if not len(lengths):
                break
            num_filled = min(
                num_unfilled, int((remaining[lengths] // per_sequence[lengths]).min())
            )
            remaining -= num_filled * per_sequence
            num_unfilled -= num_filled
            yield Layout(
                tuple(np.repeat(lengths, per_sequence[lengths])[::-1].tolist()),
                num_filled,
            )


def pack_best_fit_decreasing(
    layouts: list[Layout], histogram: np.ndarray
) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    capacity = len(histogram) - 1
    by_free_space: list[list[Layout]] = [[] for _ in histogram]
    for layout in layouts:
        by_free_space[capacity - sum(layout.lengths)].append(layout)

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            lengths, available = (
                by_free_space[space].pop() if space < capacity else ((), remaining)
            )
            per_sequence = min(space // length, remaining)
            used = min(available, remaining // per_sequence)
            by_free_space[space - per_sequence * length].append(
                Layout(lengths + (length,) * per_sequence, used)
            )
            if lengths and used < available:
                by_free_space[space].append(Layout(lengths, available - used))
            remaining -= used * per_sequence
    return [layout for bucket in by_free_space for layout in bucket]
