"""Plan sequence packing from a histogram of item lengths.

Implements the linear grouping scheme of de la Vega and Lueker, "Bin Packing Can Be Solved within
1 + epsilon in Linear Time" (1981). Sequences with the same layout share one pattern, so runtime
and plan size depend on the sequence length rather than the corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Stop column generation once the sequence count is provably within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PRICINGS_PER_SIZE = 20


class Pattern(NamedTuple):
    """A packing layout: ``runs`` of (length, item count) and how many ``sequences`` use it."""

    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence."""
        return sum(length * count for length, count in self.runs)


def split_into_equal_groups(
    counts: np.ndarray, num_groups: int
) -> dict[int, np.ndarray]:
    """Split items, sorted by length, into groups whose item counts differ by at most one.

    Returns each group's length histogram, keyed by the maximum length that its items are rounded
    up to. Groups that round to the same size are merged.
    """
    cumulative_counts = np.cumsum(counts)
    bounds = [
        int(cumulative_counts[-1]) * group // num_groups
        for group in range(num_groups + 1)
    ]
    histograms: dict[int, np.ndarray] = {}
    for low, high in zip(bounds, bounds[1:]):
        if low < high:
            group_counts = np.diff(cumulative_counts.clip(low, high), prepend=low)
            size = int(np.flatnonzero(group_counts)[-1])
            histograms[size] = histograms.get(size, 0) + group_counts
    return histograms


def _find_max_price_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack, returning the highest-priced configuration with each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity - min_size + 1, min_size):
        space = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = space[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining.clip(0)] + prices, 0
        )
        best_value[space] = candidate_values.max(1).clip(0)
        last_item[space] = np.where(
            best_value[space] > 0, candidate_values.argmax(1), -1
        )
    configurations = np.eye(len(sizes), dtype=np.int64)
    space = capacity - sizes
    while (active_rows := np.flatnonzero(last_item[space] >= 0)).size:
        size_idx = last_item[space[active_rows]]
        configurations[active_rows, size_idx] += 1
        space[active_rows] -= sizes[size_idx]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP using the simplex method with column generation.

    Returns the configurations, as rows of item counts per size, and the fractional number of
    sequences using each one. The objective is to meet the demands with the fewest sequences.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands to avoid stalling on degenerate pivots. The excess is far below one item.
    usage = (demands + np.geomspace(1e-5, 1e-4, len(sizes))) * inverse.diagonal()
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        prices = inverse.sum(0)
        candidates = _find_max_price_configurations(sizes, prices, capacity)
        gains = (candidates * prices).sum(1) - 1
        if gains.max() <= _OPTIMALITY_GAP:
            break
        cand_idx, size_idx = np.nonzero(candidates)
        for _ in candidates:
            if (gain := gains.max()) <= _TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            direction = (inverse[:, entering > 0] * entering[entering > 0]).sum(1)
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
            positive_rows = nonzero_rows[direction[nonzero_rows] > 0]
            leaving = positive_rows[
                (usage[positive_rows] / direction[positive_rows]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            row = inverse[leaving] / direction[leaving]
            usage = (usage - step * direction).clip(0)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], row)
            gains -= gain * np.bincount(
                cand_idx, candidates[cand_idx, size_idx] * row[size_idx]
            )
            usage[leaving], inverse[leaving], basis[leaving] = step, row, entering
    return basis, usage


def _fill_slots(num_sequences: int, slots: list[np.ndarray]) -> list[Pattern]:
    """Fill each slot of a configuration with the longest remaining item in its group."""
    patterns = []
    while num_sequences and any(group.any() for group in slots):
        lengths = [
            int(np.flatnonzero(group)[-1]) if group.any() else 0 for group in slots
        ]
        active_slots = [
            (group, length) for group, length in zip(slots, lengths) if length
        ]
        repeats = min(
            int(group[length]) // lengths.count(length)
            for group, length in active_slots
        )
        repeats = min(num_sequences, max(repeats, 1))
        runs = []
        for group, _ in active_slots:
            if group.any():
                length = int(np.flatnonzero(group)[-1])
                group[length] -= repeats
                runs.append((length, 1))
        patterns.append(Pattern(repeats, tuple(runs)))
        num_sequences -= repeats
    return patterns


def pack_best_fit(
    patterns: list[Pattern], counts: np.ndarray, capacity: int
) -> list[Pattern]:
    """Add items to the patterns using best-fit decreasing, opening new sequences as needed."""
    by_free_space: dict[int, list[Pattern]] = defaultdict(list)
    for pattern in patterns:
        by_free_space[capacity - pattern.tokens].append(pattern)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining, space = int(counts[length]), length
        while remaining:
            space = next(
                (n for n in range(space, capacity) if by_free_space.get(n)), capacity
            )
            sequences, runs = (
                by_free_space[space].pop() if space < capacity else Pattern(remaining)
            )
            per_seq = min(space // length, remaining)
            used = min(sequences, remaining // per_seq)
            by_free_space[space - per_seq * length].append(
                Pattern(used, (*runs, (length, per_seq)))
            )
            if runs and used < sequences:
                by_free_space[space].append(Pattern(sequences - used, runs))
            remaining -= used * per_seq
    return [
        pattern for space in sorted(by_free_space) for pattern in by_free_space[space]
    ]


def plan_sequences(
    counts: np.ndarray, num_groups: int, small_item_ratio: float
) -> list[Pattern]:
    """Return patterns that pack exactly ``counts[n]`` items of each length n.

    The sequence capacity is the last index of ``counts``. Items longer than ``small_item_ratio``
    times the capacity are rounded up within ``num_groups`` groups. The configuration LP is solved
    for those sizes, and its slots are filled with the actual items. Small items, and the few large
    ones left over from fractional configurations, are then packed by best fit.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    large = np.where(
        (lengths > small_item_ratio * capacity) & (lengths < capacity), counts, 0
    )
    histograms = split_into_equal_groups(large, num_groups)
    patterns = []
    if histograms:
        sizes = np.array(sorted(histograms, reverse=True))
        demands = np.array([histograms[size].sum() for size in sizes])
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            slots = [histograms[size] for size in np.repeat(sizes, configuration)]
            patterns += _fill_slots(int(usage + 0.01), slots)
    return pack_best_fit(patterns, counts - large + sum(histograms.values()), capacity)
