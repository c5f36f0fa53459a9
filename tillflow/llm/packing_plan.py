"""Sequence packing plans computed from a histogram of piece lengths.

A configuration is a combination of lengths that fits in one sequence. The Gilmore-Gomory linear
program determines how often to use each configuration to cover all pieces with the fewest
sequences. It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995) over size
classes of adjacent lengths, then rounded to whole sequences of actual lengths. Running time depends
on the capacity, not on the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

_NUM_SIZE_CLASSES = 64

# Each step covers at most this fraction of a class's demand, then scales its price by this factor.
_STEP_SHARE = 1 / 32
_PRICE_FACTOR = 0.9

# The shortest pieces, up to this fraction of all tokens, are mostly reserved to fill rounding gaps.
_FILLER_SHARE = 0.01
_PLANNED_FILLERS = 0.25

Configuration = tuple[tuple[int, int], ...]


class SequenceLayout(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences using this layout."""

    pieces: dict[int, int]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return layouts of at most `capacity` tokens that together cover the histogram exactly.

    Rounding starts with the longest pieces, which are the hardest to place. It deviates slightly
    from the fractional solution, so the linear program is solved again as the inventory shrinks.
    """
    inventory = _PieceInventory(histogram)
    layouts = []
    while inventory.lengths:
        size_classes = np.array_split(
            inventory.lengths, min(len(inventory.lengths), _NUM_SIZE_CLASSES)
        )
        class_counts = [
            [inventory.counts[length] for length in lengths] for lengths in size_classes
        ]
        demands = np.array([sum(counts) for counts in class_counts], float)
        mean_sizes = [
            np.average(lengths, weights=counts)
            for lengths, counts in zip(size_classes, class_counts, strict=True)
        ]
        demands[
            np.cumsum(demands * mean_sizes) < _FILLER_SHARE * inventory.volume
        ] *= _PLANNED_FILLERS
        solution = solve_configurations(
            np.round(mean_sizes).astype(int), demands, capacity
        )
        layouts += _round_to_layouts(solution, size_classes, inventory, capacity)
    return layouts


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover `demands`. `sizes` must be ascending.

    A configuration lists (size class, copies) pairs, largest class first. Each step adds a small
    amount of the highest-value configuration and lowers the prices of the classes it covers. The
    first pass only warms up the prices; the second produces the solution.
    """
    prices = sizes.astype(float)
    for target_coverage in (0.5, 1.0):
        solution: dict[Configuration, float] = Counter()
        coverage = np.zeros(len(sizes))
        while coverage.min() < target_coverage:
            # Ignore over-covered classes, or a rare class that fits any gap would limit every step.
            copies = solve_knapsack(
                sizes, prices * (coverage < 2 * target_coverage), capacity
            )
            demand_fractions = copies / demands
            step_size = _STEP_SHARE / demand_fractions.max()
            solution[
                tuple((int(i), int(copies[i])) for i in np.flatnonzero(copies)[::-1])
            ] += step_size
            coverage += step_size * demand_fractions
            prices *= _PRICE_FACTOR ** (demand_fractions / demand_fractions.max())
            prices /= prices.max()
    return {
        configuration: count / coverage.min()
        for configuration, count in solution.items()
    }


def solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack exactly and return the count per size. `sizes` must be ascending."""
    best_values = np.zeros(capacity + 1)
    snapshots = []
    for index, (size, value) in enumerate(
        zip(sizes.tolist(), values.tolist(), strict=True)
    ):
        if value > best_values[size]:
            snapshots.append((index, best_values.copy()))
            while size <= capacity:
                np.maximum(
                    best_values[size:],
                    best_values[:-size] + value,
                    out=best_values[size:],
                )
                size, value = 2 * size, 2 * value

    copies = np.zeros(len(sizes), int)
    free_space = capacity
    for index, previous_best in reversed(snapshots):
        residual_values = previous_best[free_space :: -sizes[index]]
        copies[index] = (
            residual_values + values[index] * np.arange(len(residual_values))
        ).argmax()
        free_space -= copies[index] * sizes[index]
    return copies


class _PieceInventory:
    """Counts of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)
        self.volume = sum(length * count for length, count in self.counts.items())

    def fill(
        self, slots: list[np.ndarray], free_space: int, max_sequences: int
    ) -> SequenceLayout:
        """Build a layout from `slots`, each a size class, and remove its pieces from the inventory.

        Each slot gets the longest available piece, except the last two, which are chosen together
        to minimize unused space. The last may come from any class. Any remaining space is filled
        by best fit.
        """
        pieces: dict[int, int] = Counter()
        for max_length, copies in Counter(
            int(lengths[-1]) for lengths in slots[:-2]
        ).items():
            free_space = self._take(pieces, max_length, copies, free_space)
        if len(slots) > 1:
            candidates = (
                length for length in slots[-2][::-1].tolist() if self.counts[length]
            )
            max_length = min(
                candidates,
                key=partial(self._gap, pieces, free_space),
                default=slots[-2][0],
            )
            free_space = self._take(pieces, max_length, 1, free_space)
        self._take(pieces, free_space, free_space, free_space)

        num_sequences = min(
            max_sequences,
            *(self.counts[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.counts[length] -= count * num_sequences
            self.volume -= length * count * num_sequences
            if not self.counts[length]:
                self.lengths.remove(length)
        return SequenceLayout(dict(pieces), num_sequences)

    def _take(
        self, pieces: dict[int, int], max_length: int, max_count: int, free_space: int
    ) -> int:
        """Add up to `max_count` of the longest pieces within `max_length`; return the space left."""
        while max_count and (
            num_fitting := bisect_right(self.lengths, min(max_length, free_space))
        ):
            length = self.lengths[num_fitting - 1]
            if count := min(
                max_count, free_space // length, self.counts[length] - pieces[length]
            ):
                pieces[length] += count
            max_count = max_count - count
            free_space = free_space - count * length
            max_length = length - 1
        return free_space

    def _gap(self, pieces: dict[int, int], free_space: int, max_length: int) -> int:
        """Return the space that would remain after a piece within `max_length` and a best-fit piece."""
        trial_pieces = pieces.copy()
        return self._take(
            trial_pieces,
            free_space,
            1,
            self._take(trial_pieces, max_length, 1, free_space),
        )


def _round_to_layouts(
    solution: dict[Configuration, float],
    size_classes: list[np.ndarray],
    inventory: _PieceInventory,
    capacity: int,
) -> Iterator[SequenceLayout]:
    """Round a fractional solution to layouts, starting with the largest size class.

    Each class is split among the configurations in which it is the largest, in proportion to their
    fractional counts.
    """
    replan_volume = inventory.volume // 4 if inventory.volume > 32 * capacity else 0
    for largest_class, configs in groupby(
        sorted(solution, reverse=True), key=lambda config: config[0][0]
    ):
        configs = list(configs)
        remaining_pieces = sum(
            inventory.counts[length] for length in size_classes[largest_class]
        )
        scale = remaining_pieces / sum(
            solution[config] * config[0][1] for config in configs
        )
        cumulative_counts = np.ceil(
            np.cumsum([scale * solution[config] for config in configs])
        )
        for configuration, quota in zip(
            configs, np.diff(cumulative_counts, prepend=0).tolist(), strict=True
        ):
            slots = [
                size_classes[i] for i, copies in configuration for _ in range(copies)
            ]
            while (
                quota
                and inventory.lengths
                and inventory.lengths[-1] >= size_classes[largest_class][0]
            ):
                layout = inventory.fill(slots, capacity, int(quota))
                quota -= layout.sequences
                yield layout
        if inventory.volume <= replan_volume:
            return
