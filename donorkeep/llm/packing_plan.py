"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al. 2021).

Lengths are rounded up to a grid. Patterns of a few lengths that fill a sequence exactly are enumerated, and their
repeat counts are fitted to the histogram and rounded. The remaining pieces are packed by best-fit decreasing. The
running time and plan size depend on the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GRID_SIZE = 512

_MAX_REPEATS = 8
_TOLERANCE = 1e-9


@dataclass(frozen=True, order=True)
class Layout:
    """A group of ``count`` sequences, each with ``room`` free tokens and the same (length, repeats) ``parts``."""

    room: int
    count: int
    parts: tuple[tuple[int, int], ...] = ()

    def split(self, count: int, length: int, repeats: int) -> list["Layout"]:
        """Add pieces to ``count`` sequences and return their layout, followed by that of any unchanged sequences."""
        filled = Layout(
            self.room - length * repeats, count, (*self.parts, (length, repeats))
        )
        return [filled] + [Layout(self.room, self.count - count, self.parts)] * (
            count < self.count
        )


def enumerate_patterns(n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and repeats, three of each per pattern, of patterns that fill ``n_cells`` exactly.

    Includes every pattern of up to three pieces and, for short documents, patterns of two repeated sizes.
    """
    first, second = (
        axis.ravel() for axis in np.mgrid[1 : n_cells + 1, 0 : n_cells // 2 + 1]
    )
    third = n_cells - first - second
    triples = np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & (third >= 0)
    ]
    sizes = [triples]
    repeats = [(triples > 0).astype(int)]
    for n_first in range(1, _MAX_REPEATS + 1):
        n_second, remainder = np.divmod(
            n_cells - n_first * first, np.maximum(second, 1)
        )
        fits = (
            (first >= second)
            & (second > 0)
            & (remainder == 0)
            & (n_second > 0)
            & (n_first + n_second > 3)
        )
        sizes.append(np.column_stack([first, second, 0 * first])[fits])
        repeats.append(
            np.column_stack([0 * first + n_first, n_second, 0 * first])[fits]
        )
    return np.concatenate(sizes), np.concatenate(repeats)


def non_negative_least_squares(
    row_indices: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method. Column ``j`` has ``values[j]`` at ``row_indices[j]``.

    The inverse Gram matrix is updated incrementally, rather than recomputed, as columns enter and leave the active set.
    """
    active = np.zeros(0, int)
    solution = np.zeros(0)
    gram_inv = np.zeros((0, 0))
    norms = np.linalg.norm(values, axis=1)

    def matvec(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_indices[columns].ravel(),
            (values[columns] * weights[:, None]).ravel(),
            len(target),
        )

    def rmatvec(columns: np.ndarray | slice, vector: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", values[columns], vector[row_indices[columns]])

    for _ in range(10 * len(target)):
        gains = rmatvec(slice(None), target - matvec(active, solution)) / norms
        gains[active] = 0
        entering = gains.argmax(keepdims=True)
        column = matvec(entering, np.ones(1))
        gram_column = rmatvec(active, column)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if gains[
            entering
        ] <= _TOLERANCE * target.max() or schur_complement <= _TOLERANCE * (
            column @ column
        ):
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        solution = np.append(solution, 0)
        while True:
            step = gram_inv @ rmatvec(active, target - matvec(active, solution))
            infeasible = np.flatnonzero(solution + step < 0)
            if len(infeasible) == 0:
                solution = solution + step
                break
            leaving = infeasible[np.argmax(solution[infeasible] / step[infeasible])]
            solution = np.maximum(
                solution - step * solution[leaving] / step[leaving], 0
            )
            gram_inv = gram_inv - np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
            solution = np.delete(solution, leaving)
    return np.bincount(active, solution, len(row_indices))


class _PieceInventory:
    """Counts of unassigned pieces by length."""

    def __init__(self, histogram: dict[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def longest_up_to(self, max_length: int) -> int | None:
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else None

    def put(self, layout: Layout, length: int, max_repeats: int) -> list[Layout]:
        """Assign available pieces of one length to as many of a layout's sequences as possible; see ``Layout.split``."""
        repeats = min(max_repeats, self.counts[length])
        count = min(layout.count, self.counts[length] // repeats)
        self.counts[length] -= count * repeats
        if self.counts[length] == 0:
            del self.lengths[bisect_left(self.lengths, length)]
        return layout.split(count, length, repeats)

    def take_back(self, layout: Layout) -> None:
        for length, repeats in layout.parts:
            if self.counts[length] == 0:
                insort(self.lengths, length)
            self.counts[length] += layout.count * repeats


def _fill_pattern(
    slots: list[tuple[int, int]], empty_layout: Layout, inventory: _PieceInventory
) -> Iterator[Layout]:
    """Fill each (size, repeats) slot with the longest unassigned pieces that fit.

    The last slot can also use any capacity that rounding left unused in earlier slots.
    """
    pending = [(empty_layout, slots)]
    while pending:
        layout, slots = pending.pop()
        if not slots:
            yield layout
            continue
        (size, repeats), *next_slots = slots
        length = inventory.longest_up_to(
            min(size if next_slots else layout.room, layout.room // repeats)
        )
        if length is None:
            pending.append((layout, next_slots))
            continue
        filled, *unfilled = inventory.put(layout, length, repeats)
        missing = repeats - filled.parts[-1][1]
        pending += [(other, slots) for other in unfilled] + [
            (filled, [(size, missing)] * (missing > 0) + next_slots)
        ]


def _best_fit_decreasing(
    layouts: list[Layout], inventory: _PieceInventory, capacity: int
) -> list[Layout]:
    """Assign the remaining pieces, longest first, to the tightest-fitting sequences, opening new ones as needed."""
    layouts = sorted(layouts)
    while inventory.lengths:
        length = inventory.lengths[-1]
        index = bisect_left(layouts, length, key=lambda layout: layout.room)
        layout = (
            layouts.pop(index)
            if index < len(layouts)
            else Layout(capacity, inventory.counts[length])
        )
        for new_layout in inventory.put(layout, length, layout.room // length):
            if new_layout.parts:
                insort(layouts, new_layout)
    return layouts


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Return layouts that together hold exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    n_cells = min(GRID_SIZE, capacity)
    sizes, repeats = enumerate_patterns(n_cells)
    # Measure demand in grid cells rather than pieces, so that a long unassigned piece costs more than a short one.
    demand = np.zeros(n_cells + 1)
    for length, count in histogram.items():
        size = math.ceil(length * n_cells / capacity)
        demand[size] += size * count
    counts = np.round(
        non_negative_least_squares(sizes, (sizes * repeats).astype(float), demand)
    ).astype(np.int64)
    inventory = _PieceInventory(histogram)
    layouts = []
    for pattern in sorted(
        np.flatnonzero(counts), key=lambda pattern: -sizes[pattern, 0]
    ):
        slots = zip(
            (sizes[pattern] * capacity // n_cells).tolist(), repeats[pattern].tolist()
        )
        layouts += _fill_pattern(
            [slot for slot in slots if slot[1]],
            Layout(capacity, int(counts[pattern])),
            inventory,
        )
    # Rounding leaves some sequences underfilled. Return their pieces to the inventory for the best-fit pass.
    full_layouts = []
    for layout in layouts:
        if layout.room * n_cells < capacity:
            full_layouts.append(layout)
        else:
            inventory.take_back(layout)
    return _best_fit_decreasing(full_layouts, inventory, capacity)
