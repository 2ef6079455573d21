"""Plan which piece lengths to pack into each sequence, using only a histogram of the lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).
The cost depends only on the sequence length, not on the number of documents.
"""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The linear program rounds each length up by less than 1/32 of that length and less than 1/256 of a sequence.
STEPS_PER_LENGTH = 32
STEPS_PER_SEQUENCE = 256
OPTIMALITY_GAP = 1e-3
PRICING_ROUNDS = 200
EPSILON = 1e-7


class Pattern(NamedTuple):
    """A packing pattern: the ordered piece lengths shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def price_columns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return, for each size, the piece counts of the highest-value pattern containing it (unbounded knapsack DP)."""
    values = np.zeros(capacity + 1)
    piece_counts = np.zeros((capacity + 1, len(sizes)), np.int32)
    for space in range(sizes[0], capacity + 1):
        n_fitting = np.searchsorted(sizes, space, "right")
        candidate_values = values[space - sizes[:n_fitting]] + prices[:n_fitting]
        best = (
            n_fitting
            - 1
            - np.argmax(candidate_values[::-1] > candidate_values.max() - EPSILON**2)
        )
        if candidate_values[best] > 0:
            values[space], piece_counts[space] = (
                candidate_values[best],
                piece_counts[space - sizes[best]],
            )
            piece_counts[space, best] += 1
    return piece_counts[capacity - sizes] + np.eye(len(sizes))


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a greedy basis, longest size first. Each column exhausts one size's demand, so the basis is triangular."""
    remaining = demand.copy()
    available = np.ones(len(sizes), bool)
    basis = np.zeros((len(sizes), len(sizes)))
    for column in basis.T:
        free_space = capacity
        while len(fitting := np.flatnonzero(available & (sizes <= free_space))):
            column[fitting[-1]], free_space = divmod(free_space, sizes[fitting[-1]])
        used = np.flatnonzero(column)
        limiting = used[np.argmin(remaining[used] / column[used])]
        remaining, available[limiting] = (
            remaining - remaining[limiting] / column[limiting] * column,
            False,
        )
    return basis


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination, because NumPy's inversion can hang in a process that has started Spark."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for i in range(len(matrix)):
        pivot = i + np.abs(augmented[i:, i]).argmax()
        augmented[[i, pivot]] = augmented[[pivot, i]]
        pivot_row = augmented[i] / augmented[i, i]
        nonzero_rows = np.flatnonzero(augmented[:, i])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(matrix) :].copy()


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece-count columns and fractional repeats that meet the demand with the fewest sequences.

    Runs the revised simplex method from a greedy basis; ``sizes`` must be ascending. Each round prices
    new columns at the current duals and pivots them in while any has a negative reduced cost. The basis
    stays feasible, and the search stops once a lower bound shows it is within ``OPTIMALITY_GAP``.
    """
    basis = _build_initial_basis(sizes, demand, capacity)
    for _ in range(PRICING_ROUNDS):
        inverse = _invert_matrix(basis)
        repeats = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        candidates = price_columns(sizes, prices, capacity)
        lower_bound = max(
            sizes @ demand / capacity, repeats.sum() / (candidates @ prices).max()
        )
        if repeats.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in sizes:
            values = np.einsum("ij,j", candidates, inverse.sum(axis=0))
            if values.max() <= 1 + EPSILON:
                break
            entering_column = candidates[values.argmax()]
            direction = np.einsum("ij,j", inverse, entering_column)
            eligible = np.flatnonzero(direction > EPSILON)
            leaving = eligible[
                np.argmin((repeats[eligible] + EPSILON) / direction[eligible])
            ]
            step = repeats[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            repeats = np.maximum(repeats - step * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[:, leaving], repeats[leaving], inverse[leaving] = (
                entering_column,
                step,
                pivot_row,
            )
    return basis.T.astype(int), _invert_matrix(basis) @ demand


def _length_class(length: int, capacity: int) -> int:
    step = (
        1
        << (
            min(length // STEPS_PER_LENGTH, capacity // STEPS_PER_SEQUENCE) // 2
        ).bit_length()
    )
    return min(capacity, -(-length // step) * step)


def _assign_actual_lengths(
    slots: list[deque], repeats: int, remaining: Counter
) -> Iterator[Pattern]:
    """Fill each slot of a column from its length class, starting a new pattern whenever a length is exhausted."""
    change_points = defaultdict(dict)
    for slot, lengths in enumerate(slots):
        n_filled = 0
        while n_filled < repeats:
            change_points[n_filled][slot] = length = lengths[0]
            n_assigned = min(repeats - n_filled, remaining[length])
            n_filled, remaining[length] = (
                n_filled + n_assigned,
                remaining[length] - n_assigned,
            )
            if not remaining[length]:
                lengths.popleft()
    slot_lengths, starts = {}, sorted(change_points)
    for start, end in zip(starts, [*starts[1:], repeats]):
        slot_lengths.update(change_points[start])
        yield Pattern(tuple(slot_lengths.values()), end - start)


def _first_fit_decreasing(remaining: Counter, capacity: int) -> Iterator[Pattern]:
    """Pack the few pieces left after rounding down the LP solution, using first-fit decreasing."""
    lengths = sorted(+remaining)
    while lengths:
        selected, free_space = [], capacity
        while n_fitting := bisect_right(lengths, free_space):
            selected.append(length := lengths[n_fitting - 1])
            free_space, remaining[length] = free_space - length, remaining[length] - 1
            if not remaining[length]:
                del lengths[n_fitting - 1]
        yield Pattern(tuple(selected), 1)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns, fullest first, with exactly ``histogram[length]`` pieces of each length up to ``capacity``."""
    remaining = +Counter(histogram)
    lengths_by_class = defaultdict(deque)
    patterns = []
    if not remaining:
        return patterns
    for length in sorted(remaining, reverse=True):
        lengths_by_class[_length_class(length, capacity)].append(length)
    sizes = np.array(sorted(lengths_by_class))
    demand = np.array(
        [sum(remaining[length] for length in lengths_by_class[size]) for size in sizes]
    )
    for column, fractional_repeats in zip(
        *solve_relaxation(sizes, demand.astype(float), capacity)
    ):
        repeats = max(
            0,
            min(
                int(fractional_repeats + EPSILON),
                *(demand[column > 0] // column[column > 0]).tolist(),
            ),
        )
        demand -= repeats * column
        patterns += _assign_actual_lengths(
            [lengths_by_class[size] for size in np.repeat(sizes, column)[::-1]],
            repeats,
            remaining,
        )
    patterns += _first_fit_decreasing(remaining, capacity)
    return sorted(patterns, key=lambda pattern: -sum(pattern.lengths))
