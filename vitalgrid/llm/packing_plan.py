"""The linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences with identical layouts are stored as one ``SequenceGroup`` with a count, so time and memory depend on the
capacity rather than the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class SequenceGroup(NamedTuple):
    """A layout shared by ``sequences`` sequences: ``contents`` as (length, copies) pairs and ``free`` unused tokens."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, num_sequences: int, length: int, copies: int) -> SequenceGroup:
        """Return a group of ``num_sequences`` of these sequences, each with ``copies`` more pieces of ``length``."""
        return SequenceGroup(
            self.free - length * copies,
            num_sequences,
            (*self.contents, (length, copies)),
        )


def build_linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Each group holds (length, count) pairs and is keyed by its maximum length, to which its pieces are rounded up.
    """
    cardinality = -(-sum(histogram.values()) // num_groups)
    linear_groups: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = linear_groups.setdefault(length, deque())
                free_slots = cardinality
            num_assigned = min(count, free_slots)
            group.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return linear_groups


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the piece counts of the highest-value unbounded knapsack configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, dual_prices + best_value[np.maximum(residuals, 0)], 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    counts = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_added[capacities] >= 0)):
        size_indices = last_added[capacities[active_rows]]
        counts[active_rows, size_indices] += 1
        capacities[active_rows] -= sizes[size_indices]
    return counts


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return the optimal fractional packing of a small set of sizes, as (sizes in a sequence, sequence count) pairs.

    Minimises the sequence count using the simplex method on the configuration LP with Gilmore-Gomory column generation.
    """
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    basis = np.eye(len(sizes))
    basis_inverse = np.eye(len(sizes))
    # Groups of equal cardinality tie at every pivot, so add a small perturbation to prevent cycling.
    solution = demand_counts / demand_counts.max() + np.random.default_rng(0).uniform(
        1e-9, 2e-9, len(sizes)
    )
    improved = True
    while improved:
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        improved = False
        while (gains := candidates @ basis_inverse.sum(axis=0) - 1).max() > _TOLERANCE:
            entering = candidates[gains.argmax()]
            direction = basis_inverse @ entering
            ratios = np.where(
                direction > _TOLERANCE,
                solution / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution -= direction * ratios[leaving]
            basis[leaving], basis_inverse[leaving], solution[leaving], improved = (
                entering,
                pivot_row,
                ratios[leaving],
                True,
            )
    solution = np.linalg.solve(basis.T, demand_counts)
    return [
        (np.repeat(sizes, counts.astype(int)).tolist(), num_sequences)
        for counts, num_sequences in zip(basis, solution)
    ]


def _assign_group_pieces(
    seq_group: SequenceGroup, linear_group: deque[tuple[int, int]]
) -> Iterator[SequenceGroup]:
    """Move one piece, at its unrounded length, from ``linear_group`` into each sequence while pieces remain."""
    num_pending = seq_group.sequences
    while num_pending and linear_group:
        length, count = linear_group.popleft()
        if count > num_pending:
            linear_group.appendleft((length, count - num_pending))
        yield seq_group.adding(min(count, num_pending), length, 1)
        num_pending -= min(count, num_pending)
    if num_pending and seq_group.contents:
        yield seq_group._replace(sequences=num_pending)


def pack_best_fit_decreasing(
    seq_groups: list[SequenceGroup], histogram: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new sequence if there is none."""
    seq_groups = sorted(seq_groups)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect.bisect_left(seq_groups, (length,))
            seq_group = (
                seq_groups.pop(index)
                if index < len(seq_groups)
                else SequenceGroup(capacity, count)
            )
            # The best-fit sequence remains the best fit as it fills, so add as many pieces as it can hold.
            copies = min(count, seq_group.free // length)
            num_used = min(seq_group.sequences, count // copies)
            bisect.insort(seq_groups, seq_group.adding(num_used, length, copies))
            if num_used < seq_group.sequences and seq_group.contents:
                bisect.insort(
                    seq_groups,
                    seq_group._replace(sequences=seq_group.sequences - num_used),
                )
            count -= num_used * copies
    return seq_groups


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_threshold: float, num_groups: int
) -> list[SequenceGroup]:
    """Return a packing plan containing exactly the pieces in ``histogram``, which maps lengths to counts."""
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if length > large_threshold * capacity
    }
    linear_groups = build_linear_groups(large_histogram, num_groups)
    demand = {
        size: sum(count for _, count in group) for size, group in linear_groups.items()
    }

    plan = []
    for sizes, num_sequences in (
        solve_configuration_lp(demand, capacity) if demand else []
    ):
        seq_groups = [SequenceGroup(capacity, max(0, int(num_sequences + _TOLERANCE)))]
        for size in sizes:
            seq_groups = [
                updated
                for seq_group in seq_groups
                for updated in _assign_group_pieces(seq_group, linear_groups[size])
            ]
        plan += seq_groups

    # Rounding the LP solution down leaves a few large pieces unassigned; pack them with the small pieces.
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_histogram
        }
    )
    for length, count in (entry for group in linear_groups.values() for entry in group):
        remaining[length] += count
    return pack_best_fit_decreasing(plan, remaining, capacity)
