"""Compute sequence packing patterns and their repeat counts from a length histogram.

Implements the non-negative least-squares packing of Krell et al. (2021). The problem size depends on the context length
rather than the corpus: each combination of up to three lengths that exactly fills a sequence is a matrix column, and
the histogram is the target vector.
"""

from collections import defaultdict

import numpy as np

Pattern = tuple[int, ...]
_RELATIVE_TOLERANCE = 1e-9
_MAX_STEPS_PER_LENGTH = 10


def plan_packing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that exactly cover the pieces in the histogram.

    ``histogram[n]`` is the number of pieces of length ``n``, and the last index is the sequence capacity. The solved
    counts are rounded and capped by the available pieces; any remaining pieces are packed greedily.
    """
    remaining, plan = histogram.astype(np.int64), []
    patterns = enumerate_exact_patterns(remaining > 0)
    repeats = solve_repeats(patterns, remaining)
    for rounded in (np.floor(repeats), np.rint(repeats % 1)):
        for pattern_index in np.flatnonzero(rounded):
            pattern = patterns[pattern_index][patterns[pattern_index] > 0]
            lengths, occurrences = np.unique(pattern, return_counts=True)
            if count := min(
                int(rounded[pattern_index]),
                int((remaining[lengths] // occurrences).min()),
            ):
                remaining[lengths] -= count * occurrences
                plan.append((tuple(pattern.tolist()), count))
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of one to three available lengths that sum to the capacity, as zero-padded rows."""
    capacity = len(is_present) - 1
    is_usable = np.concatenate([[True], is_present[1:]])
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - shortest - middle, middle, shortest])
    return patterns[(patterns[:, 0] >= middle) & is_usable[patterns].all(axis=1)]


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative pattern repeat counts that minimise the squared error against the histogram.

    The Lawson-Hanson active-set method selects no more patterns than there are lengths, so rounding loss is small.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    target = np.concatenate([[0.0], histogram[1:]])
    basis = _Basis(patterns, len(target))
    solution = np.zeros(0)
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(_MAX_STEPS_PER_LENGTH * len(target)):
        gains = basis.residual(target, solution)[columns].sum(axis=0)
        gains[basis.members] = 0
        if gains.max() <= _RELATIVE_TOLERANCE * target.max() or not basis.add(
            int(gains.argmax())
        ):
            break
        solution = np.append(solution, 0.0)
        while (candidate := basis.least_squares(target, solution)).min() < 0:
            step_limits = np.divide(
                solution,
                solution - candidate,
                out=np.full(len(candidate), np.inf),
                where=candidate < 0,
            )
            solution = basis.remove(
                int(step_limits.argmin()),
                np.maximum(solution + step_limits.min() * (candidate - solution), 0),
            )
        solution = candidate
    repeats[basis.members] = solution
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack pieces longest first into the fullest sequence that fits them, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space[free_space]
                ),
                capacity,
            )
            pattern, available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            count = min(available, remaining // per_sequence)
            if pattern and count < available:
                by_free_space[free_space].append((pattern, available - count))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, count)
            )
            remaining -= per_sequence * count
    return [entry for entries in by_free_space.values() for entry in entries]


class _Basis:
    """The selected patterns and their inverse Gram matrix, updated incrementally as patterns are added or removed."""

    def __init__(self, patterns: np.ndarray, num_lengths: int):
        self.members = np.zeros(0, int)
        self._fills, self._lengths = patterns, num_lengths
        self._space = np.zeros((num_lengths, num_lengths))
        self._change = np.zeros((num_lengths, num_lengths))

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def residual(self, target: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        residuals = target - np.bincount(
            self._fills[self.members].ravel(), repeats.repeat(3), self._lengths
        )
        residuals[0] = 0
        return residuals

    def least_squares(self, target: np.ndarray, estimate: np.ndarray) -> np.ndarray:
        """Solve for the unconstrained repeat counts. Refining ``estimate`` keeps rounding errors from accumulating."""
        return estimate + self._inverse @ self.residual(target, estimate)[
            self._fills[self.members]
        ].sum(axis=1)

    def add(self, pattern_index: int) -> bool:
        """Add a pattern unless it is linearly dependent on the basis, and return whether it was added."""
        column = np.bincount(
            self._fills[pattern_index], minlength=self._lengths
        ).astype(float)
        column[0] = 0
        inner_products = column[self._fills[self.members]].sum(axis=1)
        coefficients = self._inverse @ inner_products
        schur_complement = column @ column - inner_products @ coefficients
        if schur_complement < _RELATIVE_TOLERANCE:
            return False
        self.members = np.append(self.members, pattern_index)
        self._inverse[-1], self._inverse[:, -1] = 0, 0
        self._add_outer(np.append(coefficients, -1), 1 / schur_complement)
        return True

    def remove(self, index: int, repeats: np.ndarray) -> np.ndarray:
        """Remove the member at ``index`` by moving the last member into its slot, and return the reordered repeats."""
        self._add_outer(self._inverse[index].copy(), -1 / self._inverse[index, index])
        for values in (self._inverse, self._inverse.T, self.members, repeats):
            values[index] = values[-1]
        self.members = self.members[:-1]
        return repeats[:-1]

    def _add_outer(self, vector: np.ndarray, factor: float) -> None:
        update = np.outer(
            factor * vector, vector, out=self._change[: len(vector), : len(vector)]
        )
        np.add(self._inverse, update, out=self._inverse)
