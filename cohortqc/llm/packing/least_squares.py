"""Non-negative least-squares histogram packing, based on Krell et al. (2021).

A combination is up to three piece lengths that exactly fill the context window; 0 means no piece.
The solver finds non-negative repeat counts that minimise the squared error between the pieces used
and the length histogram. A window of 2,048 has 350,000 combinations, but solutions are sparse, so
each sweep enumerates them again and adds only the promising ones to the active set.
"""

import numpy as np

# Stop when a sweep reduces the squared error by less than this fraction, or the error is below 1.
_STALL_TOLERANCE = 0.003
_STEPS_PER_SWEEP = 60


def solve_repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return combinations and their positive repeat counts for a histogram of lengths 0..window."""
    target = histogram.astype(np.float64)
    combinations = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    residual = target
    error = target @ target
    prev_error = np.inf
    while 1 <= error < (1 - _STALL_TOLERANCE) * prev_error:
        candidates, step_sizes = _select_candidate_combinations(
            np.where(histogram > 0, residual, -np.inf)
        )
        stacked = np.vstack([combinations, candidates])
        combinations, inverse_indices = np.unique(stacked, axis=0, return_inverse=True)
        repeats = np.bincount(inverse_indices, np.concatenate([repeats, step_sizes]))
        repeats = _run_projected_gradient(combinations, repeats, target)
        combinations = combinations[repeats > 0]
        repeats = repeats[repeats > 0]
        residual = target - count_pieces_used(combinations, repeats, len(target))
        error, prev_error = residual @ residual, error
    return combinations, repeats


def count_pieces_used(
    combinations: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    """Return the histogram of piece lengths used by the combinations, weighted by ``repeats``."""
    used = np.bincount(combinations.ravel(), np.repeat(repeats, 3), n_lengths)
    used[0] = 0
    return used


def _select_candidate_combinations(
    residual: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the steepest-descent combination and its step size for each longest piece length.

    ``residual`` is updated in place after each pick, so the picks do not all use the same lengths.
    """
    window = len(residual) - 1
    candidates = []
    step_sizes = []
    residual[0] = 0
    for longest in np.flatnonzero(np.isfinite(residual))[::-1].tolist():
        remaining = window - longest
        middle_lengths = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        if not len(middle_lengths):
            break
        gains = residual[middle_lengths] + residual[remaining - middle_lengths]
        best_idx = gains.argmax()
        if (gain := gains[best_idx] + residual[longest]) > 0:
            candidates.append(
                (
                    longest,
                    middle_lengths[best_idx],
                    remaining - middle_lengths[best_idx],
                )
            )
            lengths = [length for length in candidates[-1] if length]
            step_sizes.append(gain / sum(map(lengths.count, lengths)))
            np.subtract.at(residual, lengths, step_sizes[-1])
    return np.array(candidates, np.int64).reshape(-1, 3), np.array(step_sizes)


def _run_projected_gradient(
    combinations: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, preconditioned by the Gram matrix row sums."""
    first, second, third = combinations.T.copy()

    def sum_per_combination(per_length: np.ndarray) -> np.ndarray:
        return per_length[first] + per_length[second] + per_length[third]

    row_sums = sum_per_combination(
        count_pieces_used(combinations, np.ones(len(repeats)), len(target))
    )
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        neg_gradient = sum_per_combination(
            target - count_pieces_used(combinations, lookahead, len(target))
        )
        updated = np.maximum(lookahead + neg_gradient / row_sums, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats
