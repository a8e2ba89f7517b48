"""Near-duplicate similarity settings and a sequential test that avoids most exact comparisons.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    False negatives occur only by chance. At the threshold, the default bands miss 5 pairs per
    million and the sequential test misses at most ``miss_probability``. Both rates drop sharply
    above it.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_size: int = 4
    batch_size: int = 32
    miss_probability: float = 1e-5

    @property
    def signature_length(self) -> int:
        return self.n_bands * self.band_size

    def links(self, n_shared: int, size: int, other_size: int) -> bool:
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def posterior_above(threshold: float, n_compared: int) -> np.ndarray:
    """Return P(similarity >= threshold) for 0, 1, ... matches in ``n_compared`` MinHash values.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    n_trials = n_compared + 1
    return np.cumsum(
        [
            math.comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
            for k in range(n_trials)
        ]
    )


class SequentialTest:
    """Compares signatures in batches and prunes a pair as soon as a match becomes unlikely."""

    def __init__(self, similarity: SimilarityConfig):
        length = similarity.signature_length
        threshold = similarity.percent / 100
        batch_ends = [
            *range(similarity.batch_size, length, similarity.batch_size),
            length,
        ]
        # For a pair at the threshold, the posterior drops to p with probability at most
        # p / (1 - threshold). The false-negative budget is split evenly across the batches.
        min_posterior = similarity.miss_probability * (1 - threshold) / len(batch_ends)
        self.matches_needed = {
            end: int(np.searchsorted(posterior_above(threshold, end), min_posterior))
            for end in batch_ends
        }

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` (row indices into ``signatures``) that pass after every batch."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for end, min_matches in self.matches_needed.items():
            batch = signatures[:, start:end]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs
