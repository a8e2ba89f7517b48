"""NumPy hashing of token sequences: Karp-Rabin rolling hashes and MinHash signatures."""

from collections.abc import Iterable

import numpy as np
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_SEED = 0x243F6A8885A308D3
_CACHED_VALUES = 2**17


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    encoded = (
        string.encode() if isinstance(string, str) else string for string in strings
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes. Argument order matters."""
    mixed = first.astype(np.uint64) ^ np.uint64(_SEED)
    for values in (*others, 0):
        mixed *= np.uint64(_HASH_BASE)
        mixed ^= mixed >> np.uint64(29)
        mixed += np.asarray(values).astype(np.uint64, copy=False)
    return mixed


class RollingHash:
    """Karp-Rabin prefix sums for hashing any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        terms = values.astype(np.uint64) * powers
        self._sums = np.cumulative_sum(terms, include_initial=True)
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def minhash(hashes: np.ndarray, offsets: np.ndarray, num_perm: int) -> np.ndarray:
    """Compute a signature of ``num_perm`` 32-bit minima for each set delimited by ``offsets``."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = hash_strings(map(str, range(num_perm))).astype(np.uint32) | np.uint32(
        1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_perm), np.uint32)
    if len(values):
        batch_size = max(1, _CACHED_VALUES // len(values))
        for start in range(0, num_perm, batch_size):
            permuted = multipliers[start : start + batch_size, None] * values
            minima = np.minimum.reduceat(permuted, offsets[non_empty], axis=1)
            signatures[non_empty, start : start + batch_size] = minima.T
    return signatures


def band_hashes(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` consecutive minima in each signature."""
    rows = (signatures[:, row::band_size] for row in range(band_size))
    return combine_hashes(*rows, np.arange(signatures.shape[1] // band_size))
