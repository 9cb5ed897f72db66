"""64-bit hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of all runs of ``length`` successive words, by sums of a polynomial in the position."""

    def __init__(self, length: int):
        self.length = length
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, words: np.ndarray) -> np.ndarray:
        """One hash for each start of a run; fewer words than a run have none."""
        if len(words) < self.length:
            return np.zeros(0, np.uint64)
        if len(words) >= len(self.powers):
            size = 2 * len(words) + 1
            self.powers, self.inverses = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, step, np.uint64))]) for step in (_STEP, _BACK))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:len(words)])])
        return mixed((sums[self.length:] - sums[:-self.length]) * self.inverses[:len(sums) - self.length])
