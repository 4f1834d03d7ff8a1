"""Hashes of many substrings at once, for the steps that look for shared text."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


class SubstringHash:
    """Polynomial hashes of any substrings of a byte array, from running sums."""

    _powers = np.ones(1, "u8")
    _inverse = np.ones(1, "u8")

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self._powers) < n:
            for name, base in (("_powers", _FACTOR), ("_inverse", pow(_FACTOR, -1, 2**64))):
                steps = np.full(n, base, "u8")
                steps[0] = 1
                setattr(SubstringHash, name, np.cumprod(steps))
        self.sums = np.zeros(n, "u8")
        np.cumsum(np.take(_BYTES, data) * self._powers[:n - 1], out=self.sums[1:])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of one length, by their start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self._inverse[:n] + np.uint64(width))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverse[start] + (end - start).astype("u8"))
