"""Vectorised 64-bit hashes of array slices, equal on every machine."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so they have inverses modulo 2**64

def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, U64)
    table[0] = 1
    return np.cumprod(table, dtype=U64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables are kept between calls, not sent with tasks."""
    return _power_table(base, -(-n >> 20) << 20 if n > 1 << 16 else 1 << 16)[:n]


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(BASES[0]))


STRIP = 1 << 15  # array work goes in strips that stay in a core's cache


class SliceHash:
    """Hashes of any slices of one array of bytes or 64-bit symbols, each in constant time.

    Prefix sums of symbol * base**position; a slice's sum is shifted back to
    position 0 by the inverse power, so equal slices hash alike wherever they stand.
    """

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        n = len(symbols)
        weights = powers(base, n)
        self.sums = np.zeros(n + 1, U64)
        for a in range(0, n, STRIP):
            part = symbols[a:a + STRIP]
            part = (BYTE_CODES[part] if part.dtype == np.uint8 else part) * weights[a:a + STRIP]
            part[:1] += self.sums[a:a + 1]
            np.cumsum(part, out=self.sums[a + 1:a + 1 + len(part)])
        self.back = powers(pow(base, -1, 1 << 64), n + 1)

    def windows(self, length: int, least_of: int = 1) -> np.ndarray:
        """By start: hash of every slice of this length, or the least of so many in a row."""
        n = max(0, len(self.sums) - length)
        out = np.empty(max(0, n - least_of + 1), U64)
        for a in range(0, len(out), STRIP):
            b = min(a + STRIP, len(out)) + least_of - 1
            part = mix((self.sums[a + length:b + length] - self.sums[a:b]) * self.back[a:b])
            out[a:a + STRIP] = sliding_min(part, least_of)
        return out

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    if len(x) < width:
        return x[:0]
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x
