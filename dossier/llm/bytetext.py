"""Vectorised views of the texts in an Arrow batch: bytes, words and hashes of byte ranges.

Texts are handled as UTF-8 bytes, so no text is decoded and odd characters cannot fail. Work runs
over slices of half a megabyte, whatever the length of the batch, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Words are runs of bytes other than the space and the controls from tab to carriage return.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Hashes modulo 2^64 are quick but have colliding texts of 1,024 bytes and more, whatever their base.
# They are for short ranges. Words and lines, of any length, are hashed modulo two primes.
_BASE = 0x9E3779B97F4A7C15 | 1
_PRIMES = ((2147483647, 1103515245), (2147483629, 1664525017))
_SUMMED = 1 << 24
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse, modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


@cache
def prime_powers(size: int, prime: int, base: int) -> np.ndarray:
    """The first `size` powers of a base modulo a prime below 2^31."""
    table = np.ones(1, np.uint64)
    while len(table) < size:
        table = np.concatenate((table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)))
    return table[:size].astype(np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Some rows of a batch: their bytes in one array, row r at offsets[r]:offsets[r + 1]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words; no word runs over a row's end."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = IS_WORD[self.data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cut = self.offsets[1:-1]
        crossed = cut[inside[cut] & inside[cut + 1]]
        starts[crossed] = True
        ends[crossed] = True
        return np.flatnonzero(starts), np.flatnonzero(ends)

    @cached_property
    def word_rows(self) -> np.ndarray:
        """Where each row's words begin in `words`, with their number at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        up, _ = powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
        return total

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of short byte ranges; equal bytes give equal hashes anywhere."""
        _, down = powers(len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * down[starts])

    @cached_property
    def _prime_prefixes(self) -> list[np.ndarray]:
        sums = []
        for prime, base in _PRIMES:
            total, carried = np.zeros(len(self.data) + 1, np.uint64), np.uint64(0)
            up = prime_powers(_table_size(len(self.data)), prime, base)
            for at in range(0, len(self.data), _SUMMED):
                part = slice(at, min(at + _SUMMED, len(self.data)))
                own = np.cumsum((self.data[part].astype(np.uint64) + np.uint64(1)) * up[part]) + carried
                total[part.start + 1 : part.stop + 1] = own
                carried = own[-1] % np.uint64(prime)
            sums.append(total)
        return sums

    def long_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges of any length; equal bytes give equal hashes anywhere."""
        code = np.zeros(len(starts), np.uint64)
        for (prime, base), total in zip(_PRIMES, self._prime_prefixes):
            down = prime_powers(_table_size(len(self.data)), prime, pow(base, -1, prime))
            own = total[ends] % np.uint64(prime) + np.uint64(prime) - total[starts] % np.uint64(prime)
            code = code << np.uint64(32) | own * down[starts] % np.uint64(prime)
        return mix(code)


def _table_size(size: int) -> int:
    """Tables of powers are made for few different sizes."""
    return max(SLICE_BYTES + 1, 1 << (size + 1).bit_length()) if size > SLICE_BYTES else SLICE_BYTES + 1


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a binary or text column in slices of about `limit` bytes, at least one row each."""
    _, offsets, data = column.buffers()
    wide = np.int64 if column.type in (pa.large_binary(), pa.large_string()) else np.int32
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        part = everything[bounds[row] : bounds[stop]]
        yield Texts(row, LOWER[part] if lower else part, bounds[row : stop + 1] - bounds[row])
        row = stop


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of `n` consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    found = np.full(count, np.uint64(n))
    for i in range(n):
        found = mix(found * np.uint64(0x2545F4914F6CDD1D) + words[i : i + count])
    return found
