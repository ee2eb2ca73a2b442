"""Vectorised work on the bytes of an Arrow text column: words, word hashes and n-gram hashes.

A hash of any span comes from prefix sums of ``byte * BASE**position`` (mod
2**64), so all words or n-grams of a chunk are hashed in a few numpy passes.
Chunks hold whole texts and about ``CHUNK`` bytes, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
NOT_SPACE = ~SPACES
#: ASCII letters and every byte of a longer UTF-8 character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def powers(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * CHUNK), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK:  # those for a longer text aren't kept
            _powers[base] = have
    return have[:n]


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """Some whole texts: ``data`` holds their bytes; text ``i`` is ``data[bounds[i]:bounds[i+1]]`` and row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, members: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of ``members`` bytes inside each text."""
        inside = members[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data)), out=out[1:])
        return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix64((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[Texts]:
    """The texts of a string column in chunks; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()  # executors share their memory with the JVM beside them
