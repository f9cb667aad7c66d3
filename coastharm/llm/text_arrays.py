"""Vectorised word and window hashing over the UTF-8 bytes of Arrow text columns.

The functions work on blocks of documents laid end to end in one byte array.
Only ASCII bytes separate words here, so working on bytes gives the same words
as working on characters.  A NULL text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 18

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z

#: Bytes inside words that are parted by ASCII white space.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[32, 9, 10, 11, 12, 13]] = False

#: Bytes inside words of lower-cased text made of a-z, 0-9 and all non-ASCII characters.
PLAIN_WORD = np.zeros(256, dtype=bool)
PLAIN_WORD[48:58] = PLAIN_WORD[97:123] = PLAIN_WORD[128:] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if way == "up" else _BASE_INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of rows of about ``block_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the row that each belongs to."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = word_byte[data]
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    bounds = offsets[1:-1]
    before[bounds[bounds < len(data)]] = False
    after[bounds[bounds > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; equal bytes have equal hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * _power("up", len(data)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


def window_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """``span_hashes`` of the ``n`` bytes from each place on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * _power("up", len(data)), dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * _power("down", len(data) - n + 1))


def gram_hashes(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words within a row, and the index of each one's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _U(_BASE) + hashes[i : i + count]
    first = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return mix(total[first]), first
