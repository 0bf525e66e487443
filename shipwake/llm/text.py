"""Words and byte windows of many texts at once, as numpy arrays.

Inside a task, an Arrow column of texts is one buffer of UTF-8 bytes with
offsets. All helpers here work on that buffer without a Python loop over
words: a polynomial hash of any byte range comes from two prefix sums, so
hashing every word, or every window of a fixed length, is a few array
operations. Hashes depend on the bytes alone, never on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# white space between words: space, tab, line feed, vertical tab, form feed, carriage return
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# all that is neither an ASCII letter or digit nor part of a longer character
MARKS = np.arange(256) < 128
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place where possible)."""
    h = h ^ (h >> U64(33))
    h *= U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    h ^= h >> U64(33)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 19)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash sums: entry i covers the first i bytes."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(CODES[data] * up, dtype=U64, out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each `start` up to each `end`."""
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def hashes_in_steps(data: np.ndarray, start: np.ndarray, end: np.ndarray, step: int = 1 << 18) -> np.ndarray:
    """The same hashes for ascending ranges that don't overlap, worked out in steps of so many bytes to save memory."""
    out = np.zeros(len(start), U64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + step, "right")))
        base = start[i]
        out[i:j] = range_hashes(prefix_hashes(data[base : end[j - 1]]), start[i:j] - base, end[i:j] - base)
        i = j
    return out


def window_hashes(data: np.ndarray, length: int, block: int = 1 << 18) -> np.ndarray:
    """Hash of every window of `length` bytes, by its first byte, worked out in blocks to save memory."""
    out = np.zeros(max(len(data) - length + 1, 0), U64)
    for i in range(0, len(out), block):
        part = data[i : i + block + length - 1]
        n = len(part) - length + 1
        sums = prefix_hashes(part)
        out[i : i + n] = mix((sums[length:] - sums[:n]) * powers(n)[1])
    return out


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding about `max_bytes` each.

    A null text counts as empty. A text longer than `max_bytes` is a slice
    of its own, always whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last
    # Arrow keeps freed memory for itself otherwise, beside that of numpy
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word among them."""
    start, end, first = word_ranges(data, offsets)
    return hashes_in_steps(LOWER[data] if lower else data, start, end), first


def word_ranges(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the position of each text's first word (one more at the end).

    `between` tells for each byte whether it separates words.
    """
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = between[data]
    inside = ~gap[1:-1]
    opens, closes = gap[:-2].copy(), gap[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = True
    closes[edges - 1] = True
    start = np.flatnonzero(inside & opens)
    end = np.flatnonzero(inside & closes) + 1
    return start, end, np.searchsorted(start, offsets)
