"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the space and the characters tab to
carriage return.  Hashing works on the UTF-8 bytes of a whole batch, so no
Python object exists per word.  Equal words have equal hashes on every
machine; different words share one with a chance of about 2 ** -64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of the arrays made from them.
PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BYTE_BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_VALUE[_SPACE] = 0
EXACT = _BYTE_VALUE
LOWER = EXACT.copy()
LOWER[0x41:0x5B] = EXACT[0x61:0x7B]
SHAPE = EXACT.copy()
SHAPE[0x41:0x5B], SHAPE[0x61:0x7B], SHAPE[0x80:], SHAPE[0x30:0x3A] = EXACT[0x41], EXACT[0x61], EXACT[0x61], EXACT[0x30]
_POWERS = _powers(1 << 12)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, back to back, and where each row starts (one more entry than rows)."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cuts(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) that cover the column, each with about ``size`` bytes of text."""
    ends = text_bytes(column)[1][1:]
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    yield from zip(starts.tolist(), [*starts[1:].tolist(), len(ends)])


def _hash_piece(data: np.ndarray, first: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and hashes in ``data``; ``first`` marks bytes at which a row begins."""
    global _POWERS
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1] | first[1:]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, spans)
    longest = int(spans.max())
    if longest > len(_POWERS):
        _POWERS = _powers(max(longest, 2 * len(_POWERS)))
    terms = values[data[starts[0] :]] * _POWERS[place]
    return starts, mix(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(column: pa.Array, values: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a text column: hashes, row offsets, and byte positions.

    Row i's words are ``hashes[offsets[i]:offsets[i + 1]]``.  ``values`` says
    which bytes count as equal: ``EXACT``, ``LOWER`` (A-Z as a-z) or
    ``SHAPE`` (only the kind of character).  Null rows have no words.
    """
    data, rows = text_bytes(column)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[rows] = True
    starts, hashes, at = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):  # end the piece between two words
            breaks = np.flatnonzero(_SPACE[data[end : end + PIECE_BYTES]] | first[end : min(end + PIECE_BYTES, len(data))])
            if len(breaks):
                end += int(breaks[0])
                break
            end = min(end + PIECE_BYTES, len(data))
        s, h = _hash_piece(data[at:end], first[at:end], values)
        starts.append(s + at)
        hashes.append(h)
        at = end
    where = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(where, rows), where


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of one row, and the index of each run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)):
        total += words[k : k + n] * factor
    inside = np.ones(n + width, dtype=bool)
    ends = offsets[1:-1]
    for k in range(1, width):  # a run must not reach over a row's end
        inside[np.maximum(ends - k, 0)[ends - k >= 0]] = False
    starts = np.flatnonzero(inside[:n])
    return mix(total[starts]), starts
