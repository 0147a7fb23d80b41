"""Static range asymmetric numeral coding of token ids, many lanes at a time.

Tokens of a block are dealt to ``LANES`` interleaved coders that share one
frequency table, so numpy codes a row of tokens per step.  Blocks are
independent.  A block keeps the coders' states every ``CHECKPOINT_ROWS`` rows
(reading can start at any of them) and a checksum of its code words.
"""

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_ROWS = 256
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


class CorruptBlock(ValueError):
    """A block's code words don't match its checksum."""


@dataclass
class FrequencyTable:
    """Share of each id out of 2**SCALE_BITS, and where its range of slots starts."""

    shares: np.ndarray
    starts: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Shares in proportion to ``counts``; every id gets at least one slot, so any id can be coded."""
        size = 1 << SCALE_BITS
        if len(counts) > size // 2:
            raise ValueError(f"at most {size // 2} ids fit the table")
        free = size - len(counts)
        shares = 1 + np.floor(counts * (free / max(1, counts.sum()))).astype(np.int64)
        shares[np.argmax(shares)] += size - shares.sum()
        starts = np.concatenate([[0], np.cumsum(shares)[:-1]])
        return cls(shares.astype(np.uint64), starts.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), shares))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes, list[int], int]:
    """Code words, the states at each checkpoint, where each checkpoint's words start, and the checksum."""
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words, states, left, written = [], [], [], 0
    rows = -(-len(ids) // LANES)
    for row in range(rows - 1, -1, -1):
        part = ids[row * LANES : (row + 1) * LANES]
        x, share = state[: len(part)], table.shares[part]
        full = x >= share << np.uint64(63 - SCALE_BITS)
        if full.any():
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            x[full] >>= _WORD
        high = x // share
        x[:] = (high << _SCALE) + (x - high * share) + table.starts[part]
        if row % CHECKPOINT_ROWS == 0:
            states.append(state.astype("<u8").tobytes())
            left.append(written)
    code = b"".join(w.tobytes() for w in reversed(words))
    return code, b"".join(reversed(states)), [written - n for n in reversed(left)], zlib.crc32(code)


def decode(
    code: bytes, states: bytes, positions: list[int], checksum: int, count: int, table: FrequencyTable, first: int = 0
) -> np.ndarray:
    """The ids of a block of ``count`` ids from the ``first``-th on, starting at the checkpoint before it."""
    if zlib.crc32(code) != checksum:
        raise CorruptBlock("the checksum of a token block is wrong")
    if first >= count:
        return np.zeros(0, dtype=np.uint32)
    words = np.frombuffer(code, "<u4").astype(np.uint64)
    start = first // (LANES * CHECKPOINT_ROWS)
    state = np.frombuffer(states, "<u8")[start * LANES : (start + 1) * LANES].astype(np.uint64)
    at, begin = positions[start], start * LANES * CHECKPOINT_ROWS
    out = np.empty(count - begin, dtype=np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for a in range(0, len(out), LANES):
        x = state[: min(LANES, len(out) - a)]
        slot = x & mask
        ids = table.slots[slot]
        out[a : a + LANES] = ids
        x[:] = table.shares[ids] * (x >> _SCALE) + slot - table.starts[ids]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = x[empty] << _WORD | words[at : at + len(empty)]
        at += len(empty)
    return out[first - begin :]
