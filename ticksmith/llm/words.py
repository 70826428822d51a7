"""Words and word shingles of whole texts as 64-bit numbers, computed on Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes, so memory doesn't follow the batch size.
BLOCK_BYTES = 1 << 19

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 8 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Block:
    """Some texts one after the other: ``data[offsets[i]:offsets[i + 1]]`` is text i, row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a text column in blocks of about ``limit`` bytes; null counts as empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(block: Block, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, A-Z lower-cased, and per text the index of its first word (one more at the end).

    ``between`` marks the bytes that stand between words.
    """
    data, offsets = block.data, block.offsets
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles of ``size`` words; of fewer words, the whole text is one shingle."""
    words, at = word_hashes(block)
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i] + np.uint64(i + 1)) if len(total) else total
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            yield np.unique(total[a : b - size + 1])
        elif b > a:
            short = np.uint64(b - a)
            whole = np.array([short], dtype=np.uint64)
            for x in words[a:b]:
                whole = mixed(whole * np.uint64(31) + x)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A number for each ``size`` bytes in a row."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _power(_INVERSE, len(data))[: len(data) - size + 1])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for the bytes from each start up to its end."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
