"""Hash the words of whole Arrow string columns with a few array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Equal words have equal 64-bit
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20240607)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = np.empty((2, 0), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    """Row 0: powers of the step; row 1: their inverses modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        table = np.empty((2, max(n, BLOCK_BYTES)), np.uint64)
        table[0], table[1] = _STEP, _BACK
        table[:, 0] = 1
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of documents as (first row, hashes of all words, words before each row).

    The last array has one entry more than the block has rows. Null texts have
    no words. A block holds about a megabyte of text, or one longer document.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        at = ends[row : last + 1] - ends[row]
        block = data[ends[row] : ends[last]]
        yield row, *_hash_block(block, at)
        row = last


def _hash_block(block: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(block)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = _IS_WORD[block]
    first, final = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    final[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < n)]
    first[edges] = inside[edges]
    final[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(final) + 1
    powers = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[block] * powers[0, :n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * powers[1, starts])
    return hashes, np.searchsorted(starts, at)
