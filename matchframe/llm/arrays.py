"""Vectorised helpers over Arrow text columns: words, word hashes, shingles and ragged gathers.

A text column reaches Python as one flat UTF-8 byte buffer plus row offsets.  Everything here works on
that buffer with numpy, so a batch costs a few array passes instead of a Python call per word.  Blocks
are a few megabytes, which bounds a worker's memory whatever the size of a partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20   # text handled at a time
HASH_BYTES = 1 << 18    # bytes hashed at a time, small enough for the CPU caches

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
GRAM_CODE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def folded_codes() -> np.ndarray:
    """Byte codes that give A-Z the codes of a-z."""
    codes = _BYTE_CODE.copy()
    codes[65:91] = codes[97:123]
    return codes


FOLDED, EXACT = folded_codes(), _BYTE_CODE

# words of the general kind: anything but blank, tab, line feed, vertical tab, form feed and return
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[32, *range(9, 14)]] = False
# words of letters and digits: ASCII letters, ASCII digits and every character beyond ASCII
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def powers(n: int, step: np.uint64, memo: dict = {}) -> np.ndarray:
    """step**0 .. step**(n-1) modulo 2**64."""
    have = memo.get(int(step))
    if have is None or len(have) < n:
        have = np.full(max(n, HASH_BYTES + 4096), step, np.uint64)
        have[0] = 1
        memo[int(step)] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64) if len(column) else np.zeros(1, np.int64)
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches, column: str = "text", max_bytes: int = BLOCK_BYTES):
    """Slices of the batches with at most ``max_bytes`` of text each (one row may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_text(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of ``kind`` bytes within a row) and the words per row."""
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    filled = offsets[1:] > offsets[:-1]
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    row_first, row_last = offsets[:-1][filled], offsets[1:][filled] - 1
    first[row_first] = inside[row_first]
    last[row_last] = inside[row_last]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans hash alike wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        size = int(ends[end - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * powers(size, _STEP), out=sums[1:])
        s, e = starts[at:end] - base, ends[at:end] - base
        out[at:end] = (sums[e] - sums[s]) * powers(size, _STEP_INVERSE)[s]
        at = end
    return mixed(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (rows are not told apart here)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n] * GRAM_CODE[0]
    for k in range(1, size):
        out += words[k:k + n] * GRAM_CODE[k]
    return mixed(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every span, one span after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    out = np.arange(total, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return out + np.repeat(starts - before, lengths)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's values when rows hold ``counts`` values one after the other."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]
