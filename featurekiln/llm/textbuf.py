"""Vectorised views of Arrow string columns: whole batches as one byte buffer with row offsets.

The classifiers and matchers of this package hash character or word n-grams of whole texts.  Doing
that per text, or per word, is slow in Python; over one buffer for many texts numpy does it in a few
passes.  Rows are taken in runs of a bounded number of bytes, so memory does not depend on how many
rows an Arrow batch holds (a single longer text makes a run of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        start, end = offsets[first], offsets[last]
        yield first, data[start:end], offsets[first:last + 1] - start
        first = last


def ngram_codes(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash of the ``n`` bytes starting at each position, in ``bits`` bits (positions near the end are dropped)."""
    if len(data) < n:
        return np.empty(0, np.uint32)
    size = len(data) - n + 1
    codes = data[:size].astype(np.uint32)
    for i in range(1, n):
        codes *= np.uint32(0x01000193)
        codes ^= data[i:i + size]
    codes *= np.uint32(0x9E3779B1)
    codes >>= np.uint32(32 - bits)
    return codes


def row_sums(values: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Sum ``values`` of the n-grams that lie wholly within each row."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    starts = np.minimum(offsets[:-1], len(values))
    ends = np.clip(offsets[1:] - n + 1, starts, len(values))
    return total[ends] - total[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, where it ends, and the first word of each row (one more for the end).

    Words are runs of letters and digits; of other scripts, Latin-1 signs, general and CJK punctuation
    separate words and everything else belongs to them.  In scripts written without spaces (Chinese, Japanese,
    Thai, Lao) every character is a word.
    """
    inside = _WORD[data]
    after = np.concatenate((data[1:], [0]))
    for lead, low, high, width in ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3)):
        at = np.flatnonzero((data == lead) & (after >= low) & (after <= high))
        for i in range(width):
            inside[np.minimum(at + i, len(data) - 1)] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] |= inside[offsets[:-1][offsets[:-1] < len(data)]]
    alone = ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)) | (data == 0xF0)
    begins |= alone & inside
    starts = np.flatnonzero(begins)
    finish = inside.copy()
    finish[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(finish) + 1
    # The hash of a word is a difference of running sums, moved back to position 0.
    power = np.cumprod(np.full(len(data), _STEP))
    running = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * power)))
    back = np.cumprod(np.full(len(data), _BACK))
    words = (running[ends] - running[starts]) * back[starts] if len(starts) else np.empty(0, np.uint64)
    words ^= words >> np.uint64(32)
    return words * _BASE, ends, np.searchsorted(starts, offsets)
