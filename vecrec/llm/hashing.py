"""64-bit hashes of words, word windows and byte windows, computed over whole Arrow columns.

A text column is one byte buffer with row offsets, so hashes of all its
substrings come from one running sum: with a random 64-bit value ``t`` per
byte and an odd base ``P``, the prefix sums of ``t[b_i] * P**i`` modulo 2**64
give the hash of any span after division by ``P**start`` (``P`` is odd and so
has an inverse).  A final bit mixer spreads the result.  Equal spans always
have equal hashes; unequal ones agree with probability about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of arbitrary spans of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._inverse = _powers(_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, n), out=self._sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start] + (stop - start).astype(np.uint64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets, counted from the first row; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row (one entry more than rows).

    ``parts`` marks the byte values that part words.
    """
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~parts[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stop = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return start, stop, np.searchsorted(start, offsets)


def word_hashes(texts: pa.Array, parts: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the number of words before each row."""
    data, offsets = text_buffer(texts)
    start, stop, rows = word_spans(data, offsets, parts)
    return SpanHasher(BYTE_VALUES[LOWER[data]])(start, stop), rows


def window_starts(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First item and row of every window of ``width`` consecutive items that lies within one row."""
    counts = np.maximum(np.diff(rows) - (width - 1), 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + rows[:-1][row]
    return first, row


def slices(texts: pa.Array, max_bytes: int = 1 << 18):
    """Row ranges of a column of about ``max_bytes`` text each, so that working memory stays bounded; a longer row stands alone."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, end
        row = end
