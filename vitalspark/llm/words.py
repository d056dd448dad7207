"""Words and word shingles of whole Arrow columns, hashed without a Python loop over words.

A text is its UTF-8 bytes. Each byte has a random 64-bit value (upper-case A-Z the value of the
lower-case letter, separators zero), a word is the polynomial sum of its bytes, and a shingle the
weighted sum of its words, both finished by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Hashes the words of texts; `separators` are the bytes between words."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        values[65:91] = values[97:123]
        self.values = np.where(self.inside, values, np.uint64(0))

    def hashes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of texts laid end to end in `data`, and each text's first word in them.

        `bounds` holds where each text starts, and the end; so does the second result.
        """
        inside = self.inside[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        first[heads] = inside[heads]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
        sums = np.add.reduceat(self.values[data] * _powers(_BASE, len(data)), starts)
        return mix(sums * _powers(_INVERSE, len(data))[starts]), np.searchsorted(starts, bounds)


def pieces(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of rows of about `size` bytes: first row, bytes, bounds.

    A text is never cut, so memory follows the longest text. Null counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `width` words.

    A text with fewer words has its whole sequence as the only shingle, one without words none.
    """
    weights = _powers(0xD6E8FEB86659FD93, width + 1)
    n = max(0, len(words) - width + 1)
    runs = np.full(n, weights[width])
    for k in range(width):
        runs += words[k : k + n] * weights[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix((words[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
