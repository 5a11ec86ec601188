"""Texts of Arrow batches as numpy arrays: slices, word hashes and segment sums.

A column of texts is one UTF-8 buffer with offsets, so work on all its bytes
can run as a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; every temporary array is a small multiple of it.
BLOCK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: for 64-bit numbers several times as fast as ``np.unique``."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def byte_values(separators: np.ndarray, any_case: bool = True) -> np.ndarray:
    """A random 64-bit value per byte, in ``any_case`` equal for A-Z and a-z; 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if any_case:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


def separator_mask(*ranges: tuple[int, int]) -> np.ndarray:
    """A flag per byte, set within the given inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: ASCII white space: space and tab to carriage return.
WHITE_SPACE = separator_mask((0x20, 0x20), (0x09, 0x0D))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets (nulls are empty)."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: str, limit: int = 4 * BLOCK_BYTES, most_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes of text and ``most_rows`` rows each, or one row."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
    start, rows = 0, batch.num_rows
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), rows, start + (most_rows or rows))
        yield batch.slice(start, end - start)
        start = end


class WordHasher:
    """64-bit hashes of all words of a text buffer, in ``any_case`` letters A-Z taken as a-z."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE, any_case: bool = True):
        self.separators = separators
        self.values = byte_values(separators, any_case)
        self.powers = _powers(_STEP, BLOCK_BYTES)
        self.inverses = _powers(_INVERSE, BLOCK_BYTES)

    def _block(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of the words of one block; ``breaks`` are row starts."""
        n = len(data)
        if n > len(self.powers):
            self.powers, self.inverses = _powers(_STEP, n), _powers(_INVERSE, n)
        word = ~self.separators[data]
        edge = np.empty(n + 1, dtype=bool)
        edge[0], edge[n] = word[0], word[-1]
        np.not_equal(word[1:], word[:-1], out=edge[1:n])
        at = np.flatnonzero(edge)
        starts, ends = at[0::2], at[1::2]
        cuts = breaks[(breaks > 0) & (breaks < n)]
        cuts = cuts[word[cuts] & word[cuts - 1]] if len(cuts) else cuts
        if len(cuts):
            cuts = distinct(cuts)
            starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (starts, ends))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, starts and ends of all words, and where each row's words begin."""
        found, a, n = [], 0, len(data)
        while a < n:
            b = min(a + BLOCK_BYTES, n)
            if b < n:
                free = np.flatnonzero(self.separators[data[a:b]])
                row = offsets[np.searchsorted(offsets, b, "right") - 1]
                b = max(a + int(free[-1]) + 1 if len(free) else a, int(row))
                if b <= a:  # one word longer than a block: take all of it
                    free = np.flatnonzero(self.separators[data[a:]])
                    row = offsets[np.searchsorted(offsets, a, "right")]
                    b = min(a + int(free[0]) + 1 if len(free) else n, int(row))
            low, high = np.searchsorted(offsets, [a, b])
            starts, ends, hashes = self._block(data[a:b], offsets[low:high] - a)
            found.append((starts + a, ends + a, hashes))
            a = b
        if not found:
            empty = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64)
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        return hashes, starts, ends, np.searchsorted(starts, offsets)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; empty segments give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
