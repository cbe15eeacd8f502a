"""Vectorised helpers on Arrow string columns, shared by the text operators.

A batch of texts is treated as one flat array with row offsets, so tasks spend
their time in numpy rather than in a Python loop per document or word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end and the n + 1 row offsets into them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end (unsigned 32-bit) and the row offsets into them."""
    data, offsets = utf8_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, starts[offsets]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a fixed, well-mixing permutation)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def segment_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of symbols[start:end] for every segment, by prefix sums.

    Equal segments hash alike wherever they stand: the polynomial's power at
    the segment's start is divided out (the base is odd, hence invertible).
    """
    powers, inverse = _powers(len(symbols) + 1)
    sums = np.empty(len(symbols) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(mix(symbols + GOLDEN) * powers[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


_TABLES: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, kept for later batches."""
    if not _TABLES or len(_TABLES[0]) < n:
        base = 0x5851F42D4C957F2D
        size = 1 << max(16, int(n).bit_length())
        _TABLES[:] = [_series(base, size), _series(pow(base, -1, 1 << 64), size)]
    return _TABLES[0], _TABLES[1]


def _series(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of all ranges, end to end."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every element of a flat array with these row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pieces(batches, column: str, most_bytes: int = 1 << 21):
    """Cut Arrow batches so that each piece holds about ``most_bytes`` of text.

    Keeps a task's memory bounded whatever the length of the texts; a text
    longer than the bound comes alone and whole.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
