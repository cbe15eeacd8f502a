"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.arrays import gather_ranges, segment_hashes, utf8_bytes

#: Shingle length in words.
WIDTH = 5

# A-Z become a-z; other bytes stay, so letters outside ASCII keep their case.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased) and row offsets."""
    data, offsets = utf8_bytes(column)
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # a text begins a word of its own
    starts = np.flatnonzero(inside & ~before)
    after = np.ones(len(data) + 1, bool)
    after[: len(data)] = ~inside
    after[offsets[1:]] = True
    ends = np.flatnonzero(after[1:] & inside) + 1
    return segment_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within a row, and row offsets.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes, offsets = words(column)
    counts = np.diff(offsets)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = gather_ranges(offsets[:-1], sizes)
    shingles = segment_hashes(hashes, starts, np.minimum(starts + width, np.repeat(offsets[1:], sizes)))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(bounds, bounds[1:]):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles) + 1, bool)
    fresh[1:-1] = shingles[1:] != shingles[:-1]
    fresh[bounds] = True
    fresh = fresh[:-1]
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
