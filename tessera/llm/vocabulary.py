"""Token ids of whole texts from the ids of their distinct parts."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from tessera.llm.arrays import gather_ranges


class PartIds:
    """Remembers the ids of text parts, so that each distinct part is encoded once.

    ``encode`` turns a list of parts into lists of ids. When more than ``most``
    parts are held, all are forgotten but those that the next texts have.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 500_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.starts, self.sizes, self.ids = (np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.uint32))
        self.used = 0

    def _add(self, parts: list[str]) -> None:
        found = self.encode(parts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._store(parts, sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))

    def _store(self, parts: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        first, total = len(self.place), len(ids)
        self.starts = _room(self.starts, first + len(parts))
        self.sizes = _room(self.sizes, first + len(parts))
        self.ids = _room(self.ids, self.used + total)
        self.starts[first : first + len(parts)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[first : first + len(parts)] = sizes
        self.ids[self.used : self.used + total] = ids
        self.used += total
        self.place.update(zip(parts, range(first, first + len(parts)), strict=True))

    def _keep(self, parts: list[str]) -> None:
        """Forget all parts but these."""
        known = list(dict.fromkeys(filter(self.place.__contains__, parts)))
        where = np.fromiter(map(self.place.__getitem__, known), np.int64, len(known))
        sizes = self.sizes[where]
        ids = self.ids[gather_ranges(self.starts[where], sizes)]
        self._clear()
        self._store(known, sizes, ids)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of parts, end to end, and row offsets."""
        parts = [part for text in texts for part in text]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        return self.of_distinct(parts, np.arange(len(parts)), bounds)

    def of_array(self, parts: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the parts of all texts end to end, with ``bounds`` where each text begins."""
        words = parts.dictionary_encode()  # Python handles only the distinct parts
        return self.of_distinct(words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), bounds)

    def of_distinct(self, parts: list[str], order: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts whose parts are ``parts[order]`` end to end, with ``bounds`` where each text begins."""
        if len(self.place) > self.most:
            self._keep(parts)
        places = np.fromiter(map(self.place.get, parts, repeat(-1)), np.int64, len(parts))
        if len(missing := np.flatnonzero(places < 0)):
            new = [parts[k] for k in missing.tolist()]
            self._add(list(dict.fromkeys(new)))
            places[missing] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        where = places[order]
        sizes = self.sizes[where]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[gather_ranges(self.starts[where], sizes)], ends[bounds]


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, at least ``size`` long."""
    return array if len(array) >= size else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


_KEPT: dict[str, PartIds] = {}


def part_ids(path: str, load: Callable[[str], Callable[[list[str]], list[list[int]]]]) -> PartIds:
    """The memory for the tokenizer stored at ``path``, kept for later tasks of the same Python worker."""
    if path not in _KEPT:
        _KEPT[path] = PartIds(load(path))
    return _KEPT[path]
