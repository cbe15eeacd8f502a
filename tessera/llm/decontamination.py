"""Benchmark passages in documents, found by the q-gram lemma.

An item of m characters within k edits of a passage shares at least
m - q + 1 - k * q of its q-grams with it, all on neighbouring diagonals
(position in the document minus position in the item). Documents are first
thinned to stretches dense in q-grams of any item; there, shared q-grams are
counted in overlapping bands of diagonals, and bands that reach an item's
bound are verified by an alignment within the band. Nothing within the edit
budget is missed. Items shorter than a q-gram are found where they stand
unchanged as whole words. Case and runs of white space don't count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import code_points, gather_ranges, pieces
from tessera.llm.staging import stage

#: Length of the q-grams in characters.
Q = 12
#: Edits allowed, as a share of an item's length.
EDITS = 0.05
#: Characters of benchmark text indexed at a time; a larger benchmark takes several passes.
INDEX_CHARACTERS = 8_000_000
#: Text searched at once. A search takes some sixty times as much memory while it runs.
PIECE_BYTES = 1 << 19
_SLOTS = 22  # log2 of the size of the first filter

COLUMNS = "doc_id long, item_id long, start long, end long, edits long"


def _folding() -> np.ndarray:
    """Lower-case code points, and one blank for all white space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(0x1E944):
        low = chr(point).lower()
        if len(low) == 1 and ord(low) != point:
            table[point] = ord(low)
        elif chr(point).isspace():
            table[point] = 32
    return table


def normalise(table: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with single blanks, row offsets, and each symbol's place in its own text."""
    points, offsets = code_points(column)
    symbols = table[points]
    blank = symbols == 32
    keep = np.ones(len(symbols), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    places = np.flatnonzero(keep)
    bounds = np.searchsorted(places, offsets)
    return symbols[places], bounds, places - np.repeat(offsets[:-1], np.diff(bounds))


def gram_hashes(symbols: np.ndarray) -> np.ndarray:
    """Hash of the Q symbols from each position on (the last Q - 1 positions are left out)."""
    one = symbols.astype(np.uint64) + np.uint64(7)
    two = one[:-1] * np.uint64(0x5851F42D4C957F2D) + one[1:]
    four = two[:-2] * np.uint64(0x9E3779B97F4A7C15) + two[2:]
    eight = four[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[4:]
    return (eight[:-4] * np.uint64(0xA0761D6478BD642F) + four[8:]) * np.uint64(0xE7037ED1A0B428DB)


class Index:
    """The q-grams of a block of benchmark items, for looking up documents; items shorter than Q only if ``short`` is set."""

    def __init__(self, item_ids: list[int], texts: list[str], short: bool = True):
        self.table = _folding()
        column = pa.array([" ".join((text or "").split()) for text in texts], pa.string())
        symbols, offsets, _ = normalise(self.table, column)
        self.short: dict[int, dict[bytes, list[int]]] = {}  # by length: symbols and the items that have them
        for k in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < Q)) if short else ():
            item = symbols[offsets[k] : offsets[k + 1]]
            self.short.setdefault(len(item), {}).setdefault(item.tobytes(), []).append(item_ids[k])
        if self.short:
            self.in_word = np.array([chr(point).isalnum() for point in range(sys.maxunicode + 1)])
        long = np.flatnonzero(np.diff(offsets) >= Q)
        self.ids = [item_ids[k] for k in long]
        self.items = [symbols[offsets[k] : offsets[k + 1]] for k in long]
        length = np.array([len(x) for x in self.items], np.int64)
        # Fewer edits are allowed where the lemma's bound would fall below one q-gram.
        self.edits = np.minimum((EDITS * length).astype(np.int64), np.maximum(length - Q, 0) // Q)
        self.bound = length - Q + 1 - self.edits * Q
        hashes = [gram_hashes(item) for item in self.items]
        keys = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(self.items)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order].astype(np.int64), place[order].astype(np.int64)
        self.filter = np.zeros(1 << _SLOTS, bool)
        self.filter[self.keys >> np.uint64(64 - _SLOTS)] = True
        # A passage spans at most length + edits symbols; cut into windows, one of them has its share of the hits.
        self.window = int((length + self.edits).min()) if len(length) else 1
        windows = -(-(length + self.edits) // self.window)
        self.dense = int((-(-self.bound // windows)).min()) if len(length) else 1
        self.reach = int((length + self.edits).max()) if len(length) else 1

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, start, end, edits) of every passage found; places in code points of the text."""
        symbols, offsets, places = normalise(self.table, column)
        if self.short and len(symbols):
            yield from self._search_short(symbols, offsets, places)
        if not self.items or len(symbols) < Q:
            return
        hashes = gram_hashes(symbols)
        hit = self.filter[hashes >> np.uint64(64 - _SLOTS)]
        sums = np.concatenate([[0], np.cumsum(hit)])
        starts = np.arange(len(hit))
        full = np.flatnonzero(sums[np.minimum(starts + self.window, len(hit))] - sums[starts] >= self.dense)
        if not len(full):
            return
        mark = np.zeros(len(hit) + 1, np.int64)
        np.add.at(mark, np.maximum(full - self.reach, 0), 1)
        np.add.at(mark, np.minimum(full + self.window + self.reach, len(hit)), -1)
        at = np.flatnonzero(hit & (np.cumsum(mark[:-1]) > 0))
        low, high = np.searchsorted(self.keys, hashes[at], "left"), np.searchsorted(self.keys, hashes[at], "right")
        postings = gather_ranges(low, high - low)
        at = np.repeat(at, high - low)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[row + 1]
        at, row, postings = at[inside], row[inside], postings[inside]
        item, diagonal = self.item[postings], at - self.place[postings] + len(symbols)
        width = self.edits[item] + 1
        seen = set()
        for shift in (0, 1):  # each diagonal lies in two bands of twice the width; any matching range lies in one
            band = diagonal // width - shift
            keys = np.stack([row, item, band], axis=1)
            bands, counts = np.unique(keys, axis=0, return_counts=True) if len(keys) else (keys, np.zeros(0, int))
            if shift == 0:
                first = (bands, counts)
        merged = np.concatenate([first[0], bands])
        bands, inverse = np.unique(merged, axis=0, return_inverse=True)
        counts = np.bincount(inverse.ravel(), np.concatenate([first[1], counts]), len(bands))
        for row, item, band in bands[counts >= self.bound[bands[:, 1]]].tolist():
            edits = int(self.edits[item])
            low = band * (edits + 1) - len(symbols)
            found = align(self.items[item], symbols, low, 2 * (edits + 1), int(offsets[row]), int(offsets[row + 1]), edits)
            if found and (row, item, found) not in seen:
                seen.add((row, item, found))
                start, end, cost = found
                yield row, self.ids[item], int(places[start]), int(places[end - 1]) + 1, cost


    def _search_short(self, symbols: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The short items, where no letter or digit adjoins them."""
        begins, ends = np.ones((2, len(symbols) + 1), bool)
        begins[1:] = ends[:-1] = ~self.in_word[symbols]
        begins[offsets[:-1]] = ends[offsets[1:]] = True
        for length, items in self.short.items():
            known = np.frombuffer(b"".join(items), np.uint32).reshape(-1, length)
            at = np.flatnonzero(begins[: max(len(begins) - length, 0)] & ends[length:])
            for k in range(length):
                at = at[np.isin(symbols[at + k], known[:, k])]
            rows = np.searchsorted(offsets, at, "right") - 1
            for start, row in zip(at.tolist(), rows.tolist(), strict=True):
                if start + length <= offsets[row + 1]:
                    for item_id in items.get(symbols[start : start + length].tobytes(), ()):
                        yield row, item_id, int(places[start]), int(places[start + length - 1]) + 1, 0


def align(item: np.ndarray, symbols: np.ndarray, low: int, width: int, first: int, last: int, most: int) -> tuple[int, int, int] | None:
    """Best place of ``item`` in symbols[first:last] on the diagonals low .. low + width - 1, within ``most`` edits.

    Returns start, end and edits, or None.
    """
    begin, stop = max(first, low), min(last, low + width - 1 + len(item))
    exact = symbols[begin:stop].tobytes().find(item.tobytes()) if stop > begin else -1
    if exact >= 0 and exact % symbols.itemsize == 0:  # nothing to align
        return begin + exact // symbols.itemsize, begin + exact // symbols.itemsize + len(item), 0
    forward = _band(item, symbols, low, np.zeros(width, np.int64), first, last)
    cost = int(forward.min())
    if cost > most:
        return None
    end = low + int(forward.argmin()) + len(item)
    # Backwards from that end, to see where the passage starts.
    begin = np.full(width, 1 << 30)
    begin[width - 1 - int(forward.argmin())] = 0
    total = len(symbols)
    back = _band(item[::-1], symbols[::-1], total - low - width - len(item) + 1, begin, total - last, total - first)
    start = total - (total - low - width - len(item) + 1 + int(back.argmin()) + len(item))
    return start, end, cost


def _band(item: np.ndarray, symbols: np.ndarray, low: int, costs: np.ndarray, first: int, last: int) -> np.ndarray:
    """Edit costs after the whole item on each diagonal, from ``costs`` before it."""
    steps = np.arange(len(costs))
    far = 1 << 30
    at = low + steps
    costs = np.where((at >= first) & (at <= last), costs, far)
    costs = np.minimum.accumulate(costs - steps) + steps
    for symbol in item:
        inside = (at >= first) & (at < last)
        same = symbols[np.clip(at, 0, len(symbols) - 1)] == symbol
        new = np.where(inside, costs + ~same, far)
        new[:-1] = np.minimum(new[:-1], costs[1:] + 1)
        at = at + 1
        costs = np.where((at >= first) & (at <= last), np.minimum.accumulate(new - steps) + steps, far)
    return costs


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage in every document: doc_id, item_id, start, end, edits.

    ``benchmark`` has item_id and text. Documents without a passage give no
    row; null and empty texts on either side never match. Repeated documents
    give repeated rows.
    """
    found = None
    for shared in _blocks(benchmark):
        part = documents.select("doc_id", "text").mapInArrow(_searcher(shared), COLUMNS)
        found = part if found is None else found.unionAll(part)
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, unchanged.

    An item of fewer than Q characters, such as a bare "yes", is no passage and removes nothing.
    """

    def keep(shared):
        def run(batches):
            index = Index(*shared.value, short=False)
            for part in pieces(batches, "text", PIECE_BYTES):
                bad = {row for row, *_ in index.search(part.column("text"))}
                yield part.filter(pa.array([k not in bad for k in range(part.num_rows)], pa.bool_()))

        return run

    for shared in _blocks(benchmark):
        documents = documents.mapInArrow(keep(shared), documents.schema)
    return documents


def _blocks(benchmark: DataFrame) -> Iterator:
    """Broadcast the benchmark in blocks of about INDEX_CHARACTERS (at least one, if empty)."""
    items = stage(benchmark.select("item_id", "text").where("text is not null").distinct(), "benchmark-items")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARACTERS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield items.sparkSession.sparkContext.broadcast((rows["item_id"].to_pylist(), rows["text"].to_pylist()))


def _searcher(shared):
    def run(batches):
        index = Index(*shared.value)
        for part in pieces(batches, "text", PIECE_BYTES):
            rows = [*index.search(part.column("text"))]
            if rows:
                row, *rest = zip(*rows, strict=True)
                ids = part.column("doc_id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in rest)], ["doc_id", "item_id", "start", "end", "edits"])

    return run
