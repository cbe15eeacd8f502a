"""Licence scans: which licence phrases and notices stand in a text, and where.

A positional index holds, for every word of the licence texts below, the
places where it stands in them. The corpus itself tells which of these words
are rare (inverse document frequency over all documents). In a document only
the rare ones are looked up; where several agree on one relative position, the
licence text may begin there, and its mandatory key phrases decide. Phrases of
``PHRASES`` are found the same way with every word mandatory, so no place is
missed. Nothing but word counts of a few hundred licence words leaves the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import pieces, row_of, utf8_bytes

#: Phrases that name a licence, each reported wherever its words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Public licence notices: label, text, and the key phrases without which it is another licence.
NOTICES = {
    "apache-2.0": ("Apache License, Version 2.0", ["apache license version 2 0"]),
    "gpl-2.0": ("GNU General Public License, version 2", ["gnu general public license version 2"]),
    "gpl-3.0": ("GNU General Public License, version 3", ["gnu general public license version 3"]),
    "lgpl": ("GNU Lesser General Public License", ["gnu lesser general public license"]),
    "agpl": ("GNU Affero General Public License", ["gnu affero general public license"]),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["source code form", "mozilla public license v 2 0"],
    ),
    "cc-by-4.0": ("CC BY 4.0", ["cc by 4 0"]),
    "cc-by-sa": ("CC BY-SA", ["cc by sa"]),
    "cc-by-nc": ("CC BY-NC", ["cc by nc"]),
    "cc-by-nd": ("CC BY-ND", ["cc by nd"]),
    "mit-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ["permission is hereby granted", "without restriction", "sell copies of the software"],
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ["with or without fee", "appear in all copies"],
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ["source and binary forms", "following conditions are met"],
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        ["free and unencumbered software", "public domain"],
    ),
}

#: Words that may be added or missing between a notice's beginning and any of its parts.
SLACK = 8

#: Share of a notice's rare words that must agree on where it begins.
AGREEMENT = 0.5

# Digits, a-z and all bytes outside ASCII make words; A-Z become a-z first.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[0x30:0x3A] = _IN_WORD[0x61:0x7B] = _IN_WORD[0x80:] = True


def _word_marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length, first eight and last eight bytes of every word, and row offsets.

    Together they are exact for words of up to 16 bytes, which all licence words are.
    """
    data, offsets = utf8_bytes(column)
    text = np.zeros(len(data) + 16, np.uint8)
    text[8 : 8 + len(data)] = _LOWER[data]
    inside = _IN_WORD[text[7 : 8 + len(data) + 1]]  # one byte more on either side
    change = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = change[::2], change[1::2]
    cuts = offsets[1:-1]  # a word never runs from one text into the next
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    eight = np.ndarray((len(text) - 7,), "<u8", text.data, strides=(1,))
    sizes = ends - starts
    spare = (8 * (8 - np.minimum(sizes, 8))).astype(np.uint64)
    first = (eight[starts + 8] << spare) >> spare
    last = (eight[ends] >> spare) << spare
    return sizes, first, last, np.searchsorted(starts, offsets)


@dataclass
class Dictionary:
    """The licence words, numbered from 0, with what tells each from all other words."""

    words: list[str]
    keys: np.ndarray
    order: np.ndarray
    marks: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: list[str]) -> Dictionary:
        words = sorted({w for t in texts for w in split(t)})
        sizes, first, last, _ = _word_marks(pa.array(words))
        keys = _key(sizes, first, last)
        order = np.argsort(keys)
        return cls(words, keys[order], order, (sizes, first, last))

    def numbers(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of the texts (-1: not a licence word) and row offsets."""
        sizes, first, last, offsets = _word_marks(column)
        keys = _key(sizes, first, last)
        at = self.order[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)]
        same = (self.marks[0][at] == sizes) & (self.marks[1][at] == first) & (self.marks[2][at] == last)
        return np.where(same, at, -1).astype(np.int32), offsets


def _key(sizes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (first ^ (last * np.uint64(0x9E3779B97F4A7C15))) + sizes.astype(np.uint64)


def split(text: str) -> list[str]:
    """The words of one short text, as the scan sees them."""
    lower = bytes(_LOWER[np.frombuffer(text.encode(), np.uint8)])
    return bytes(b if _IN_WORD[b] else 32 for b in lower).decode().split()


@dataclass
class Notice:
    """A licence text in the index: its rare words with their places, and its key phrases with theirs."""

    label: str
    length: int
    rare: list[tuple[int, list[int]]]
    keys: list[tuple[list[int], int]]


class Index:
    """Positional index of phrases and notices; ``seen`` gives the number of documents with each word."""

    def __init__(self, dictionary: Dictionary, seen: dict[str, int], phrases: dict[str, str], notices: dict):
        self.dictionary = dictionary
        number = {w: i for i, w in enumerate(dictionary.words)}
        self.seen = np.array([seen.get(w, 0) for w in dictionary.words])
        self.phrases = [([number[w] for w in split(p)], label) for p, label in phrases.items()]
        self.notices = []
        for label, (text, keys) in notices.items():
            words = split(text)
            places = {w: [i for i, x in enumerate(words) if x == w] for w in words}
            # Words no document has cannot be found; of the others the rarer half is looked up.
            rarest = sorted((w for w in places if seen.get(w, 0)), key=lambda w: (seen[w], w))
            rare = [(number[w], places[w]) for w in rarest[: max(2, len(places) // 2)]]
            joined = " ".join(["", *words, ""])
            starts = [joined[: joined.index(f" {k} ")].count(" ") for k in keys]
            self.notices.append(Notice(label, len(words), rare, [([number[w] for w in split(k)], s) for k, s in zip(keys, starts, strict=True)]))

    def search(self, numbers: np.ndarray, offsets: np.ndarray) -> tuple[list, list]:
        """Places of every phrase, and (places, scores) of every notice, in the order given to the index.

        ``numbers`` holds the dictionary number of every word of many texts end
        to end, ``offsets`` where each text begins.
        """
        known = np.flatnonzero(numbers >= 0)
        known = known[np.argsort(numbers[known], kind="stable")]
        bounds = np.searchsorted(numbers[known], np.arange(len(self.dictionary.words) + 1))
        lists = lambda places: [places[a:b] for a, b in zip(bounds, bounds[1:])]
        row = lambda places: np.searchsorted(offsets, places, side="right") - 1
        # Notices are searched with a gap between texts, so that none can reach into the next.
        gap = max(n.length for n in self.notices) + 2 * SLACK
        spaced = lambda places: places + row(places) * gap
        phrase = lambda words: self._phrase(words, lists(known), numbers, row)
        apart = lists(spaced(known))
        found = []
        for notice in self.notices:
            places, scores = self._notice(notice, apart, lambda words: spaced(phrase(words)))
            texts = np.searchsorted(offsets + np.arange(len(offsets)) * gap - gap, places, side="right") - 1
            found.append((np.maximum(places - texts * gap, offsets[texts]), scores))
        return [phrase(words) for words, _ in self.phrases], found

    def _phrase(self, words: list[int], postings: list, numbers: np.ndarray, row) -> np.ndarray:
        """Places where the words stand in a row: the rarest word's postings, cut down by each next word."""
        by_rarity = sorted(range(len(words)), key=lambda i: self.seen[words[i]])
        places = postings[words[by_rarity[0]]] - by_rarity[0]
        places = places[(places >= 0) & (places + len(words) <= len(numbers))]
        for i in by_rarity[1:]:
            places = places[numbers[places + i] == words[i]]
        return places[row(places) == row(places + len(words) - 1)]

    def _notice(self, notice: Notice, postings: list, phrase) -> tuple[np.ndarray, np.ndarray]:
        """Where enough rare words agree on a beginning and all key phrases follow; score: share of words that agree."""
        # Where each rare word would have the notice begin.
        begins = [np.sort(np.concatenate([postings[w] - spot for spot in spots])) for w, spots in notice.rare]
        needed = int(np.ceil(AGREEMENT * len(begins)))
        # A notice with enough agreeing words has one of the rarest, so these alone propose beginnings.
        proposed = np.concatenate([np.zeros(0, np.int64), *begins[: len(begins) - needed + 1]])
        places, support = np.unique(proposed, return_counts=True)
        near = lambda found, at: np.searchsorted(found, at + SLACK, side="right") > np.searchsorted(found, at - SLACK)
        scores = sum((near(b, places).astype(np.int64) for b in begins), np.zeros(len(places))) / max(1, len(begins))
        good = scores >= AGREEMENT
        for words, start in notice.keys:
            if good.any():
                good &= near(phrase(words), places + start)
        places, support, scores = places[good], support[good], scores[good]
        # Neighbouring beginnings are one notice: the one most words agree on stays.
        groups = np.cumsum(np.diff(places, prepend=places[:1]) > SLACK)
        best = np.lexsort((places, -support, -scores, groups))
        best = best[np.diff(groups[best], prepend=-1) > 0]
        return places[best], scores[best]


def learn(documents: DataFrame) -> Index:
    """The index of all licence texts, with word rarity counted over every whole text of ``documents``."""
    dictionary = Dictionary.of([*PHRASES, *(text for text, _ in NOTICES.values())])

    def count(batches):
        seen = np.zeros(len(dictionary.words), np.int64)
        for batch in batches:
            for piece in pieces([batch], "text"):
                numbers, offsets = dictionary.numbers(piece.column("text"))
                pairs = np.unique(row_of(offsets)[numbers >= 0] * len(seen) + numbers[numbers >= 0])
                seen += np.bincount(pairs % len(seen), minlength=len(seen))
        yield pa.record_batch({"word": pa.array(np.arange(len(seen))), "seen": pa.array(seen)})

    counts = documents.select("text").mapInArrow(count, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    return Index(dictionary, {dictionary.words[r["word"]]: r["seen"] for r in counts.collect()}, PHRASES, NOTICES)


def scan(documents: DataFrame, index: Index, key: str = "doc_id") -> DataFrame:
    """The licence phrases and notices of every whole text.

    Returns per row of ``documents``: the key, n_words, phrases (label and
    first word, counted from 0) and notices (the same and a score from
    AGREEMENT to 1). A null or empty text has no words and empty lists.
    Repeated rows and null keys are kept as they are; other columns are ignored.
    """
    kind = documents.schema[key].dataType.simpleString()
    phrases, notices = pa.array([label for _, label in index.phrases]), pa.array([n.label for n in index.notices])

    def lists(found: list, labels: pa.Array, offsets: np.ndarray, scores: list | None = None) -> pa.Array:
        places = np.concatenate(found)
        order = np.argsort(places, kind="stable")
        names = labels.take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])[order]))
        rows = np.searchsorted(offsets, places[order], side="right") - 1
        columns = {"label": names, "word": pa.array(places[order] - offsets[rows])}
        if scores is not None:
            columns["score"] = pa.array(np.concatenate(scores)[order])
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)),
            pa.StructArray.from_arrays(list(columns.values()), list(columns)),
        )

    def find(batches):
        for piece in pieces(batches, "text"):
            numbers, offsets = index.dictionary.numbers(piece.column("text"))
            named, noticed = index.search(numbers, offsets)
            yield pa.record_batch(
                {
                    key: piece.column(key),
                    "n_words": pa.array(np.diff(offsets)),
                    "phrases": lists(named, phrases, offsets),
                    "notices": lists([n[0] for n in noticed], notices, offsets, [n[1] for n in noticed]),
                }
            )

    return documents.select(key, "text").mapInArrow(
        find,
        f"`{key}` {kind}, n_words long, phrases array<struct<label:string,word:long>>, notices array<struct<label:string,word:long,score:double>>",
    )
