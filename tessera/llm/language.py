"""Language identification by cross-parsing against labelled text.

A suffix automaton per language accepts every substring of that language's
sample. A text is cut greedily into the longest phrases the automaton accepts;
the language that needs the fewest phrases per symbol wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import code_points, pieces
from tessera.llm.staging import join_keys, stage

#: Learning rows per language, and the length (characters) they are picked from.
SAMPLE_PER_LANGUAGE = 30
SAMPLE_LENGTHS = (200, 3_000)
#: Symbols parsed in one stretch; a phrase never reaches over the end of a stretch.
STRETCH = 512
UNDETERMINED = "und"
#: Letters with a symbol of their own. The transition table grows with their number.
ALPHABET = 60
#: Symbols from SPELLED on stand for letters still to be spelled, with so many digits.
SPELLED, DIGITS = 1 << 20, 64


@dataclass
class Parser:
    """Suffix automata of all languages in one transition table.

    Symbols: 0 is the gap between words, then come the samples' commonest
    letters. If the samples have more letters than that, all others are spelled
    with three digits of their code point, so that no two letters are taken for one;
    else 1 is any letter the samples lack. ``step`` holds a next state or -1
    for each state and symbol.
    """

    languages: list[str]
    symbol_of: np.ndarray  # by code point; -1: no letter; SPELLED and more: digits of the rest
    step: np.ndarray
    roots: np.ndarray


def letter_table() -> np.ndarray:
    """The lower-case form of every code point that is a letter, else -1."""
    table = np.full(sys.maxunicode + 1, -1, np.int32)
    for point in range(0x323B0):
        if unicodedata.category(chr(point))[0] == "L":
            low = chr(point).lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def fit(texts: list[str], languages: list[str], alphabet: int = ALPHABET) -> Parser:
    """Build the automata from labelled texts; letters count without case."""
    lower = letter_table()
    counts = Counter(c for text in texts for c in text.lower() if c.isalpha())
    common = [ord(letter) for letter, _ in counts.most_common(alphabet)]
    spelling = len(counts) > alphabet
    symbol = np.arange(SPELLED, SPELLED + len(lower), dtype=np.int32) if spelling else np.ones(len(lower), np.int32)
    symbol[common] = np.arange(DIGITS * spelling + 2, DIGITS * spelling + 2 + len(common))
    table = np.where(lower < 0, -1, symbol[lower])
    names, width = sorted(set(languages)), DIGITS * spelling + 2 + len(common)
    rows: list[np.ndarray] = []
    roots = []
    for name in names:
        sample = [t for t, lang in zip(texts, languages, strict=True) if lang == name]
        symbols, offsets = symbols_of(table, pa.array(sample, pa.string()))
        roots.append(sum(map(len, rows)))
        rows.append(_automaton([symbols[a:b].tolist() for a, b in zip(offsets, offsets[1:])], width, roots[-1]))
    step = np.concatenate(rows) if rows else np.zeros((0, width), np.int32)
    return Parser(names, table, step, np.array(roots, np.int64))


def _automaton(texts: list[list[int]], width: int, first: int) -> np.ndarray:
    """Transitions of the suffix automaton of several texts; states are numbered from ``first``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    for text in texts:
        last = 0
        for symbol in text:
            if symbol in moves[last] and length[moves[last][symbol]] == length[last] + 1:
                last = moves[last][symbol]
                continue
            new, at = len(moves), last
            moves.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and symbol not in moves[at]:
                moves[at][symbol] = new
                at = link[at]
            if at >= 0:
                old = moves[at][symbol]
                if length[old] == length[at] + 1:
                    link[new] = old
                else:
                    split = len(moves)
                    moves.append(dict(moves[old]))
                    link.append(link[old])
                    length.append(length[at] + 1)
                    link[old] = link[new] = split
                    while at >= 0 and moves[at].get(symbol) == old:
                        moves[at][symbol] = split
                        at = link[at]
            last = new
    table = np.full((len(moves), width), -1, np.int32)
    for state, row in enumerate(moves):
        for symbol, to in row.items():
            table[state, symbol] = to + first
    return table


def symbols_of(table: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters as symbols with one gap between words; row offsets. Texts without letters are empty."""
    points, offsets = code_points(column)
    symbols = table[points]
    letter = symbols >= 0
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # of a run of other characters, the one before a letter stays as the gap
    symbols = np.where(letter, symbols, 0)[keep]
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    spelled = np.flatnonzero(symbols >= SPELLED)
    if not len(spelled):
        return symbols, offsets
    sizes = np.ones(len(symbols), np.int64)
    sizes[spelled] = 3
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.repeat(symbols, sizes)
    for digit, shift in enumerate((12, 6, 0)):
        out[starts[spelled] + digit] = 2 + (((symbols[spelled] - SPELLED) >> shift) & (DIGITS - 1))
    return out, starts[offsets]


def phrase_counts(parser: Parser, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases each text needs in each language, and the texts' lengths in symbols."""
    symbols, offsets = symbols_of(parser.symbol_of, column)
    lengths, kinds = np.diff(offsets), len(parser.languages)
    parts = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), parts)
    start = np.repeat(offsets[:-1], parts) + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.minimum(STRETCH, offsets[1:][owner] - start)
    order = np.argsort(-size, kind="stable")  # the longest stretches first, so that the active ones stay together
    start, active = start[order], np.searchsorted(-size[order], -np.arange(1, STRETCH + 1), side="right")
    state = np.tile(parser.roots[:, None], (1, len(start)))
    phrases = np.ones((kinds, len(start)), np.int64)
    flat, width, fresh = parser.step.ravel(), parser.step.shape[1], parser.step[parser.roots]
    fresh = np.where(fresh < 0, parser.roots[:, None], fresh)
    for at in range(STRETCH):
        n = active[at]
        if not n:
            break
        symbol = symbols[start[:n] + at].astype(np.int64)
        to = flat[state[:, :n] * width + symbol]
        ended = to < 0
        phrases[:, :n] += ended
        state[:, :n] = np.where(ended, fresh[:, symbol], to)
    totals = np.zeros((kinds, len(lengths)))
    for k in range(kinds):
        totals[k] = np.bincount(owner[order], phrases[k], len(lengths))
    return totals, lengths


def learn(documents: DataFrame, learnable, per_language: int = SAMPLE_PER_LANGUAGE) -> Parser:
    """Fit on ``per_language`` labelled documents of each language, of ordinary length, picked by a hash of their id."""
    least, most = SAMPLE_LENGTHS
    rows = documents.where(learnable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang", F.length("text").alias("n"))
    ordinary = F.when(F.col("n").between(least, most), 0).when(F.col("n") <= most, 1).otherwise(2)
    marked = rows.select("lang", "doc_id", F.struct(ordinary.alias("rank"), F.xxhash64("doc_id").alias("hash"), "doc_id").alias("key"))
    parts = marked.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("part")).agg(F.min("key").alias("key"))
    picked = stage(parts.select("lang", F.col("key.doc_id").alias("doc_id")).distinct(), "language-sample")
    sample = join_keys(documents.select("doc_id", "lang", "text"), picked, ["doc_id", "lang"], "inner").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    return fit([t or "" for t in sample["text"].to_pylist()], sample["lang"].to_pylist())


def identify(documents: DataFrame, parser: Parser) -> DataFrame:
    """Predict the language of every document: doc_id, lang_pred, score, phrases (per symbol).

    Texts that are null or have no letter get ``und`` and score 0. The score
    is the runner-up's share of the two best languages' phrases, scaled to 0..1;
    ties go to the first language by name.
    """
    model = documents.sparkSession.sparkContext.broadcast(parser)

    def predict(batches):
        names = np.array([*model.value.languages, UNDETERMINED], object)
        for part in pieces(batches, "text"):
            totals, lengths = phrase_counts(model.value, part.column("text"))
            best = np.where(lengths > 0, totals.argmin(0), -1) if len(totals) else np.full(len(lengths), -1)
            low = np.sort(np.concatenate([totals, np.full((2, len(lengths)), 1e9)]), axis=0)[:2]
            score = np.where(best >= 0, 1 - low[0] / low[1], 0.0)
            rate = np.where(best >= 0, low[0] / np.maximum(lengths, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)],
                ["doc_id", "lang_pred", "score", "phrases"],
            )

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, phrases double")
