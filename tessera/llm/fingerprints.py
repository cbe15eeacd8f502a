"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases at places that
depend only on a few neighbouring symbols. Phrases are named by a hash of
their content and parsed again, level by level. A passage shared by two texts
therefore has the same phrase names in its interior at every level, whatever
its offset; a fingerprint keeps the smallest names of the upper levels.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import code_points, mix, pieces, row_of, segment_hashes

#: Levels of phrases, and those whose names a fingerprint draws from.
LEVELS = 3
SIGNED = (2, 3)
#: Names kept per fingerprint.
KEPT = 48


def _toss(values: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a value differs from its left neighbour, plus that bit (at most 128)."""
    differ = values ^ left
    bit = differ & (~differ + 1)
    return np.bitwise_count(bit - 1) * 2 + ((values & bit) != 0)


def _shift(values: np.ndarray, first: np.ndarray, edge: int) -> np.ndarray:
    """Left neighbours; ``edge`` stands before the first symbol of a text."""
    left = np.empty_like(values)
    left[1:] = values[:-1]
    left[first] = edge
    return left


def phrases(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every text, and row offsets: one level of the parse."""
    if not len(symbols):
        return symbols, offsets
    begins = np.zeros(len(symbols) + 1, bool)
    begins[offsets[:-1]] = True
    begins = begins[:-1]
    fresh = begins | np.concatenate([[True], symbols[1:] != symbols[:-1]])
    starts = np.flatnonzero(fresh)  # a run of one symbol counts as one symbol with the run's length
    runs = np.diff(np.append(starts, len(symbols)))
    values = mix(symbols[starts] * np.uint64(0x9E3779B97F4A7C15) + runs.astype(np.uint64)) | np.uint64(1 << 63)
    bounds = np.searchsorted(starts, offsets)
    first = bounds[:-1][np.diff(bounds) > 0]
    plain = symbols[starts]
    labels = _toss(plain, _shift(plain, first, 0xFFFFFFFF00000000)).astype(np.uint16)  # room for the edge
    labels = _toss(labels, _shift(labels, first, 1 << 10)).astype(np.uint16)
    labels = _toss(labels, _shift(labels, first, 1 << 10))
    cut = np.zeros(len(labels), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[first] = True
    places = np.flatnonzero(cut)
    names = segment_hashes(values, places, np.append(places[1:], len(values)))
    return names, np.searchsorted(places, bounds)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order. They are sorted, as np.unique hashes integers, which costs far more."""
    ordered = np.sort(values)
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return ordered[fresh]


def signatures(column: pa.Array) -> list[np.ndarray]:
    """The KEPT smallest distinct phrase names of every text, as unsigned 32-bit numbers."""
    points, offsets = code_points(column)
    names, bounds, found = points.astype(np.uint64), offsets, []
    for level in range(1, LEVELS + 1):
        names, bounds = phrases(names, bounds)
        if level in SIGNED:
            found.append((row_of(bounds), (mix(names + np.uint64(level)) >> np.uint64(32))))
    keys = _distinct(np.concatenate([(rows.astype(np.uint64) << np.uint64(32)) | low for rows, low in found]))
    ends = np.searchsorted(keys >> np.uint64(32), np.arange(len(offsets), dtype=np.uint64))
    low = keys.astype(np.uint32)
    return [low[a : min(b, a + KEPT)] for a, b in zip(ends, ends[1:])]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common phrase names (0 to 1); two empty signatures are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    names = np.sort(np.concatenate([one, other]))  # a common name stands twice
    alike = np.append(names[1:] == names[:-1], False)
    common = alike[np.append(True, ~alike[:-1])]  # one entry for each distinct name
    if max(len(one), len(other)) == KEPT:  # beyond it, a full signature says nothing about membership
        common = common[:KEPT]
    return float(common.mean())


def as_text(signature: np.ndarray) -> str:
    """A signature as hexadecimal text, eight digits a name."""
    return signature.astype(">u4").tobytes().hex()


def fingerprint(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents: doc_id, fingerprint. Null texts count as empty, with an empty fingerprint."""

    def run(batches):
        for part in pieces(batches, "text"):
            marks = [as_text(s) for s in signatures(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(documents: DataFrame, most_ranges: int = 10_000) -> DataFrame:
    """Lay documents out by descending doc_id so that each one's successor follows it.

    Ranges of ids are spread over the tasks. The first document of the next
    range is repeated at the end of each range (``extra`` is true), and the
    first of all follows the last. Rows that share a doc_id are ordered by
    text; a null doc_id sorts last. Returns id_range, extra, doc_id, text.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    ids = documents.select(key.alias("key"))
    ranges = min(most_ranges, ids.count() // 500)
    marks = [k / ranges for k in range(1, ranges)]
    bounds = np.unique(np.array(ids.approxQuantile("key", marks, 0.1 / ranges) if marks else [], float))

    @F.pandas_udf("int")
    def id_range(keys: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, keys.to_numpy(float), side="left")).astype("int32")

    firsts = ids.select("key", id_range("key").alias("id_range")).groupBy("id_range").agg(F.max("key").alias("key"))
    around = Window.orderBy("id_range")  # one row per range
    before = F.coalesce(F.lag("id_range").over(around), F.max("id_range").over(Window.partitionBy(F.lit(0))))
    heads = F.broadcast(firsts.select("key", before.alias("needed_by")))
    own = F.struct(F.col("id_range"), F.lit(False).alias("extra"))
    copy = F.struct(F.col("needed_by").alias("id_range"), F.lit(True).alias("extra"))
    placed = rows.withColumn("id_range", id_range("key")).join(heads, "key", "left")
    places = F.explode(F.when(F.col("needed_by").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    laid = placed.select(places.alias("place"), "key", "doc_id", "text").select("place.*", "key", "doc_id", "text")
    return laid.repartition("id_range").sortWithinPartitions("id_range", "extra", F.desc("key"), "text")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, which borrows from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness, 0 to 1). Null texts count as empty.
    """

    def run(batches):
        held: tuple[list, list, list] = ([], [], [])
        for part in pieces(batches, "text"):
            rows = [h + part.column(name).to_pylist() for h, name in zip(held, ("extra", "doc_id", "text"), strict=True)]
            held = tuple([r[-1]] for r in rows)  # the last row waits for its successor
            yield _compared(*rows)

    return with_next(documents).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def _compared(extra: list[bool], ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """Rows for all but the last text and the repeated ones."""
    edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
    marks, changed = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
    use = [k for k in range(len(edited)) if not extra[k]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([ids[k] for k in use], pa.int64()),
            pa.array([len(texts[k]) for k in use], pa.int64()),
            pa.array([hashlib.sha256(edited[k].encode()).hexdigest() for k in use], pa.string()),
            pa.array([as_text(marks[k]) for k in use], pa.string()),
            pa.array([as_text(changed[k]) for k in use], pa.string()),
            pa.array([likeness(marks[k], changed[k]) for k in use], pa.float64()),
            pa.array([likeness(marks[k], marks[k + 1]) for k in use], pa.float64()),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
