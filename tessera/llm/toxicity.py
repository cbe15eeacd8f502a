"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only. Token labels are inferred from them: a word
or word stem that many toxic documents share and hardly any clean one has
marks a toxic token. A two-state CRF is fitted to these tokens; forward-backward marginals give the
offending spans and, aggregated, the score of a document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import pieces
from tessera.llm.shingles import shingle_sets
from tessera.llm.staging import columns_of, join_keys, stage

WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents used for learning, per class.
SAMPLE_PER_CLASS = 1200
#: Cached emissions per Python worker.
CACHE = 50_000


def features(word: str) -> list[str]:
    """Features of a token: the whole word (marked by a final space) and its stems of 4 to 6 letters."""
    word = word.lower()
    return [word + " "] + [word[:n] for n in (4, 5, 6) if len(word) > n]


@dataclass
class Crf:
    """Log-potentials of a chain with the states clean (0) and toxic (1)."""

    bias: float = -4.0
    weights: dict[str, float] = field(default_factory=dict)
    start: np.ndarray = field(default_factory=lambda: np.zeros(2))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    calibration: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0]))

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """P(toxic) of every token, exactly, for all sequences between ``offsets`` at once."""
        if not len(emissions):
            return np.zeros(0)
        forward, backward = _states(self, emissions, offsets)
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def scores(self, marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Document scores from the strongest marginal and the expected number of toxic tokens."""
        return 1 / (1 + np.exp(-(_summary(marginals, offsets) @ self.calibration)))


def _summary(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: 1, its strongest marginal, log(1 + expected toxic tokens)."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(marginals < 0.1, 0, marginals))])  # long clean texts add up to nothing
    expected = np.maximum(sums[offsets[1:]] - sums[offsets[:-1]], 0)
    strongest = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    if filled.any():
        strongest[filled] = np.maximum.reduceat(marginals, offsets[:-1][filled])
    return np.stack([np.ones(len(strongest)), strongest, np.log1p(expected)], axis=1)


def _states(crf: Crf, emissions: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward vectors of all tokens.

    The sequences form one chain in which the step into a first token forgets
    the state before it, which keeps them independent.
    """
    local = np.stack([np.ones(len(emissions)), np.exp(np.clip(emissions, -30, 30))], axis=1)
    steps = np.exp(crf.moves)[None] * local[:, None, :]
    first = offsets[:-1][np.diff(offsets) > 0]
    steps[first] = (np.exp(crf.start) * local[first])[:, None, :]
    forward = _chain(steps)
    back = np.ones((len(emissions), 2))
    back[:-1] = _chain(steps[:0:-1].transpose(0, 2, 1))[::-1]
    return forward, back


def _chain(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[t] = v[t-1] @ steps[t], each scaled to sum 1, starting from (1, 1).

    The chain is cut into blocks: all blocks advance together, first to get
    their whole product, then again from the vector that reaches them.
    """
    n = len(steps)
    if not n:
        return np.zeros((0, 2))
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    padded = np.broadcast_to(np.eye(2), (blocks * length, 2, 2)).copy()
    padded[:n] = steps
    padded = np.ascontiguousarray(padded.reshape(blocks, length, 2, 2).transpose(1, 2, 3, 0))
    whole = padded[0]
    for step in padded[1:]:
        whole = whole[:, 0, None] * step[None, 0] + whole[:, 1, None] * step[None, 1]
        whole = whole / whole.sum((0, 1))
    reach = np.ones((2, blocks))
    for b in range(1, blocks):
        vector = reach[:, b - 1] @ whole[:, :, b - 1]
        reach[:, b] = vector / vector.sum()
    out = np.empty((length, 2, blocks))
    for t, step in enumerate(padded):
        reach = reach[0] * step[0] + reach[1] * step[1]
        reach = reach / reach.sum(0)
        out[t] = reach
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def fit(texts: list[str], toxic: list[int], rounds: int = 40) -> Crf:
    """Fit the CRF and its document calibration on labelled texts.

    Where the labels have one class only, or no word tells the classes apart,
    the model knows no toxic token and every score is below 0.5.
    """
    crf = Crf(calibration=np.array([-4.0, 4.0, 0.0]))
    if not texts or len(set(toxic)) < 2:
        return crf
    texts, toxic = _without_copies(texts, toxic)
    if len(set(toxic)) < 2:
        return crf
    words: dict[str, int] = {}
    documents = [np.array([words.setdefault(w, len(words)) for w in WORD.findall(text or "")], np.int32) for text in texts]
    lexicon = _toxic_features(documents, toxic, [*words])
    if not lexicon:  # the labels say nothing about the words, so no text can be called toxic
        return crf
    table = [[name for name in features(word) if name[-1] == " " or name in lexicon] for word in words]
    marked = np.array([not lexicon.isdisjoint(row) for row in table], float)
    sequences = _windows(documents, toxic, marked)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    used, ids = np.unique(np.concatenate(sequences), return_inverse=True)
    names: dict[str, int] = {}
    columns = np.array([names.setdefault(name, len(names)) for u in used for name in table[u]])
    owners = np.repeat(np.arange(len(used)), [len(table[u]) for u in used])
    target = marked[used][ids]
    first = np.zeros(len(ids), bool)
    first[offsets[:-1]] = True
    crf.start, crf.moves = np.array([0.0, -1.0]), np.array([[0.0, -1.0], [0.0, -1.0]])
    weights, second = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(rounds):
        emissions = crf.bias + np.bincount(owners, weights[columns], len(used))[ids]
        wrong = target - crf.marginals(emissions, offsets)
        gradient = np.bincount(columns, np.bincount(ids, wrong, len(used))[owners], len(names)) - 0.02 * weights
        second += gradient**2
        weights += 0.7 * gradient / np.sqrt(second)
        crf.bias += 2 * wrong.mean()
        crf.start[1] += 0.5 * wrong[first].mean()
        for before in (0, 1):  # the transition weights follow the residuals after a token of either kind
            after = wrong[1:][(~first[1:]) & (target[:-1] == before)]
            crf.moves[before, 1] += 0.5 * after.mean() if len(after) else 0.0
    crf.weights = {name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 0.05}
    _calibrate(crf, documents, np.array(toxic, float), words)
    return crf


def _without_copies(texts: list[str], toxic: list[int]) -> tuple[list[str], list[int]]:
    """Leave out texts of which over a third of the word shingles stand in earlier ones.

    Otherwise a toxic text with many copies would make its ordinary words look toxic.
    """
    parts = [shingle_sets(part.column("text")) for part in pieces([pa.record_batch({"text": pa.array(texts, pa.large_string())})], "text")]
    shingles = np.concatenate([found for found, _ in parts])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in parts]))])
    first = np.zeros(len(shingles) + 1)
    first[np.unique(shingles, return_index=True)[1] + 1] = 1
    fresh = np.diff(np.cumsum(first)[offsets])
    keep = np.flatnonzero(fresh >= np.diff(offsets) * 2 / 3)
    return [texts[k] for k in keep], [toxic[k] for k in keep]


def _toxic_features(documents: list[np.ndarray], toxic: list[int], words: list[str]) -> set[str]:
    """Features of at least 1 % (and 5) of the toxic documents that are 30 times rarer in clean ones."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for ids, label in zip(documents, toxic, strict=True):
        seen[label].update({name for k in np.unique(ids) for name in features(words[k])})
    bad = max(1, sum(toxic))
    odds = 30 * bad / max(1, len(toxic) - bad)
    found = {name for name, n in seen[1].items() if n >= max(5, 0.01 * bad) and n > odds * seen[0][name]}
    single = {stem for name in found if name[-1] == " " for stem in features(name[:-1])[1:] if 2 * seen[1][name] > seen[1][stem]}
    return found - single  # a stem counts only if it stands for more than one word


def _windows(documents, toxic, marked, width: int = 30, most: int = 6_000) -> list[np.ndarray]:
    """Stretches of tokens to learn from: those with toxic tokens, and as many of clean documents."""
    found: tuple[list, list] = ([], [])
    for ids, label in zip(documents, toxic, strict=True):
        for at in range(0, len(ids), width):
            part = ids[at : at + width]
            if label == 0 or marked[part].any():
                found[label].append(part)
    return found[1][:: max(1, len(found[1]) // most)] + found[0][:: max(1, len(found[0]) // most)]


def _calibrate(crf: Crf, documents, toxic: np.ndarray, words) -> None:
    """Logistic regression from the marginals' summary to the document label."""
    emissions = np.array([*map(_Emissions(crf).__getitem__, words)])
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    ids = np.concatenate(documents)
    x = _summary(crf.marginals(emissions[ids], offsets), offsets)
    beta, weight = np.array([-2.0, 4.0, 0.0]), np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(3) * 1.0
        beta = beta + np.linalg.solve(hessian, x.T @ (weight * (toxic - p)) - 1.0 * beta)
    crf.calibration = beta


def learn(documents: DataFrame, labels: DataFrame, learnable, per_class: int = SAMPLE_PER_CLASS) -> Crf:
    """Fit on at most ``per_class`` labelled documents of either class, picked by a hash of their id.

    ``learnable`` is a condition on doc_id saying which rows may be learned from.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(learnable & F.col("toxic").isin(0, 1))
    one = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = stage(
        one.where("toxic = 1").orderBy(*order).limit(per_class).unionAll(one.where("toxic = 0").orderBy(*order).limit(per_class)),
        "toxicity-sample",
    )
    sample = join_keys(documents.select("doc_id", "text"), picked, ["doc_id"], "inner").select("doc_id", "text", "toxic").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(sample["text"].to_pylist(), sample["toxic"].to_pylist())


class _Emissions(dict):
    """Emissions of the words met so far; a new word's is worked out on first use."""

    def __init__(self, crf: Crf):
        super().__init__()
        self.weight, self.bias = crf.weights.get, crf.bias

    def __missing__(self, word: str) -> float:
        low, weight = word.lower(), self.weight
        found = self.bias + weight(low + " ", 0.0)
        for n in range(4, min(7, len(low))):
            found += weight(low[:n], 0.0)
        self[word] = found
        return found


def score_batch(crf: Crf, texts: list[str | None], known: _Emissions | None = None) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores of texts and their toxic spans (code points, end exclusive)."""
    known = _Emissions(crf) if known is None else known
    tokens: list[str] = []
    counts = [0]
    for text in texts:
        tokens += WORD.findall(text or "")
        counts.append(len(tokens))
    if len(known) > CACHE:
        known.clear()
    offsets = np.array(counts)
    marginals = crf.marginals(np.fromiter(map(known.__getitem__, tokens), float, len(tokens)), offsets)
    spans: list[list[dict]] = [[] for _ in texts]
    hits = np.flatnonzero(marginals >= 0.5)
    for row in np.unique(np.searchsorted(offsets, hits, side="right") - 1):
        flags = marginals[offsets[row] : offsets[row + 1]] >= 0.5
        for toxic, place in zip(flags, WORD.finditer(texts[row]), strict=True):
            if toxic:
                spans[row].append({"start": place.start(), "end": place.end()})
    return crf.scores(marginals, offsets), spans


def score_documents(documents: DataFrame, crf: Crf) -> DataFrame:
    """Score every document: its columns, score (0 to 1) and toxic_spans (which replace columns of those names).

    Null and empty texts get the score of a text without toxic tokens.
    Repeated rows are scored alike.
    """
    documents = documents.drop("score", "toxic_spans")
    model = documents.sparkSession.sparkContext.broadcast(crf)

    def score(batches):
        known = _Emissions(model.value)
        for part in pieces(batches, "text"):
            scores, spans = score_batch(model.value, part.column("text").to_pylist(), known)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield part.append_column("score", pa.array(scores, pa.float64())).append_column("toxic_spans", pa.array(spans, kind))

    return documents.mapInArrow(score, columns_of(documents) + ", score double, toxic_spans array<struct<start:int,end:int>>")


def without_toxic(documents: DataFrame, crf: Crf, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents`` with a score below ``limit``, unchanged; null and empty texts stay.

    Only texts travel to Python and only scores come back.
    """
    model = documents.sparkSession.sparkContext.broadcast(crf)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Emissions(model.value)
        for column in columns:
            parts = pieces([pa.record_batch({"text": column})], "text", 1 << 19)
            scores = [score_batch(model.value, part.column("text").to_pylist(), known)[0] for part in parts]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return documents.where(score("text") < limit)
