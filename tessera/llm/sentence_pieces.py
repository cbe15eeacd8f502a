"""SentencePiece encoding and decoding as shortest paths in a transducer.

The transducer maps text to pieces. Its states are the last piece written; an
arc writes the next piece and weighs 0 if the model's merges would leave the
seam between the two as it is, else infinity. A merge-based model has exactly
one finite path for a text, and that shortest path (in the tropical semiring,
where weights add along a path and the least path wins) is its encoding.
Characters without a piece have an arc that writes their UTF-8 bytes. The
normaliser puts a blank before the text and writes blanks as U+2581.
"""

from __future__ import annotations

import heapq
import re
import sys
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tessera.llm.arrays import gather_ranges, pieces, utf8_bytes
from tessera.llm.staging import columns_of
from tessera.llm.vocabulary import part_ids

BLANK = "▁"
NORMAL, BYTE = 1, 6  # kinds of pieces in a model file


class Transducer:
    """A merge-based (BPE) SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        system, name = fs.FileSystem.from_uri(path)
        model = sentencepiece_model_pb2.ModelProto()
        with system.open_input_file(name) as file:
            model.ParseFromString(file.readall())
        if model.trainer_spec.model_type != 2 or model.normalizer_spec.name != "identity":
            raise ValueError("only merge-based models with the identity normaliser are supported")
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.byte = [0] * 256
        text: list[bytes] = []
        for k, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                self.byte[int(piece.piece[3:5], 16)] = k
                text.append(bytes([int(piece.piece[3:5], 16)]))
            else:
                text.append(piece.piece.replace(BLANK, " ").encode() if piece.type == NORMAL else b"")
        self.sizes = np.array([*map(len, text)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.halves: dict[str, tuple[str, str]] = {}  # what the last merge of a piece joins
        self.whole = {p for p in self.ids if len(self.merge(p)) == 1}
        self.arcs = ahocorasick.Automaton()
        for piece in self.whole:
            if len(piece) > 1:
                self.arcs.add_word(piece, piece)
        self.arcs.make_automaton()
        self.stable = lru_cache(1 << 20)(self._stable)
        self.edges = lru_cache(1 << 17)(self._edges)
        mixed = [p for p in self.ids if p.strip(BLANK) and len(re.findall(PART, p)) > 1]
        if mixed:
            raise ValueError(f"pieces such as {mixed[0]!r} span the parts a text is cut into")

    def merge(self, text: str) -> list[str]:
        """Apply the model's merges to a short text: best score first, then leftmost."""
        left, parts = [*range(-1, len(text) - 1)], [*text]
        right = [*range(1, len(text)), -1]
        heap: list[tuple[float, int, int, str]] = []

        def offer(a: int) -> None:
            if a >= 0 and right[a] >= 0 and (score := self.score.get(parts[a] + parts[right[a]])) is not None:
                heapq.heappush(heap, (-score, a, right[a], parts[a] + parts[right[a]]))

        for a in range(len(text)):
            offer(a)
        while heap:
            _, a, b, joined = heapq.heappop(heap)
            if not parts[a] or not parts[b] or right[a] != b or parts[a] + parts[b] != joined:
                continue
            if joined == text:
                self.halves[text] = (parts[a], parts[b])
            parts[a], parts[b], right[a] = joined, "", right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a])
            offer(a)
        return [p for p in parts if p]

    def _edges(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stood at the left (0) or right (1) edge of a piece while it grew, with the score of the merge that ended it."""
        found = [(piece, float("-inf"))]
        while piece in self.halves:
            found.append((self.halves[piece][side], self.score[piece]))
            piece = self.halves[piece][side]
        return found

    def _stable(self, before: str, piece: str) -> bool:
        """Whether the arc from ``before`` to ``piece`` has weight 0.

        It has none if some merge over the seam would come before the merges
        that grow the two pieces; of equal merges the left one comes first.
        """
        score = self.score.get
        for left, left_ends in self.edges(before, 1):
            for right, right_ends in self.edges(piece, 0):
                seam = score(left + right)
                if seam is not None and seam > left_ends and seam >= right_ends:
                    return False
        return True

    def shortest_path(self, text: str) -> list[str]:
        """The one path of finite weight, as pieces (characters without a piece stand for themselves).

        ``last[k]`` is the state after character k: the last piece of the best
        path there. Of all arcs that end there, one has finite weight; if it is
        none of the longer ones, it is that of the character alone.
        """
        if text in self.whole:
            return [text]
        last, stable = [*text], self.stable
        known = -1  # arcs come by their ends
        for end, piece in self.arcs.iter(text):
            if end != known:
                start = end - len(piece)
                if start < 0 or stable(last[start], piece):
                    last[end] = piece
                    known = end
        path, end = [], len(text) - 1
        while end >= 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def encode_part(self, part: str) -> list[int]:
        """Ids of a part: a run of blanks with the word after it."""
        part = part.replace(" ", BLANK)
        word = part.lstrip(BLANK)
        blanks = len(part) - len(word)
        if blanks > 1 or not word:
            # Blanks join each other after all other merges, so only the last one can belong to the word.
            path = self.shortest_path(BLANK + word) if word else [BLANK]
            run = blanks if path[0] == BLANK else blanks - 1
            path = self.merge(BLANK * run) + path[path[0] == BLANK :]
        else:
            path = self.shortest_path(part)
        found = [*map(self.ids.get, path)]
        if None not in found:
            return found
        return [k for piece, known in zip(path, found) for k in ([self.byte[b] for b in piece.encode("utf-8", "surrogatepass")] if known is None else [known])]

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        return [self.encode_part(part) for part in parts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of flat ids with row offsets, without the blank that the normaliser put first."""
        sizes = self.sizes[ids]
        data = self.bytes[gather_ranges(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


# No piece holds characters of two such parts: blanks with a run of letters, with one digit, or with a run of other characters.
LETTERS, DIGITS = r"[^\W\d_²³¹]", r"\d"
PART = re.compile(rf"{BLANK}*(?:{LETTERS}+|{DIGITS}|(?:[^\w{BLANK}]|[_²³¹])+)|{BLANK}+")

SIGN, LETTER, DIGIT, SPACE = range(4)


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every character, by code point."""
    kinds, every = np.full(sys.maxunicode + 1, SIGN, np.uint8), "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, LETTERS), (DIGIT, DIGITS), (SPACE, f"[ {BLANK}]")):
        for run in re.finditer(f"{pattern}+", every):
            kinds[run.start() : run.end()] = kind
    return kinds


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into parts that are encoded on their own, as ``PART`` does, each text after one more blank.

    Returns the parts of all texts end to end and where each text begins among them. Empty texts have no parts.
    """
    data, offsets = utf8_bytes(texts)
    filled = offsets[1:] > offsets[:-1]
    data = np.insert(data, offsets[:-1][filled], ord(" "))
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    kinds = np.frombuffer(data.tobytes().translate(_kinds()[:256].tobytes()), np.uint8).copy()
    wide = data >= 0x80
    inner = (data & 0xC0) == 0x80  # all bytes of a character but the first
    if wide.any():
        points = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds[wide] = _kinds()[points][np.cumsum(~inner[wide]) - 1]
    begins = np.ones(len(data), bool)
    before, after = kinds[:-1], kinds[1:]
    begins[1:] = (((before != after) & (before != SPACE)) | ((before == DIGIT) & (after == DIGIT))) & ~inner[1:]
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return parts, np.searchsorted(starts, offsets)


_MODELS: dict[str, Transducer] = {}


def _model(path: str) -> Transducer:
    if path not in _MODELS:
        _MODELS[path] = Transducer(path)
    return _MODELS[path]


def encode(documents: DataFrame, model_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every document: doc_id, the columns to ``keep``, ids. Null and empty texts have no ids.

    Repeated rows are encoded alike; other columns of ``documents`` are dropped.
    """
    names = ["doc_id", *keep]

    def run(batches):
        parts = part_ids(model_path, lambda path: _model(path).encode_parts)
        for part in pieces(batches, "text", 1 << 19):
            ids, offsets = parts.of_array(*split(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view("int32")))
            yield pa.RecordBatch.from_arrays([*map(part.column, names), lists], [*names, "ids"])

    return documents.select(*names, "text").mapInArrow(run, columns_of(documents.select(*names)) + ", ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn ids back into texts: the columns of ``encoded`` and text. Null ids give an empty text."""

    def run(batches):
        model = _model(model_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sizes = np.concatenate([[0], np.cumsum(part.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                texts = model.decode(part.column("ids").flatten().to_numpy(zero_copy_only=False), sizes)
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, columns_of(encoded) + ", text string")
