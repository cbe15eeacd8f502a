"""Token ids in binary files: fixed-width bit packing with block offsets.

File layout, little-endian: the magic ``TKN1``; as unsigned 64-bit numbers the
width in bits, ids per block, documents, ids; then doc_ids (signed 64-bit),
the documents' first ids and the end (documents + 1), the blocks' first bytes
and the end (blocks + 1); then the blocks. Each id takes as many bits as the
vocabulary needs, lowest bit first; a block starts on a byte of its own. Any
run of ids can be read by fetching only the blocks that hold it.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import pieces, utf8_bytes
from tessera.llm.staging import stage
from tessera.llm.vocabulary import part_ids

MAGIC = b"TKN1"
BLOCK = 8192
#: Ids per file, about; a task that has more writes several files.
FILE_IDS = 1 << 24
#: Stands for a null doc_id in a file.
NO_ID = -(2**63)

#: Steps of a tokenizer that ignore case and cut texts into runs of letters, single digits and runs of signs.
RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
BLANK, LETTER, DIGIT, APOSTROPHE, SIGN, OTHER = range(6)
#: The kind of each byte; bytes beyond ASCII are OTHER.
KINDS = bytes(
    BLANK if c in b" \t\n\r" else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else APOSTROPHE if c == 39 else SIGN for c in range(128)
) + bytes([OTHER] * 128)
#: After each kind, the kinds that surely begin a new part under RULES. An apostrophe may belong to the letters
#: after it, and characters beyond ASCII may be of any kind or join the one before them.
ENDS = {
    BLANK: (LETTER, DIGIT, APOSTROPHE, SIGN, OTHER),
    LETTER: (DIGIT, APOSTROPHE, SIGN),
    DIGIT: (LETTER, DIGIT, APOSTROPHE, SIGN),
    APOSTROPHE: (DIGIT,),
    SIGN: (LETTER, DIGIT),
    OTHER: (DIGIT,),
}
#: Whether a part begins between two kinds, under RULES and for other tokenizers.
FINE = bytes(after in ENDS[before] for before in ENDS for after in ENDS).ljust(256, b"\0")
COARSE = bytes(before == BLANK for before in ENDS for after in ENDS).ljust(256, b"\0")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    planes = (ids[:, None].astype(np.uint32) >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype(np.uint32)
    planes = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[: count * bits].reshape(count, bits)
    return (planes.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32)


def to_bytes(doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """A whole file."""
    blocks = [pack(ids[k : k + BLOCK], bits) for k in range(0, len(ids), BLOCK)]
    places = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])
    head = np.array([bits, BLOCK, len(doc_ids), len(ids)], "<u8")
    return b"".join([MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(), offsets.astype("<u8").tobytes(), places.astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Random access to a file of packed ids."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        if self.file.read_at(4, 0) != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.bits, self.block, docs, self.ids = (int(x) for x in np.frombuffer(self.file.read_at(32, 4), "<u8"))
        blocks = -(-self.ids // self.block)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * docs, 36), "<i8")
        self.offsets = np.frombuffer(self.file.read_at(8 * docs + 8, 36 + 8 * docs), "<u8").astype(np.int64)
        self.places = np.frombuffer(self.file.read_at(8 * blocks + 8, 44 + 16 * docs), "<u8").astype(np.int64)
        self.data = 52 + 16 * docs + 8 * blocks

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive), from the blocks that hold them."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block + 1
        data = self.file.read_at(int(self.places[last] - self.places[first]), int(self.data + self.places[first]))
        parts = [
            unpack(data[self.places[b] - self.places[first] : self.places[b + 1] - self.places[first]], self.bits, min(self.block, self.ids - b * self.block))
            for b in range(first, last)
        ]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]

    def document(self, row: int) -> np.ndarray:
        """Ids of the document in this row of the file."""
        return self.read(int(self.offsets[row]), int(self.offsets[row + 1]))


class WordTokenizer:
    """Encodes texts part by part with a tokenizer that splits at white space and drops it.

    Under ``RULES`` case does not matter and words also end where letters,
    digits and signs meet, so texts have far fewer distinct parts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_file(name) as file:
            stored = file.readall().decode()
        self.tokenizer, rules = Tokenizer.from_str(stored), json.loads(stored)
        self.fine = all(rules.get(step) == rule for step, rule in RULES.items())
        self.added = [token["content"].lower().encode() for token in rules.get("added_tokens", [])]

    def __call__(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts end to end, without white space, and where each text begins among them."""
        data, offsets = utf8_bytes(texts)
        whole = data.tobytes()
        lower = whole.lower()  # changes ASCII letters only
        fine = self.fine and not any(token in lower for token in self.added)  # added tokens are found as written
        kinds = np.frombuffer(whole.translate(KINDS), np.uint8)
        begins = np.ones(len(data), bool)
        pairs = kinds[:-1] * np.uint8(len(ENDS)) + kinds[1:]
        begins[1:] = np.frombuffer(pairs.tobytes().translate(FINE if fine else COARSE), bool)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        kept = kinds != BLANK
        starts = np.flatnonzero(begins[kept])
        if fine:  # a letter keeps its case before characters that may join it: some marks join only small letters
            data = np.where(np.append(pairs == LETTER * len(ENDS) + OTHER, False)[: len(data)], data, np.frombuffer(lower, np.uint8))
        letters = data[kept]
        parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(letters))), pa.py_buffer(letters))
        return parts, np.searchsorted(starts, offsets - np.searchsorted(np.flatnonzero(~kept), offsets))


def write(documents: DataFrame, tokenizer_path: str, folder: str, vocabulary: int, end_id: int) -> DataFrame:
    """Encode all documents and write them, in ascending doc_id order, to token files below ``folder``.

    Null texts count as empty; every document ends with ``end_id``. Rows that
    share a doc_id are ordered by text; a null doc_id comes first. Returns the
    stored manifest: path, docs, ids and first_id (ids in all earlier files).
    A task that is repeated writes new files; the manifest names those that count.
    """
    bits = max(1, int(vocabulary - 1).bit_length())
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def save(batches):
        memory = part_ids(tokenizer_path, WordTokenizer)
        held: list[tuple] = []
        number = 0
        for part in pieces(batches, "text", 1 << 22):
            ids, offsets = memory.of_array(*memory.encode.split(part.column("text")))
            ends = offsets[1:] + np.arange(1, part.num_rows + 1)
            whole = np.full(len(ids) + part.num_rows, end_id, np.uint32)
            whole[np.delete(np.arange(len(whole)), ends - 1)] = ids
            held.append((part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False), np.diff(ends, prepend=0), whole))
            if sum(len(x[2]) for x in held) >= FILE_IDS:
                yield flush(held, number)
                held, number = [], number + 1
        if held:
            yield flush(held, number)

    def flush(held, number):
        doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
        partition = TaskContext.get().partitionId()
        path = f"{folder}/part-{partition:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tkn"
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        with system.open_output_stream(name) as out:
            out.write(to_bytes(doc_ids, np.concatenate([[0], np.cumsum(sizes)]), ids, bits))
        return pa.RecordBatch.from_pydict({"partition": [partition], "number": [number], "path": [path], "docs": [len(sizes)], "ids": [len(ids)]})

    laid = rows.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    files = stage(laid.mapInArrow(save, "partition long, number long, path string, docs long, ids long"), "token-manifest")
    earlier = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", "docs", "ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first_id"))


def read(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest: doc_id, start (ids before the document), n_tokens, ids_crc32 of its ids as 32-bit numbers."""

    def load(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist(), strict=True):
                file = TokenFile(path)
                ids, offsets = file.read(0, file.ids).astype("<u4"), file.offsets
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                        pa.array(offsets[:-1] + first),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(max(tasks, manifest.count()), "path").mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")
