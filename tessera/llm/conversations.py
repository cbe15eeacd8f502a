"""Repair of conversations whose turns do not alternate.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. ``audit`` finds the cheapest edits
that lead there; ``repair`` and ``digests`` carry them out on the texts.

The edits come from edit-distance tables: the turns are aligned with the
alternating role string of every feasible length, inside a band that the cost
of a quick first repair allows, and the backtraced edits of all lengths are
compared. A long conversation is cut into pieces that are aligned apart, once
for each state the grammar can be in before and after the piece, and joined
afterwards. So no task holds a whole conversation's table, and only one letter
a turn is gathered per conversation. Texts stay out of all steps but the last,
which streams them past the edits.

Null roles and texts count as one space. Turns are taken by turn number, nulls
first; equal numbers by role, then by a digest of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.staging import stage

#: Costs of the edits; keeping a turn whose text breaks off costs CUT more.
DELETE, INSERT, REROLE, CUT = 2, 5, 1, 5

#: Turns aligned in one table.
PIECE = 32

WHITE = " \t\n\x0b\f\r"

# States of the grammar: nothing written yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60


@lru_cache(maxsize=1 << 15)
def align(codes: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of a run of turns from every state to every state: cost and one letter an edit.

    ``codes`` has a letter per turn: u, a, s or o (other role), upper-case if
    its text breaks off, or x if the turn has to go. Edits are D(elete),
    I(nsert), K(eep) and R(erole); of equally cheap ones the first in the
    alphabet. Turns are inserted only before a turn of the run.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (NEVER, "")), (cost, edits))

    size = len(codes)
    for state in range(4):
        offer(state, state, DELETE * size, "D" * size)
    limit = _first_repair(codes)
    for end, last in ((USER, "u"), (ASSISTANT, "a")):
        table = _table(codes, last, limit)
        for length, cost in table[0].items():
            if length and cost < NEVER:
                start_at_user = (length % 2 == 1) == (last == "u")
                edits = _trace(codes, last, table, 0, length)
                for start in (BEGIN, SYSTEM, ASSISTANT) if start_at_user else (USER,):
                    offer(start, end, cost, edits)
        for place, code in enumerate(codes):  # a system turn that stays: all before it goes, user and assistant turns follow
            if code in "sS":
                before = DELETE * place + CUT * (code == "S")
                for length, cost in table[place + 1].items():
                    if length and cost < NEVER and (length % 2 == 1) == (last == "u"):
                        offer(BEGIN, end, before + cost, "D" * place + "K" + _trace(codes, last, table, place + 1, length))
    for place, code in enumerate(codes):
        if code in "sS":
            offer(BEGIN, SYSTEM, DELETE * (size - 1) + CUT * (code == "S"), "D" * place + "K" + "D" * (size - place - 1))
    return best


def _first_repair(codes: str) -> int:
    """Cost within which some repair between any two states lies: sound turns stay and take alternating roles."""
    sound = [c for c in codes if c in "uaso"]
    gone = DELETE * (len(codes) - len(sound))
    if not sound:
        return gone + 2 * INSERT
    odd = sum(c != "ua"[i % 2] for i, c in enumerate(sound))
    even = sum(c != "au"[i % 2] for i, c in enumerate(sound))
    return gone + max(odd, even) * REROLE + INSERT + REROLE * len(sound[1:2] + sound[:1])


def _table(codes: str, last: str, limit: int) -> list[dict[int, int]]:
    """table[i][r]: cost of aligning the turns from i on with the last r roles of an alternating string ending in ``last``.

    Deletions and insertions beyond ``limit`` cannot be part of the best
    repair, which bounds how far r may be from the number of turns left.
    """
    other = "a" if last == "u" else "u"
    table: list[dict[int, int]] = [{} for _ in range(len(codes) + 1)]
    table[-1][0] = 0
    for i in range(len(codes) - 1, -1, -1):
        row, below, code = table[i], table[i + 1], codes[i]
        left = len(codes) - i
        role, cut = code.lower(), CUT * code.isupper()
        previous = NEVER
        for r in range(max(0, left - limit // DELETE), left + limit // INSERT + 1):
            cost = DELETE + below.get(r, NEVER)
            if r:
                cost = min(cost, INSERT + previous)
                if code != "x":
                    cost = min(cost, below.get(r - 1, NEVER) + cut + REROLE * (role != (last if r % 2 else other)))
            row[r] = previous = min(cost, NEVER)
    return table


def _trace(codes: str, last: str, table: list[dict[int, int]], i: int, r: int) -> str:
    """The edits behind table[i][r]; at every step the first letter that keeps the cost."""
    other = "a" if last == "u" else "u"
    edits = []
    while i < len(codes):
        cost, below, code = table[i][r], table[i + 1], codes[i]
        if below.get(r, NEVER) + DELETE == cost:
            edits.append("D")
            i += 1
        elif r and table[i].get(r - 1, NEVER) + INSERT == cost:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if code.lower() == (last if r % 2 else other) else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


def join_pieces(pieces: list[dict[tuple[int, int], tuple[int, str]]] | Iterator) -> tuple[int, str]:
    """Cheapest edits of a whole conversation from those of its pieces, in order.

    No edits of a piece begin with all edits another way through it takes, so
    comparing piece by piece is comparing whole strings. Each state keeps only
    its rank among the states, not its string.
    """
    reached = {BEGIN: (0, 0, None)}  # state: cost, rank of its edits, chain of edits
    for piece in pieces:
        found: dict[int, tuple] = {}
        for (start, end), (cost, edits) in piece.items():
            if start in reached:
                before, rank, chain = reached[start]
                way = (before + cost, rank, edits, chain)
                if end not in found or way[:3] < found[end][:3]:
                    found[end] = way
        ranks = {way[1:3]: n for n, way in enumerate(sorted(found.values(), key=lambda way: way[1:3]))}
        reached = {end: (way[0], ranks[way[1:3]], (way[3], way[2])) for end, way in found.items()}
    closing = {BEGIN: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
    ways = [(cost + INSERT * len(closing[state]), rank, closing[state], chain) for state, (cost, rank, chain) in reached.items()]
    cost, _, tail, chain = min(ways, key=lambda way: way[:3])
    edits = [tail]
    while chain:
        chain, part = chain
        edits.append(part)
    return cost, "".join(reversed(edits))


def _ordered(turns: DataFrame) -> DataFrame:
    """Conversation, turn, role, digest of the text and text; nulls replaced by one space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text).alias("digest"), text.alias("text"))


def audit(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text; others are ignored).

    Returns per conversation: conv_id; gaps, the turn numbers missing between
    its first and last; the turns whose first fault is a blank text, a role
    and text seen earlier (duplicate) or a text that ends without ., ! or ?
    (truncated); illegal, the neighbours whose roles may not follow each
    other; cost and audit, the edits as letters. Blank and duplicate turns
    have to be deleted. An empty table gives no rows.
    """
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    rows = _ordered(turns).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    # Few texts come twice, so the list of those that do is small or, if not, joined by shuffling.
    again = rows.groupBy("conv_id", "role", "digest").agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first"))
    again = again.where("times > 1").select("conv_id", "role", "digest", "first")
    later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    rows = rows.join(again, ["conv_id", "role", "digest"], "left").select("conv_id", "turn", "role", "digest", "blank", "truncated", later.alias("later"))
    keys = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    figures = "first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long"
    ways = "ways array<struct<start:int,end:int,cost:long,edits:string>>"
    cut = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    cut = _map_rows(cut, _cut(piece), f"conv_id {kind}, piece long, opening string, closing string, {figures}, {ways}")
    pieces = stage(cut, "conversation-pieces").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    # Repairs read the audits twice, so they are stored.
    joined = _map_rows(pieces, _join, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return stage(joined, "conversation-audits")


def _runs(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[object, Iterator[dict]]]:
    """Rows of sorted batches by conversation, as (conv_id, rows); rows are read only as they are asked for."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        key = row["conv_id"]

        def same():
            nonlocal row
            taken = 0
            while row is not None and row["conv_id"] == key and taken != most:
                taken += 1
                current, row = row, next(rows, None)
                yield current

        run = same()
        yield key, run
        for _ in run:  # skip what the caller left
            pass


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 1000, most_text: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row.get("text") or "")
        if len(out) == most or size > most_text:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, schema)


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` (Arrow batches to rows) to every partition, one row after the other."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(function(batches), arrow), schema)


def legal(first: str, second: str) -> bool:
    """Whether a turn whose role begins with ``second`` may follow one that begins with ``first``."""
    return first + second in ("su", "ua", "au")


def _cut(size: int):
    """Cut sorted turns into pieces of at most ``size`` and align each."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        before = None
        for key, rows in _runs(batches, size):
            codes, initials, turns, faults = [], [], [], [0, 0, 0]
            for row in rows:
                this = (key, row["turn"], row["role"], row["digest"])
                repeated = row["later"] or this == before
                before = this
                fault = 0 if row["blank"] else 1 if repeated else 2 if row["truncated"] else None
                if fault is not None:
                    faults[fault] += 1
                initials.append(row["role"][:1])
                turns.append(row["turn"])
                code = initials[-1] if initials[-1] in ("u", "a", "s") else "o"
                codes.append("x" if fault in (0, 1) else code.upper() if fault == 2 else code)
            numbered = [t for t in turns if t is not None]
            yield {
                "conv_id": key,
                "piece": number,
                "opening": initials[0],
                "closing": initials[-1],
                "first_turn": min(numbered, default=None),
                "last_turn": max(numbered, default=None),
                "turns": len(set(numbered)),
                "blank": faults[0],
                "duplicate": faults[1],
                "truncated": faults[2],
                "illegal": sum(not legal(a, b) for a, b in zip(initials, initials[1:])),
                "ways": [{"start": s, "end": e, "cost": c, "edits": w} for (s, e), (c, w) in align("".join(codes)).items()],
            }
            number += 1

    return run


def _join(batches):
    """Add up the figures of each conversation's pieces and join their edits."""
    for key, pieces in _runs(batches):
        total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        first = last = closing = None
        turns = 0

        def ways():
            nonlocal first, last, closing, turns
            for piece in pieces:
                for name in total:
                    total[name] += piece[name]
                total["illegal"] += closing is not None and not legal(closing, piece["opening"])
                closing = piece["closing"]
                turns += piece["turns"] - (piece["turns"] > 0 and piece["first_turn"] == last)
                first = piece["first_turn"] if first is None else first
                last = last if piece["last_turn"] is None else piece["last_turn"]
                yield {(w["start"], w["end"]): (w["cost"], w["edits"]) for w in piece["ways"]}

        cost, edits = join_pieces(ways())
        yield {"conv_id": key, "gaps": 0 if first is None else last - first + 1 - turns, **total, "cost": cost, "audit": edits}


def _edited(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's edits, followed by its turns in order, within one partition."""
    order = ["conv_id", "body", F.asc_nulls_first("turn"), "role", "digest"]
    head = audits.select("conv_id", F.lit(False).alias("body"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    return head.unionByName(_ordered(turns).withColumn("body", F.lit(True))).repartition("conv_id").sortWithinPartitions(*order)


def _carry_out(rows: Iterator[dict]) -> Iterator[dict]:
    """The repaired turns of one conversation from its edits and turns."""
    edits = next(rows)["text"]
    kept = len(edits) - edits.count("D")
    place = 0
    for edit in edits:
        row = next(rows) if edit != "I" else {"conv_id": None, "turn": None, "text": ""}
        if edit == "D":
            continue
        # The last turn is the assistant's, so the number of turns left tells the role.
        role = row["role"] if edit == "K" else "user" if (kept - place) % 2 == 0 else "assistant"
        yield {"place": place, "edit": edit, "turn": row["turn"], "role": role, "text": row["text"]}
        place += 1


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain or were added: conv_id, place from 0, edit, turn (null if added), role, text.

    ``audits`` is the result of ``audit`` for the same turns. One task streams
    the turns of a conversation and holds only their edits.
    """

    def run(batches):
        for key, rows in _runs(batches):
            for row in _carry_out(rows):
                yield {"conv_id": key, **row}

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _map_rows(_edited(turns, audits), run, f"conv_id {kind}, place long, edit string, turn long, role string, text string")


def digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id and the sha256 of every repaired conversation's ``role:text`` lines, joined by line feeds."""

    def run(batches):
        for key, rows in _runs(batches):
            digest = hashlib.sha256()
            for row in _carry_out(rows):
                digest.update(f"{'\n' * (row['place'] > 0)}{row['role']}:{row['text']}".encode())
            yield {"conv_id": key, "repaired_sha256": digest.hexdigest()}

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _map_rows(_edited(turns, audits), run, f"conv_id {kind}, repaired_sha256 string")
