"""Conversation repair against a search through all edits. All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from tessera.llm import conversations as repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(codes, most_inserted=3):
    """Least cost and edits among all edit strings with a few insertions."""
    best = (1 << 60, "")

    def go(i, cost, edits, roles, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(codes) and SOUND.fullmatch(roles):
            best = min(best, (cost, edits))
        if inserted < most_inserted:
            for role in "ua":
                go(i, cost + 5, edits + "I", roles + role, inserted + 1)
        if i < len(codes):
            go(i + 1, cost + 2, edits + "D", roles, inserted)
            if codes[i] != "x":
                cut = 5 * codes[i].isupper()
                go(i + 1, cost + cut, edits + "K", roles + codes[i].lower(), inserted)
                for role in "ua":
                    go(i + 1, cost + cut + 1, edits + "R", roles + role, inserted)

    go(0, 0, "", "", 0)
    return best


@pytest.mark.parametrize("letters", ["uauaux", "uauauasoxUASO", "uS", "oOx"])
def test_edits_are_the_cheapest_and_first_of_all(letters):
    rng = random.Random(letters)
    for _ in range(200):
        codes = "".join(rng.choice(letters) for _ in range(rng.randrange(0, 7)))
        for size in (1, 2, 64):
            assert repair.join_pieces(repair.align(codes[i : i + size]) for i in range(0, len(codes), size)) == cheapest(codes), codes


def test_pieces_of_any_size_give_the_same_edits():
    rng = random.Random(2)
    for _ in range(10):
        codes = "".join(rng.choice("uauauauauasoxUAS") for _ in range(250))
        assert len({repair.join_pieces(repair.align(codes[i : i + n]) for i in range(0, len(codes), n)) for n in (7, 32, 250)}) == 1


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")


def test_faults_repair_and_digest(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello!"),
        (1, 1, "assistant", "Hello!"),  # seen before
        (1, 4, "user", " \n"),  # blank
        (1, 5, "user", "And then?"),
        (2, None, "system", "Be brief."),
        (2, 0, "user", "Why"),  # breaks off
        (2, 1, "user", "Why?"),
        (2, 2, None, "So."),
        (3, 0, "assistant", None),
    ]
    table = turns(spark, rows)
    audits = repair.audit(table, piece=2)
    found = {r["conv_id"]: r for r in audits.collect()}
    figures = lambda r: [r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    assert figures(found[1]) == [2, 1, 1, 0, 2, 6, "KKDDD"]
    assert figures(found[2]) == [0, 0, 0, 1, 2, 3, "KDKR"]
    assert figures(found[3]) == [0, 1, 0, 0, 0, 2, "D"]
    left = sorted((r["conv_id"], r["place"], r["edit"], r["role"], r["text"]) for r in repair.repair(table, audits).collect())
    assert left == [
        (1, 0, "K", "user", "Hi."),
        (1, 1, "K", "assistant", "Hello!"),
        (2, 0, "K", "system", "Be brief."),
        (2, 1, "K", "user", "Why?"),
        (2, 2, "R", "assistant", "So."),
    ]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r["conv_id"]: r["repaired_sha256"] for r in repair.digests(table, audits).collect()} == {
        1: digest("user:Hi.\nassistant:Hello!"),
        2: digest("system:Be brief.\nuser:Why?\nassistant:So."),
        3: digest(""),
    }


def test_a_single_question_goes_and_an_open_pair_is_closed(spark):
    table = turns(spark, [(1, 0, "user", "A" * 3_000_000 + ".")])
    audits = repair.audit(table)
    assert [r["audit"] for r in audits.collect()] == ["D"]
    assert repair.join_pieces([{(repair.BEGIN, repair.USER): (0, "K")}]) == (5, "KI")


def test_no_turns(spark):
    table = turns(spark, [])
    audits = repair.audit(table)
    assert audits.count() == repair.repair(table, audits).count() == repair.digests(table, audits).count() == 0
