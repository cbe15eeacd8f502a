"""Licence scans against plain pattern search. All texts are made up for the test."""

import random
import re

import pytest

from tessera.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def found(documents, texts):
    table = documents(texts)
    return {r["doc_id"]: r for r in licenses.scan(table, licenses.learn(table)).collect()}


def test_every_phrase_is_found(documents):
    rng = random.Random(4)
    parts = "gnu General PUBLIC license apache cc by mit é 中文 0 x version 2 merchantability".split() + [p.upper() for p in licenses.PHRASES]
    texts = [None, "", "...", "MIT", "license. MIT license", "MIT license", "a" * 100_000, "cc by " * 50_000]
    texts += [rng.choice([" ", "-", "_", ""]).join(rng.choice(parts) + rng.choice(["", " ", "."]) for _ in range(rng.randrange(40))) for _ in range(400)]
    result = found(documents, texts)
    for i, text in enumerate(texts):
        words = plain_words(text)
        places = [
            (k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()
        ]
        assert result[i]["n_words"] == len(words)
        assert sorted((f["word"], f["label"]) for f in result[i]["phrases"]) == sorted(places)


@pytest.mark.parametrize("label", licenses.NOTICES)
def test_notices_are_found_in_place_and_with_changes(documents, label):
    text, keys = licenses.NOTICES[label]
    words = text.split()
    # One word that no key phrase needs goes missing, another is new.
    spare = [i for i, w in enumerate(words) if len(words) > 12 and not any(part in " ".join(keys) for part in licenses.split(w))]
    changed = [w for i, w in enumerate(words) if i not in spare[:1]]
    texts = [f"Some words before. {text} And some after.", " ".join(["Start", *changed, "end"]), " ".join(reversed(words)), "Nothing here."]
    labels = {i: {n["label"]: n["word"] for n in r["notices"]} for i, r in found(documents, texts).items()}
    assert labels[0][label] == 3
    assert label in labels[1]
    assert label not in labels[2] and not labels[3]


def test_notices_do_not_reach_into_the_next_text(documents):
    text = licenses.NOTICES["unlicense"][0].split()
    result = found(documents, [" ".join(text[:6]), " ".join(text[6:]), " ".join(text)])
    assert [len(result[i]["notices"]) for i in range(3)] == [0, 0, 1]


def test_no_documents(documents, spark):
    table = documents(["x"]).limit(0)
    assert licenses.scan(table, licenses.learn(table)).count() == 0
