"""Each stage of the corpus pipeline on odd rows. All texts, labels and credentials are made up for the test."""

import importlib
import random

import pytest

from tessera.llm import toxicity
PASSAGE = "the quiet harbour kept seven green lanterns burning while nobody counted the returning boats at all"
SECRET = "password = madeUpForThisTest123"


def prose(rng, n=40):
    return " ".join(f"{rng.choice(['river', 'stone', 'cloud', 'bird', 'road'])}{rng.randrange(400)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark; documents have columns named like the stages' own."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    texts = [None, "", " ", "x", "x", f"{prose(rng)} {PASSAGE}. {prose(rng)}", f"{prose(rng)} {SECRET} {prose(rng)}"]
    texts += [f"{prose(rng)} {'vilefoo scumbar ' * 3}" for _ in range(30)] + [prose(rng) for _ in range(60)]
    copy = prose(rng, 80)
    texts += [copy, copy, copy + " End."]
    ids = [*range(len(texts))]
    ids[4] = 3  # a row that comes twice
    extra = ("e", "s", 0, "k", 1, "f", "b", 0.5)
    columns = "doc_id long, text string, lang string, source string, n_chars long, text_key string, id_key int, Findings string, blob string, score double"
    docs = spark.createDataFrame([(i, t, *extra) for i, t in zip(ids, texts, strict=True)], columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("vilefoo" in (t or ""))) for i, t in zip(ids, texts, strict=True) if i >= 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_labels_without_any_link_to_the_words_call_nothing_toxic(documents, spark):
    rng = random.Random(1)
    texts = [prose(rng, 12) for _ in range(40)] + ["", None]
    model = toxicity.fit(texts, [i % 2 for i in range(len(texts))])
    assert toxicity.without_toxic(documents(texts), model).count() == len(texts)


def test_copies_may_leave_one_class_only():
    same = "one text that stands under both labels and so teaches nothing"
    assert toxicity.fit([same, same], [1, 0]).weights == {}
