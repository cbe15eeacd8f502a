import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture()
def documents(spark):
    """A made-up document table with null, empty, repeated and very long texts and a clashing extra column."""

    def build(texts, ids=None, **more):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", "s", None, 0.5) for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")

    return build
