from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty, repeated, very long and unusual texts, and a clashing column."""
    texts = [None, "", " ", "a", "It's we'll  go\n\n\tnow 12345 times!", "日本語 текст ünïcode 🙂",
             "word " * 60_000, "x" * 200_000, "same text here", "same text here", "\r\n  'sx"]
    rows = [(i, text, "en" if i % 2 else None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token_ids int")
