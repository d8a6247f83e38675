"""Repeated passages against a plain search of all windows, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import substring_dedup
from strata.llm.word_index import WordIndex

WHITE = " \t\n\v\f\r"


def plain_search(rows: list[tuple]) -> dict:
    """doc_id to (n_words, n_removed, kept_text), looking at every window of 13 words."""
    words = {i: (text or "").translate(str.maketrans(WHITE, " " * 6)).split(" ") for i, text in rows}
    words = {i: [w for w in some if w] for i, some in words.items()}
    key = lambda i: -1 if i is None else i
    first: dict[tuple, int] = {}
    for i in sorted(words, key=key):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), key(i))
    found = {}
    for i, some in words.items():
        gone = {at + k for at in range(len(some) - 12) for k in range(13)
                if first[tuple(some[at:at + 13])] < key(i)}
        found[i] = (len(some), len(gone), " ".join(w for k, w in enumerate(some) if k not in gone))
    return found


@pytest.mark.parametrize("common", [1, 1000])
def test_passages_equal_a_plain_search(spark, monkeypatch, common):
    """Small slices, so that passages are found across them; common ones take their own way."""
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 50_000)
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randint(1, 5)))
    passages = [" ".join(word() for _ in range(length)) for length in (12, 13, 14, 40, 300)]
    rows = [(k, f"{' '.join(word() for _ in range(draw.randint(0, 60)))}{draw.choice(WHITE)}"
                f"{draw.choice(passages)}\n{' '.join(word() for _ in range(draw.randint(0, 60)))}")
            for k in range(600)]
    rows += [(1000, None), (1001, ""), (1002, " \t "), (1003, "again " * 30_000),
             (1004, "again " * 40), (1005, rows[5][1]), (None, passages[3]), (1007, "\x00 " * 20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, slice int")
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert found == plain_search(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.drop_repeated_passages(docs).collect() == []


def test_word_index_counts_occurrences():
    draw = np.random.default_rng(3)
    lengths = draw.integers(0, 30, 200)
    words, bounds = draw.integers(0, 3, lengths.sum()).astype(np.uint64), np.append(0, np.cumsum(lengths))
    owners = draw.permutation(200)
    found = WordIndex(words, bounds, owners, 5).least_owners(words, bounds)
    first: dict[tuple, int] = {}
    windows = {at: tuple(words[at:at + 5]) for i in range(200) for at in range(bounds[i], bounds[i + 1] - 4)}
    for i in range(200):
        for at in range(bounds[i], bounds[i + 1] - 4):
            first[windows[at]] = min(owners[i], first.get(windows[at], 999))
    assert all(found[at] == first[window] for at, window in windows.items())
