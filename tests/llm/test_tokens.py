"""Encoding, packing and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from strata.llm import byte_bpe, packing, token_files, words
from strata.llm.byte_bpe import MergeReplay, load_ranks
from strata.session import new_work_dir


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_ids(tokenizer_file, odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids
            for r in odd_docs.collect()}


def test_random_texts_encode_as_by_tiktoken(rank_file):
    ranks = load_ranks(rank_file)
    encoding = tiktoken.Encoding("same", pat_str=words.SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    draw = random.Random(3)
    texts = ["".join(draw.choices(" \n\t'''strevmldaab1é日ß!.-🙂", k=draw.randint(0, 40)))
             for _ in range(3000)]
    table = words.WordIds(MergeReplay(ranks), words.rank_file_classes(), max_words=500)
    ids, bounds = table.encode_texts(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        encoding.encode_ordinary(text) for text in texts]


def test_a_merge_that_enables_a_lower_rank_goes_on_with_that():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 260, b"aba": 270}
    encoding = tiktoken.Encoding("odd", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    for word in ("abcab", "ababc", "abab", "aababcab", "abaabc"):
        counts, ids = MergeReplay(ranks)([word.encode()])
        assert ids.tolist() == encoding.encode_ordinary(word) and counts.tolist() == [len(ids)]


def test_encode_and_decode_odd_rows(odd_docs, rank_file):
    encoded = byte_bpe.encode(odd_docs, rank_file)
    assert encoded.columns == ["doc_id", "text", "lang", "token_ids"]
    for row in byte_bpe.decode(encoded, rank_file).collect():
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode(odd_docs.limit(0), rank_file).count() == 0


def test_first_fit_decreasing_is_that_of_a_plain_search():
    lengths = np.random.default_rng(0).integers(1, 100, 300)
    free, expected = [], {}
    for piece in np.argsort(-lengths, kind="stable"):
        place = next((k for k, room in enumerate(free) if room >= lengths[piece]), len(free))
        free += [100] * (place == len(free))
        expected[piece] = (place, 100 - free[place])
        free[place] -= lengths[piece]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    assert {k: (bins[k], offsets[k]) for k in range(300)} == expected


def test_packed_pieces_hold_every_id_once(odd_docs, tokenizer_file, library_ids):
    pieces = packing.pack_documents(odd_docs, tokenizer_file, room=64).toPandas()
    for doc_id, found in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(found.token_data), "<u4")
        assert ids.tolist() == [*library_ids[doc_id], 1]
        assert (found.doc_tokens == len(ids)).all()
    for _, found in pieces.sort_values("offset").groupby("sequence_id"):
        assert found.offset.tolist() == [0, *found.length.cumsum()[:-1]]
        assert found.length.sum() <= 64
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_file).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizer_file, library_ids):
    folder = new_work_dir(spark, "token-files-test")
    token_files.write_token_files(odd_docs.repartition(3), folder, tokenizer_file, length=32,
                                  file_tokens=100)
    read = token_files.with_corpus_start(token_files.read_token_files(spark, folder))
    start = 0
    for row in read.orderBy("doc_id").collect():
        ids = np.frombuffer(row.token_data, "<u4").tolist()
        assert (ids, row.start, row.n_tokens) == ([*library_ids[row.doc_id], 0], start, len(ids))
        start += len(ids)
