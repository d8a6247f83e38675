"""Token ids as the ``tokenizers`` library gives them for a byte-level BPE file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

from strata.llm.words import SPLIT_PATTERN, WordIds, tokenizer_file_classes


def byte_characters() -> dict[str, int]:
    """The byte that each character of such a file stands for.

    Bytes that print in Latin-1 stand for themselves, the others for characters from 256 on.
    """
    printed = {b for b in range(256) if chr(b).isprintable() and b != ord(" ")}
    others = (b for b in range(256) if b not in printed)
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def library_word_ids(path: str) -> WordIds:
    """Ids by the tokenizer file at ``path``; special tokens' strings are ordinary text.

    The library encodes each word of its split pattern on its own, so the ids
    of a text are those of its words in order. Where merges are numbered in
    order, as is usual, ids serve as ranks, and ``tiktoken`` encodes a word
    many times as fast with the same result.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, byte_of = model["vocab"], byte_characters()
    made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made) or model.get("ignore_merges"):
        raise ValueError(f"the merges of {path} are not numbered in order")
    special = set(ids.values()) - set(made) - {ids[c] for c in byte_of}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if i not in special}
    encode_word = tiktoken.Encoding(
        "file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [encode_word(word.decode()) for word in words]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter((i for some in found for i in some), np.int32, counts.sum())

    return WordIds(encode, tokenizer_file_classes(), vocabulary=len(ids))


def ids_with_end(table: WordIds, texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, each text's followed by ``end_id``, and each text's bounds."""
    ids, bounds = table.encode_texts(texts)
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
