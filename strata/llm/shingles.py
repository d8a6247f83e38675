"""Weighted five-word shingles of texts, computed for a whole Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.words import LETTER, NUMBER, code_points, rank_file_classes

WORDS = 5
#: Bits of a shingle's hash; a text's position in its batch takes the rest of a key.
HASH_BITS = 48
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, 4096, dtype=np.uint64) * 2 + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all of theirs."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of letters and digits, and the text it lies in."""
    texts = texts.fill_null("")
    values = texts.to_pylist()
    points = code_points("\n".join(values).encode())
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    kinds = rank_file_classes()[points]
    inside = np.zeros(len(points) + 2, dtype=np.int8)
    inside[1:-1] = (kinds == LETTER) | (kinds == NUMBER)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(points)) - np.repeat(  # position in its word
        np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(points)]])))
    terms = points * _FACTORS[place & (len(_FACTORS) - 1)]
    terms[inside[1:-1] == 0] = 0
    sums = np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64)
    return mixed(sums), np.searchsorted(np.cumsum(lengths + 1), starts, side="right")


def shingle_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys (text position, shingle hash) and how often each occurs.

    Shingles are five neighbouring words, as runs of letters and digits. A text
    with fewer words has one shingle of them all; one without words has none.
    """
    words, row = _word_hashes(texts)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    rows = np.concatenate([row, np.full(WORDS - 1, -1)])
    hashed = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        same = rows[k:k + len(words)] == row
        hashed = hashed * np.uint64(0x100000001B3) + np.where(same, padded[k:k + len(words)], 0)
    whole = rows[WORDS - 1:] == row
    whole |= np.concatenate([[True], row[1:] != row[:-1]]) & ~np.isin(row, row[whole])
    keys = (row[whole].astype(np.uint64) << np.uint64(HASH_BITS)) | (
        mixed(hashed[whole]) >> np.uint64(64 - HASH_BITS))
    return np.unique(keys, return_counts=True)
