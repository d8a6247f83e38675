"""Byte-level BPE encoding and decoding with a public rank file.

Encoding replays the vocabulary's merges over a whole block of rows at once:
the distinct words of the block are laid out in a row, an inverted index maps
each mergeable token pair to its positions, and merges are applied in rank
order, touching only the neighbours of the merged positions. Each Python
worker keeps words that it has encoded, so later blocks replay new words only.
Nothing is shuffled, and memory follows the block.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.arrow_columns import binary_slices, schema_with, with_columns
from strata.llm.words import WordIds, rank_file_classes

NO_MERGE = 1 << 40


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many words together by applying every merge in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.merges = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(self.merges), dtype=np.int64)
        self.merged = np.array([self.merges[p] for p in self.pairs.tolist()], dtype=np.int64)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each non-empty word, and all ids in a row."""
        tokens = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        starts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        whole = np.array([self.ranks.get(w, -1) for w in words], dtype=np.int64)
        known = whole >= 0  # a word that is a token needs no merges
        tokens[np.repeat(known, np.diff(starts))] = -1
        tokens[starts[:-1][known]] = whole[known]
        tokens = self._replay(tokens, starts)
        alive = tokens >= 0
        return np.add.reduceat(alive, starts[:-1], dtype=np.int64), tokens[alive]

    def _pair_ranks(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rank of the merge of each position with the next one of its word."""
        ranks = np.full(len(tokens), NO_MERGE, dtype=np.int64)
        if not len(self.pairs):
            return ranks
        keys = np.where((tokens[:-1] < 0) | (tokens[1:] < 0), -1,
                        tokens[:-1] * self.size + tokens[1:])
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ranks[:-1] = np.where(self.pairs[place] == keys, self.merged[place], NO_MERGE)
        ranks[starts[1:] - 1] = NO_MERGE
        return ranks

    def _replay(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        end = len(tokens)
        pair_ranks = self._pair_ranks(tokens, starts)
        order = np.argsort(pair_ranks, kind="stable")
        order = order[: np.searchsorted(pair_ranks[order], NO_MERGE)]
        found, first = np.unique(pair_ranks[order], return_index=True)
        positions = {rank: part.tolist() for rank, part
                     in zip(found.tolist(), np.split(order, first[1:]))} if len(found) else {}
        waiting = list(positions)  # sorted, so already a heap

        following, preceding = np.arange(1, end + 1), np.arange(-1, end - 1)
        following[starts[1:] - 1] = end
        preceding[starts[:-1]] = -1
        following, preceding = following.tolist(), preceding.tolist()
        tokens, current, merges, size = tokens.tolist(), pair_ranks.tolist(), self.merges, self.size
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(positions.pop(rank, ()))
            for done, at in enumerate(places, 1):
                if current[at] != rank:  # an earlier merge took one of the pair
                    continue
                taken = following[at]
                after, before = following[taken], preceding[at]
                tokens[at], tokens[taken], current[taken] = rank, -1, NO_MERGE
                following[at] = after
                lowest = NO_MERGE
                current[at] = NO_MERGE
                if after != end:
                    preceding[after] = at
                    lowest = current[at] = merges.get(rank * size + tokens[after], NO_MERGE)
                    if lowest != NO_MERGE:
                        self._index(positions, waiting, lowest, at)
                if before >= 0:
                    new = current[before] = merges.get(tokens[before] * size + rank, NO_MERGE)
                    if new != NO_MERGE:
                        self._index(positions, waiting, new, before)
                        lowest = min(lowest, new)
                if lowest < rank and done < len(places):  # that merge goes first
                    positions[rank] = places[done:]
                    heapq.heappush(waiting, rank)
                    break
        return np.array(tokens, dtype=np.int64)

    @staticmethod
    def _index(positions: dict, waiting: list, rank: int, at: int) -> None:
        if rank in positions:
            positions[rank].append(at)
        else:
            positions[rank] = [at]
            heapq.heappush(waiting, rank)


@functools.cache
def _word_ids(path: str) -> WordIds:
    return WordIds(MergeReplay(load_ranks(path)), rank_file_classes())


@functools.cache
def _token_bytes(path: str) -> pa.Array:
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def encode(docs: DataFrame, rank_file: str, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids (array of int) of the whole ``text`` of each row.

    A null or empty text has no ids. Special tokens' strings are ordinary
    text. Rows are neither dropped nor joined; an existing column named
    ``ids`` is replaced.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_ids(rank_file)
        for batch in rows:
            found, bounds = table.encode_texts(batch.column(text))
            yield with_columns(batch, {ids: pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))})

    kept = docs.drop(ids)
    return kept.mapInArrow(batches, schema_with(kept, f"`{ids}` array<int>"))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids",
           data: str = "decoded") -> DataFrame:
    """Replace ``ids`` by ``data``, the bytes its tokens stand for (null ids: no bytes)."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(rank_file)
        for batch in rows:
            lists = batch.column(ids)
            joined = table.take(lists.flatten())
            at = np.frombuffer(joined.buffers()[1], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(
                lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            yield with_columns(batch, {data: binary_slices(joined.buffers()[2] or b"", at[ends])},
                               without=ids)

    kept = docs.drop(data)
    return kept.mapInArrow(batches, schema_with(kept, f"`{data}` binary", without=ids))
