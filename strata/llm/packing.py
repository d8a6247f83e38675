"""Packing of tokenised documents into training sequences of equal length.

Documents are dealt at random to tasks and put in random order, so a run of
neighbours is a random group. Each group is packed on its own: whole
sequences are cut off long documents, and the rest is placed first-fit
decreasing, where a tournament tree over the free space of the sequences
finds the first one that takes a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_columns import binary_slices
from strata.llm.library_tokens import ids_with_end, library_word_ids

#: Tokens of a group, over which one tree is built.
GROUP_TOKENS = 4_000_000
PIECES = ("doc_id long, start long, length long, token_data binary, doc_tokens long, "
          "sequence_id long, offset long")


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; equal lengths keep their order.

    The tree's leaves are the free space of each sequence, in order; every
    inner node holds the larger one of its two, so going down to the left
    whenever the left side has room leads to the first sequence that fits.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_group(doc_tokens: np.ndarray, room: int) -> dict[str, np.ndarray]:
    """Cut documents of these lengths (each at least 1) into pieces and place them."""
    pieces = -(-doc_tokens // room)
    doc = np.repeat(np.arange(len(doc_tokens)), pieces)
    first = np.cumsum(pieces) - pieces
    start = (np.arange(len(doc)) - first[doc]) * room
    length = np.minimum(doc_tokens[doc] - start, room)
    whole = length == room
    sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    sequence[whole] = np.arange(whole.sum())
    sequence[~whole], offset[~whole] = first_fit_decreasing(length[~whole], room)
    sequence[~whole] += whole.sum()
    return {"doc": doc, "start": start, "length": length, "sequence": sequence, "offset": offset}


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 2048, end_id: int = 1,
                   group_tokens: int = GROUP_TOKENS, seed: int = 0) -> DataFrame:
    """Pieces of all documents, each with its ids and its place in a sequence.

    ``docs`` has doc_id and text; other columns are ignored. Every document,
    a null or empty one too, ends with ``end_id`` and so has at least one
    token. Rows that repeat a doc_id are packed as documents of their own.
    ``token_data`` holds the piece's ids as little-endian unsigned 32-bit
    integers. A sequence_id is unique; offsets in it are gapless from 0.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = library_word_ids(tokenizer_file)
        sequences = TaskContext.get().partitionId() << 40
        group: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequences, group, tokens
            lengths = np.concatenate([np.diff(bounds) for _, _, bounds in group])
            ids = np.concatenate([part for part, _, _ in group]).astype("<u4")
            doc_ids = pa.concat_arrays([d for _, d, _ in group])
            placed = pack_group(lengths, room)
            ends = np.concatenate([[0], np.cumsum(placed["length"])]) * 4
            out = pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(placed["doc"])), placed["start"], placed["length"],
                binary_slices(ids, ends), lengths[placed["doc"]],
                placed["sequence"] + sequences, placed["offset"]],
                names=[part.split()[0] for part in PIECES.split(", ")])
            sequences += int(placed["sequence"].max()) + 1
            group, tokens = [], 0
            return out

        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, bounds = ids_with_end(table, part.column("text"), end_id)
                group.append((ids, part.column("doc_id"), bounds))
                tokens += len(ids)
                if tokens >= group_tokens:
                    yield packed()
        if group:
            yield packed()

    dealt = F.xxhash64("doc_id", F.lit(seed))
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .withColumn("dealt", dealt).repartition("dealt").sortWithinPartitions("dealt")
            .select("doc_id", "text").mapInArrow(batches, PIECES))
