"""Exact deduplication by recipes of content-defined chunks.

Every text is cut where a rolling hash of its bytes says so, and is then known
by its recipe: the ordered list of its chunks' identifiers. An identifier is a
digest that has been verified over the whole corpus to stand for one content
only. For that each distinct chunk moves once; from there on only recipes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hot_groups import join_group
from strata.session import new_work_dir

#: Bytes that the rolling hash looks at; chunks are longer, so only their own text counts.
WINDOW = 32
SHORTEST, LONGEST = 2048, 65536
#: A cut is made at one in so many positions.
SPACING = 4096
#: Bytes hashed at once, whatever the length of a batch or a text.
HASHED_AT_ONCE = 1 << 20
GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
MOST_DIGEST_BYTES = 64


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For each position, a hash of the WINDOW bytes that end there."""
    hashed, width = GEAR[data], 1
    while width < WINDOW:
        shifted = hashed.copy()
        shifted[width:] += hashed[:-width] * np.uint32(pow(5, width, 1 << 32))
        hashed, width = shifted, 2 * width
    return hashed


def possible_cuts(data: memoryview) -> np.ndarray:
    """Positions, in order, after which the rolling hash allows a cut."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data), HASHED_AT_ONCE):
        start = max(0, at - WINDOW + 1)
        hashed = rolling_hash(np.frombuffer(data[start:at + HASHED_AT_ONCE], np.uint8))
        found.append(np.flatnonzero(hashed[at - start:] < (1 << 32) // SPACING) + at + 1)
    return np.concatenate(found)


def text_chunks(texts: pa.Array) -> Iterator[list[memoryview]]:
    """The chunks of each text in UTF-8; a null or empty text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][: len(texts) + 1].tolist()
    data = memoryview(texts.buffers()[2] or b"")[at[0]:at[-1]] if len(texts) else b""
    cuts = possible_cuts(data)
    bounds = (np.array(at) - at[0]).tolist() if len(texts) else []
    for start, end in zip(bounds[:-1], bounds[1:]):
        chunks = []
        while start < end:
            following = np.searchsorted(cuts, start + SHORTEST)
            cut = int(cuts[following]) if following < len(cuts) else end
            cut = min(cut, start + LONGEST, end)
            chunks.append(data[start:cut])
            start = cut
        yield chunks


def _digest(chunk: memoryview, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def chunk_recipes(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, recipe (chunk digests in order) and text_sha256 of every document."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            recipes, sums = [], []
            for chunks in text_chunks(batch.column("text")):
                whole = hashlib.sha256()
                for chunk in chunks:
                    whole.update(chunk)
                recipes.append([_digest(chunk, width) for chunk in chunks])
                sums.append(whole.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(recipes, pa.list_(pa.binary())),
                 pa.array(sums, pa.string())], names=["doc_id", "recipe", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, recipe array<binary>, text_sha256 string")


def has_ambiguous_digest(docs: DataFrame, width: int) -> bool:
    """Whether any digest stands for two contents; compares all distinct chunks."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            chunks = list({bytes(c) for chunks in text_chunks(batch.column("text"))
                           for c in chunks})
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(c, width) for c in chunks], pa.binary()),
                 pa.array(chunks, pa.binary())], names=["digest", "content"])

    distinct = docs.select("text").mapInArrow(batches, "digest binary, content binary").distinct()
    return not distinct.groupBy("digest").count().filter("count > 1").isEmpty()


def find_copies(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. Of
    equal texts the row with the largest doc_id stays. Rows that repeat a
    doc_id and its text stay or go together; a null doc_id stays only among
    equals that have no other. Digests are widened until none is ambiguous.
    """
    while has_ambiguous_digest(docs, digest_bytes):
        if digest_bytes >= MOST_DIGEST_BYTES:
            raise ValueError("two different chunks have the same 64-byte digest")
        digest_bytes = min(2 * digest_bytes, MOST_DIGEST_BYTES)
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "exact-dedup")
    chunk_recipes(docs, digest_bytes).write.parquet(folder)
    recipes = spark.read.parquet(folder)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_group(recipes, groups, "recipe", "group_size").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """The documents without the rows whose text stays under another doc_id."""
    copies = find_copies(docs, digest_bytes).filter("not kept").select(
        F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_sha256"))
    is_copy = F.col("doc_id").cast("long").eqNullSafe(F.col("copy_id")) & (
        F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("copy_sha256"))
    return docs.join(copies.hint("merge"), is_copy, "left_anti").select(docs.columns)
