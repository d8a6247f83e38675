"""Token ids as Arrow files of equal-length sequences.

A file holds record batches with fixed-size lists of ids and of a mask, so a
reader that maps the file into memory reaches any sequence without a copy.
Documents follow each other in order of doc_id, across sequences; lists of the
documents that end in a sequence, and where, give them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_columns import binary_slices
from strata.llm.binary_files import read_files, write_files
from strata.llm.library_tokens import ids_with_end, library_word_ids

#: The bytes at the end of every Arrow file.
MAGIC = "ARROW1"
SEQUENCES_PER_BATCH = 1024
DOCUMENTS = "part long, part_start long, doc_id long, n_tokens long, token_data binary"


def token_file(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, length: int,
               part: int) -> bytes:
    """An Arrow file of the documents whose ids lie between the bounds."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    last = bounds[1:] - 1  # each document has an end token
    ends = np.searchsorted(last // length, np.arange(rows + 1)).astype(np.int32)
    table = pa.table({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "doc_ids": pa.ListArray.from_arrays(ends, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(ends, pa.array(last % length + 1, pa.int32())),
    }).replace_schema_metadata({"part": str(part)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=SEQUENCES_PER_BATCH)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048,
                      end_id: int = 0, file_tokens: int = 8_000_000) -> None:
    """Write the ids of all documents, in ascending doc_id order, to ``folder``.

    ``docs`` has doc_id and text; other columns are ignored. Each document, a
    null or empty one too, ends with ``end_id``. Rows that repeat a doc_id
    stay, one after the other. ids take 16 bits where the vocabulary fits.
    A file is closed once it has ``file_tokens``; its last sequence is padded.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = library_word_ids(tokenizer_file)
        part = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        tokens = 0

        def closed() -> pa.RecordBatch:
            nonlocal held, tokens, part
            ids = np.concatenate([x[1] for x in held])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(
                [np.diff(x[2]) for x in held]))])
            ids = ids.astype(np.uint16 if table.vocabulary <= 1 << 16 else np.uint32)
            file = token_file(pa.concat_arrays([x[0] for x in held]), ids, bounds, length, part)
            part, held, tokens = part + 1, [], 0
            return pa.RecordBatch.from_pydict({"content": [file[: -len(MAGIC)]]})

        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids, bounds = ids_with_end(table, some.column("text"), end_id)
                held.append((some.column("doc_id"), ids, bounds))
                tokens += len(ids)
                if tokens >= file_tokens:
                    yield closed()
        if held:
            yield closed()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    write_files(ordered.mapInArrow(batches, "content binary"), folder, MAGIC, rows_per_file=1)


def file_documents(content: pa.Buffer) -> pa.RecordBatch:
    """The documents of an Arrow token file, in order."""
    table = pa.ipc.open_file(content).read_all()
    ends = table["doc_ends"].combine_chunks()
    length = table.schema.field("ids").type.list_size
    row = np.repeat(np.arange(len(ends)), ends.value_lengths())
    bounds = np.concatenate([[0], row * length + ends.flatten().to_numpy()])
    ids = table["ids"].combine_chunks().flatten().to_numpy()[: bounds[-1]].astype("<u4")
    part = int(table.schema.metadata[b"part"])
    return pa.RecordBatch.from_arrays([
        np.full(len(bounds) - 1, part), bounds[:-1], table["doc_ids"].combine_chunks().flatten(),
        np.diff(bounds), binary_slices(ids, bounds * 4)],
        names=[column.split()[0] for column in DOCUMENTS.split(", ")])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files: part (orders the files), part_start, doc_id, n_tokens, token_data.

    ``part_start`` counts the ids before the document in its file, and
    ``token_data`` has its ids as little-endian unsigned 32-bit integers.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for content in batch.column("content"):
                yield file_documents(content.as_buffer())

    return read_files(spark, folder).select("content").mapInArrow(batches, DOCUMENTS)


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each; one row per file is gathered."""
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0))
                         .alias("before"))
    return (documents.join(parts, "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before"))
