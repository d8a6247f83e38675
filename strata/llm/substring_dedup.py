"""Removal of passages that an earlier document has too.

Two documents share a passage if they share a window of words. Every window
has an anchor, the least hash of the short word runs in it, so equal windows
have equal anchors. Slices of the corpus first exchange their anchors; only
the text around anchors that occur again then goes to the shard of its anchor.
A shard indexes these texts (``word_index``) and finds, by backward search,
the first document of each window. Each slice has an anchor or a text once,
however often its documents repeat it, so common passages stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_columns import text_slices
from strata.llm.shingles import mixed
from strata.llm.word_index import WordIndex
from strata.session import new_work_dir, ship_package

WINDOW = 13
#: Words of the runs that anchors are chosen from.
ANCHOR = 3
RUNS = WINDOW - ANCHOR + 1
SLICE_BYTES = 4 << 20
#: Text whose anchors, and whose repeated passages, one task takes.
ANCHOR_BYTES, SHARD_BYTES = 64 << 20, 8 << 20
#: An anchor in more slices than this is common: its windows are dealt out by themselves.
COMMON = 1000
FACTORS = np.random.default_rng(2).integers(0, 1 << 63, 4096, dtype=np.uint64) * 2 + 1
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


class Words:
    """The words of some texts: runs of anything but ASCII white space."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = ~WHITE[self.data]
        edges = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        #: The words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, np.append(0, np.cumsum(sizes + 1)))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            begin = np.append(0, self.starts)
            place = np.arange(len(self.data)) - np.repeat(
                begin, np.diff(np.append(begin, len(self.data))))
            factors = FACTORS[place & 4095]
            if place.max() >= 4096:
                factors += (place >> 12).astype(np.uint64) * FACTORS[0]
            terms = np.where(inside[1:], self.data, 0) * factors
            self.hashes = mixed(np.add.reduceat(terms, self.starts)
                                + (self.ends - self.starts).astype(np.uint64))

    def runs(self, length: int) -> np.ndarray:
        """A hash of each ``length`` neighbouring words."""
        size = max(len(self.hashes) - length + 1, 0)
        found = np.zeros(size, np.uint64)
        for k in range(length):
            found = found * np.uint64(0x100000001B3) + self.hashes[k:k + size]
        return mixed(found)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each window that lies in one text, and the window's hash."""
        hashes = self.runs(WINDOW)
        whole = np.flatnonzero(self.text[:len(hashes)] == self.text[len(self.text) - len(hashes):])
        return whole, hashes[whole]

    def anchors(self, first: np.ndarray) -> np.ndarray:
        """The anchor of the window that begins at each of these words."""
        least, covered = self.runs(ANCHOR), 1
        while covered < RUNS:
            step = min(covered, RUNS - covered)
            least, covered = np.minimum(least[:-step], least[step:]), covered + step
        return least[first]


class Passages:
    """Neighbouring windows of a slice that have the same anchor, as one text each."""

    def __init__(self, words: Words):
        self.words = words
        self.first, self.hashes = words.windows()
        anchors = words.anchors(self.first)
        begins = np.ones(len(anchors), bool)
        begins[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(self.first) != 1)
        starts = np.flatnonzero(begins)
        place = np.arange(len(anchors)) - np.repeat(starts, np.diff(np.append(starts, len(anchors))))
        self.starts = np.flatnonzero(place % RUNS == 0)  # texts that repeat themselves are cut
        self.anchors = anchors[self.starts]

    def chosen(self, known: np.ndarray, common: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of windows and shard key of passages whose anchor occurs again."""
        names, again = np.unique(self.anchors, return_counts=True)
        wanted = np.isin(self.anchors, np.concatenate([known, names[again > 1]]))
        alone = wanted & np.isin(self.anchors, common)
        counts = np.diff(np.append(self.starts, len(self.first)))
        single = np.repeat(self.starts[alone] - np.cumsum(counts[alone]) + counts[alone],
                           counts[alone]) + np.arange(counts[alone].sum())
        wanted &= ~alone
        return (np.concatenate([self.starts[wanted], single]),
                np.concatenate([counts[wanted], np.ones(len(single), np.int64)]),
                np.concatenate([self.anchors[wanted], self.hashes[single]]))


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key and the positions that have it."""
    order = np.argsort(keys, kind="stable")
    names, starts = np.unique(keys[order], return_index=True)
    return zip(names.tolist(), np.split(order, starts[1:]))


def _stored_slices(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents in compressed slices of about SLICE_BYTES, and the bytes of all texts."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in rows:
            for start, stop in text_slices(batch.column("text"), most_bytes=SLICE_BYTES):
                some, sink = batch.slice(start, stop - start), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, some.schema, options=pa.ipc.IpcWriteOptions(
                        compression="zstd")) as writer:
                    writer.write_batch(some)
                yield pa.RecordBatch.from_pydict({
                    "slice": [number], "size": [some.nbytes], "documents": [sink.getvalue().to_pybytes()]})
                number += 1

    folder = new_work_dir(docs.sparkSession, "substring-dedup")
    docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        batches, "slice long, size long, documents binary").write.parquet(folder)
    slices = docs.sparkSession.read.parquet(folder)
    return slices, slices.agg(F.sum("size")).first()[0] or 0


def _opened(documents: bytes) -> tuple[pa.Array, np.ndarray, Words]:
    """doc_ids as they are and as numbers (null: the smallest), and the words."""
    batch = pa.ipc.open_stream(documents).read_next_batch()
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    ids = batch.column("doc_id")
    return ids, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), Words(texts)


def _joined(values: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _repeated_anchors(slices: DataFrame, tasks: int) -> DataFrame:
    """For every slice, which of its anchors other slices have too, and which are common."""
    def listed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for number, documents in zip(*(batch.column(c).to_pylist() for c in ("slice", "documents"))):
                anchors = np.unique(Passages(_opened(documents)[2]).anchors)
                dealt = [(task, anchors[at].tobytes()) for task, at in _grouped(
                    mixed(anchors) % np.uint64(tasks))]
                yield pa.RecordBatch.from_arrays([
                    pa.array([task for task, _ in dealt], pa.int64()),
                    pa.array([number] * len(dealt), pa.int64()),
                    pa.array([some for _, some in dealt], pa.binary())],
                    names=["task", "slice", "anchors"])

    def repeated(rows: pa.Table) -> pa.Table:
        own = [np.frombuffer(a, np.uint64) for a in rows.column("anchors").to_pylist()]
        _, name, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        having = np.split(counts[name], np.cumsum([len(a) for a in own])[:-1])
        return pa.table({
            "slice": rows.column("slice"),
            "known": [a[n > 1].tobytes() for a, n in zip(own, having)],
            "common": [a[n > COMMON].tobytes() for a, n in zip(own, having)]})

    return slices.select("slice", "documents").mapInArrow(
        listed, "task long, slice long, anchors binary").groupBy("task").applyInArrow(
        repeated, "slice long, known binary, common binary")


def _sent_passages(slices: DataFrame, anchors: DataFrame, shards: int) -> DataFrame:
    """The distinct texts around repeated anchors, with the first and last document of each."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                _, ids, words = _opened(row["documents"])
                passages = Passages(words)
                start, counts, keys = passages.chosen(
                    *(_joined(row[c] or [], np.uint64) for c in ("known", "common")))
                if not len(start):
                    continue
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                window = np.repeat(start, counts) + place
                content = np.add.reduceat(passages.hashes[window] * FACTORS[place],
                                          np.cumsum(counts) - counts)
                # Equal texts follow each other, the one of the first document first.
                first = passages.first[start]
                owner = ids[words.text[first]]
                order = np.lexsort((owner, content))
                new = np.flatnonzero(np.append(True, np.diff(content[order]) != 0))
                last = owner[order[np.append(new[1:], len(order)) - 1]]
                one = order[new]
                begin = words.starts[first[one]]
                end = words.ends[first[one] + counts[one] + WINDOW - 2]
                data = words.data.tobytes()
                dealt = list(_grouped(mixed(keys[one]) % np.uint64(shards)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard for shard, _ in dealt], pa.int64()),
                    pa.array([row["slice"]] * len(dealt), pa.int64()),
                    pa.array([[data[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist())]
                              for _, at in dealt], pa.list_(pa.binary())),
                    pa.array([owner[one[at]].tobytes() for _, at in dealt], pa.binary()),
                    pa.array([last[at].tobytes() for _, at in dealt], pa.binary())],
                    names=["shard", "slice", "texts", "firsts", "lasts"])

    told = anchors.groupBy("slice").agg(
        F.collect_list("known").alias("known"), F.collect_list("common").alias("common"))
    return slices.select("slice", "documents").join(told, "slice", "left").mapInArrow(
        batches, "shard long, slice long, texts array<binary>, firsts binary, lasts binary")


def shard_owners(rows: pa.Table) -> pa.Table:
    """For every slice, the windows that a smaller document has too, and the smallest such."""
    texts = rows.column("texts").combine_chunks()
    slice_at = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    firsts, lasts = (_joined(rows.column(c).to_pylist(), np.int64) for c in ("firsts", "lasts"))
    coded = texts.flatten().dictionary_encode()
    distinct, text = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, text, firsts)
    words = Words(distinct)
    index = WordIndex(words.hashes, words.bounds, least, WINDOW)
    first, hashes = words.windows()
    owners = index.least_owners(words.hashes, words.bounds)[first]
    # The windows of each text sent, as far as its last document is not their first.
    counts = np.bincount(words.text[first], minlength=len(distinct))
    starts, many = (np.cumsum(counts) - counts)[text], counts[text]
    window = np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)
    later = owners[window] < np.repeat(lasts, many)
    answers = list(_grouped(np.repeat(slice_at, many)[later]))
    window = window[later]
    return pa.table({
        "slice": rows.column("slice").take(pa.array([at for at, _ in answers], pa.int64())),
        "windows": pa.array([hashes[window[at]].tobytes() for _, at in answers], pa.binary()),
        "owners": pa.array([owners[window[at]].tobytes() for _, at in answers], pa.binary())})


def without_repeats(words: Words, ids: np.ndarray, known: np.ndarray, owners: np.ndarray
                    ) -> np.ndarray:
    """Whether each word stays: no window over it belongs to a smaller document."""
    first, hashes = words.windows()
    covered = np.zeros(len(words.hashes) + 1, np.int32)
    if len(known):
        order = np.argsort(known)
        known, owners = known[order], owners[order]
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        gone = first[(known[place] == hashes) & (owners[place] < ids[words.text[first]])]
        covered[gone] += 1
        np.subtract.at(covered, gone + WINDOW, 1)
    return np.cumsum(covered[:-1]) == 0


def joined_words(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    starts, ends = words.starts[kept], words.ends[kept]
    text = words.text[kept]
    last = np.append(text[1:] != text[:-1], True)[:len(text)]  # no space follows it
    inside[starts] += 1
    np.subtract.at(inside, np.where(last, ends, ends + 1), 1)
    data = words.data.copy()
    data[ends] = ord(" ")
    data = data[np.cumsum(inside[:-1], dtype=np.int8) > 0].tobytes()
    sizes = np.bincount(text, ends - starts + ~last, len(words.bounds) - 1).astype(np.int64)
    bounds = np.append(0, np.cumsum(sizes)).tolist()
    return [data[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:])]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row.

    ``docs`` has doc_id and text. Words are runs of anything but ASCII white
    space. A word goes if a window of 13 words over it also begins in a row with
    a smaller doc_id, whatever is removed there; a null doc_id is
    smaller than all others. kept_text has the other words, joined by one space;
    it is empty where none stay, as for a null text. Rows that repeat a doc_id
    leave each other alone.
    """
    ship_package(docs.sparkSession)
    slices, size = _stored_slices(docs)
    anchors = _repeated_anchors(slices, size // ANCHOR_BYTES + 1)
    answers = _sent_passages(slices, anchors, size // SHARD_BYTES + 1).groupBy("shard").applyInArrow(
        shard_owners, "slice long, windows binary, owners binary")
    told = answers.groupBy("slice").agg(
        F.collect_list("windows").alias("windows"), F.collect_list("owners").alias("owners"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                doc_ids, ids, words = _opened(row["documents"])
                kept = without_repeats(words, ids, _joined(row["windows"] or [], np.uint64),
                                       _joined(row["owners"] or [], np.int64))
                total = np.diff(words.bounds)
                stay = np.bincount(words.text[kept], minlength=len(ids))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(total), pa.array(total - stay),
                     pa.array(joined_words(words, kept), pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    return slices.select("slice", "documents").join(told, "slice", "left").mapInArrow(
        batches, "doc_id long, n_words long, n_removed long, kept_text string")
