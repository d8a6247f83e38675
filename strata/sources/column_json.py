"""JSON objects in column layout (header -> row key -> value) of any size, read by many tasks at once.

Files are cut at commas, and each task sees the text of one block at a time. A comma may stand
in a text, and a cell belongs to the header last opened, which both depend on all text before. So each
block is summarised for either case, that it begins within a text or not: the text before its first
whole cell, the header open at its end, and the text after its last whole cell. These summaries, one
for each block, are put together in file order; then each task reads the whole cells of its blocks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ship_package
from strata.sources.large_json import only_files

_SIDE = "struct<head: string, header: string, rest: string>"
_SUMMARY = (f"place string, file string, block long, file_size long, odd boolean, bytes long, "
            f"outside {_SIDE}, inside {_SIDE}")
_SIDE_TYPE = pa.struct([("head", pa.string()), ("header", pa.string()), ("rest", pa.string())])
_SUMMARY_TYPE = pa.schema([("place", pa.string()), ("file", pa.string()), ("block", pa.int64()),
                           ("file_size", pa.int64()), ("odd", pa.bool_()), ("bytes", pa.int64()),
                           ("outside", _SIDE_TYPE), ("inside", _SIDE_TYPE)])
_CELLS = "file string, header string, cells string"
_CELLS_TYPE = pa.schema([("file", pa.string()), ("header", pa.string()), ("cells", pa.string())])
_JOINED = f"place string, begins_inside boolean, {_CELLS}"
_JOINED_TYPE = pa.schema([("place", pa.string()), ("begins_inside", pa.bool_()), *_CELLS_TYPE])
_KEY = re.compile(r'\s*"[^"]*"\s*:')
_OPENS = re.compile(r'"\s*:\s*\{')
#: The header after a closed column.
_CLOSED = ""


def _plain(text: str) -> str:
    """The text with its escapes masked, so that every quote left begins or ends a text."""
    return re.sub(r"\\.", "__", text, flags=re.DOTALL) if "\\" in text else text


def _first_cut(plain: str, inside: bool) -> int:
    """Where the first comma before a key is, or -1."""
    seen, at = 0, plain.find(",")
    while at >= 0:
        inside ^= plain.count('"', seen, at) % 2 == 1
        if not inside and _KEY.match(plain, at + 1):
            return at
        seen, at = at, plain.find(",", at + 1)
    return -1


def _last_cut(plain: str, start: int) -> int:
    """Where the last comma before a key is from `start` on, which is in no text, or -1."""
    end, inside = len(plain), plain.count('"', start) % 2 == 1
    while (at := plain.rfind(",", start, end)) >= 0:
        inside ^= plain.count('"', at, end) % 2 == 1
        if not inside and _KEY.match(plain, at + 1):
            return at
        end = at
    return -1


class _Block:
    """A block's text, cut into the end of an earlier cell (`head`), whole cells, and the rest (`held`)."""

    def __init__(self, inside: bool):
        self.inside, self.head, self.held = inside, None, None

    def add(self, text: str) -> str:
        """Takes the next text of the block and returns the whole cells known by now."""
        self.held = text if self.held is None else f"{self.held},{text}"
        plain, start = _plain(self.held), 0
        if self.head is None:
            first = _first_cut(plain, self.inside)
            if first < 0:
                return ""
            self.head, start = self.held[:first], first + 1
        last = _last_cut(plain, start)
        cells, self.held = self.held[start:max(last, start)], self.held[max(last + 1, start):]
        return cells


def _openings(text: str) -> Iterator[tuple[int, int, int]]:
    """Where each header in whole cells begins and ends, and where its first cell begins."""
    plain, seen, inside = _plain(text), 0, False
    for found in _OPENS.finditer(plain):
        inside ^= plain.count('"', seen, found.start()) % 2 == 1
        seen = found.start()
        if inside:
            yield plain.rindex('"', 0, seen), seen + 1, found.end()


def _header_after(text: str, header: str | None) -> str | None:
    """The header, as written, that is open after some whole cells."""
    if text.rstrip().endswith("}"):
        return _CLOSED
    for begin, end, _ in _openings(text):
        header = text[begin:end]
    return header


def _columns(file: str, text: str, header: str) -> Iterator[tuple[str, str, str]]:
    """File, header and cells, a JSON object, of each column in whole cells that begin under `header`."""
    start = 0
    for begin, end, first_cell in [*_openings(text), (len(text), None, None)]:
        part = text[start:begin].strip()
        opens = end is not None
        if (part and header == _CLOSED) or (opens and header != _CLOSED and not re.search(r"\}\s*,\Z", part)):
            raise ValueError(f"not a JSON object in column layout: {file}")
        if part:
            cells = part[:-1].rstrip() if opens else part
            yield file, json.loads(header), f"{{{cells.removesuffix('}')}}}"
        if opens:
            header, start = text[begin:end], first_cell


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, str]]:
    """The rows of one block in a batch, and their text."""
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch.column("place")).run_ends.to_pylist():
            rows = batch.slice(start, end - start)
            yield rows, ",".join(rows.column("value").to_pylist())
            start = end


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block."""
    place = None

    def summary():
        number, file_size, file = place.split(" ", 2)
        outside, inside = ({"head": block.head, "header": header, "rest": block.held}
                           for block, header in zip(blocks, headers))
        return pa.RecordBatch.from_pylist([{
            "place": place, "file": file, "block": int(number), "file_size": int(file_size),
            "odd": odd, "bytes": size, "outside": outside, "inside": inside}], _SUMMARY_TYPE)

    for rows, text in _texts(batches):
        if rows["place"][0].as_py() != place:
            if place is not None:
                yield summary()
            place, odd, size = rows["place"][0].as_py(), False, 0
            blocks, headers = (_Block(False), _Block(True)), [None, None]
        odd ^= _plain(text).count('"') % 2 == 1
        size += pc.sum(pc.binary_length(rows["value"])).as_py() + len(rows)
        for side, block in enumerate(blocks):
            headers[side] = _header_after(block.add(text), headers[side])
    if place is not None:
        yield summary()


def _joined(summaries: pa.Table) -> pa.Table:
    """How each block of a file begins, and the cells that lie across blocks."""
    blocks = summaries.sort_by("block").to_pylist()
    file, found, inside, header, held = blocks[0]["file"], [], False, _CLOSED, ""
    for block in blocks:
        side = block["inside" if inside else "outside"]
        held += side["rest"] if side["head"] is None else side["head"]
        if side["head"] is not None:
            text = _after_brace(file, held) if header is _CLOSED and not found else held
            found.extend((None, None, *column) for column in _columns(file, text, header))
            header = _header_after(text, header)
            found.append((block["place"], inside, file, header, None))
            header = header if side["header"] is None else side["header"]
            held = side["rest"]
        held += ","
        inside ^= block["odd"]
    text = (held[:-1] if found else _after_brace(file, held[:-1])).rstrip()
    # Each text but the last has a comma after it; one more at the end of the file leaves no text.
    whole = sum(block["bytes"] for block in blocks) == blocks[0]["file_size"] + 1
    if inside or not whole or not text.endswith("}") or _header_after(text[:-1], header) != _CLOSED:
        raise ValueError(f"not a whole JSON object in column layout: {file}")
    found.extend((None, None, *column) for column in _columns(file, text[:-1], header))
    return pa.Table.from_arrays([pa.array([row[i] for row in found], field.type)
                                 for i, field in enumerate(_JOINED_TYPE)], schema=_JOINED_TYPE)


def _after_brace(file: str, text: str) -> str:
    """The start of a file without the brace that opens its object."""
    if not text.lstrip().startswith("{"):
        raise ValueError(f"not a JSON object in column layout: {file}")
    return text.lstrip()[1:]


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns, in parts, of all whole cells of each block."""
    place = None
    for rows, text in _texts(batches):
        if rows["place"][0].as_py() != place:
            place, header = rows["place"][0].as_py(), rows["header"][0].as_py()
            file, block = place.split(" ", 2)[2], _Block(rows["begins_inside"][0].as_py())
        cells = block.add(text)
        found = list(_columns(file, cells, header)) if cells else []
        header = _header_after(cells, header)
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.string()) for i in range(3)],
                                         schema=_CELLS_TYPE)


def read_column_cells(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """file, header and cells, a JSON object from row key to value, of all files at ``path``.

    Each file is one object of objects without objects inside. A column comes in any number
    of parts, in no order. Given ``files``, only those in its column `file` are read.
    """
    ship_package(spark)
    texts = only_files(spark.read.option("recursiveFileLookup", True).option("lineSep", ",").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.concat_ws(" ", "_metadata.file_block_start", "_metadata.file_size", "_metadata.file_path").alias("place"),
        "value"), files).select("place", "value")
    joined = texts.mapInArrow(_summaries, _SUMMARY).groupBy("file").applyInArrow(_joined, _JOINED)
    # One row for each block of the files, some hundred bytes for as many megabytes.
    begins = joined.filter("place is not null").select("place", "begins_inside", "header")
    cells = texts.join(F.broadcast(begins), "place").mapInArrow(_whole_cells, _CELLS)
    return cells.union(joined.filter("place is null").select("file", "header", "cells"))
