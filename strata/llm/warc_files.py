"""WARC archives: writing, normalising to one gzip member per record, and reading.

Spark writes archives as plain compressed text, whose gzip stream spans the
whole file. Such a file can only be read from its start. The normaliser
inflates each once, gives every record a gzip member of its own and lists the
members' offsets in an index beside the archive, so one record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.binary_files import write_files

END = "\r\n\r\n"
#: Payloads of at least so many bytes are stored once; repeats refer to them.
LEAST_SHARED = 100
RECORDS_PER_ARCHIVE = 20_000
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, record_id string")
PAGE_URN = re.compile(r"<urn:page:(-?[0-9]+)>")


def _lines(*parts: tuple[str, Column | str]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat_ws("\r\n", *(
        F.concat(F.lit(f"{name}: " if name else ""), value if isinstance(value, Column)
                 else F.lit(value)) for name, value in parts))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def _page_id(record_id: str) -> int | None:
    """The page a record id names; None for ids of other crawlers."""
    page = PAGE_URN.fullmatch(record_id)
    return int(page[1]) if page else None


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """A WARC record for each row of ``pages`` (page_id, url, html), in gzip files.

    A null html is an empty payload. Of records with equal payloads of at
    least LEAST_SHARED bytes the one with the smallest page_id is a response
    and the others are revisits of it. Rows that repeat a page_id give records
    of their own. ``date`` is the capture time that the records state.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"),
                         F.sha2(html.cast("binary"), 256).alias("digest"),
                         F.octet_length(html).alias("size"))
    shared = (pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
              .filter("pages > 1").select("digest", "first_id"))
    pages = pages.join(shared, "digest", "left")
    revisit = F.col("first_id") != F.col("page_id")
    answer = F.concat(_lines(("", "HTTP/1.1 200 OK"), ("Content-Type", "text/html; charset=utf-8"),
                             ("Content-Length", F.col("size"))), F.lit(END))
    block = F.when(revisit, answer).otherwise(F.concat(answer, "html"))
    header = _lines(
        ("", "WARC/1.1"), ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_urn(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        ("WARC-Date", date), ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _page_urn(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/"
                                         "identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block")))
    (pages.withColumn("block", block).select(F.concat(header, F.lit(END), "block"))
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def inflated(content: memoryview, piece: int = 1 << 20) -> Iterator[bytes]:
    """A gzip file's data, of all its members, in bounded pieces."""
    member = zlib.decompressobj(wbits=31)
    at = 0
    while at < len(content) or member.unconsumed_tail or member.unused_data:
        if member.eof:
            left = member.unused_data
            member = zlib.decompressobj(wbits=31)
            at -= len(left)
            if at >= len(content):
                return
        data = member.unconsumed_tail
        if not data:
            data = content[at:at + piece]
            at += len(data)
        yield member.decompress(data, piece)


def split_records(data: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of a stream, each with the line ends that close it."""
    held = bytearray()
    for piece in data:
        held += piece
        while (ends := held.find(END.encode())) >= 0:
            size = ends + 2 * len(END) + int(headers(held[:ends])["content-length"])
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("an archive ends within a record")


def headers(head: bytes) -> dict[str, str]:
    lines = bytes(head).decode(errors="replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _closed(members: list[bytes]) -> bytes:
    """The members less the zero byte that the file's writer adds at the end."""
    if not members or members[-1][-1]:  # the high byte of a size of 16 MB and more
        members = [*members, EMPTY_MEMBER]
    return b"".join(members)[:-1]


def normalise_archives(spark: SparkSession, archives: str, folder: str) -> None:
    """Rewrite gzip archives with a member for each record, and an offset index beside each.

    For every archive ``folder`` gets ``archive=NAME/kind=records`` and
    ``kind=index``; a line of the index is a JSON object with the record's id,
    offset and length.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for path, content in zip(batch.column("path"), batch.column("content")):
                members, lines, offset = [], [], 0
                for record in split_records(inflated(memoryview(content.as_buffer()))):
                    head = headers(record[:record.index(END.encode())])
                    members.append(gzip.compress(record, 6, mtime=0))
                    lines.append(json.dumps({"record_id": head["warc-record-id"],
                                             "offset": offset, "length": len(members[-1])}))
                    offset += len(members[-1])
                index = gzip.compress("\n".join(lines).encode(), mtime=0)
                name = path.as_py().rpartition("/")[2].removesuffix(".gz")
                yield pa.RecordBatch.from_pydict({
                    "archive": [name, name], "kind": ["records", "index"],
                    "content": [_closed(members), _closed([index])]})

    sources = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives)
               .select("path", "content"))
    write_files(sources.mapInArrow(batches, "archive string, kind string, content binary"),
                folder, "\0", rows_per_file=1, partition_by=("archive", "kind"))


def _parsed(record: bytes) -> tuple[int | None, int | None, str | None, str, int | None, str]:
    split = record.index(END.encode())
    head = headers(record[:split])
    kind, record_id, payload = head["warc-type"], head["warc-record-id"], record[split + len(END):-len(END)]
    answer = b""
    if head.get("content-type", "").startswith("application/http"):
        answer, _, payload = payload.partition(END.encode())
    if kind == "revisit":
        size, digest = headers(answer).get("content-length"), head.get("warc-payload-digest")
        return (_page_id(record_id), int(size) if size else None, digest and digest.removeprefix("sha256:"),
                kind, _page_id(head.get("warc-refers-to", "")), record_id)
    return _page_id(record_id), len(payload), hashlib.sha256(payload).hexdigest(), kind, None, record_id


def _record_batch(records: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in RECORDS.split(", ")]
    columns = list(zip(*records)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, types[kind]) for column, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of normalised archives, the payload's size and digest taken anew.

    Records of any type and id are read; page_id and refers_to are null where
    an id names no page. A revisit has the size and digest that it states, if any.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for content in batch.column("content"):
                yield _record_batch([_parsed(record) for record in split_records(
                    inflated(memoryview(content.as_buffer())))])

    files = spark.read.format("binaryFile").load(folder).filter("kind = 'records'")
    return files.select("content").mapInArrow(batches, RECORDS)


def read_records(spark: SparkSession, folder: str, page_ids: DataFrame) -> DataFrame:
    """The records of some pages (page_id), inflating no others of their archives."""
    def entries(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for name, content in zip(batch.column("archive"), batch.column("content")):
                found = [json.loads(line) for line in gzip.decompress(
                    content.as_buffer()).splitlines()]
                yield pa.RecordBatch.from_pydict({
                    "archive": [name.as_py()] * len(found),
                    **{k: [x[k] for x in found] for k in ("record_id", "offset", "length")}},
                    schema=pa.schema([("archive", pa.string()), ("record_id", pa.string()),
                                      ("offset", pa.int64()), ("length", pa.int64())]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for content, places in zip(batch.column("content"), batch.column("places")):
                data = memoryview(content.as_buffer())
                yield _record_batch([
                    _parsed(gzip.decompress(data[p["offset"]:p["offset"] + p["length"]]))
                    for p in places.as_py()])

    files = spark.read.format("binaryFile").load(folder)
    index = files.filter("kind = 'index'").select("archive", "content").mapInArrow(
        entries, "archive string, record_id string, offset long, length long")
    asked = page_ids.select(F.format_string("<urn:page:%d>", "page_id").alias("record_id"))
    places = (index.join(asked.distinct(), "record_id").groupBy("archive")
              .agg(F.collect_list(F.struct("offset", "length")).alias("places")))
    return (files.filter("kind = 'records'").select("archive", "content").join(places, "archive")
            .select("content", "places").mapInArrow(batches, RECORDS))
