"""Archives written, normalised and read back, on made-up pages."""

from __future__ import annotations

import gzip
import glob
import hashlib
import json
import tempfile

from strata.llm import warc_files
from strata.session import new_work_dir


def test_archives_round_trip(spark):
    page = "<p>" + "y" * 200
    pages = [(5, "http://a b\r\nc", page), (3, None, page), (9, "u", page), (1, "u", "s"), (2, "u", "s"),
             (7, "u", None), (8, "u", "ab" * 9_000_000), (11, "u", "a\r\n\r\nWARC/1.1\r\n\r\nContent-Length: 3")]
    archives, folder = new_work_dir(spark, "warc-test"), new_work_dir(spark, "warc-test-normal")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc_files.write_archives(table, archives)
    warc_files.normalise_archives(spark, archives, folder)
    found = {r.page_id: r for r in warc_files.read_archives(spark, folder).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha256(payload).hexdigest()

    some = warc_files.read_records(spark, folder, spark.createDataFrame([(3,), (11,)], "page_id long"))
    assert sorted(some.collect()) == [found[3], found[11]]
    seen = 0
    for name in glob.glob(f"{folder.removeprefix('file:')}/*/kind=index/part-*"):
        data = open(glob.glob(name.rpartition("/")[0].replace("=index", "=records") + "/part-*")[0], "rb").read()
        for line in gzip.open(name).read().splitlines():
            entry = json.loads(line)
            record = gzip.decompress(data[entry["offset"]:entry["offset"] + entry["length"]])
            assert record.startswith(b"WARC/1.1") and entry["record_id"].encode() in record
            seen += 1
    assert seen == len(pages)


def test_archives_of_other_crawlers(spark):
    """Made-up archives with other ids, record types and digests, whose names differ after a dot only."""
    def record(kind, number, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.0", *lines, "", block, "", ""]).encode()

    http = "Content-Type: application/http; msgtype=response"
    first = record("warcinfo", 1, "software: x\r\n\r\ny", "Content-Type: application/warc-fields") + record(
        "response", 2, "HTTP/1.1 200 OK\r\ncontent-length:4\r\n\r\nbody", http)
    second = record("revisit", 3, "HTTP/1.1 304 Not Modified\r\n\r\n", http, "WARC-Payload-Digest: sha1:ABC",
                    "WARC-Refers-To: <urn:uuid:2>") + record("resource", 4, "")
    archives = tempfile.mkdtemp(prefix="strata-warc-test-")
    for number, data in ((1, first), (2, second)):
        with gzip.open(f"{archives}/crawl.{number}.warc.gz", "wb") as file:
            file.write(data)
    folder = new_work_dir(spark, "warc-test-other")
    warc_files.normalise_archives(spark, archives, folder)
    found = {r.record_id[10:-1]: r for r in warc_files.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.payload_bytes) for i, r in found.items()} == {
        "1": ("warcinfo", 16), "2": ("response", 4), "3": ("revisit", None), "4": ("resource", 0)}
    assert found["3"].payload_digest == "sha1:ABC" and found["2"].page_id is None
    assert len(glob.glob(f"{folder.removeprefix('file:')}/archive=*")) == 2
