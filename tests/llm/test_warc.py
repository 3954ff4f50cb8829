"""Archives read back as written, record by record."""

import base64
import gzip
import hashlib
import os

from encore.llm import warc

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nx", "<p>same</p>"), (3, None, None),
         (4, "http://c/ü", ""), (5, "http://d/", "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 3000),
         (None, "http://e/", "<p>same</p>"), (7, "http://f/", "alone"), (7, "http://f/", "alone")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES],
                                  "page_id bigint, url string, html string, digest string")
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    largest = {}
    for i, _, html in PAGES:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = []
    for i, _, html in PAGES:
        revisit = i is not None and i < largest[html or ""]
        expected.append((i, len((html or "").encode()), digest(html),
                         "revisit" if revisit else "response",
                         largest[html or ""] if revisit else None))
    got = [tuple(r) for r in warc.archive_round_trip(pages, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    # Every record is a gzip member of its own, reachable by the sidecar index.
    folder = os.path.join(scratch, "archives")
    records = 0
    for name in os.listdir(folder):
        if name.endswith(".warc.gz"):
            with open(os.path.join(folder, name), "rb") as file:
                data = file.read()
            with open(os.path.join(folder, name + ".idx"), encoding="utf-8") as index:
                for line in index:
                    offset, size, identifier = line.split()
                    record = gzip.decompress(data[int(offset):int(offset) + int(size)])
                    assert record.startswith(b"WARC/1.1\r\n") and identifier.encode() in record
                    records += 1
    assert records == len(PAGES)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archive_round_trip(pages).count() == 0
