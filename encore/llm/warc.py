"""Web archives: writing pages as WARC files, normalising whole-file gzip, reading back.

A crawler that compresses a whole archive as one gzip stream leaves a file in which no record
can be reached without inflating everything before it.  The normaliser inflates such a stream
once and writes every record as a gzip member of its own, with a sidecar index of offsets, so
that later reads seek straight to a record and split an archive over tasks.

Archives live in a folder that all executors reach (a local, hdfs, s3 or gs path).  A task
names its files uniquely and only the names it returns count, so a repeated task leaves at
worst a file that nothing refers to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, storage
from encore.session import scratch_folder

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset bigint, size bigint, record string"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record.  A revisit keeps the response's HTTP header, which states the length
    of the payload, and leaves the payload out."""
    payload = (html or "").encode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    target = quote(url or "", safe=":/?#[]@!$&'()*+,;=%~") or _name(page_id)[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_record(stream: BufferedReader) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record as its header fields, its block and all its bytes; None at the end."""
    head = bytearray()
    while not head.endswith(b"\r\n\r\n"):
        line = stream.readline()
        if not line:
            if head:
                raise ValueError("the archive ends within a record's header")
            return None
        head += line
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
    size = int(fields["Content-Length"])
    rest = stream.read(size + 4)
    if len(rest) < size + 4:
        raise ValueError("the archive ends within a record")
    return fields, rest[:size], bytes(head) + rest


def revisits_of(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a larger id also has.

    Only digests and ids are shuffled.  Among rows that repeat the largest id, all are
    responses; pages without an id never revisit others nor are revisited.
    """
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    repeated = (digests.groupBy("digest")
                .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                .where(F.col("least") < F.col("refers_to")).drop("least"))
    return (digests.join(repeated, "digest").where(F.col("page_id") < F.col("refers_to"))
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each partition of ``pages`` (page_id, url, html) as one gzip-compressed archive.

    Returns the names of the archives.  Equal payloads are stored once: the page with the
    largest id is the response and the others revisit it.
    """
    spark = pages.sparkSession
    send_few_rows(spark)
    pages = pages.select(pages["page_id"].cast("bigint").alias("page_id"), pages["url"],
                         pages["html"])
    # Stored first, so that the join below is planned by the size it really has: pages only
    # move when very many of them are revisits.
    path = f"{folder}/revisits"
    revisits_of(pages).write.parquet(path)
    rows = (pages.withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
            .join(spark.read.parquet(path), ["page_id", "digest"], "left").drop("digest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(f"{root}/streams", recursive=True)
        name = f"streams/{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            deflate = zlib.compressobj(1, zlib.DEFLATED, 31)
            for batch in batches:
                for page in batch.to_pylist():
                    out.write(deflate.compress(record(
                        page["page_id"], page["url"], page["html"], page["refers_to"],
                        page["refers_to"] is not None, date)))
            out.write(deflate.flush())
        yield pa.RecordBatch.from_pydict({"archive": [name]})

    names = f"{folder}/stream-names"
    rows.mapInArrow(write, "archive string").write.parquet(names)
    return spark.read.parquet(names)


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive so that each record is a gzip member of its own.

    Each archive is inflated once, as a stream.  Beside each rewritten archive lies its index,
    a text file with a line ``offset size record-id`` per record; the same rows are returned
    as (archive, offset, size, record).
    """
    spark = archives.sparkSession

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        files.create_dir(f"{root}/archives", recursive=True)
        for batch in batches:
            for source in batch.column(0).to_pylist():
                name = f"archives/{uuid.uuid4().hex}.warc.gz"
                offset, index = 0, []
                with (files.open_input_stream(f"{root}/{source}", compression=None) as packed,
                      BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20) as stream,
                      files.open_output_stream(f"{root}/{name}", compression=None) as out):
                    while found := read_record(stream):
                        member = gzip.compress(found[2], 6, mtime=0)
                        out.write(member)
                        index.append((offset, len(member), found[0]["WARC-Record-ID"]))
                        offset += len(member)
                with files.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
                    out.write("".join(f"{a} {b} {c}\n" for a, b, c in index).encode())
                columns = list(zip(*index)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(index), pa.string()), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                    ["archive", "offset", "size", "record"])

    # One archive a task: they were written one a task and have the size of its input.
    tasks = max(1, archives.count())
    path = f"{folder}/index"
    archives.repartition(tasks).mapInArrow(normalize, INDEX).write.parquet(path)
    return spark.read.parquet(path)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, each from its own offset.

    One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and payload (NULL for a revisit).  Stored payloads are checked against their digests.
    """
    schema = ("page_id bigint, url string, record_type string, refers_to bigint, "
              "payload_bytes bigint, payload_digest string, payload string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        name, source = None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                out = []
                for entry in batch.slice(k, 200).to_pylist():
                    if entry["archive"] != name:
                        if source:
                            source.close()
                        name = entry["archive"]
                        source = files.open_input_file(f"{root}/{name}")
                    member = source.read_at(entry["size"], entry["offset"])
                    out.append(parsed(gzip.decompress(member)))
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    (x.split()[0], pa.int64() if x.endswith("bigint") else pa.string())
                    for x in schema.split(", ")]))
        if source:
            source.close()

    return index.select("archive", "offset", "size").mapInArrow(read, schema)


def parsed(data: bytes) -> dict[str, object]:
    """The fields of one record given as its bytes."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't what was stored")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload.decode()}


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back.

    ``folder`` must be new or empty; by default one below the session's checkpoint folder.
    NULL html is an empty payload.  Returns one row per page without the payload itself.
    """
    folder = folder or scratch_folder(pages.sparkSession, "archives")
    index = normalize_archives(write_archives(pages, folder), folder)
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
