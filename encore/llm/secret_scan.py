"""Finding secrets in texts: patterns, and encoded keys confirmed by their structure.

Patterns alone name anything that looks like an assignment, an access key or a digest.  Keys
that are stored encoded show no such words, while most long base64 or hex runs are harmless.
So each run is decoded and reported only if what it holds parses as a key: an ASN.1 sequence
whose nested lengths add up, a key file of length-prefixed fields, or a signed token whose
header names an algorithm.  Runs may be wrapped over lines, whose breaks may be escaped as in JSON
strings.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, slices, text_of

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "signed_token", "private_key", "encoded_key")


class SecretFinder:
    """Finds the spans of secrets in one text; holds the compiled patterns."""

    def __init__(self) -> None:
        ascii_any_case = re.ASCII | re.IGNORECASE
        self.assign = re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)", ascii_any_case)
        self.access = re.compile(r"AKIA[A-Z0-9]+")
        self.hex = re.compile(r"[0-9a-f]{32,}")
        self.signed = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
        self.armour = re.compile(
            r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nr])++)-----END \1-----")
        self.encoded = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
        # How keys begin in base64 or hex, at the start of a run or after an escaped line break.
        self.first_line = re.compile(
            r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M[A-P]|b3Bl|30|6[Ff]70)"
            r"[A-Za-z0-9+/_-]{14,}={0,2}")
        self.next_line = re.compile(
            r"[\x20\t]*(?:\\+[nr]|[\r\n])+[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
        self.escaped_break = re.compile(r"\\+[nr]")

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of each secret in code points, by start, then kind as listed."""
        found = [("assign", *m.span()) for m in self.assign.finditer(text) if len(m[2]) >= 8]
        found += [("access", *m.span()) for m in self.access.finditer(text) if len(m[0]) >= 16]
        for m in self.hex.finditer(text):
            found.append(("hex", *m.span()))
            if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
                found.append(("encoded_key", *m.span()))
        if "eyJ" in text:
            found += [("signed_token", *m.span()) for m in self.signed.finditer(text)
                      if is_signed_token(m[0])]
        armoured = []
        if "PRIVATE KEY-----" in text:
            for m in self.armour.finditer(text):
                if is_key(from_base64("".join(self.escaped_break.sub(" ", m[2]).split()))):
                    armoured.append(m.span())
                    found.append(("private_key", *m.span()))
        for m in self.encoded.finditer(text):
            if not any(a <= m.start() < b for a, b in armoured) and is_key(from_base64(m[0])):
                found.append(("encoded_key", *m.span()))
        for m in self.first_line.finditer(text):
            if not any(a <= m.start() < b for a, b in armoured) and (end := self._key_end(text, m)):
                found.append(("encoded_key", m.start(), end))
        return sorted(set(found), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))

    def _key_end(self, text: str, first: re.Match[str]) -> int:
        """Where the key ends whose first line is given, or 0 if there is none.

        All lines but the last are as long as the first; a shorter one may also be what follows.
        """
        start = decoded(first[0][:min(len(first[0]), 64) // 4 * 4])
        if start[:1] == b"\x30":
            size, begin = _length(start, 1)
            # Characters that the key takes in base64 and in hex.
            lengths = (-(-4 * (begin + size) // 3), 2 * (begin + size))
        elif start.startswith(b"openssh-key"):
            lengths = ()
        else:
            return 0
        lines, ends, held = [first[0]], [first.end()], [len(first[0].rstrip("="))]
        while (not (lengths and held[-1] >= lengths[1]) and len(lines[-1]) == len(lines[0])
               and (m := self.next_line.match(text, ends[-1])) and len(m[1]) <= len(lines[0])):
            lines.append(m[1])
            ends.append(m.end())
            held.append(held[-1] + len(m[1].rstrip("=")))
        # Without a length in the key, only its last line is in doubt.
        ways = ([n for n, chars in enumerate(held, 1) if chars in lengths] if lengths
                else [n for n in (len(lines), len(lines) - 1) if n])
        return next((ends[n - 1] for n in ways if is_key(decoded("".join(lines[:n])))), 0)


def decoded(text: str) -> bytes:
    """The bytes of a run in hex or base64, or none."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return from_base64(text)


def from_base64(text: str) -> bytes:
    """The decoded bytes, or none if the text isn't base64."""
    try:
        return base64.b64decode(text.rstrip("=") + "=" * (-len(text.rstrip("=")) % 4),
                                altchars=b"-_" if "-" in text or "_" in text else None,
                                validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_key(data: bytes) -> bool:
    """Whether bytes are a key: nested ASN.1 lengths or length-prefixed fields that add up."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data) and fields < 3:
            at += 4 + int.from_bytes(data[at:at + 4])
            fields += 1
        return fields == 3 and at <= len(data)
    return data[:1] == b"\x30" and _fields(data, 0, len(data), 0) == 1 and _holds_number(data)


def _length(data: bytes, at: int) -> tuple[int, int]:
    """Length of the value whose length field begins at ``at``, and where the value begins."""
    if at >= len(data):
        return -1, at
    first = data[at]
    if first < 128:
        return first, at + 1
    size = first & 127
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return -1, at
    return int.from_bytes(data[at + 1:at + 1 + size]), at + 1 + size


def _fields(data: bytes, at: int, end: int, depth: int) -> int:
    """Number of fields that fill ``at`` to ``end`` exactly, or -1; sequences are entered."""
    count = 0
    while at < end:
        size, start = _length(data, at + 1)
        if size < 0 or start + size > end or depth > 8:
            return -1
        if data[at] & 0x20 and _fields(data, start, start + size, depth + 1) < 1:
            return -1
        at, count = start + size, count + 1
    return count


def _holds_number(data: bytes) -> bool:
    """Whether the outer sequence begins with a short integer (a key's version) or with an
    algorithm's sequence, and holds at least 16 bytes."""
    size, start = _length(data, 1)
    return size >= 16 and (data[start] == 0x02 and data[start + 1] <= 1 or data[start] == 0x30)


def is_signed_token(text: str) -> bool:
    """Whether dotted base64url parts are a token whose header names its algorithm."""
    header, body, _ = text.split(".")
    try:
        head, claims = json.loads(from_base64(header)), json.loads(from_base64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(claims, dict)


def find_secrets(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row (id, spans) for each row of ``docs``.

    ``spans`` lists kind, start and end (exclusive) in code points by start.  NULL and empty
    texts have none.  Rows with equal or NULL ids stay separate; other columns are not read.
    """
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), text_of(docs, text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SecretFinder()
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for part, texts in slices(batch):
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in find(t)] for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(spans, pa.list_(kinds))], ["id", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, by: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, where there is such a
    column, set anew; other columns and NULL texts stay as they are."""
    send_few_rows(docs.sparkSession)
    column = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SecretFinder()
        for batch in batches:
            texts = [None if t is None else replaced(t, find(t), by)
                     for t in batch.column(column).to_pylist()]
            yield batch.set_column(column, batch.schema.field(column),
                                   pa.array(texts, batch.schema.field(column).type))

    redacted = docs.mapInArrow(redact, docs.schema)
    if "n_chars" not in docs.columns:
        return redacted
    kind = docs.schema["n_chars"].dataType
    return redacted.withColumn("n_chars", F.coalesce(
        F.char_length("text").cast(kind), F.col("n_chars")))


def replaced(text: str, spans: list[tuple[str, int, int]], by: str) -> str:
    """The text with each run of overlapping spans replaced."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], by]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the secrets found: counts per pattern, all spans, and a digest of the
    pattern spans by which two scans compare."""
    found = find_secrets(docs)
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in PATTERN_KINDS),
                        F.sha2(shown(base), 256).alias("base_sha256"),
                        shown(F.col("spans")).alias("spans"))
