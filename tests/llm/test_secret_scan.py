"""Secrets found, confirmed and replaced.  All credentials here are made up for the tests."""

import base64
import hashlib
import json

from encore.llm import secret_scan
from tests.llm.rows import documents


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


# Has the shape of a key, but its numbers are just repeated bytes.
KEY = der(0x30, der(2, b"\0") + der(2, b"\x11" * 64) + der(2, b"\x01\0\x01"))
part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).rstrip(b"=").decode()
SIGNED = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"


def kinds(text):
    return [(k, text[a:b]) for k, a, b in secret_scan.SecretFinder()(text)]


def test_patterns():
    assert kinds('API_KEY = "abcd1234"') == [("assign", 'API_KEY = "abcd1234')]
    assert kinds("password: short") == []
    assert kinds("paßword token=12345678") == [("assign", "token=12345678")]
    assert kinds("x AKIA" + "A" * 12 + " AKIA123") == [("access", "AKIA" + "A" * 12)]
    assert kinds("0" * 31 + " " + "f" * 32) == [("hex", "f" * 32)]
    # A match that is too short still uses up its text.
    assert kinds("token=password=abcdefghij") == [("assign", "token=password=abcdefghij")]


def test_structure_confirms_encoded_keys():
    encoded = base64.b64encode(KEY).decode()
    assert ("encoded_key", encoded) in kinds(f"see {encoded} there")
    assert ("encoded_key", KEY.hex()) in kinds(KEY.hex())
    assert kinds(base64.b64encode(KEY[:-1] + b"zz").decode()) == []
    assert kinds(base64.b64encode(b"0just some harmless longer text, " * 3).decode()) == []
    assert kinds(f"bearer {SIGNED}.") == [("signed_token", SIGNED)]
    assert kinds("eyJub3QiOiJzaWduZWQifQ.eyJhIjoxfQ.x") == []
    block = f"-----BEGIN PRIVATE KEY-----\n{encoded}\n-----END PRIVATE KEY-----"
    assert kinds(block) == [("private_key", block)]


def test_keys_in_other_encodings():
    # Bytes chosen so that both letters that differ in base64url occur.
    key = der(0x30, der(2, b"\0") + der(2, b"\xfb\xff\xfe" * 40) + der(2, b"\x01\0\x01"))
    encoded = base64.b64encode(key).decode()
    lines = [encoded[i:i + 64] for i in range(0, len(encoded), 64)]
    escaped = "-----BEGIN PRIVATE KEY-----\\n" + "\\n".join(lines) + "\\n-----END PRIVATE KEY-----"
    assert kinds(f'{{"private_key": "{escaped}\\n"}}') == [("private_key", escaped)]
    assert ("encoded_key", key.hex().upper()) in kinds(f"see {key.hex().upper()} there")
    url = base64.urlsafe_b64encode(key).decode()
    assert "-" in url and "_" in url
    assert kinds(f"see {url} there") == [("encoded_key", url)]
    for line_break in ("\n", "\r\n", "\n  ", "\\n", "\\r\\n"):
        wrapped = line_break.join(lines)
        assert kinds(f"Key{line_break}{wrapped}{line_break}end of it") == [("encoded_key", wrapped)]
    assert kinds("\n".join([*lines[:-1], "zz"])) == []


def test_report_and_redaction(spark):
    texts = [(1, "é token=12345678 end"), (2, None), (3, ""), (None, "f" * 32), (1, "clean")]
    rows = {(r["doc_id"], r["spans"]): r for r in secret_scan.secret_report(
        documents(spark, texts)).collect()}
    assert set(rows) == {(1, "assign:2:16"), (2, ""), (3, ""), (None, "hex:0:32"), (1, "")}
    found = rows[1, "assign:2:16"]
    assert (found["n_assign"], found["n_access"], found["n_hex"]) == (1, 0, 0)
    assert found["base_sha256"] == hashlib.sha256(b"assign:2:16").hexdigest()

    docs = documents(spark, texts)
    redacted = secret_scan.redact_secrets(docs)
    assert redacted.schema == docs.schema
    assert [(r["text"], r["n_chars"]) for r in redacted.collect()] == [
        ("é [REDACTED] end", 16), (None, -1), ("", 0), ("[REDACTED]", 10), ("clean", 5)]
    assert secret_scan.replaced("abcdef", [("a", 1, 4), ("b", 2, 5)], "-") == "a-f"
    assert secret_scan.secret_report(documents(spark, [])).count() == 0
