"""A plain-Python statement of the staging rules, used to check the Spark parser."""

from __future__ import annotations

import json
import re

EVENT_COLUMNS = [
    ("artist", "text"), ("auth", "text"), ("firstName", "text"), ("gender", "text"),
    ("iteminSession", "int"), ("lastName", "text"), ("length", "double"), ("level", "text"),
    ("location", "text"), ("method", "text"), ("page", "text"), ("registration", "bigint"),
    ("sessionId", "int"), ("song", "text"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "text"), ("userId", "text"),
]
SONG_COLUMNS = [
    ("num_songs", "int"), ("artist_id", "text"), ("artist_latitude", "coordinate"),
    ("artist_longitude", "coordinate"), ("artist_location", "text"), ("artist_name", "text"),
    ("song_id", "text"), ("title", "text"), ("duration", "double"), ("year", "int"),
]
WIDTHS = {"auth": 10, "gender": 10, "level": 10, "method": 10}
RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
_DIGITS = re.compile(r"^[+-]?[0-9]+$")
_NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


class Bad(Exception):
    pass


def _values(text: str):
    decoder, pos, out = json.JSONDecoder(), 0, []
    while True:
        while pos < len(text) and text[pos].isspace():
            pos += 1
        if pos == len(text):
            return out
        value, pos = decoder.raw_decode(text, pos)
        out.append(value)


def _convert(value, kind, raw_text=None, key=None):
    if value is None:
        return None
    if kind == "text":
        if isinstance(value, (dict, list)):
            raise Bad
        if isinstance(value, bool):
            return "true" if value else "false"
        return value if isinstance(value, str) else json.dumps(value)
    if kind == "coordinate":
        if isinstance(value, str):
            return value
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise Bad
        found = re.search('"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', raw_text)
        return found.group(1)
    if kind in ("int", "bigint"):
        if isinstance(value, bool):
            raise Bad
        if isinstance(value, str):
            if not _DIGITS.match(value):
                raise Bad
            number = int(value)
        elif isinstance(value, int):
            number = value
        elif isinstance(value, float):
            if value != int(value):
                raise Bad
            number = int(value)
        else:
            raise Bad
        lo, hi = RANGES[kind]
        if not lo <= number <= hi:
            raise Bad
        return number
    if kind == "double":
        if isinstance(value, bool):
            raise Bad
        if isinstance(value, str):
            if not _NUMBER.match(value.strip()):
                raise Bad
            return float(value.strip())
        if isinstance(value, (int, float)):
            return float(value)
        raise Bad
    raise ValueError(kind)


def classify(text: str, columns, by_path: list[str] | None = None, widths=None):
    """('empty'|'good'|reason, row or None) for one line or file."""
    if text is None or text.strip() == "":
        return "empty", None
    try:
        values = _values(text)
    except ValueError:
        return "not_json", None
    if len(values) > 1:
        return "multiple_values", None
    obj = values[0]
    if not isinstance(obj, dict):
        return "not_object", None
    keys = by_path or [name for name, _ in columns]
    try:
        row = tuple(_convert(obj.get(k), kind, text, k) for k, (_, kind) in zip(keys, columns))
    except Bad:
        return "bad_type", None
    for (name, _), value in zip(columns, row):
        if widths and name in widths and value is not None and len(value.encode()) > widths[name]:
            return "too_long", None
    return "good", row


def event_keys(paths: list[str]) -> list[str]:
    return [re.match(r"^\$\['(.*)'\]$", p).group(1) for p in paths]
