"""Plain-Python models of the posting rules, used to check the Spark jobs.

Each record is handled one at a time in order, exactly as the rules read: no Spark, no
joins, no batching. Slow, but small test tables make that fine.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from urllib.parse import unquote_to_bytes

FIELDS = ("company", "location", "seniority", "scraped_on", "title", "url", "uuid")
TEXT = ("company", "location", "title", "url", "uuid")
INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)
_WS = " \t\r\n"


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


class _Number(Decimal):
    """A JSON number that remembers how it was written."""

    def __init__(self, source):
        self.source = source


_decoder = json.JSONDecoder(
    object_pairs_hook=lambda pairs: pairs, parse_float=_Number, parse_int=_Number, parse_constant=_no_constants
)


def _number(value, lo, hi, empty):
    if value is None:
        return None
    if isinstance(value, bool) or isinstance(value, (list, tuple)):
        raise _Reject("type")
    if isinstance(value, _Number):
        if not value.is_finite():
            raise _Reject("nan")
        n = int(value)  # truncates toward zero
    elif isinstance(value, str):
        if value == "":
            return empty
        m = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*", value)
        if not m:
            raise _Reject("text")
        n = int(m.group(1))
    else:
        raise _Reject("type")
    if not lo <= n <= hi:
        raise _Reject("range")
    return n


def _text(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)):
        raise _Reject("nested")
    if isinstance(value, bool):
        return "true" if value else "false"
    return value.source if isinstance(value, _Number) else value


def decode(payload: str | None) -> tuple[str, dict | None]:
    """(status, fields) of one payload under the strict decoding rules."""
    if payload is None:
        return "null_record", None
    text = payload.lstrip(_WS)
    if re.match(r"null([^A-Za-z0-9_$]|$)", text):
        return "null_record", None
    try:
        value, _ = _decoder.raw_decode(text)
    except (ValueError, _Reject):
        return "malformed", None
    if not isinstance(value, list) or (value and not isinstance(value[0], tuple)):
        return "malformed", None
    if value == [] and not text.startswith("{"):
        return "malformed", None
    fields = {}
    try:
        for name, v in value:
            if name not in FIELDS:
                raise _Reject(name)
            if name in TEXT and isinstance(v, list):
                raise _Reject("nested")
            fields[name] = v
        out = {f: _text(fields.get(f)) for f in TEXT}
        out["seniority"] = _number(fields.get("seniority"), *INT_RANGE, 0) or 0
        out["scraped_on"] = _number(fields.get("scraped_on"), *LONG_RANGE, None)
    except _Reject:
        return "malformed", None
    return "ok", out


def request_id(url: str | None) -> str | None:
    """Last segment of the decoded URI path (None for bad syntax or no path)."""
    if url is None:
        return None
    if " " in url or re.search(r"%(?![0-9A-Fa-f]{2})", url):
        return None
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*):(.*)$", url, re.S)
    if m:
        rest = m.group(2)
        if not rest.startswith("/"):
            return None
        if rest.startswith("//"):
            rest = re.sub(r"^//[^/?#]*", "", rest)
        path = re.split(r"[?#]", rest, maxsplit=1)[0]
    else:
        path = re.split(r"[?#]", url, maxsplit=1)[0]
    decoded = unquote_to_bytes(path).decode("utf-8", errors="replace")
    decoded = decoded.rstrip("/")
    return decoded.rsplit("/", 1)[-1] if decoded else ""


def key(company, title) -> str:
    return f"{'null' if company is None else company}_{'null' if title is None else title}"


def latest_table(log_rows) -> dict:
    """``{key: level}`` from ``(msg_seq, key, level_or_None)`` rows; tombstones delete."""
    latest = {}
    for seq, k, level in sorted(log_rows, key=lambda r: r[0]):
        if k is None:
            continue
        latest[k] = level
    return {k: v for k, v in latest.items() if v is not None}


def service(levels: dict, title):
    """(answered, level) of the recorded service for one request."""
    if title is None or title not in levels:
        return True, 0
    level, responds = levels[title]
    return (True, level) if responds else (False, None)


def enrich_rows(rows, table: dict, levels: dict):
    """Resolve ``(seq, fields)`` rows in order. Returns ``{seq: (key, resolution, level)}``
    and the number of requests sent."""
    first_miss = {}
    for seq, f in sorted(rows, key=lambda r: r[0]):
        k = key(f["company"], f["title"])
        rid = request_id(f["url"])
        if k in first_miss or table.get(k, 0) != 0:
            continue
        if f["seniority"] == 0 and f["company"] is not None and f["title"] is not None and rid is not None:
            first_miss[k] = seq
    answers = {}
    by_seq = dict(rows)
    for k, seq in first_miss.items():
        ok, level = service(levels, by_seq[seq]["title"])
        answers[k] = level if ok and level else None
    out = {}
    for seq, f in rows:
        k = key(f["company"], f["title"])
        entry = table.get(k, 0)
        if entry != 0:
            out[seq] = (k, "cache", entry)
        elif answers.get(k) is not None and seq == first_miss[k]:
            out[seq] = (k, "service", answers[k])
        elif answers.get(k) is not None and seq > first_miss[k]:
            out[seq] = (k, "coalesced", answers[k])
        elif f["seniority"] != 0:
            out[seq] = (k, "input", f["seniority"])
        else:
            out[seq] = (k, "failed", None)
    return out, len(first_miss)

