"""A plain-Python reading of upload bodies, used as the expected answer in tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

HEADER = "date;activity;time;tag;comment"
_TS = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")
_MIN = re.compile(r"^-?[0-9]+$")


def parse_ts(text):
    if text is None or not _TS.match(text):
        return None
    try:
        if len(text) == 10:
            return dt.datetime.fromisoformat(text + " 00:00:00")
        if "." in text:
            head, frac = text.split(".")
            return dt.datetime.fromisoformat(head).replace(microsecond=int(frac.ljust(6, "0")))
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def split_lines(body: str) -> list[str]:
    """Records of a body: line breaks outside quotes end a record; blank records are skipped."""
    out, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if not quoted and ch in "\r\n":
            if cur:
                out.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def read_body(body: str):
    """Return (reason, row_no, records) for one body; records are parsed tuples."""
    lines = split_lines(body)
    if not lines or lines[0] != HEADER:
        return "bad_header", 0, []
    records = []
    first = None
    for i, line in enumerate(lines[1:], start=1):
        fields = next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"', doublequote=True))
        fields = (fields + [""] * 5)[:5]
        d, a, t, g, c = [f if f != "" else None for f in fields]
        ts = parse_ts(d)
        m_ok = t is None or bool(_MIN.match(t))
        if first is None:
            if ts is None:
                first = ("bad_timestamp", i)
            elif not m_ok:
                first = ("bad_minutes", i)
        records.append((i, ts, a, int(t) if (t is not None and m_ok) else None, g, c))
    if first:
        return first[0], first[1], records
    return None, None, records
