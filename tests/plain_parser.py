"""A plain-Python listing parser used to check the Spark parse row by row.

It follows the same written rules (Java-style split and trim, last duplicate
key wins, first-unit closing time, first money match) with ordinary string
code, sharing nothing with the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

MONEY = re.compile(r"\d+\.\d{2}", re.ASCII)
FIRST_SEC = re.compile(r"\d+\s*sec", re.ASCII)
FIRST_MIN = re.compile(r"\d+\s*min", re.ASCII)
ADD = [(re.compile(r"\d+ secs", re.ASCII), 1), (re.compile(r"\d+ min", re.ASCII), 60),
       (re.compile(r"\d+ hour", re.ASCII), 3600)]
NUM = re.compile(r"\d+", re.ASCII)


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def fields(line: str) -> list[tuple[str, str]]:
    out: dict[str, str] = {}
    for piece in java_split(line, ","):
        kv = java_split(java_trim(piece), "=")
        key = java_trim(kv[0]) if kv else ""
        out[key] = java_trim(kv[1]) if len(kv) == 2 else ""
    return list(out.items())


def stamp(v: str | None) -> dt.datetime | None:
    if v is None or not re.fullmatch(r"[0-9]{12}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y%m%d%H%M").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def reason(line: str) -> str | None:
    f = dict(fields(line))
    if java_trim(line) == "":
        return "blank"
    if "link" not in f:
        return "no_link"
    if "priceInfo" not in f:
        return "no_price"
    if "closingTimeText" not in f:
        return "no_closing_text"
    if "date" in f and stamp(f["date"]) is None:
        return "bad_date"
    if "/" not in f["link"]:
        return "bad_link"
    return None


def money(v: str) -> Decimal:
    m = MONEY.search(v)
    return Decimal(m.group()) if m else Decimal("0.00")


def first_rule(text: str) -> int:
    m = FIRST_SEC.search(text)
    if m:
        return int(NUM.search(m.group()).group())
    m = FIRST_MIN.search(text)
    if m:
        return 60 * int(NUM.search(m.group()).group())
    return 0


def additive(text: str) -> int:
    return sum(mult * int(NUM.search(m.group()).group())
               for rx, mult in ADD for m in rx.finditer(text))


def parse(line: str) -> dict | None:
    if reason(line) is not None:
        return None
    f = dict(fields(line))
    observed = stamp(f.get("date"))
    tokens = java_split(f["link"], "/")
    ms = None
    if observed is not None:
        ms = int(observed.timestamp()) * 1000 + 1000 * first_rule(f["closingTimeText"])
    return {
        "id": tokens[-1].replace(".htm", "").replace("auction-", "") if tokens else None,
        "dayDate": f["date"][:8] if observed is not None else None,
        "title": f.get("title"),
        "cat": "|".join(tokens[1:-1]) if len(tokens) > 2 else "",
        "link": f["link"],
        "bid": f.get("bidInfo") != "",
        "priceInfo": money(f["priceInfo"]),
        "closingDate": ms,
        "closingTimeText": f["closingTimeText"],
        "observedAt": observed,
    }
