"""Plain-Python versions of the record rules, used as test oracles.

They read the raw tables row by row and apply the rules literally, with no
Spark involved, so a Spark job can be compared with them on whole tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
REPORT = ["planeId", "x", "y", "z", "timestamp", "velocity"]
BASE = REPORT + ["avgVelocity", "maxVelocity", "minVelocity"]
INTEGERS = {"planeId", "timestamp"}
COUNTRY_SLOTS = 7


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def parse_object(value) -> dict | None:
    """The JSON object a value holds, or None (null, bad UTF-8, unparsable, not an object)."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text.strip(" \t\r\n"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def field(obj: dict | None, name: str):
    """A field of the right JSON kind, else None."""
    if obj is None or name not in obj:
        return None
    v = obj[name]
    if isinstance(v, bool) or v is None:
        return None
    if name in INTEGERS:
        return v if isinstance(v, int) and LONG_MIN <= v <= LONG_MAX else None
    return float(v) if isinstance(v, (int, float)) else None


def decode(value, names: list[str]) -> dict:
    obj = parse_object(value)
    return {n: field(obj, n) for n in names}


def finite(v) -> bool:
    return v is not None and math.isfinite(v)


def binds(row: dict, names: list[str]) -> bool:
    return all(row[n] is not None for n in names) and all(
        finite(row[n]) for n in names if n not in INTEGERS)


def wire_pairs(value):
    """Neighbour pairs as written: a list of objects, or None."""
    obj = parse_object(value)
    if obj is None:
        return None
    pairs = obj.get("nearestPlanes")
    if not isinstance(pairs, list) or any(not isinstance(p, dict) for p in pairs):
        return None
    out = []
    for p in pairs:
        d = p.get("_1")
        i = p.get("_2")
        d = float(d) if isinstance(d, (int, float)) and not isinstance(d, bool) else None
        i = i if isinstance(i, int) and not isinstance(i, bool) else None
        out.append((d, i))
    return out


def text(value) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def bucket(ts: int, width: int = 1000) -> int:
    return ts // width


def velocity_stats(rows: list[dict], width: int = 1000) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[(r["planeId"], bucket(r["timestamp"], width))].append(r["velocity"])
    return {k: (sum(v) / len(v), max(v), min(v)) for k, v in groups.items()}


def nearest(rows: list[dict], k: int = 5) -> list[list[tuple]]:
    """Per row, in order: the k nearest other-plane rows of its bucket, cut then deduplicated."""
    by_bucket = defaultdict(list)
    for r in rows:
        by_bucket[bucket(r["timestamp"])].append(r)
    out = []
    for r in rows:
        cands = []
        for c in by_bucket[bucket(r["timestamp"])]:
            if c["planeId"] != r["planeId"]:
                dx, dy, dz = r["x"] - c["x"], r["y"] - c["y"], r["z"] - c["z"]
                cands.append((math.sqrt(dx * dx + dy * dy + dz * dz), c["planeId"]))
        cands.sort()
        out.append(sorted(set(cands[:k])))
    return out


def country(x, y, countries: list[str]) -> str | None:
    if x is None or y is None:
        return None
    s = x + y
    if not math.isfinite(s) or not -2147483649.0 < s < 2147483648.0:
        return None
    whole = int(s)
    slot = int(math.fmod(whole, COUNTRY_SLOTS))
    return countries[slot] if slot >= 0 else None
