"""Comparison helpers: rows of a Spark result against rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["plane_reports", "crowded_reports", "report_messages", "stage_messages", "address_slots"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value, digits: int = 9):
    """A hashable, engine-neutral form of one value; doubles to ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, normal(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normal(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def close(a, b, rel: float = 1e-8) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(row[c] for c in columns) for row in df.select(*columns).collect()]


def assert_same_rows(df, sql: str, root: str, digits: int = 9) -> int:
    """The Spark result and the SQL result hold the same multiset of rows (by column name)."""
    cols, expected = duck_rows(sql, root)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = Counter(tuple(normal(v, digits) for v in r) for r in spark_rows(df, cols))
    want = Counter(tuple(normal(v, digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    if missing and sum(missing.values()) == sum(extra.values()):
        # Rounding to fixed digits can split two values a hair apart; pair the
        # leftovers in a coarse order and compare them with a relative tolerance.
        left = sorted(missing.elements(), key=lambda r: repr(normal(r, 6)))
        right = sorted(extra.elements(), key=lambda r: repr(normal(r, 6)))
        if all(close(a, b) for a, b in zip(left, right)):
            missing, extra = Counter(), Counter()
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
    return sum(want.values())
