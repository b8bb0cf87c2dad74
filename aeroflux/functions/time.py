"""Event-time arithmetic on epoch-millisecond longs.

Buckets are epoch-aligned and round down, also before 1970: -1 ms falls in
bucket -1.  Everything stays in exact long arithmetic (``pmod`` and ``div``),
so no time is ever rounded through a double.  Functions take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_div(name: str, width: int) -> Column:
    """``name`` divided by ``width``, rounded toward minus infinity."""
    w = int(width)
    return F.expr(f"(`{name}` - pmod(`{name}`, {w})) div {w}")


def time_bucket(name: str = "timestamp", width_ms: int = SECOND_MS) -> Column:
    """Index of the ``width_ms`` bucket holding an epoch-ms time: floor(t / width)."""
    return floor_div(name, width_ms)


def bucket_start(name: str = "timestamp", width_ms: int = SECOND_MS) -> Column:
    """First millisecond of the bucket holding an epoch-ms time."""
    w = int(width_ms)
    return F.expr(f"`{name}` - pmod(`{name}`, {w})")


def event_time(name: str = "timestamp") -> Column:
    """The UTC instant ``name`` milliseconds after the epoch, as a timestamp."""
    return F.timestamp_millis(F.col(name))


def utc_day(name: str = "timestamp") -> Column:
    """UTC calendar day of an epoch-ms time, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(name, DAY_MS).cast("int"))
