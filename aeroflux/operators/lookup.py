"""Step three: an address for every report, looked up from its coordinates.

Two ways are offered:

* ``with_country`` joins the slot of each row with the country table.  The
  table is keyed by slot and only slots 0-6 can match, so it holds at most
  seven rows; that bound is what makes broadcasting it safe.
* ``with_address`` calls a resolver, such as an HTTP geocoder, from the
  executors with an iterator pandas UDF.  One resolver is opened per task and closed
  when the task ends; each Arrow batch is resolved per distinct coordinate
  pair.  ``per_row=True`` issues one request per row instead.  A failed
  lookup gives a null address and keeps the row.

A resolver factory is a picklable callable returning an object with
``lookup(latitude, longitude) -> str | None`` and, optionally, ``close()``.
Lookups repeat when a task is retried, so resolvers must be idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from http.client import HTTPConnection, HTTPSConnection
from urllib.parse import urlencode, urlsplit

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.functions.slots import SLOT_COUNT, coordinate_slot, truncated_sum


def country_table(slots: DataFrame) -> DataFrame:
    """The usable part of a slot table: slots 0 to 6, each at most once."""
    return (slots.filter(F.col("slot").between(0, SLOT_COUNT - 1))
            .select(F.col("slot").cast("int").alias("_slot"), F.col("address").alias("_address")))


def with_slot(df: DataFrame, name: str = "slot") -> DataFrame:
    return df.withColumn(name, coordinate_slot())


def with_country(df: DataFrame, slots: DataFrame, name: str = "address") -> DataFrame:
    """Append the address of each row's slot; null for null or negative slots.  Row count is kept."""
    keyed = df.withColumn("_slot", coordinate_slot())
    table = F.broadcast(country_table(slots))
    return keyed.join(table, "_slot", "left").withColumnRenamed("_address", name).drop("_slot")


def lookup_failures(df: DataFrame, address: str = "address") -> DataFrame:
    """One row: rows looked up, resolved (with an address) and failed."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.col(address)).alias("resolved")).select(
        "rows", "resolved", (F.col("rows") - F.col("resolved")).alias("failed"))


class SlotResolver:
    """Resolves coordinates by the slot rule over a list of country names.

    It answers like the geocoding service it stands in for: the truncated sum of
    latitude and longitude, Java remainder by the table size, and no answer for
    a negative slot or a sum outside the 32-bit range.
    """

    def __init__(self, countries: list[str]):
        self.countries = list(countries)

    def lookup(self, latitude: float, longitude: float) -> str | None:
        total = latitude + longitude
        if total != total or not -2147483649.0 < total < 2147483648.0:
            return None
        whole = int(total)
        slot = abs(whole) % len(self.countries) * (1 if whole >= 0 else -1)
        if slot < 0:
            raise LookupError(f"no country for slot {slot}")
        return self.countries[slot]

    def close(self) -> None:
        self.countries = []


class HttpGeocoder:
    """Client of a geocoding service answering ``GET /geocode?latitude=..&longitude=..``.

    The reply body is the address.  It is created on the executor and keeps one connection open
    from request to request, until the service closes it, a request fails or the task ends.
    """

    def __init__(self, base_url: str, timeout_s: float = 5.0, connect: Callable | None = None):
        url = urlsplit(base_url)
        self.address, self.path, self.timeout_s = url.netloc, url.path.rstrip("/"), timeout_s
        self.connect = connect or (HTTPSConnection if url.scheme == "https" else HTTPConnection)
        self._open = None

    def lookup(self, latitude: float, longitude: float) -> str | None:
        query = urlencode({"latitude": repr(float(latitude)), "longitude": repr(float(longitude))})
        if self._open is None:
            self._open = self.connect(self.address, timeout=self.timeout_s)
        try:
            self._open.request("GET", f"{self.path}/geocode?{query}")
            reply = self._open.getresponse()
            body = reply.read()  # to the end, or the connection could not be used again
        except Exception:
            self.close()
            raise
        if reply.status != 200:
            raise ConnectionError(f"the geocoder answered {reply.status}")
        return body.decode("utf-8")

    def close(self) -> None:
        if self._open is not None:
            self._open.close()
            self._open = None


class Retrying:
    """A resolver that asks again when a request fails, waiting longer each time.

    A ``LookupError`` says that the service has no address, so it is not asked again.
    """

    def __init__(self, resolver: object, attempts: int = 3, pause_s: float = 0.2):
        self.resolver, self.attempts, self.pause_s = resolver, attempts, pause_s

    def lookup(self, latitude: float, longitude: float) -> str | None:
        for attempt in range(1, self.attempts + 1):
            try:
                return self.resolver.lookup(latitude, longitude)
            except LookupError:
                raise
            except Exception:
                if attempt == self.attempts:
                    raise
                time.sleep(self.pause_s * attempt)

    def close(self) -> None:
        close = getattr(self.resolver, "close", None)
        if close is not None:
            close()


def slot_resolver_factory(slots: DataFrame) -> Callable[[], SlotResolver]:
    """A factory of ``SlotResolver`` over a slot table of at most seven usable rows."""
    rows = country_table(slots).orderBy("_slot").collect()
    if len(rows) > SLOT_COUNT:
        raise ValueError("slot table repeats a slot")
    names = {r["_slot"]: r["_address"] for r in rows}
    countries = [names.get(i) for i in range(SLOT_COUNT)]
    return lambda: SlotResolver(countries)


def _address_udf(factory: Callable[[], object], per_row: bool):
    """An iterator pandas UDF of (x, y): one resolver per task, closed when the task ends."""

    @F.pandas_udf(T.StringType())
    def resolve(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        resolver = factory()
        try:
            for lat, lon in batches:
                pairs = list(zip(lat.tolist(), lon.tolist()))
                if per_row:
                    yield pd.Series([_safe(resolver, a, b) for a, b in pairs], dtype=object)
                    continue
                answers: dict[tuple, str | None] = {}
                for key in pairs:
                    if key not in answers:
                        answers[key] = _safe(resolver, *key)
                yield pd.Series([answers[key] for key in pairs], dtype=object)
        finally:
            close = getattr(resolver, "close", None)
            if close is not None:
                close()

    return resolve


def _safe(resolver, latitude, longitude):
    if latitude is None or longitude is None or latitude != latitude or longitude != longitude:
        return None
    try:
        return resolver.lookup(float(latitude), float(longitude))
    except Exception:
        return None


def with_address(df: DataFrame, resolver_factory: Callable[[], object], per_row: bool = False,
                 name: str = "address") -> DataFrame:
    """Append the resolver's address for (x, y) of every row, from the executors.

    Only x and y travel to Python, in Arrow batches, and no shuffle is added.
    Every row is looked up, whatever its coordinates; the resolver decides.
    Without ``per_row`` each batch asks once per distinct (x, y).
    """
    # Marked nondeterministic so Catalyst never repeats or reorders calls to the service.
    lookup = _address_udf(resolver_factory, per_row).asNondeterministic()
    return df.withColumn(name, lookup(F.col("x"), F.col("y")))


__all__ = ["HttpGeocoder", "Retrying", "SlotResolver", "country_table", "lookup_failures", "slot_resolver_factory",
           "truncated_sum", "with_address", "with_country", "with_slot"]
