"""Predicates that decide whether a row can bind to a record type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroflux.schemas import FINITE_REPORT_FIELDS, REPORT_FIELDS

_INF = float("inf")


def is_finite(name: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite; never null.

    Spark orders NaN above every number, so ``abs(v) < inf`` rejects NaN,
    both infinities and (through ``coalesce``) null in one comparison.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def all_present(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def all_finite(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [is_finite(n) for n in names])


def valid_report(required: list[str] | None = None, finite: list[str] | None = None) -> Column:
    """A report binds when every required field is present and the numeric ones are finite.

    Out-of-range but finite values (latitude 999, negative altitude) stay: the
    record type has no range constraints.
    """
    required = REPORT_FIELDS if required is None else required
    finite = FINITE_REPORT_FIELDS if finite is None else finite
    return all_present(required) & all_finite(finite)
