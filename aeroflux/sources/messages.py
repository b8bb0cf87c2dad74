"""Decode queue records into typed rows, and split the ones that cannot bind.

A record is a row with the columns of a queue source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` ...).  Decoding adds the
fields of a record type next to the columns asked to be kept; nothing is
validated.  ``split_*`` functions then separate rows that bind to the type
from rejects, which keep their raw text and a short reason for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.functions.validity import is_finite
from aeroflux.functions.wire import decode_value, neighbours_from_wire, wire_text
from aeroflux.schemas import (
    BASE_FIELDS,
    FINITE_BASE_FIELDS,
    FINITE_REPORT_FIELDS,
    NEIGHBOURS_WIRE_SCHEMA,
    REPORT_FIELDS,
    REPORT_SCHEMA,
    TOPIC_NEIGHBOURS,
    TOPIC_VELOCITIES,
    VELOCITY_SCHEMA,
)

RECORD_KEYS = ["partition", "offset"]


def _decode_once(records: DataFrame, schema: T.StructType, carry: list[str], value: str = "value") -> DataFrame:
    """``carry`` columns plus ``_object``, the decoded value, parsed exactly once per row.

    The decode is wrapped in a one-row generator.  Without it, Catalyst pushes
    later filters on the decoded fields below the projection and inlines
    ``from_json`` into every predicate, parsing each value once per field.
    """
    row = F.struct(*[F.col(c) for c in carry], decode_value(value, schema).alias("_object"))
    return records.select(F.inline(F.array(row)))


def decode_records(records: DataFrame, schema: T.StructType, keep: list[str] | None = None,
                   value: str = "value") -> DataFrame:
    """Keep ``keep`` columns and add one column per field of ``schema`` decoded from ``value``."""
    keep = RECORD_KEYS if keep is None else keep
    return _decode_once(records, schema, keep, value).select(
        *keep, *[F.col("_object")[f.name].alias(f.name) for f in schema.fields])


def decode_reports(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw position records to the six report fields (no validation)."""
    return decode_records(records, REPORT_SCHEMA, keep)


def decode_velocity_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage-one records to the nine base fields (no validation)."""
    return decode_records(records, VELOCITY_SCHEMA, keep)


def decode_neighbour_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage-two records to the nine base fields and the renamed neighbour list."""
    decoded = decode_records(records, NEIGHBOURS_WIRE_SCHEMA, keep)
    return decoded.withColumn("nearestPlanes", neighbours_from_wire(F.col("nearestPlanes")))


def _reason(required: list[str], finite: list[str], value: str = "value") -> Column:
    """Short label of the first rule a decoded record breaks; null when it binds."""
    text = F.col(value).cast("string")
    branches = F.when(F.col(value).isNull(), F.lit("null_value"))
    branches = branches.when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
    branches = branches.when(F.col("_object").isNull(), F.lit("not_json_object"))
    for name in required:
        branches = branches.when(F.col(name).isNull(), F.lit(f"missing_or_mistyped:{name}"))
    for name in finite:
        branches = branches.when(~is_finite(name), F.lit(f"not_finite:{name}"))
    return branches


def _split(records: DataFrame, schema: T.StructType, required: list[str], finite: list[str],
           keep: list[str], on_reject: str = "route",
           also: tuple[str, Column] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``also`` is one more reason to reject a record, with its condition."""
    decoded = _decode_once(records, schema, keep + ["value"]).select(
        *keep, "value", "_object", *[F.col("_object")[f.name].alias(f.name) for f in schema.fields])
    reason = _reason(required, finite)
    tagged = decoded.withColumn("reason", F.coalesce(reason, F.when(also[1], also[0])) if also else reason)
    if on_reject == "fail":
        return fail_on_rejects(tagged).select(*keep, *[f.name for f in schema.fields]), None
    if on_reject != "route":
        raise ValueError(f"on_reject must be 'route' or 'fail', not {on_reject!r}")
    valid = tagged.filter(F.col("reason").isNull()).select(*keep, *[f.name for f in schema.fields])
    rejects = tagged.filter(F.col("reason").isNotNull()).select(
        *keep, wire_text("value").alias("value"), "reason")
    return valid, rejects


def split_reports(records: DataFrame, keep: list[str] | None = None, on_reject: str = "route",
                  max_ahead_ms: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(valid reports, rejects) of raw position records.

    A record binds when all six fields are present with the right JSON kind and
    x, y, z and velocity are finite.  Rejects carry the value as text and a reason.
    With ``max_ahead_ms``, a report whose time is further ahead of its arrival is a reject too.
    """
    keep = RECORD_KEYS if keep is None else keep
    if max_ahead_ms is None:
        return _split(records, REPORT_SCHEMA, REPORT_FIELDS, FINITE_REPORT_FIELDS, keep, on_reject)
    arrived = records.withColumn("_arrived", F.unix_millis("timestamp"))
    ahead = F.col("timestamp") > F.col("_arrived") + F.lit(max_ahead_ms)
    valid, rejects = _split(arrived, REPORT_SCHEMA, REPORT_FIELDS, FINITE_REPORT_FIELDS, [*keep, "_arrived"],
                            on_reject, ("ahead_of_arrival", ahead))
    return valid.drop("_arrived"), rejects.drop("_arrived") if rejects is not None else None


def split_velocity_records(records: DataFrame, keep: list[str] | None = None,
                           on_reject: str = "route") -> tuple[DataFrame, DataFrame | None]:
    """(valid, rejects) of stage-one records: nine present fields, the doubles finite."""
    keep = RECORD_KEYS if keep is None else keep
    return _split(records, VELOCITY_SCHEMA, BASE_FIELDS, FINITE_BASE_FIELDS, keep, on_reject)


def split_neighbour_records(records: DataFrame, keep: list[str] | None = None,
                            on_reject: str = "route") -> tuple[DataFrame, DataFrame | None]:
    """(valid, rejects) of stage-two records; the neighbour list is decoded but not checked."""
    keep = RECORD_KEYS if keep is None else keep
    valid, rejects = _split(records, NEIGHBOURS_WIRE_SCHEMA, BASE_FIELDS, FINITE_BASE_FIELDS, keep,
                           on_reject)
    return valid.withColumn("nearestPlanes", neighbours_from_wire(F.col("nearestPlanes"))), rejects


def on_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == F.lit(topic))


def velocity_topic(records: DataFrame) -> DataFrame:
    return on_topic(records, TOPIC_VELOCITIES)


def neighbour_topic(records: DataFrame) -> DataFrame:
    return on_topic(records, TOPIC_NEIGHBOURS)


def fail_on_rejects(tagged: DataFrame, reason: str = "reason") -> DataFrame:
    """Stop the query at the first rejected row instead of routing it aside.

    The check is a filter predicate, so Catalyst cannot prune it away.
    """
    message = F.concat(F.lit("record does not bind: "), F.col(reason))
    return tagged.filter(F.when(F.col(reason).isNull(), F.lit(True)).otherwise(F.raise_error(message)))
