"""Which fields producers send, and how they write them.

A changed message format shows here as a new field or as a new kind of value, before its records
fill the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.functions.wire import decode_value


def _kind(text: Column, value: Column) -> Column:
    """The JSON kind of a value.  ``text`` has the digits of a number as they are written."""
    type_ = F.schema_of_variant(value)
    return (F.when(value.isNull() | (type_ == "VOID"), "null").when(type_ == "BOOLEAN", "boolean")
            .when(type_ == "STRING", "text").when(type_.startswith("ARRAY"), "array")
            .when(type_.startswith("OBJECT"), "object").when(text.rlike("^-?[0-9]+$"), "integer").otherwise("decimal"))


def field_profile(records: DataFrame) -> DataFrame:
    """``records``, ``first_arrival`` and ``last_arrival`` per topic, top-level ``field`` and ``kind`` of value.

    Only records that are one JSON object count, each offset of a queue partition once.  A name that one object
    holds twice counts with each kind that it has there.
    """
    texts = F.map_entries(decode_value("value", T.MapType(T.StringType(), T.StringType())))
    values = F.map_values(decode_value("value", T.MapType(T.StringType(), T.VariantType())))
    fields = F.array_distinct(F.zip_with(texts, values, lambda t, v: F.struct(
        t["key"].alias("field"), _kind(t["value"], v).alias("kind"))))
    # Only names and kinds are shuffled, not the messages.
    once = records.select("topic", "partition", "offset", "timestamp", fields.alias("fields")).dropDuplicates(
        ["topic", "partition", "offset"])
    return once.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "kind").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
