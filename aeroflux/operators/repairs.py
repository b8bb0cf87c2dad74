"""Repair of quarantined position messages whose only fault is how a number is written.

Text that is exactly a JSON number becomes that number, and a time that is not a whole number is rounded
down.  Any other fault stays: text such as ``"NaN"`` or ``"N00042"``, a fraction in ``planeId``, a missing
field, a whole number beyond 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.functions.validity import valid_report
from aeroflux.functions.wire import decode_value
from aeroflux.schemas import REPORT_FIELDS, REPORT_SCHEMA
from aeroflux.sources.sinks import merge_new_records, read_if_exists

RECORD_ID = ["topic", "partition", "offset"]
_SPACE = r"[ \t\r\n]*"
INTEGER = rf"^{_SPACE}-?(0|[1-9][0-9]*){_SPACE}$"
NUMBER = rf"^{_SPACE}-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?{_SPACE}$"

# Fields as text, whether they are written as numbers or in quotes.  A number with a fraction would pass
# through a double on the way, so the time is read in a type that keeps its digits.
_AS_WRITTEN = T.StructType([T.StructField(f, T.VariantType() if f == "timestamp" else T.StringType())
                            for f in REPORT_FIELDS])


def _number(field: T.StructField) -> Column:
    text = F.col("_object")[field.name].cast("string")
    if field.name == "timestamp":
        # Digits past the 17th of a fraction could round it up to the next whole number.
        digits = F.regexp_replace(text, r"(\.[0-9]{17})[0-9]+", "$1")
        return F.when(text.rlike(NUMBER), F.floor(digits.try_cast("decimal(38,18)")).try_cast("long"))
    pattern = INTEGER if isinstance(field.dataType, T.LongType) else NUMBER
    return F.when(text.rlike(pattern), text.try_cast(field.dataType))


def repaired(rejects: DataFrame, keep: list[str]) -> DataFrame:
    """The ``rejects`` that are valid reports after repair: ``keep`` and the six fields.

    ``rejects`` have the text of a record as ``value`` and the ``reason`` why it was set aside.  Text that
    replaces bytes that were no UTF-8 is no record to repair.
    """
    readable = rejects.filter(F.col("reason") != "invalid_utf8")
    row = F.struct(*keep, decode_value("value", _AS_WRITTEN).alias("_object"))
    # The generator keeps later filters from parsing the text once for each field.
    numbers = readable.select(F.inline(F.array(row))).select(
        F.inline(F.array(F.struct(*keep, *[_number(f).alias(f.name) for f in REPORT_SCHEMA.fields]))))
    return numbers.filter(valid_report())


def replay_quarantine(quarantine: DataFrame, reports: str, released: str) -> dict[str, int]:
    """Merge what can be repaired in ``quarantine`` into the table ``reports``, and list it in ``released``.

    Records are told apart by topic, partition and offset.  The stored quarantine stays as it was written, so
    that reading a queue again does not fill it anew; ``in_quarantine`` tells what is still in it.
    Running again, also after a failure between the two tables, adds nothing twice.  Returns how many records
    were ``repaired`` now and how many are ``remaining``.
    """
    spark = quarantine.sparkSession
    waiting = in_quarantine(quarantine, read_if_exists(spark, released))
    found = repaired(waiting, [*RECORD_ID, "arrival"]).dropDuplicates(RECORD_ID).checkpoint()
    merge_new_records(found, reports, RECORD_ID, position="offset")
    merge_new_records(found, released, RECORD_ID, position="offset")
    remaining = in_quarantine(quarantine, read_if_exists(spark, released))
    return {"repaired": found.count(), "remaining": remaining.select(*RECORD_ID).distinct().count()}


def in_quarantine(quarantine: DataFrame, released: DataFrame | None) -> DataFrame:
    """The records of ``quarantine``, with their text, that no replay has ``released``."""
    return quarantine if released is None else quarantine.join(released.select(*RECORD_ID), RECORD_ID, "left_anti")
