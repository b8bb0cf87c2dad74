"""Repair of quarantined messages, and the profile of their fields, against plain Python.

All messages are made up for the test, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from aeroflux.operators.field_profile import field_profile
from aeroflux.operators.repairs import in_quarantine, replay_quarantine
from aeroflux.plans import steps
from aeroflux.schemas import REPORT_FIELDS, WIRE_RECORD_SCHEMA
from aeroflux.sources.tables import report_messages

NUMBER = re.compile(r"[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*")
NOON = dt.datetime(2026, 3, 1, 12)
GOOD = {"planeId": "7", "x": "1.5", "y": "-2", "z": "0", "timestamp": "1772409602382", "velocity": "3e2"}


class Number(str):
    """A number as it is written."""


def refuse(text):
    raise ValueError(text)


def parse(value):
    try:
        found = json.loads(bytes(value).decode(), parse_int=Number, parse_float=Number, parse_constant=refuse)
    except (ValueError, TypeError):
        return None
    return found if isinstance(found, dict) else None


def report(found, repair):
    """The six fields, or None if the object is no valid report."""
    fields = []
    for name in REPORT_FIELDS:
        v = found.get(name)
        if not isinstance(v, Number) and not (repair and isinstance(v, str) and NUMBER.fullmatch(v)):
            return None
        v = v.strip(" \t\r\n")
        if name in ("planeId", "timestamp"):
            if not re.fullmatch("-?[0-9]+", v):
                if not repair or name == "planeId":
                    return None
                v = math.floor(Decimal(v))
            if not -2 ** 63 <= int(v) < 2 ** 63:
                return None
            fields.append(int(v))
        else:
            if not math.isfinite(float(v)):
                return None
            fields.append(float(v))
    return tuple(fields)


def expected_repairs(rows):
    found = {}
    for r in rows:
        parsed = None if r["value"] is None else parse(r["value"])
        if parsed is not None and report(parsed, False) is None and report(parsed, True) is not None:
            found[r["topic"], r["partition"], r["offset"]] = report(parsed, True)
    return found


def expected_profile(rows):
    kinds = {type(None): "null", bool: "boolean", str: "text", list: "array", dict: "object"}
    records = defaultdict(set)
    for r in rows:
        for name, v in ((None if r["value"] is None else parse(r["value"])) or {}).items():
            kind = ("integer" if re.fullmatch("-?[0-9]+", v) else "decimal") if isinstance(v, Number) else kinds[type(v)]
            records[r["topic"], name, kind].add((r["timestamp"], r["partition"], r["offset"]))
    return {k: (len(v), min(v)[0], max(v)[0]) for k, v in records.items()}


def message(**changes):
    return "{" + ",".join(f'"{k}": {v}' for k, v in (GOOD | changes).items() if v is not None) + "}"


MESSAGES = [
    message(), message(planeId='"7"'), message(planeId='" 7\\n"'), message(planeId="7.0"), message(planeId='"7.0"'),
    message(planeId='"N00042"'), message(x='"1e-3"'), message(x='"NaN"'), message(x='"Infinity"'), message(x='""'),
    message(x='"1d"'), message(x='"+1"'), message(x='"007"'), message(x="null"), message(x=None), message(x="true"),
    message(x='["1"]'), message(x='"1e999"'), message(timestamp="1772409602382.9"), message(timestamp="-0.5"),
    message(timestamp='"-1772409602382.000000001"'), message(timestamp="1772409602382.9999999999"),
    message(timestamp='"0.99999999999999999999999"'), message(timestamp="1.7724096e12"), message(timestamp='"1.5e3"'),
    message(timestamp="9223372036854775807.5"), message(timestamp="9223372036854775808"), message(timestamp="1e300"),
    message(planeId='"9223372036854775807"'), message(planeId='"9223372036854775808"'),
    message(x='"2"', extra='{"a": [1]}'), message(x='"2"') + " x", "  " + message(x='"2"') + "\n", "[]", "", "{}",
    message(big="1" + "0" * 60, tiny="1.0", zero="-0.0", **{"n\\u0041": "1", "nA ": "-0", "Ä": "false", "": "1e5"}),
    message(long='"' + "é" * 3_000_000 + '"'),
]


def records(spark, values):
    rows = [(None, v, "plane_data", i % 2, i // 2, NOON + dt.timedelta(seconds=i * 7 % 5), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[::3], WIRE_RECORD_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def made_up(spark):
    invalid = message(x='"2"', note='"?"').encode().replace(b"?", b"\xff")
    return records(spark, [m.encode() for m in MESSAGES] + [None, invalid])


def by_id(df):
    rows = df.collect()
    found = {(r["topic"], r["partition"], r["offset"]): tuple(r[f] for f in REPORT_FIELDS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_only_wrongly_written_numbers_are_repaired_and_once(spark, made_up, tmp_path):
    reports, quarantine, released = (f"{tmp_path}/{t}" for t in ("reports", "quarantine", "released"))
    held = steps.ingest_reports(made_up, reports, quarantine)
    want = expected_repairs(made_up.collect())
    assert len(want) > 10
    counts = replay_quarantine(spark.read.parquet(quarantine), reports, released)
    assert counts == {"repaired": len(want), "remaining": held["quarantined"] - len(want)}
    assert by_id(spark.read.parquet(released)) == want
    assert len(by_id(spark.read.parquet(reports))) == held["stored"] + len(want)

    again = replay_quarantine(spark.read.parquet(quarantine), reports, released)
    assert again == {"repaired": 0, "remaining": counts["remaining"]}
    steps.ingest_reports(made_up, reports, quarantine)  # the queue read anew
    assert len(by_id(spark.read.parquet(reports))) == held["stored"] + len(want)
    left = in_quarantine(spark.read.parquet(quarantine), spark.read.parquet(released))
    assert left.count() == counts["remaining"] and left.filter("value like '%N00042%'").count() == 1


def profile(df):
    return {(r["topic"], r["field"], r["kind"]): (r["records"], r["first_arrival"], r["last_arrival"]) for r in df.collect()}


def test_fields_are_told_apart_exactly(made_up):
    found = profile(field_profile(made_up))
    assert found == expected_profile(made_up.collect())
    assert {("plane_data", "nA", "integer"), ("plane_data", "nA ", "integer"), ("plane_data", "big", "integer"),
            ("plane_data", "zero", "decimal"), ("plane_data", "", "decimal"), ("plane_data", "long", "text")} <= set(found)


def test_nothing_in_nothing_out(spark, made_up, tmp_path):
    assert field_profile(made_up.limit(0)).collect() == []
    reports, quarantine, released = (f"{tmp_path}/{t}" for t in ("reports", "quarantine", "released"))
    steps.ingest_reports(records(spark, [message().encode()]), reports, quarantine)
    empty = spark.read.schema("value string, reason string, arrival timestamp, topic string, partition int, offset long"
                              ).parquet(quarantine)
    assert replay_quarantine(empty, reports, released) == {"repaired": 0, "remaining": 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_messages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = report_messages(spark, root).collect()
    assert by_id(steps.quarantine_replay(spark, root)) == expected_repairs(rows)
    assert profile(steps.message_field_profile(spark, root)) == expected_profile(rows)
