"""Address lookups with injected resolvers, slot edge cases, wire edge cases, and plan shapes."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
import os
import uuid

import pytest
from pyspark.sql import functions as F

from aeroflux.functions.slots import coordinate_slot
from aeroflux.operators.lookup import SlotResolver, lookup_failures, with_address, with_country
from aeroflux.plans import reports
from aeroflux.schemas import REPORT_SCHEMA
from aeroflux.sources.messages import decode_reports, split_reports

# Invented names, made up for the test.
COUNTRIES = ["Aldmere", "Brisa Vale", "Corvanne", "Dunholt", "Østerlund", "Fennick Reach", "Çamlıova"]


def _slot_table(spark):
    return spark.createDataFrame(list(enumerate(COUNTRIES)), "slot bigint, address string")


@pytest.mark.parametrize("total,slot,address", [
    (0.9, 0, "Aldmere"), (1.9, 1, "Brisa Vale"), (6.9, 6, "Çamlıova"), (7.0, 0, "Aldmere"), (-0.5, 0, "Aldmere"),
    (-1.5, -1, None), (-7.2, 0, "Aldmere"), (float("nan"), None, None), (1e12, None, None),
    (float("inf"), None, None)])
def test_slot_rule(spark, total, slot, address):
    df = spark.createDataFrame([(total, 0.0)], "x double, y double")
    row = with_country(df.withColumn("slot", coordinate_slot()), _slot_table(spark)).first()
    assert row.slot == slot and row.address == address


class FlakyResolver(SlotResolver):
    """Fails for negative latitudes; records each open and close as a file."""

    def __init__(self, folder):
        super().__init__(COUNTRIES)
        self.folder = folder
        self.name = uuid.uuid4().hex
        open(os.path.join(folder, f"open-{self.name}"), "w").close()

    def lookup(self, latitude, longitude):
        if latitude < 0:
            raise TimeoutError("made-up outage for the test")
        return super().lookup(latitude, longitude)

    def close(self):
        open(os.path.join(self.folder, f"close-{self.name}"), "w").close()


@pytest.mark.parametrize("per_row", [False, True])
def test_failed_lookups_keep_the_row_and_are_counted(spark, tmp_path, per_row):
    folder = str(tmp_path)
    rows = [(float(x), 0.5) for x in range(-3, 4)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(2)
    out = with_address(df, lambda: FlakyResolver(folder), per_row=per_row)
    got = {r.x: r.address for r in out.collect()}
    assert got == {-3.0: None, -2.0: None, -1.0: None, 0.0: "Aldmere", 1.0: "Brisa Vale", 2.0: "Corvanne",
                   3.0: "Dunholt", None: None}
    # One resolver per task (two partitions), each closed.
    opened = [n for n in os.listdir(folder) if n.startswith("open-")]
    closed = [n for n in os.listdir(folder) if n.startswith("close-")]
    assert 1 <= len(opened) <= 2 and sorted(n[5:] for n in opened) == sorted(n[6:] for n in closed)
    assert lookup_failures(out).first().asDict() == {"rows": 8, "resolved": 4, "failed": 4}


def test_resolver_and_join_agree(spark, root):
    from aeroflux.operators.lookup import slot_resolver_factory
    from aeroflux.sources.tables import address_slots, plane_reports

    df = plane_reports(spark, root).select("kafka_partition", "kafka_offset", "x", "y")
    slots = address_slots(spark, root)
    joined = with_country(df, slots)
    resolved = with_address(df, slot_resolver_factory(slots))
    assert joined.exceptAll(resolved).isEmpty() and resolved.exceptAll(joined).isEmpty()


# Made-up wire values for the test, one per decoding rule.
BAD_VALUES = [
    ('{"planeId":1,"x":2,"y":3,"z":4,"timestamp":5,"velocity":6,"extra":"é"}', (1, 2.0, 3.0, 4.0, 5, 6.0), None),
    ('{"planeId":1}', (1, None, None, None, None, None), "missing_or_mistyped:x"),
    ('{"planeId":"a","x":1}', (None, 1.0, None, None, None, None), "missing_or_mistyped:planeId"),
    ('{"planeId":7.0,"x":1,"y":1,"z":1,"timestamp":5,"velocity":1}', (None, 1.0, 1.0, 1.0, 5, 1.0),
     "missing_or_mistyped:planeId"),
    ('{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5.5,"velocity":1}', (1, 1.0, 1.0, 1.0, None, 1.0),
     "missing_or_mistyped:timestamp"),
    (' \n{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5,"velocity":"388.0"} ', (1, 1.0, 1.0, 1.0, 5, None),
     "missing_or_mistyped:velocity"),
    ('{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5,"velocity":1} trailing', (None,) * 6, "not_json_object"),
    ('[{"planeId":1}]', (None,) * 6, "not_json_object"),
    ('nope', (None,) * 6, "not_json_object"),
    ('', (None,) * 6, "not_json_object"),
    ('{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5,"vel', (None,) * 6, "not_json_object"),
    (None, (None,) * 6, "null_value"),
]


def test_wire_decoding_rules(spark):
    rows = [(i, 0, None if v is None else bytearray(v.encode())) for i, (v, _, _) in enumerate(BAD_VALUES)]
    records = spark.createDataFrame(rows, "offset long, partition int, value binary")
    decoded = {r.offset: tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in decode_reports(records).collect()}
    valid, rejects = split_reports(records)
    reasons = {r.offset: r.reason for r in rejects.collect()}
    for i, (_, fields, reason) in enumerate(BAD_VALUES):
        assert decoded[i] == fields, i
        assert reasons.get(i) == reason, i
    assert valid.count() + rejects.count() == len(BAD_VALUES)


def test_invalid_utf8_is_unparsable_and_kept_as_replacement_text(spark):
    raw = bytearray(b'\xff\xfe{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5,"velocity":1}')
    records = spark.createDataFrame([(0, 0, raw)], "offset long, partition int, value binary")
    _, rejects = split_reports(records)
    row = rejects.first()
    assert row.reason == "invalid_utf8" and row.value == raw.decode("utf-8", errors="replace")


def test_fail_mode_stops_the_query(spark):
    records = spark.createDataFrame([(0, 0, bytearray(b"nope"))], "offset long, partition int, value binary")
    valid, rejects = split_reports(records, on_reject="fail")
    assert rejects is None
    with pytest.raises(Exception, match="record does not bind"):
        valid.collect()


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("job", [reports.velocity_stats_1s, reports.nearest_planes, reports.country_lookup,
                                 reports.enrich_reports])
def test_batch_plans_stay_in_the_jvm_without_cartesian_products(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(reports.country_lookup(spark, root))
    assert "ReadSchema: struct<x:double,y:double,kafka_partition:int,kafka_offset:bigint>" in plan


def test_validity_filters_reach_the_scan(spark, root):
    plan = _plan(reports.velocity_summary(spark, root))
    assert "PushedFilters: [IsNotNull(planeId), IsNotNull(x)" in plan


def test_row_counts_are_kept(spark, root):
    from aeroflux.sources.tables import plane_reports

    assert reports.country_lookup(spark, root).count() == plane_reports(spark, root).count()
    valid = reports.conform_reports(spark, root).count()
    assert reports.enrich_reports(spark, root).count() == valid
    assert reports.velocity_stats_1s(spark, root).filter(
        ~((F.col("minVelocity") <= F.col("velocity")) & (F.col("velocity") <= F.col("maxVelocity")))).isEmpty()


def test_archive_rerun_replaces_only_the_days_it_writes(spark, small_root, tmp_path):
    import datetime as dt

    from aeroflux.functions.time import utc_day

    path = str(tmp_path / "archive")
    enriched = reports.enrich_reports(spark, small_root)
    days = reports._valid(spark, small_root).select(utc_day("timestamp").alias("day")).distinct()
    first = {r.day: r.rows for r in reports.archive_by_day(enriched, path, days).collect()}
    # A day the run does not write, made up for the test, must survive the rerun.
    other = enriched.limit(1).withColumn("timestamp", F.lit(-86_400_000 * 400).cast("long"))
    other.withColumn("day", utc_day("timestamp")).write.mode("append").partitionBy("day").parquet(path)
    again = {r.day: r.rows for r in reports.archive_by_day(enriched, path, days).collect()}
    assert again == first and sum(first.values()) == enriched.count()
    stored = spark.read.parquet(path)
    assert stored.filter(F.col("day") == F.lit(dt.date(1968, 11, 27))).count() == 1
    assert stored.count() == sum(first.values()) + 1


def test_geocode_requests_read_back_exactly(spark, root):
    from urllib.parse import parse_qs, urlsplit

    from aeroflux.sources.tables import plane_reports

    rows = reports.conform_reports(spark, root).select("kafka_partition", "kafka_offset", "x", "y").collect()
    wanted = Counter((r.kafka_partition, r.kafka_offset, r.x, r.y) for r in rows)
    got = Counter()
    for r in reports.geocode_requests(spark, root).collect():
        parts = urlsplit(r.request)
        assert parts.path == "/geocode"
        query = parse_qs(parts.query)
        got[(r.kafka_partition, r.kafka_offset, float(query["latitude"][0]), float(query["longitude"][0]))] += 1
    assert got == wanted and plane_reports(spark, root).count() >= sum(got.values())


def test_json_roundtrip_is_bit_exact(spark, root):
    # Spark writes a double as text that reads back to the same bits (-0.0 included),
    # so comparing the text forms compares the bits.
    def as_text(df):
        return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])

    original = as_text(reports.conform_reports(spark, root))
    back = as_text(reports.json_roundtrip(spark, root))
    assert original.exceptAll(back).isEmpty() and back.exceptAll(original).isEmpty()


def test_published_values_are_json_lines(spark, root, tmp_path):
    import json

    from aeroflux.sources.transport import publish_json_lines

    path = str(tmp_path / "plane_data")
    publish_json_lines(reports.publish_reports(spark, root), path)
    lines = spark.read.text(path).collect()
    assert len(lines) == reports.conform_reports(spark, root).count()
    first = json.loads(lines[0].value)
    assert sorted(first) == ["planeId", "timestamp", "velocity", "x", "y", "z"]
    assert isinstance(first["planeId"], int) and isinstance(first["timestamp"], int)
