"""Record jobs over the message tables, compared with plain-Python versions of the rules."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest

from aeroflux.functions.wire import decode_value
from aeroflux.schemas import REPORT_SCHEMA
from aeroflux.plans import steps
from tests import brute
from tests.helpers import normal

FOLDERS = ["sf0.01", "odd"]


def _counter(rows):
    return Counter(tuple(normal(v) for v in r) for r in rows)


def _countries(root):
    slots = {r["slot"]: r["address"] for r in brute.table(root, "address_slots")}
    return [slots.get(i) for i in range(brute.COUNTRY_SLOTS)]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_decode_report_messages(spark, folder):
    want = [(r["partition"], r["offset"], *brute.decode(r["value"], brute.REPORT).values())
            for r in brute.table(folder, "report_messages")]
    got = steps.decode_report_messages(spark, folder).select(
        "partition", "offset", *brute.REPORT).collect()
    assert _counter(got) == _counter(want)


def test_report_rejects_partition_the_input(spark, folder):
    raw = brute.table(folder, "report_messages")
    want = [(r["partition"], r["offset"], brute.text(r["value"])) for r in raw
            if not brute.binds(brute.decode(r["value"], brute.REPORT), brute.REPORT)]
    got = steps.report_rejects(spark, folder)
    assert _counter(got.select("partition", "offset", "value").collect()) == _counter(want)
    assert got.filter("reason is null").count() == 0


def _valid_reports(folder):
    rows = []
    for r in brute.table(folder, "report_messages"):
        d = brute.decode(r["value"], brute.REPORT)
        if brute.binds(d, brute.REPORT):
            rows.append({"partition": r["partition"], "offset": r["offset"], **d})
    return rows


def test_velocity_enrich_job(spark, folder):
    rows = _valid_reports(folder)
    stats = brute.velocity_stats(rows)
    want = [(r["partition"], r["offset"], *[r[f] for f in brute.REPORT],
             *stats[(r["planeId"], brute.bucket(r["timestamp"]))]) for r in rows]
    got = steps.velocity_enrich_job(spark, folder).select(
        "partition", "offset", *brute.REPORT, "avgVelocity", "maxVelocity", "minVelocity").collect()
    assert _counter(got) == _counter(want)
    for r in got:
        assert r.minVelocity <= r.velocity <= r.maxVelocity
        assert r.minVelocity <= r.avgVelocity <= r.maxVelocity


def test_enrich_all_steps(spark, folder):
    rows = _valid_reports(folder)
    stats = brute.velocity_stats(rows)
    near = brute.nearest(rows)
    countries = _countries(folder)
    want = [(r["partition"], r["offset"], *[r[f] for f in brute.REPORT],
             *stats[(r["planeId"], brute.bucket(r["timestamp"]))], n,
             brute.country(r["x"], r["y"], countries)) for r, n in zip(rows, near)]
    got = steps.enrich_all_steps(spark, folder).collect()
    got = [(g.partition, g.offset, *[g[f] for f in brute.REPORT], g.avgVelocity, g.maxVelocity,
            g.minVelocity, [(p.distance, p.planeId) for p in g.nearestPlanes], g.address) for g in got]
    assert _counter(got) == _counter(want)


def _stage(folder, topic):
    return [r for r in brute.table(folder, "stage_messages") if r["topic"] == topic]


def test_decode_neighbour_messages(spark, folder):
    want = [(r["partition"], r["offset"], *brute.decode(r["value"], brute.BASE).values(),
             brute.wire_pairs(r["value"])) for r in _stage(folder, "plane_data_with_addresses")]
    got = steps.decode_neighbour_messages(spark, folder).collect()
    got = [(g.partition, g.offset, *[g[f] for f in brute.BASE],
            None if g.nearestPlanes is None else [(p.distance, p.planeId) for p in g.nearestPlanes])
           for g in got]
    assert _counter(got) == _counter(want)


def test_neighbour_message_pairs(spark, folder):
    want = []
    for r in _stage(folder, "plane_data_with_addresses"):
        for pos, (d, i) in enumerate(brute.wire_pairs(r["value"]) or [], start=1):
            want.append((r["partition"], r["offset"], pos, d, i))
    got = steps.neighbour_message_pairs(spark, folder).select(
        "partition", "offset", "pos", "distance", "neighbourId").collect()
    assert _counter(got) == _counter(want)


def test_encode_neighbour_json_round_trips(spark, folder):
    decoded = {(g.partition, g.offset): g for g in steps.decode_neighbour_messages(spark, folder).collect()}
    encoded = steps.encode_neighbour_json(spark, folder).collect()
    assert encoded
    for e in encoded:
        obj = json.loads(e.value)
        row = decoded[(e.partition, e.offset)]
        for f in brute.BASE:
            assert obj[f] == row[f]
        pairs = obj.get("nearestPlanes")
        if row.nearestPlanes is None:
            assert pairs is None
        else:
            assert [(p.get("_1"), p.get("_2")) for p in pairs] == [(p.distance, p.planeId) for p in row.nearestPlanes]


def _problem(row, pairs):
    if pairs is None:
        return "null_list"
    if any(d is None or i is None for d, i in pairs):
        return "null_pair"
    if len(pairs) > 5:
        return "too_long"
    if any(i == row["planeId"] for _, i in pairs):
        return "own_plane"
    if len(set(pairs)) < len(pairs):
        return "repeated_pair"
    if pairs != sorted(pairs):
        return "unsorted"
    return None


def test_neighbour_list_violations(spark, folder):
    want = []
    for r in _stage(folder, "plane_data_with_addresses"):
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            p = _problem(d, brute.wire_pairs(r["value"]))
            if p:
                want.append((r["partition"], r["offset"], d["planeId"], p))
    got = steps.neighbour_list_violations(spark, folder).collect()
    assert _counter(got) == _counter(want)


def test_stage_rejects_and_consistency(spark, folder):
    raw = brute.table(folder, "stage_messages")
    bad = [(r["topic"], r["partition"], r["offset"], brute.text(r["value"])) for r in raw
           if not brute.binds(brute.decode(r["value"], brute.BASE), brute.BASE)]
    assert _counter(steps.stage_rejects(spark, folder).collect()) == _counter(bad)

    per_topic = {}
    for r in raw:
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            ok = d["minVelocity"] <= d["velocity"] <= d["maxVelocity"] and \
                d["minVelocity"] <= d["avgVelocity"] <= d["maxVelocity"]
            n, v = per_topic.get(r["topic"], (0, 0))
            per_topic[r["topic"]] = (n + 1, v + (0 if ok else 1))
    got = {r.topic: (r.records, r.violations) for r in steps.velocity_stats_consistency(spark, folder).collect()}
    assert got == per_topic


def test_nearest_planes_job(spark, folder):
    rows = []
    for r in _stage(folder, "plane_data_with_velocities"):
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            rows.append({"partition": r["partition"], "offset": r["offset"], **d})
    near = brute.nearest(rows)
    want = [(r["partition"], r["offset"], *[r[f] for f in brute.BASE], n) for r, n in zip(rows, near)]
    got = [(g.partition, g.offset, *[g[f] for f in brute.BASE], [(p.distance, p.planeId) for p in g.nearestPlanes])
           for g in steps.nearest_planes_job(spark, folder).collect()]
    assert _counter(got) == _counter(want)


def test_address_jobs_agree(spark, folder):
    countries = _countries(folder)
    want = []
    for r in _stage(folder, "plane_data_with_addresses"):
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            want.append((r["partition"], r["offset"], *d.values(), brute.wire_pairs(r["value"]),
                         brute.country(d["x"], d["y"], countries)))

    def rows(df):
        return [(g.partition, g.offset, *[g[f] for f in brute.BASE],
                 None if g.nearestPlanes is None else [(p.distance, p.planeId) for p in g.nearestPlanes],
                 g.address) for g in df.collect()]

    per_partition = rows(steps.address_enrich_job(spark, folder))
    per_row = rows(steps.address_enrich_per_row(spark, folder))
    assert _counter(per_partition) == _counter(want)
    assert _counter(per_row) == _counter(per_partition)


def test_report_ingest_is_idempotent(spark, folder, tmp_path):
    from aeroflux.sources.tables import report_messages

    table, quarantine = str(tmp_path / "reports"), str(tmp_path / "quarantine")
    records = report_messages(spark, folder)
    first = steps.ingest_reports(records, table, quarantine)
    again = steps.ingest_reports(records, table, quarantine)
    assert again == first
    stored = spark.read.parquet(table)
    keys = {(r["topic"], r["partition"], r["offset"]) for r in brute.table(folder, "report_messages")
            if brute.binds(brute.decode(r["value"], brute.REPORT), brute.REPORT)}
    assert stored.count() == len(keys) == first["stored"]
    assert stored.select("topic", "partition", "offset").distinct().count() == len(keys)
    assert math.isclose(spark.read.parquet(quarantine).count(), first["quarantined"])


def test_stage_stats_recomputed(spark, folder):
    rows = []
    for r in _stage(folder, "plane_data_with_velocities"):
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            rows.append({"partition": r["partition"], "offset": r["offset"], **d})
    stats = brute.velocity_stats(rows)
    got = steps.stage_stats_recomputed(spark, folder).collect()
    assert len(got) == len(rows)
    for g in got:
        avg, top, low = stats[(g.planeId, brute.bucket(g.timestamp))]
        assert (g.maxVelocity, g.minVelocity) == (top, low)
        assert math.isclose(g.avgVelocity, avg, rel_tol=1e-9)
        same = (math.isclose(g.written_avgVelocity, avg, rel_tol=1e-9, abs_tol=1e-9)
                and g.written_maxVelocity == top and g.written_minVelocity == low)
        assert g.matches == same


def test_neighbour_list_recomputed(spark, folder):
    rows = []
    for r in _stage(folder, "plane_data_with_addresses"):
        d = brute.decode(r["value"], brute.BASE)
        if brute.binds(d, brute.BASE):
            rows.append({"partition": r["partition"], "offset": r["offset"], **d,
                         "written": brute.wire_pairs(r["value"])})
    near = brute.nearest(rows)
    want = Counter((r["partition"], r["offset"], tuple(n), r["written"] is not None and r["written"] == n)
                   for r, n in zip(rows, near))
    got = Counter((g.partition, g.offset, tuple((p.distance, p.planeId) for p in g.nearestPlanes), g.matches)
                  for g in steps.neighbour_list_recomputed(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("value,plane", [
    (b'{"planeId":1,"x":2.5}', 1), (b' {"planeId":1}\n', 1),
    (b'{"planeId":1} {"planeId":2}', None), (b'{"planeId":1},{"planeId":2}', None), (b'{"planeId":1}}', None),
    (b'{"planeId":1} junk }', None), (b"{'planeId':1}", None)])
def test_a_value_is_exactly_one_object(spark, value, plane):
    got = spark.createDataFrame([(value,)], "value binary").select(decode_value("value", REPORT_SCHEMA).alias("r")).first().r
    assert (got and got.planeId) == plane


@pytest.mark.parametrize("number", ['"NaN"', "NaN", '"Infinity"', '"12"'])
def test_text_is_never_a_number(spark, number):
    value = f'{{"planeId":1,"x":{number}}}'.encode()
    got = spark.createDataFrame([(value,)], "value binary").select(decode_value("value", REPORT_SCHEMA).alias("r")).first().r
    assert got is None or got.x is None
