"""Corrections of stored statistics, and itineraries of a plane that sends most reports."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from aeroflux.operators.corrections import KEYS, correct_statistics, publish_statistics
from aeroflux.operators.itinerary import itineraries
from aeroflux.sources.revisions import read_revisions

REPORT = "planeId long, timestamp long, velocity double"


def table(spark, path, before=None):
    return {(r["planeId"], r["bucket"]): (r["reports"], r["total"], r["maxVelocity"], r["minVelocity"])
            for r in read_revisions(spark, path, KEYS, before).collect()}


def test_only_late_plane_seconds_are_replaced(spark, tmp_path):
    path = f"{tmp_path}/statistics"
    publish_statistics(spark.createDataFrame([(1, 500, 10.0), (1, 900, 20.0), (1, 1500, 5.0), (2, -1, 7.0)], REPORT), path)
    late = spark.createDataFrame([(1, 100, 60.0), (1, 100, 60.0), (3, 0, 4.0)], REPORT)
    found = {(r["planeId"], r["bucket"]): tuple(r)[2:] for r in correct_statistics(late, path).collect()}
    assert found == {(1, 0): (2, 15.0, 20.0, 10.0, 37.5, 60.0, 10.0), (3, 0): (1, None, None, None, 4.0, 4.0, 4.0)}
    stored = {(1, 0): (4, 150.0, 60.0, 10.0), (1, 1): (1, 5.0, 5.0, 5.0), (2, -1): (1, 7.0, 7.0, 7.0), (3, 0): (1, 4.0, 4.0, 4.0)}
    assert table(spark, path) == stored

    correct_statistics(late, path)  # again
    assert table(spark, path) == stored

    more = spark.createDataFrame([(1, 999, 0.0)], REPORT)
    again = correct_statistics(more, path, 2).first()
    assert (again["late_reports"], again["published_avg"], again["corrected_min"]) == (1, 37.5, 0.0)
    assert table(spark, path) == stored | {(1, 0): (5, 150.0, 60.0, 0.0)}
    assert table(spark, path, before=2) == stored


def test_no_late_report_corrects_nothing(spark, tmp_path):
    reports = spark.createDataFrame([(1, 5, 1.0)], REPORT)
    publish_statistics(reports, f"{tmp_path}/t")
    assert correct_statistics(reports.limit(0), f"{tmp_path}/t").collect() == []
    assert table(spark, f"{tmp_path}/t") == {(1, 0): (1, 1.0, 1.0, 1.0)}


def test_stays_of_a_flooding_plane_are_stitched(spark):
    rng, rows, address = random.Random(4), [], "a"
    for i in range(6000):
        plane = 7 if rng.random() < 0.9 else rng.randint(1, 12)
        if rng.random() < 0.05:
            address = rng.choice(["a", "b", "ü", None])
        rows.append((plane, i // 3, rng.randint(0, 3), i, address))
    rows += rows[100:140]
    expected = []
    for plane, own in groupby(sorted(rows, key=lambda r: r[:4]), key=lambda r: r[0]):
        for stay, (place, run) in enumerate(groupby(own, key=lambda r: r[4]), 1):
            run = list(run)
            expected.append((plane, stay, place, run[0][1], run[-1][1], len(run)))
    reports = spark.createDataFrame(rows, "planeId long, timestamp long, part int, offset long, address string")
    parts, batch = "spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch"
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = {c: spark.conf.get(c) for c in (parts, batch, merge)}
    try:
        for tasks, records in ((1, 10_000), (13, 50)):
            spark.conf.set(parts, tasks)
            spark.conf.set(batch, records)
            spark.conf.set(merge, "false")
            found = itineraries(reports, ["part", "offset"])
            assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_no_reports_make_no_itinerary(spark):
    none = spark.range(0).select(F.col("id").alias("planeId"), F.col("id").alias("timestamp"), F.lit("a").alias("address"))
    assert itineraries(none, []).collect() == []
