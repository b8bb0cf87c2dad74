"""Encounters against brute force, and an archive that is loaded piece by piece."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from aeroflux.operators import archive
from aeroflux.operators.archive import add_load, read_archive
from aeroflux.operators.encounters import encounters
from aeroflux.operators.neighbours import with_stats_and_nearest

POSITION = "planeId long, x double, y double, z double, timestamp long"
REPORT = "offset long, planeId long, x double, y double, z double, timestamp long, velocity double"


def brute_encounters(rows, reach, pause):
    met = {}
    for a in set(rows):
        for b in set(rows):
            if a[0] < b[0] and a[4] // 1000 == b[4] // 1000:
                d = math.dist(a[1:4], b[1:4])
                if d <= reach:
                    key = (a[0], b[0], a[4] // 1000)
                    met[key] = min(met.get(key, d), d)
    runs = []
    for (a, b, bucket), d in sorted(met.items()):
        if runs and runs[-1][:2] == [a, b] and bucket - runs[-1][3] <= pause:
            runs[-1][3:] = [bucket, runs[-1][4] + 1, min(runs[-1][5], d)]
        else:
            runs.append([a, b, bucket, bucket, 1, d])
    return [tuple(r) for r in runs]


def test_encounters_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(1500):  # plane 1 sends a third, around places where cells meet
        plane = 1 if rng.random() < 0.34 else rng.randint(2, 9)
        place = [rng.choice([-0.5, 0.0, 0.5, 3.0]) + rng.uniform(-0.3, 0.3) for _ in range(3)]
        rows.append((plane, *place, rng.randint(-20, 60) * 1000 + rng.randint(0, 999)))
    rows += [(2, 1e300, 0.0, 0.0, 5), (3, 1e300, 0.0, 0.0, 6), (4, -1e300, 0.0, 0.0, 6),
             (5, 0.5, 7.0, 7.0, 7), (6, 0.75, 7.0, 7.0, 8)]  # exactly at the limit
    rows += rows[:200]
    for pause in (1, 3, 7):
        found = encounters(spark.createDataFrame(rows, POSITION), reach=0.25, pause=pause)
        got, want = sorted(map(tuple, found.collect())), brute_encounters(rows, 0.25, pause)
        assert [r[:5] for r in got] == [r[:5] for r in want]
        assert all(math.isclose(g[5], w[5], rel_tol=1e-12, abs_tol=1e-15) for g, w in zip(got, want))


def test_no_reports_make_no_encounter(spark):
    assert encounters(spark.createDataFrame([], POSITION)).collect() == []


def _rows(df):
    return sorted(map(repr, (r.asDict(recursive=True) for r in df.collect())))


def test_loads_touch_only_their_seconds_and_can_run_again(spark, tmp_path):
    rng = random.Random(3)
    reports = spark.createDataFrame(
        [(i, rng.randint(1, 4), rng.random(), rng.random(), 0.0, rng.randint(0, 9) * 1000 + 90_000_000 * rng.randint(-1, 1),
          float(rng.randint(1, 9))) for i in range(90)], REPORT)
    loads = [reports.filter(F.col("offset") < 60), reports.filter(F.col("offset").between(60, 61)),
             reports.filter(F.col("offset") > 61)]
    path = f"{tmp_path}/archive"
    for number, load in enumerate(loads[:2]):
        add_load(load, path, number, ["offset"])
    late = {r["timestamp"] // 1000 for r in loads[1].collect()}
    after_two = read_archive(spark, path)
    assert {r["bucket"] for r in after_two.filter("revised = 1").collect()} == late
    before = _rows(after_two)
    add_load(loads[1], path, 1, ["offset"])
    assert _rows(read_archive(spark, path)) == before

    add_load(loads[2], path, 2, ["offset"])
    add_load(loads[1], path, 1, ["offset"])  # an earlier load, once more
    whole = with_stats_and_nearest(reports)
    assert _rows(read_archive(spark, path).select(*whole.columns)) == _rows(whole)
    assert read_archive(spark, path).groupBy("load").count().orderBy("load").collect() == [(0, 60), (1, 2), (2, 28)]


def test_a_load_without_reports_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/archive"
    add_load(spark.createDataFrame([], REPORT), path, 0, ["offset"])
    assert read_archive(spark, path).collect() == []
    add_load(spark.createDataFrame([(1, 7, 0.0, 0.0, 0.0, 5, 2.0)], REPORT), path, 1, ["offset"])
    add_load(spark.createDataFrame([], REPORT), path, 2, ["offset"])
    assert [(r["planeId"], r["revised"]) for r in read_archive(spark, path).collect()] == [(7, 1)]


def test_enriched_reports_are_stored_without_moving_again(spark, tmp_path, monkeypatch):
    stored, write = [], archive.write_revision
    monkeypatch.setattr(archive, "write_revision", lambda rows, *where: (stored.append(rows), write(rows, *where)))
    for load in range(2):
        add_load(spark.createDataFrame([(load, 7 + load, 0.0, 0.0, 0.0, 5, 2.0)], REPORT), f"{tmp_path}/archive", load, ["offset"])
        assert stored[load]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r["revised"] for r in read_archive(spark, f"{tmp_path}/archive").collect()] == [1, 1]
