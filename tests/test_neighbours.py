"""Nearest-neighbour search: hand cases, crowded buckets, laws, and how often rows move."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroflux.operators import neighbours
from aeroflux.operators.groups import BLOCK_PAIRS, equal_groups
from aeroflux.operators.neighbours import closest_approach, nearest_by_point, pair_distances, with_nearest
from tests import brute

SCHEMA = "eventId long, planeId long, x double, y double, z double, timestamp long"
T0 = 1704067200000


def _lists(df):
    return {r.eventId: [(p.distance, p.planeId) for p in r.nearestPlanes] for r in df.collect()}


def test_hand_case_ties_repeats_and_lone_events(spark):
    rows = [
        (1, 1, 0.0, 0.0, 0.0, T0 + 0),
        (2, 1, 0.0, 0.0, 0.5, T0 + 100),   # closest, but the same plane
        (3, 2, 1.0, 0.0, 0.0, T0 + 200),   # distance 1
        (4, 2, 0.0, 1.0, 0.0, T0 + 300),   # the same pair again: takes a place, then collapses
        (5, 3, 1.0, 2.0, 2.0, T0 + 400),   # distance 3
        (6, 2, 0.0, 0.0, 4.0, T0 + 500),   # plane 2 again at distance 4: kept
        (7, 5, 0.0, 3.0, 4.0, T0 + 600),   # distance 5: loses the tie to plane 4
        (8, 4, 3.0, 4.0, 0.0, T0 + 999),   # distance 5: wins the tie; last ms of the bucket
        (9, 6, 0.0, 0.0, 0.0, T0 + 1000),  # alone in the next bucket
    ]
    got = _lists(with_nearest(spark.createDataFrame(rows, SCHEMA)))
    assert got[1] == [(1.0, 2), (3.0, 3), (4.0, 2), (5.0, 4)]
    assert got[9] == []


def test_negative_times_round_down(spark):
    rows = [(1, 1, 0.0, 0.0, 0.0, -1), (2, 2, 1.0, 0.0, 0.0, -1000), (3, 3, 2.0, 0.0, 0.0, 0)]
    got = _lists(with_nearest(spark.createDataFrame(rows, SCHEMA)))
    assert got == {1: [(1.0, 2)], 2: [(1.0, 1)], 3: []}


def test_copies_are_separate_candidates(spark):
    # Three copies of one report of plane 2 fill three places; two other planes fill the rest.
    rows = [(1, 1, 0.0, 0.0, 0.0, T0)] + [(10 + i, 2, 1.0, 0.0, 0.0, T0) for i in range(3)] + [
        (20, 3, 2.0, 0.0, 0.0, T0), (21, 4, 3.0, 0.0, 0.0, T0), (22, 5, 4.0, 0.0, 0.0, T0)]
    got = _lists(with_nearest(spark.createDataFrame(rows, SCHEMA)))
    assert got[1] == [(1.0, 2), (2.0, 3), (3.0, 4)]


def _crowded(spark, n: int, buckets: int = 2, hot_share: int = 3, seed: int = 7):
    """Made-up crowded seconds: a third of the rows from one hot plane near one spot,
    the rest spread widely, with rounded coordinates so equal distances occur, and copies."""
    def h(salt):
        return F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))

    def u(salt):
        return (F.abs(h(salt)) % 1_000_000) / 1_000_000.0

    hot = (F.col("id") % hot_share) == 0
    df = spark.range(n).select(
        F.col("id").alias("eventId"),
        F.when(hot, F.lit(7)).otherwise(F.abs(h("p")) % 40 + 100).cast("long").alias("planeId"),
        F.when(hot, 50 + u("x") * 0.01).otherwise(F.round(u("x") * 180 - 90, 2)).alias("x"),
        F.when(hot, -11 + u("y") * 0.01).otherwise(F.round(u("y") * 360 - 180, 2)).alias("y"),
        F.when(hot, F.lit(10.0)).otherwise(F.round(u("z") * 13, 1)).alias("z"),
        (F.lit(T0) + (F.col("id") % buckets) * 1000 + F.col("id") % 997).alias("timestamp"))
    copies = df.filter(F.col("eventId") % 50 == 1).withColumn("eventId", F.col("eventId") + n)
    return df.unionByName(copies)


@pytest.mark.parametrize("block_points", [8, 256])
def test_blocks_match_brute_force_on_crowded_buckets(spark, block_points):
    # Made-up outliers, and planes that share one spot, as receivers without a fix report it.
    odd = [(10_000 + i, 500 + i, *place, T0 + i) for i, place in enumerate(
        [(1e300, 0.0, 0.0), (-1e300, 1e300, 0.0), (999.0, 0.0, 0.0), *[(0.0, 0.0, 0.0)] * 60])]
    df = _crowded(spark, 3000).unionByName(spark.createDataFrame(odd, SCHEMA))
    exact = nearest_by_point(df, brute_limit=10 ** 9)
    blocks = nearest_by_point(df, brute_limit=32, block_points=block_points)
    assert exact.count() == blocks.count()
    assert exact.exceptAll(blocks).isEmpty() and blocks.exceptAll(exact).isEmpty()


def test_a_crowd_of_one_plane_has_empty_lists(spark):
    df = _crowded(spark, 300, buckets=1).withColumn("planeId", F.lit(7).cast("long"))
    lists = _lists(with_nearest(df, brute_limit=16, block_points=8))
    assert len(lists) == df.count() and not any(lists.values())


def test_blocks_agree_with_python_on_whole_rows(spark):
    df = _crowded(spark, 1200, buckets=1)
    rows = [r.asDict() for r in df.collect()]
    want = dict(zip([r["eventId"] for r in rows], brute.nearest(rows)))
    got = _lists(with_nearest(df, brute_limit=16))
    assert Counter(map(tuple, (tuple(v) for v in got.values()))) == Counter(tuple(v) for v in want.values())
    assert all(got[i] == want[i] for i in want)


def test_the_closest_approach_is_the_same_in_cells(spark, monkeypatch):
    df = _crowded(spark, 900)
    want = {tuple(r) for r in closest_approach(df, brute_limit=10 ** 9).collect()}
    monkeypatch.setattr(neighbours, "CELL_PLANES", 6)
    got = [tuple(r) for r in closest_approach(df, brute_limit=32).collect()]
    assert len(got) == len(want) and set(got) == want
    rows = [r.asDict() for r in df.collect()]
    near = {}
    for a in rows:
        for b in rows:
            second = a["timestamp"] // 1000
            if a["planeId"] < b["planeId"] and second == b["timestamp"] // 1000:
                apart = sum((a[c] - b[c]) ** 2 for c in "xyz") ** 0.5
                best = near.setdefault((a["planeId"], b["planeId"]), {})
                best[second] = min(best.get(second, apart), apart)
    assert {(a, b): (pytest.approx(min(d.values())), len(d)) for (a, b), d in near.items()} == {
        (a, b): (d, n) for a, b, d, _, n in got}


def test_laws_on_the_feed(spark, root):
    from aeroflux.plans import reports

    df = reports.nearest_planes(spark, root)
    for r in df.collect():
        pairs = [(p.distance, p.planeId) for p in r.nearestPlanes]
        assert len(pairs) <= 5
        assert pairs == sorted(set(pairs))
        assert all(p != r.planeId for _, p in pairs)


def test_result_does_not_depend_on_partitioning(spark, root):
    from aeroflux.plans import reports

    a = reports.nearest_planes(spark, root)
    b = with_nearest(reports._positions(spark, root).repartition(3, "kafka_offset")).select(
        "kafka_partition", "kafka_offset", "planeId", "timestamp", "nearestPlanes")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_synthetic_reports_are_deterministic_and_in_range(spark):
    from aeroflux.sources.synthetic import synthetic_reports

    a = synthetic_reports(spark, 5000, planes=10, seed=3, partitions=4)
    b = synthetic_reports(spark, 5000, planes=10, seed=3, partitions=7)
    assert a.exceptAll(b).isEmpty() and a.count() == 5000
    bounds = a.agg(F.min("planeId"), F.max("planeId"), F.min("x"), F.max("x"), F.min("velocity"),
                   F.max("velocity"), F.countDistinct("timestamp")).first()
    assert bounds[0] >= 0 and bounds[1] <= 9 and 0 <= bounds[2] and bounds[3] < 1
    assert 0 <= bounds[4] and bounds[5] <= 899 and bounds[6] == 5000
    # Ten planes in 50 seconds: every report has neighbours, found exactly by blocks and brute force.
    grid = with_nearest(a, brute_limit=8).select("eventId", "nearestPlanes")
    exact = with_nearest(a).select("eventId", "nearestPlanes")
    assert grid.exceptAll(exact).isEmpty() and exact.exceptAll(grid).isEmpty()


def test_synthetic_stream_produces_reports(spark, tmp_path):
    from aeroflux.sources.synthetic import synthetic_stream

    query = (synthetic_stream(spark, 50).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(processingTime="1 second").start())
    try:
        query.awaitTermination(6)
    finally:
        query.stop()
    rows = spark.read.parquet(str(tmp_path / "out"))
    assert set(rows.columns) == {"eventId", "planeId", "x", "y", "z", "timestamp", "velocity"}


def test_pairs_come_in_blocks_of_bounded_size():
    sizes = np.array([1, 700, 3, 3, 40, 3, 900])
    keys = np.repeat(np.arange(len(sizes)), sizes)
    seen = np.zeros(len(keys), int)
    for own, group in equal_groups(keys):
        assert own.size * group.shape[1] <= BLOCK_PAIRS
        assert (keys[own] == keys[group[:, :1]]).all() and (sizes[keys[group[:, 0]]] == group.shape[1]).all()
        seen[own] += 1
    assert (seen == 1).all()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidates_in_a_crowd_are_not_sorted_one_by_one(spark):
    assert "row_number" not in _plan(with_nearest(_crowded(spark, 300), brute_limit=16))


def test_busy_seconds_are_searched_in_memory(spark):
    df = _crowded(spark, 1200, buckets=1)
    found = with_nearest(df)
    assert _plan(found).count("Exchange hashpartitioning") == 1
    rows = [r.asDict() for r in df.collect()]
    got = _lists(found)
    assert [got[r["eventId"]] for r in rows] == brute.nearest(rows)


def test_pairs_of_points_stay_in_their_task(spark):
    # One shuffle by bucket, one by pair of planes; no join makes a row of each pair.
    plan = _plan(closest_approach(_crowded(spark, 300)))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


@pytest.mark.parametrize("job, shuffles", [
    ("nearest_plane_ids", 1),
    ("neighbour_pair_counts", 2),
    ("preview_rows", 1),
    ("approx_nearest_planes", 1),
    ("enrich_reports", 1),
    ("nearest_planes", 1),
])
def test_reports_move_once_for_their_lists(spark, root, job, shuffles):
    from aeroflux.plans import reports

    assert _plan(getattr(reports, job)(spark, root)).count("Exchange hashpartitioning") == shuffles


def test_reports_move_once_on_their_way_to_the_archive(spark, root, monkeypatch):
    from aeroflux.plans import reports

    stored, write = [], reports.overwrite_partitions
    monkeypatch.setattr(reports, "overwrite_partitions", lambda df, *where: (stored.append(df), write(df, *where)))
    assert reports.enriched_archive_by_day(spark, root).count() > 0
    assert _plan(stored[0]).count("Exchange hashpartitioning") == 1


def test_pairs_of_a_crowded_second_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_CELLS", 16)
    # 150 reports of 30 planes in one second, some of them copies, and a quiet second before 1970.
    rows = [(i, i % 30, float(i % 7), float(i % 11), 0.0, T0 + i) for i in (*range(140), *range(10))] + [
        (200, 1, 0.0, 0.0, 0.0, -1), (201, 2, 3.0, 4.0, 0.0, -1000)]
    pairs = pair_distances(spark.createDataFrame(rows, SCHEMA), ["eventId"], cell_rows=10)
    want = Counter((a[0], a[1], b[0], b[1], a[5] // 1000, float(np.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2)))
                   for a in rows for b in rows if a[5] // 1000 == b[5] // 1000 and a[1] != b[1])
    got = pairs.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(tuple(r[:6]) for r in got) == want
    tasks = Counter(r.task for r in got)
    assert len(tasks) > 4 and max(tasks.values()) < len(got) / 2
