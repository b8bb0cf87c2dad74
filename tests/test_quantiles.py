"""Quantiles from merged summaries against all values."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from aeroflux.operators.conform import valid_reports
from aeroflux.operators.quantiles import DAY_MS, QUANTILES, add_summaries, daily_quantiles
from aeroflux.plans.reports import velocity_quantiles
from aeroflux.sources.tables import plane_reports


def assert_close(found, rows) -> None:
    values = defaultdict(list)
    for plane, timestamp, velocity in rows:
        for key in (plane, None):
            values[key, timestamp // DAY_MS * DAY_MS].append(velocity)
    assert sorted(map(str, values)) == sorted(str((r["planeId"], r["day"])) for r in found)
    for r in found:
        own = sorted(values[r["planeId"], r["day"]])
        n = len(own)
        assert r["reports"] == n
        assert own[0] <= r["p50"] <= r["p95"] <= r["p99"] <= own[-1]
        for name, q in QUANTILES.items():
            assert bisect_right(own, r[name]) >= (q - 0.01) * n and bisect_left(own, r[name]) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_of_stored_reports(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = valid_reports(plane_reports(spark, root)).select("planeId", "timestamp", "velocity").collect()
    assert_close(velocity_quantiles(spark, root).collect(), rows)


def test_later_loads_add_to_the_summaries(spark, tmp_path):
    loads = [[(i % 3, i * 977, float(i % 1000)) for i in range(60_000)], [(1, -5, 7.0), (1, 50_000, -1.0), (9, 8, 0.0)]]
    for name, rows in zip(("first", "second", "second"), [*loads, loads[1]]):
        add_summaries(spark.createDataFrame(rows, "planeId long, timestamp long, velocity double"), str(tmp_path), name)
    assert_close(daily_quantiles(spark, str(tmp_path)).collect(), loads[0] + loads[1])
