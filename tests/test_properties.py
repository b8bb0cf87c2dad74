"""Laws of the statistics and neighbour operators on generated inputs, checked against plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aeroflux.operators.neighbours import with_nearest
from aeroflux.operators.velocity import with_velocity_stats
from tests import brute

SCHEMA = "eventId long, planeId long, x double, y double, z double, timestamp long, velocity double"

# Made-up reports: few planes, few seconds (negative times included), coarse
# coordinates so that equal distances and exact copies are common.
coordinate = st.integers(-4, 4).map(lambda v: v / 2)
report = st.tuples(st.integers(1, 4), coordinate, coordinate, coordinate,
                   st.integers(-2500, 2500), st.integers(0, 900).map(float))
reports = st.lists(report, min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


@SETTINGS
@given(rows=reports)
def test_statistics_keep_rows_and_bound_the_velocity(spark, rows):
    out = with_velocity_stats(_frame(spark, rows)).collect()
    assert len(out) == len(rows)
    want = brute.velocity_stats([dict(zip(["planeId", "x", "y", "z", "timestamp", "velocity"], r)) for r in rows])
    for r in out:
        avg, top, low = want[(r.planeId, r.timestamp // 1000)]
        assert (r.maxVelocity, r.minVelocity) == (top, low)
        assert abs(r.avgVelocity - avg) <= 1e-9 * max(1.0, abs(avg))
        assert r.minVelocity <= r.velocity <= r.maxVelocity


@SETTINGS
@given(rows=reports, grid=st.booleans())
def test_neighbours_match_brute_force(spark, rows, grid):
    df = _frame(spark, rows)
    got = {r.eventId: [(p.distance, p.planeId) for p in r.nearestPlanes]
           for r in with_nearest(df, brute_limit=2 if grid else 512).collect()}
    dicts = [dict(zip(["planeId", "x", "y", "z", "timestamp"], r)) for r in rows]
    want = dict(enumerate(brute.nearest(dicts)))
    assert Counter(len(v) for v in got.values()) == Counter(len(v) for v in want.values())
    assert got == want
