"""Encounters: when two planes were close to each other, for how long, and how close.

Two planes meet in a second when a report of each, both in that second, are at most ``reach``
apart.  An encounter is a longest run of a pair's meetings without a pause of more than
``pause`` seconds.

Space is cut into cells a little wider than ``reach``, so that all points within reach of one lie in
its own cell or in one beside it.  Each point is sent to its cell and to half of those around it,
which brings every pair together once.  The work follows the number of points near each other,
not the square of those in a crowded second, and cells of one second spread over all tasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.functions.geometry import distance
from aeroflux.functions.time import floor_div
from aeroflux.operators.neighbours import distinct_points

REACH = 0.05
PAUSE_S = 3600
AXES = ["x", "y", "z"]
# Coordinates beyond this many cells share the outermost ones, where rounding could exceed a cell.
FARTHEST_CELL = 10.0 ** 12
# The own cell, and of each two opposite cells around it one.
HALF_AROUND = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]


def _cell(axis: str, reach: float) -> Column:
    # The margin covers the rounding of the division.
    place = F.col(axis) / F.lit(reach * 1.001)
    return F.floor(F.greatest(F.least(place, F.lit(FARTHEST_CELL)), F.lit(-FARTHEST_CELL)))


def meetings(reports: DataFrame, reach: float = REACH) -> DataFrame:
    """``plane_a`` < ``plane_b``, ``bucket`` and smallest ``distance`` for each second in which two planes met."""
    points = distinct_points(reports).drop("_mult").select("*", *[_cell(a, reach).alias(f"_{a}") for a in AXES])
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"d{a}") for a, s in zip(AXES, step)]) for step in HALF_AROUND])
    sent = points.select("*", F.explode(steps).alias("_step")).select(
        "_bucket", *[(F.col(f"_{a}") + F.col(f"_step.d{a}")).alias(f"_{a}") for a in AXES],
        F.col("planeId").alias("_plane"), *[F.col(a).alias(f"_from_{a}") for a in AXES],
        (F.col("_step") == F.struct(*[F.lit(0).alias(f"d{a}") for a in AXES])).alias("_own"))
    apart = distance(*[F.col(a) for a in AXES], *[F.col(f"_from_{a}") for a in AXES])
    pairs = sent.join(points, ["_bucket", *[f"_{a}" for a in AXES]]).filter(
        # Within a cell both points are sent to each other, so one order is enough.
        F.when(F.col("_own"), F.col("_plane") < F.col("planeId")).otherwise(F.col("_plane") != F.col("planeId"))
        & (apart <= F.lit(reach)))
    return pairs.groupBy(
        F.least("_plane", "planeId").alias("plane_a"), F.greatest("_plane", "planeId").alias("plane_b"),
        F.col("_bucket").alias("bucket")).agg(F.min(apart).alias("distance"))


def encounters(reports: DataFrame, reach: float = REACH, pause: int = PAUSE_S) -> DataFrame:
    """One row for each encounter: ``plane_a`` < ``plane_b``, ``first_bucket``, ``last_bucket``, the number of
    ``buckets`` in which they met, and ``min_distance``.

    Repeated reports change nothing.  Meetings within one stretch of ``pause`` seconds always belong together,
    so planes that fly side by side for years are one row for each stretch before the runs are found.
    """
    pair = ["plane_a", "plane_b"]
    stretches = meetings(reports, reach).groupBy(*pair, floor_div("bucket", pause).alias("_stretch")).agg(
        F.min("bucket").alias("_first"), F.max("bucket").alias("_last"), F.count(F.lit(1)).alias("_buckets"),
        F.min("distance").alias("_distance"))
    in_order = Window.partitionBy(*pair).orderBy("_stretch")
    begins = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > pause, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("long")).withColumn(
        "_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*pair, "_run").agg(
        F.min("_first").alias("first_bucket"), F.max("_last").alias("last_bucket"),
        F.sum("_buckets").alias("buckets"), F.min("_distance").alias("min_distance")).drop("_run")
