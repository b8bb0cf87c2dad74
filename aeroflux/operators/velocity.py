"""Step one: velocity statistics of each plane within a time bucket.

The statistics are mean (sum over count, repeats counted, no time weighting),
maximum and minimum of ``velocity`` over all rows with the same ``planeId`` in
the same epoch-aligned bucket.  Every row keeps its fields and gains the three
statistics of its group.

The group statistics are computed with ``groupBy`` and joined back, not with
a window function: the aggregate is combined map-side before its shuffle.  The
rows of one plane and bucket still meet in one task of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.functions.time import SECOND_MS, time_bucket

STATISTICS = ["avgVelocity", "maxVelocity", "minVelocity"]


def _group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reports"),
        # Rounding can put a mean a hair outside the values it is the mean of.
        F.least(F.greatest(F.avg("velocity"), F.min("velocity")), F.max("velocity")).alias("avgVelocity"),
        F.max("velocity").alias("maxVelocity"),
        F.min("velocity").alias("minVelocity"))


def velocity_summary(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """One row per (bucket, planeId): reports, avgVelocity, maxVelocity, minVelocity."""
    keyed = reports.select(time_bucket("timestamp", width_ms).alias("bucket"), "planeId", "velocity")
    return _group_stats(keyed, ["bucket", "planeId"])


def with_velocity_stats(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """Append avgVelocity, maxVelocity, minVelocity of each row's (planeId, bucket) group."""
    keyed = reports.withColumn("_bucket", time_bucket("timestamp", width_ms))
    stats = _group_stats(keyed.select("_bucket", "planeId", "velocity"), ["_bucket", "planeId"])
    return keyed.join(stats.drop("reports"), ["_bucket", "planeId"], "inner").select(
        *reports.columns, *STATISTICS)
