"""Stored velocity statistics per plane and second, corrected when late reports arrive.

Statistics are published from the reports that came in time.  Each stored row keeps the number
and the sum of its velocities, so late reports are added to it without reading the reports
that it was made of.  A correction touches only the plane-seconds that late reports reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflux.functions.time import SECOND_MS, time_bucket
from aeroflux.sources.revisions import read_revisions, write_revision

KEYS = ["planeId", "bucket"]
LATE_AFTER_MS = 60_000


def is_late(arrival: str = "ingest_ts", limit_ms: int = LATE_AFTER_MS) -> Column:
    """Whether a report arrived more than ``limit_ms`` after its event time."""
    return F.col("timestamp") < F.unix_millis(arrival) - limit_ms


def _sums(reports: DataFrame) -> DataFrame:
    keyed = reports.select("planeId", time_bucket("timestamp", SECOND_MS).alias("bucket"), "velocity")
    return keyed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("velocity").alias("total"),
        F.max("velocity").alias("maxVelocity"), F.min("velocity").alias("minVelocity"))


def mean_velocity(side: str = "") -> Column:
    """The mean of a stored row, kept within its values, which rounding could leave."""
    total, reports, top, low = (F.col(side + c) for c in ("total", "reports", "maxVelocity", "minVelocity"))
    return F.least(F.greatest(total / reports, low), top)


def publish_statistics(reports: DataFrame, path: str) -> None:
    """Store the statistics of ``reports`` as a new table at ``path``."""
    write_revision(_sums(reports), path, 0)


def correct_statistics(late: DataFrame, path: str, revision: int = 1) -> DataFrame:
    """Add ``late`` reports to the table at ``path`` and return what changed.

    Corrections are numbered from 1 in the order of their arrival.  Running one again puts the same
    rows in the same place.  The result has one row for each plane-second with a late report; its
    published side is null if no report of it came in time.
    """
    spark = late.sparkSession
    before = read_revisions(spark, path, KEYS, before=revision)
    stored = before.select(*KEYS, *[F.col(c).alias(f"published_{c}")
                                    for c in ("reports", "total", "maxVelocity", "minVelocity")])
    met = _sums(late).join(stored, KEYS, "left")
    # greatest and least pass over nulls.
    write_revision(met.select(
        *KEYS, (F.col("reports") + F.coalesce("published_reports", F.lit(0))).alias("reports"),
        (F.col("total") + F.coalesce("published_total", F.lit(0.0))).alias("total"),
        F.greatest("maxVelocity", "published_maxVelocity").alias("maxVelocity"),
        F.least("minVelocity", "published_minVelocity").alias("minVelocity")), path, revision)
    corrected = spark.read.parquet(f"{path}/revision={revision}")
    return corrected.join(stored, KEYS, "left").select(
        *KEYS, (F.col("reports") - F.coalesce("published_reports", F.lit(0))).alias("late_reports"),
        F.when(F.col("published_reports").isNotNull(), mean_velocity("published_")).alias("published_avg"),
        F.col("published_maxVelocity").alias("published_max"), F.col("published_minVelocity").alias("published_min"),
        mean_velocity().alias("corrected_avg"), F.col("maxVelocity").alias("corrected_max"),
        F.col("minVelocity").alias("corrected_min"))
