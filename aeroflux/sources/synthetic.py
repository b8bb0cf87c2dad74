"""Made-up position reports for load tests and demonstrations.

Rows are derived from their row number on the executors with a seeded hash,
so a table of any size is generated in parallel and the same seed always
gives the same rows.  Plane ids run over ``planes`` values, coordinates lie
in [0, 1), velocities are whole numbers from 0 to 899, and event times step
by ``step_ms`` from ``start_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNIT = float(2 ** 63)


def _uniform(seed: int, salt: str, row: Column) -> Column:
    """A seeded draw in [0, 1) from the row number."""
    bits = F.xxhash64(row, F.lit(seed), F.lit(salt))
    return F.pmod(bits, F.lit(2 ** 63 - 1).cast("long")).cast("double") / F.lit(_UNIT)


def report_columns(row: Column, planes: int, seed: int) -> list[Column]:
    """planeId, x, y, z and velocity of the report numbered ``row``."""
    return [
        F.pmod(F.xxhash64(row, F.lit(seed), F.lit("plane")), F.lit(planes)).cast("long").alias("planeId"),
        _uniform(seed, "x", row).alias("x"),
        _uniform(seed, "y", row).alias("y"),
        _uniform(seed, "z", row).alias("z"),
        F.floor(_uniform(seed, "velocity", row) * 900).cast("double").alias("velocity"),
    ]


def synthetic_reports(spark: SparkSession, rows: int, planes: int = 10, start_ms: int = 1_704_067_200_000,
                      step_ms: int = 10, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` made-up reports with the report fields and an ``eventId``."""
    ids = spark.range(0, rows, numPartitions=partitions)
    row = F.col("id")
    cols = report_columns(row, planes, seed)
    timestamp = (F.lit(start_ms) + row * F.lit(step_ms)).cast("long").alias("timestamp")
    return ids.select(row.alias("eventId"), *cols[:4], timestamp, cols[4])


def synthetic_stream(spark: SparkSession, rows_per_second: int, planes: int = 10, seed: int = 0) -> DataFrame:
    """An unbounded stream of made-up reports, timed by the rate source's clock."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    cols = report_columns(F.col("value"), planes, seed)
    return rate.select(F.col("value").alias("eventId"), *cols[:4],
                       F.unix_millis(F.col("timestamp")).alias("timestamp"), cols[4])
