"""A small table that a stream replaces as a whole after each micro-batch.

The newest ``KEPT`` snapshots stay, each in a slot that a later one takes over.  A snapshot counts
only once its slot is marked complete, so a writer that is broken off leaves the one before it in force,
and a batch that runs again finds the state that it started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.sources.sinks import read_if_exists

KEPT = 8


def write_snapshot(rows: DataFrame, path: str, batch: int) -> None:
    """Make ``rows`` the content of the table at ``path`` after ``batch``."""
    slot = batch % KEPT
    rows.write.mode("overwrite").parquet(f"{path}/rows-{slot}")
    rows.sparkSession.range(batch, batch + 1, 1, 1).write.mode("overwrite").parquet(f"{path}/complete/slot={slot}")


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch whose snapshot is complete, or the last one before a batch; None if there is none."""
    complete = read_if_exists(spark, f"{path}/complete")
    if complete is None:
        return None
    earlier = F.lit(True) if before is None else F.col("id") < before
    return complete.filter(earlier).agg(F.max("id")).first()[0]


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table at ``path``, as it is now or as it was before a batch."""
    batch = newest_batch(spark, path, before)
    return None if batch is None else spark.read.parquet(f"{path}/rows-{batch % KEPT}")
