"""Silences: stretches of time in which nothing was heard of a plane.

A sign of life is the arrival of a report that was sent shortly before.  A plane is silent from its
last sign of life on, once ``SILENT_AFTER`` seconds have passed without another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.functions.time import floor_div

SILENT_AFTER = 600
FRESH_MS = 60_000


def is_sign_of_life(sent_ms: str, arrived: str, fresh_ms: int = FRESH_MS) -> Column:
    """Was the report sent at most ``fresh_ms`` before it arrived, and not after?  False for a null time."""
    arrived_ms = F.unix_millis(arrived)
    return F.coalesce(F.col(sent_ms).between(arrived_ms - fresh_ms, arrived_ms), F.lit(False))


def heard_spans(signs: DataFrame, silent_after: int = SILENT_AFTER) -> DataFrame:
    """First and last sign of life (``planeId``, ``heard``) in each stretch of ``silent_after`` seconds.

    No silence fits into one stretch, so the rest can go, and a plane that floods the feed is a few rows.
    """
    timed = signs.select("planeId", "heard", F.unix_micros("heard").alias("_at"))
    return timed.groupBy("planeId", floor_div("_at", silent_after * 1_000_000).alias("_stretch")).agg(
        F.min("heard").alias("first"), F.max("heard").alias("last")).drop("_stretch")


def silences(spans: DataFrame, known: DataFrame, silent_after: int = SILENT_AFTER) -> DataFrame:
    """``last_heard`` and ``heard_again`` of each pause longer than ``silent_after`` seconds, and a row
    without ``heard_again`` for the last sign of life of each plane.

    ``known`` holds the last sign of life (``planeId``, ``heard``) of planes met before.  What arrived
    before it has been judged already and is passed over.  ``is_known`` tells whether ``last_heard`` is that sign.
    """
    before = known.select("planeId", F.col("heard").alias("first"), F.col("heard").alias("last"),
                          F.col("heard").alias("_known"))
    plane = Window.partitionBy("planeId")
    merged = spans.unionByName(before, allowMissingColumns=True).withColumn("_known", F.max("_known").over(plane))
    later = merged.filter(F.col("_known").isNull() | (F.col("last") >= F.col("_known"))).withColumn(
        "first", F.greatest("first", "_known"))
    paused = later.withColumn("heard_again", F.lead("first").over(plane.orderBy("last", "first")))
    pause = F.unix_micros("heard_again") - F.unix_micros("last")
    return paused.filter(F.col("heard_again").isNull() | (pause > silent_after * 1_000_000)).select(
        "planeId", F.col("last").alias("last_heard"), "heard_again", F.col("last").eqNullSafe(F.col("_known")).alias("is_known"))
