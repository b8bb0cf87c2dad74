"""Velocity quantiles of any stretch of time, from stored summaries of short windows.

The summary of a plane's minute is a quantile sketch.  Sketches merge into one of all their values,
so days, for one plane or all of them, are answered without the reports.  New reports add summaries of
their own, and no stored one is read or written again for them.

With ``SKETCH_SIZE`` the rank of an answer is off by about 0.3 %, and by none for as few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.functions.time import MINUTE_MS, bucket_start

DAY_MS = 86_400_000
SKETCH_SIZE = 1024
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def add_summaries(reports: DataFrame, path: str, load: str) -> None:
    """Store the summaries of ``reports`` at ``path``.  A load that is repeated replaces itself."""
    windows = reports.groupBy("planeId", bucket_start("timestamp", MINUTE_MS).alias("window"))
    windows.agg(F.expr(f"kll_sketch_agg_double(velocity, {SKETCH_SIZE})").alias("summary")).write.mode(
        "overwrite").parquet(f"{path}/load={load}")


def daily_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Reports and velocity quantiles per plane and UTC day, and per day for all planes (planeId null)."""
    stored = spark.read.parquet(path).select("planeId", "summary", bucket_start("window", DAY_MS).alias("day"))
    merged = stored.groupingSets([["day", "planeId"], ["day"]], "day", "planeId").agg(
        F.expr(f"kll_merge_agg_double(summary, {SKETCH_SIZE})").alias("_all"))
    ranks = ", ".join(f"{q}D" for q in QUANTILES.values())
    found = merged.select("planeId", "day", F.expr("kll_sketch_get_n_double(_all)").alias("reports"),
                          F.expr(f"kll_sketch_get_quantile_double(_all, array({ranks}))").alias("_found"))
    return found.select("planeId", "day", "reports", *[F.col("_found")[i].alias(name) for i, name in enumerate(QUANTILES)])
