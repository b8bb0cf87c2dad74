"""A stored archive of enriched reports that takes in one load of arrivals after the other.

A late report changes the velocity statistics and the nearest planes of its whole second.  So a load
enriches again the seconds that it touches, with the reports stored for them, and writes those
seconds as one revision.  A second is in force as its newest revision holds it; all other seconds stay
as they are.  A load reads only what earlier loads wrote, so one that failed halfway, or ran before, can
run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.functions.time import DAY_MS, SECOND_MS, floor_div, time_bucket
from aeroflux.operators.neighbours import with_stats_and_nearest
from aeroflux.schemas import REPORT_FIELDS
from aeroflux.sources.revisions import write_revision
from aeroflux.sources.sinks import read_if_exists

DAY_S = DAY_MS // SECOND_MS
# A load that touches more days than this reads the buckets of the whole archive.
LISTED_DAYS = 200
# Up to so many seconds of a load are sent to all tasks, so that only stored reports of these seconds move.
SENT_SECONDS = 1 << 20


def read_archive(spark: SparkSession, path: str, before: int | None = None,
                 within: Column | None = None, seconds: DataFrame | None = None) -> DataFrame | None:
    """The rows in force, at the end or before one load, with ``revised``, the load that last changed
    their second; None if there is no archive yet.  ``within`` is a condition on ``bucket``,
    ``seconds`` lists the buckets to read."""
    rows = read_if_exists(spark, path)
    if rows is None:
        return None
    if before is not None:
        rows = rows.filter(F.col("revision") < before)
    if within is not None:
        rows = rows.filter(within)
    if seconds is not None:
        rows = rows.join(seconds, "bucket", "left_semi")
    rows = rows.withColumn("revised", F.col("revision").cast("long")).drop("revision")
    newest = rows.groupBy("bucket").agg(F.max("revised").alias("revised"))
    return rows.join(newest, ["bucket", "revised"])


def _days_of(seconds: DataFrame) -> tuple[Column | None, bool]:
    """A condition that all ``seconds`` meet and that files sorted by ``bucket`` can be skipped by, and whether
    the seconds are few enough to be sent to all tasks."""
    days = (seconds.groupBy(floor_div("bucket", DAY_S).alias("day")).agg(F.count(F.lit(1)).alias("seconds"))
            .limit(LISTED_DAYS + 1).collect())
    if len(days) > LISTED_DAYS:
        return None, False
    within = reduce(lambda a, b: a | b, [F.col("bucket").between(d["day"] * DAY_S, (d["day"] + 1) * DAY_S - 1)
                                         for d in days], F.lit(False))
    return within, sum(d["seconds"] for d in days) <= SENT_SECONDS


def add_load(reports: DataFrame, path: str, load: int, keys: list[str]) -> None:
    """Take the valid ``reports`` that arrived in ``load`` into the archive at ``path``.

    Loads are numbered in the order of their arrival.  The archive keeps ``keys``, the fields of a report,
    its statistics and nearest planes, its ``bucket`` and the ``load`` that it came with.
    """
    columns = [*keys, *REPORT_FIELDS, "bucket", "load"]
    rows = reports.withColumn("bucket", time_bucket()).withColumn("load", F.lit(load).cast("long")).select(*columns)
    touched = rows.select("bucket").distinct()
    within, few = _days_of(touched)
    stored = read_archive(reports.sparkSession, path, load, within, F.broadcast(touched) if few else touched)
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns))
    # Statistics, neighbours and the join back each read the rows.
    enriched = with_stats_and_nearest(rows.checkpoint())
    # The search leaves the rows of a second together, so they are written from where they are.
    write_revision(enriched.sortWithinPartitions("bucket"), path, load)
