"""Each plane's itinerary: the addresses it passed through, in order.

A *stay* is a longest run of one plane's reports with one address.  Reports are dealt over
tasks in ranges of plane and time, so a plane that sends a large part of all reports
spans many tasks.  Each task finds the runs in its range.  From the number of runs of each
plane in each range follows how the runs are numbered, and a run that continues the one at
the end of the range before it gets the same number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.session import work_folder

_RUNS = "planeId long, range int, run long, address string, first_ts long, last_ts long, reports long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs in an ordered range of reports, numbered from 0 for each plane.  A run that
    goes on in the next batch is reported once for each batch, under one number."""
    own, plane, address, run = TaskContext.get().partitionId(), None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        planes, times = (batch.column(c).to_numpy() for c in ("planeId", "timestamp"))
        addresses = batch.column("address").dictionary_encode()
        codes = pc.fill_null(addresses.indices, -1).to_numpy()
        new_plane, moved = np.diff(planes) != 0, np.diff(codes) != 0
        starts = np.r_[0, np.flatnonzero(new_plane | moved) + 1]
        ends = np.r_[starts[1:], len(planes)]
        first = addresses[0].as_py()
        if planes[0] != plane:
            run = 0
        elif first != address:
            run += 1
        # Numbers grow by one from run to run and begin anew with each plane.
        place = np.arange(len(starts))
        begins = np.r_[True, planes[starts[1:]] != planes[starts[:-1]]]
        numbers = place - np.maximum.accumulate(np.where(begins, place, 0))
        numbers[planes[starts] == planes[0]] += run
        yield pa.RecordBatch.from_arrays(
            [pa.array(planes[starts]), pa.array(np.full(len(starts), own, np.int32)), pa.array(numbers),
             addresses.take(pa.array(starts)).dictionary_decode(), pa.array(times[starts]), pa.array(times[ends - 1]),
             pa.array(ends - starts)],
            ["planeId", "range", "run", "address", "first_ts", "last_ts", "reports"])
        plane, address, run = planes[-1], addresses[-1].as_py(), int(numbers[-1])


def itineraries(reports: DataFrame, order: list[str]) -> DataFrame:
    """One row for each stay, numbered from 1: planeId, stay, address, first_ts, last_ts and reports.

    ``reports`` have planeId, timestamp and address; equal times are ordered by the columns ``order``.
    """
    spark = reports.sparkSession
    keys = ["planeId", "timestamp", *order]
    path = work_folder(spark, "stays")
    (reports.select(*keys, "address").repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(_runs, _RUNS).write.parquet(path))
    runs = spark.read.parquet(path)

    # At most one row for each plane and one more for each range.
    held = runs.groupBy("planeId", "range").agg(
        (F.max("run") + 1).alias("held"), F.min(F.struct("run", "address"))["address"].alias("first"),
        F.max(F.struct("run", "address"))["address"].alias("last"))
    by_range = Window.partitionBy("planeId").orderBy("range")
    goes_on = F.lag("range").over(by_range).isNotNull() & F.col("first").eqNullSafe(F.lag("last").over(by_range))
    numbered = held.withColumn("_shared", goes_on.cast("long")).select(
        "planeId", "range", (F.sum(F.col("held") - F.col("_shared")).over(by_range) - F.col("held")).alias("before"))
    stays = runs.join(numbered, ["planeId", "range"]).withColumn("stay", F.col("before") + F.col("run") + 1)
    return stays.groupBy("planeId", "stay").agg(
        F.max("address").alias("address"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("reports").alias("reports"))
