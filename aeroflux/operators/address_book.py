"""A stored book of addresses, so that no known coordinate is looked up again.

The book is a table of lookups, one folder for each run that made any.  A run requests
only the distinct coordinates that no earlier run got an address for, dealt evenly
over the tasks, with one resolver and its open connection in each.  Requests that fail are tried
again, and what still has no address is stored as such, counted, and requested anew by the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.operators.lookup import Retrying, with_address
from aeroflux.sources.sinks import read_if_exists

COORDINATE = ["x", "y"]


def known_addresses(spark: SparkSession, path: str) -> DataFrame | None:
    """The coordinates of the book at ``path`` that have an address; None if there is no book yet."""
    lookups = read_if_exists(spark, path)
    return lookups and lookups.filter(F.col("address").isNotNull()).select(*COORDINATE, "address")


def failed_lookups(spark: SparkSession, path: str) -> DataFrame:
    """For each run that made requests: coordinates looked up, and those left without an address."""
    return spark.read.parquet(path).groupBy("run").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("address").isNull()).alias("failed"))


def update_address_book(reports: DataFrame, path: str, resolver_factory: Callable[[], object],
                        attempts: int = 3, pause_s: float = 0.2) -> DataFrame:
    """Look up what the book at ``path`` lacks, and return each coordinate of ``reports`` with its
    address (null without an answer) and number of reports.

    The book may have one writer at a time.
    """
    spark = reports.sparkSession
    # Adding zero turns -0.0, which equals 0.0, into 0.0.
    places = reports.select(*[(F.col(c) + 0.0).alias(c) for c in COORDINATE]).groupBy(*COORDINATE).agg(
        F.count(F.lit(1)).alias("reports"))
    known = known_addresses(spark, path)
    unknown = places if known is None else places.join(known, COORDINATE, "left_anti")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # By number of tasks, not of bytes: the time goes into waiting for the service.
    wanted = unknown.select(*COORDINATE).repartition(tasks, *COORDINATE)
    looked_up = with_address(wanted, lambda: Retrying(resolver_factory(), attempts, pause_s))
    looked_up.write.parquet(f"{path}/run={uuid.uuid4().hex}")
    return places.join(known_addresses(spark, path), COORDINATE, "left").select(*COORDINATE, "address", "reports")
