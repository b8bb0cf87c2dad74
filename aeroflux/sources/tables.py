"""Stored tables of the feed, read from one root folder of Parquet files.

``plane_reports`` holds decoded position reports with their queue position
(``kafka_partition``, ``kafka_offset``) and arrival time; ``report_messages``
and ``stage_messages`` hold raw queue records; ``address_slots`` is the
country table of the address lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the scan prunes columns and pushes filters.

    With ``spread``, a table stored in fewer file splits than the session has
    cores (a small table in one row group) is dealt round-robin over that many
    tasks, so heavy per-row work after the scan (JSON decoding) uses every
    core.  Tables with enough splits are left as they are.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread:
        wanted = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < wanted:
            df = df.repartition(wanted)
    return df


def plane_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plane_reports")


def crowded_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crowded_reports")


def report_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_messages", spread=True)


def stage_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_messages", spread=True)


def address_slots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "address_slots")
