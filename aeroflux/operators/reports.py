"""Reports over position reports and queue records: feed health and traffic.

All are single aggregations with map-side combining; none builds pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.functions.time import HOUR_MS, SECOND_MS, bucket_start, time_bucket
from aeroflux.schemas import REPORT_FIELDS


def late_report_stats(reports: DataFrame) -> DataFrame:
    """Per event hour: reports, rows over 1 s and 60 s late, smallest and largest delay (ms)."""
    delay = F.unix_millis(F.col("ingest_ts")) - F.col("timestamp")
    keyed = reports.select(bucket_start("timestamp", HOUR_MS).alias("hour"), delay.alias("delay_ms"))
    return keyed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("delay_ms") > 1000, True)).alias("late_1s"),
        F.count(F.when(F.col("delay_ms") > 60000, True)).alias("late_60s"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"))


def plane_activity(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """Per plane: reports, first and last event time, distinct seconds, mean and top speed."""
    keyed = reports.select("planeId", "timestamp", "velocity",
                           time_bucket("timestamp", width_ms).alias("bucket"))
    return keyed.groupBy("planeId").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("bucket").alias("seconds"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"))


def bucket_traffic(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """Per bucket: reports and distinct planes."""
    keyed = reports.select(time_bucket("timestamp", width_ms).alias("bucket"), "planeId")
    return keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("reports"),
                                       F.count_distinct("planeId").alias("planes"))


def busiest_buckets(reports: DataFrame, top: int = 10, width_ms: int = SECOND_MS) -> DataFrame:
    """The ``top`` buckets with most reports (ties to the smaller bucket), ranked from 1.

    The sort-and-limit runs as a per-partition top-k and a merge of ``top`` rows.
    """
    ordered = bucket_traffic(reports, width_ms).orderBy(F.col("reports").desc(), F.col("bucket").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("bucket").asc()))
    return ordered.select(rank.cast("int").alias("rank"), "bucket", "reports", "planes")


def repeated_reports(reports: DataFrame) -> DataFrame:
    """(planeId, timestamp) pairs in more than one row: rows, distinct records, distinct payloads.

    Payload variants compare null with null and NaN with NaN, as grouping does.
    """
    keyed = reports.filter(F.col("timestamp").isNotNull())
    grouped = keyed.groupBy("planeId", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("kafka_partition", "kafka_offset")).alias("records"),
        F.count_distinct(F.struct("x", "y", "z", "velocity")).alias("variants"))
    return grouped.filter(F.col("rows") > 1)


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct payload: earliest arrival, its queue position, and the number of copies."""
    first = F.min(F.struct("ingest_ts", "kafka_partition", "kafka_offset")).alias("_first")
    grouped = reports.groupBy(*REPORT_FIELDS).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(*REPORT_FIELDS, F.col("_first.ingest_ts").alias("first_ingest"),
                          F.col("_first.kafka_partition").alias("kafka_partition"),
                          F.col("_first.kafka_offset").alias("kafka_offset"), "copies")


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, distinct offsets, offset range and offsets never seen."""
    grouped = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    return grouped.withColumn("missing", missing)


def lonely_per_hour(flagged: DataFrame) -> DataFrame:
    """Per event hour: reports and those with no other plane in their bucket."""
    keyed = flagged.select(bucket_start("timestamp", HOUR_MS).alias("hour"), "lonely")
    return keyed.groupBy("hour").agg(F.count(F.lit(1)).alias("reports"),
                                     F.count(F.when(F.col("lonely"), True)).alias("lonely"))


def country_counts_per_hour(addressed: DataFrame) -> DataFrame:
    """Per (event hour, address): reports; a null address is a group of its own."""
    keyed = addressed.select(bucket_start("timestamp", HOUR_MS).alias("hour"), "address")
    return keyed.groupBy("hour", "address").agg(F.count(F.lit(1)).alias("reports"))


def second_snapshots(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """One row per bucket: reports, distinct planes, and all its rows sorted by plane then time.

    A snapshot holds the whole bucket by definition; the rows are gathered after
    a map-side partial aggregation.
    """
    order_key = F.struct("planeId", "timestamp", "x", "y", "z", "velocity")
    keyed = reports.select(time_bucket("timestamp", width_ms).alias("bucket"), "planeId",
                           order_key.alias("_e"))
    grouped = keyed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("planeId").alias("planes"),
        F.array_sort(F.collect_list("_e")).alias("_events"))
    events = F.transform("_events", lambda e: F.struct(
        e["planeId"].alias("planeId"), e["x"].alias("x"), e["y"].alias("y"), e["z"].alias("z"),
        e["timestamp"].alias("timestamp"), e["velocity"].alias("velocity")))
    return grouped.select("bucket", "reports", "planes", events.alias("events"))
