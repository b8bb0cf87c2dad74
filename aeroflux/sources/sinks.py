"""Writing results: tables, day-partitioned archives, and merges by record key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for; other partitions stay untouched.

    Rows are rebalanced by the partition columns first: each partition value
    lands in few files, and adaptive execution splits a value too large for
    one task (a busy day) into several.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def merge_new_records(incoming: DataFrame, path: str, keys: list[str],
                      position: str | None = None, spans: DataFrame | None = None) -> None:
    """Append to the table at ``path`` only rows whose key it does not hold yet.

    Rows with equal keys are copies of one record, so one of each is kept, and
    replaying the same input adds nothing.  The merge assumes it is the only
    writer of the table while it runs.

    With ``position`` (a key column that grows within each group of the other
    keys, like a queue offset within its partition), the table is stored
    partitioned by the other keys and only the stored rows inside the
    incoming position range of each group are compared: the range becomes a
    partition filter plus a pushed-down Parquet filter, so a merge reads the
    history a replay can collide with, not the whole table.  ``spans`` may
    give any frame whose key ranges cover the incoming rows (the raw records
    before decoding, say), which is cheaper to summarise.
    """
    spark = incoming.sparkSession
    fresh = incoming.dropDuplicates(keys)
    groups = [k for k in keys if k != position]
    stored = read_if_exists(spark, path)
    if stored is not None:
        existing = stored.select(*keys)
        if position:
            existing = existing.filter(_ranges(incoming if spans is None else spans, groups, position))
        fresh = fresh.join(existing, keys, "left_anti")
    if position:
        # Rebalance clusters rows by partition value for few files per folder,
        # and lets adaptive execution split a flooded queue partition.
        fresh.hint("rebalance", *groups).write.mode("append").partitionBy(*groups).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def _ranges(fresh: DataFrame, groups: list[str], position: str):
    """A filter on stored rows: inside the incoming [min, max] position of their group.

    One row per group (a queue partition) reaches the driver; the number of
    groups is the number of queue partitions, not of records.  Without any
    incoming row nothing can collide, and the filter is false.
    """
    spans = fresh.groupBy(*groups).agg(F.min(position).alias("_lo"), F.max(position).alias("_hi")).collect()
    cond = F.lit(False)
    for span in spans:
        match = F.lit(True)
        for g in groups:
            match = match & (F.col(g) == F.lit(span[g]))
        cond = cond | (match & F.col(position).between(F.lit(span["_lo"]), F.lit(span["_hi"])))
    return cond
