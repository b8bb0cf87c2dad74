"""Stored tables whose rows are replaced by key, one revision at a time.

Each revision is a folder of its own that holds only the rows that changed.  A row
replaces the one of the same key in any earlier revision, so a correction costs as much as
what it corrects, a reader never meets a half-replaced table, and writing a revision
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflux.sources.sinks import read_if_exists


def write_revision(rows: DataFrame, path: str, revision: int) -> None:
    """Store ``rows`` as one revision of the table at ``path``, instead of what it held."""
    rows.write.mode("overwrite").parquet(f"{path}/revision={revision}")


def read_revisions(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """The rows in force, at the end or before one revision; None if there is no table yet.

    Only rows that came after the first revision are ranked; the others are looked up among them.
    """
    rows = read_if_exists(spark, path)
    if rows is None:
        return None
    if before is not None:
        rows = rows.filter(F.col("revision") < before)
    newest = Window.partitionBy(*keys).orderBy(F.col("revision").desc())
    changed = (rows.filter(F.col("revision") > 0).withColumn("_rank", F.row_number().over(newest))
               .filter(F.col("_rank") == 1).drop("_rank"))
    first = rows.filter(F.col("revision") == 0).join(changed.select(*keys), keys, "left_anti")
    return first.unionByName(changed).drop("revision")
