"""Helpers that the text operators share: bounded Arrow batches and stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aeroflux.session import work_folder

BATCH_BYTES = 8 << 20


def bounded(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer
    single text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy()
        start, passed = 0, 0
        for end in range(1, batch.num_rows + 1) if sizes[-1] > limit else ():
            if sizes[end - 1] - passed >= limit:
                yield batch.slice(start, end - start)
                start, passed = end, sizes[end - 1]
        if start < batch.num_rows:
            yield batch.slice(start)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later stages then restart from files that every executor can reach, whatever
    executors are lost, and the work before them runs once.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def forget(known: dict, limit: int) -> None:
    """Drop the older half of a table of remembered results once it passes ``limit``."""
    if len(known) > limit:
        for key in list(islice(known, limit // 2)):
            del known[key]
