"""The enrichment steps as Structured Streaming queries.

Each query reads one topic, applies its step and writes the next topic, with
its own checkpoint folder: a restart resumes after the last completed
micro-batch (at-least-once; folder sinks overwrite per batch, so a replayed
batch does not add rows twice).

Steps one and two come in two modes:

* ``micro_batch`` groups within each micro-batch, through ``foreachBatch`` and
  the batch operators.  A second that spans two micro-batches gets two
  answers, one per batch; nothing is kept between batches.
* ``event_time`` (step one) groups by event-time second across batches with a
  watermark: each plane-second is emitted once, complete, when the watermark
  passes it, and rows arriving after that are dropped.

Step three handles each row on its own, so it runs as a plain streaming
projection on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroflux.functions.time import SECOND_MS
from aeroflux.operators.lookup import lookup_failures
from aeroflux.plans.steps import (
    address_step,
    encode_step_output,
    ingest_reports,
    nearest_step,
    velocity_step,
)
from aeroflux.schemas import REPORT_FIELDS, STAT_FIELDS, TOPIC_NEIGHBOURS, TOPIC_REPORTS, TOPIC_VELOCITIES
from aeroflux.sources.messages import RECORD_KEYS, split_reports
from aeroflux.sources.transport import Topics, read_topic, write_records

MODES = ("micro_batch", "event_time")
# A report further ahead of its arrival would move the watermark past all later ones.
MAX_AHEAD_MS = 3_600_000


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def _write_batch(rows: DataFrame, rejects: DataFrame | None, topics: Topics, topic: str,
                 batch_id: int, rejects_path: str | None) -> None:
    write_records(encode_step_output(rows), topics, topic, f"batch-{batch_id}")
    if rejects is not None and rejects_path:
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch-{batch_id}")


def _batch_step(step: Callable, topics: Topics, sink_topic: str, rejects_path: str | None,
                on_reject: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, rejects = step(batch, on_reject)
            _write_batch(rows, rejects, topics, sink_topic, batch_id, rejects_path)
        finally:
            batch.unpersist()
    return run


def velocity_stream(spark: SparkSession, topics: Topics, checkpoint: str, mode: str = "micro_batch",
                    source_topic: str = TOPIC_REPORTS, sink_topic: str = TOPIC_VELOCITIES,
                    rejects_path: str | None = None, on_reject: str = "route",
                    watermark: str = "1 second", width_ms: int = SECOND_MS,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None,
                    starting: str = "earliest") -> StreamingQuery:
    """Step one as a stream: velocity statistics per plane and second, written as JSON.

    In ``micro_batch`` mode rejected records go to ``rejects_path`` per batch.
    In ``event_time`` mode they are dropped (or stop the query with
    ``on_reject="fail"``), and so are reports more than ``MAX_AHEAD_MS`` ahead of their
    arrival; run ``rejects_stream`` with that limit beside it to keep them.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    records = read_topic(spark, topics, source_topic, starting, max_files_per_trigger,
                         start_marker=f"{checkpoint.rstrip('/')}-start")
    if mode == "micro_batch":
        writer = records.writeStream.foreachBatch(
            _batch_step(velocity_step, topics, sink_topic, rejects_path, on_reject))
        return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()

    valid, _ = split_reports(records, RECORD_KEYS, on_reject, MAX_AHEAD_MS)
    timed = valid.withColumn("_event_time", F.timestamp_millis("timestamp"))
    row = F.struct(*[F.col(c) for c in RECORD_KEYS + REPORT_FIELDS])
    groups = (timed.withWatermark("_event_time", watermark)
              .groupBy(F.window("_event_time", f"{width_ms} milliseconds"), "planeId")
              .agg(F.collect_list(row).alias("_rows"),
                   F.least(F.greatest(F.avg("velocity"), F.min("velocity")), F.max("velocity")).alias("avgVelocity"),
                   F.max("velocity").alias("maxVelocity"),
                   F.min("velocity").alias("minVelocity")))
    rows = groups.select(F.inline("_rows"), *STAT_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_records(encode_step_output(batch), topics, sink_topic, f"batch-{batch_id}")

    writer = rows.writeStream.outputMode("append").foreachBatch(write)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def rejects_stream(spark: SparkSession, topics: Topics, checkpoint: str, path: str,
                   source_topic: str = TOPIC_REPORTS, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, max_ahead_ms: int | None = None) -> StreamingQuery:
    """Raw position records that cannot bind, appended to a quarantine table as they arrive."""
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)
    _, rejects = split_reports(records, RECORD_KEYS, max_ahead_ms=max_ahead_ms)
    writer = (rejects.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start()


def nearest_stream(spark: SparkSession, topics: Topics, checkpoint: str,
                   source_topic: str = TOPIC_VELOCITIES, sink_topic: str = TOPIC_NEIGHBOURS,
                   rejects_path: str | None = None, on_reject: str = "route",
                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                   starting: str = "earliest") -> StreamingQuery:
    """Step two as a stream: the five nearest reports of other planes per second, per micro-batch."""
    records = read_topic(spark, topics, source_topic, starting, max_files_per_trigger,
                         start_marker=f"{checkpoint.rstrip('/')}-start")
    writer = records.writeStream.foreachBatch(
        _batch_step(nearest_step, topics, sink_topic, rejects_path, on_reject))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def address_stream(spark: SparkSession, topics: Topics, checkpoint: str, output: str,
                   resolver_factory: Callable[[], object], per_row: bool = False,
                   source_topic: str = TOPIC_NEIGHBOURS, metrics_path: str | None = None,
                   preview_rows: int = 0, preview_path: str | None = None, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, starting: str = "earliest") -> StreamingQuery:
    """Step three as a stream: an address for every row, written as a table per micro-batch.

    Every row is looked up, not only previewed ones.  Per batch, the lookups that
    failed are counted into ``metrics_path``; ``preview_rows`` > 0 prints that many
    rows of each batch, untruncated, and keeps them in ``preview_path`` when given.
    The default trigger fires every five seconds.
    """
    records = read_topic(spark, topics, source_topic, starting, max_files_per_trigger,
                         start_marker=f"{checkpoint.rstrip('/')}-start")
    rows, _ = address_step(records, resolver_factory, per_row)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{output}/batch-{batch_id}")
            if metrics_path:
                lookup_failures(batch).withColumn("batch_id", F.lit(batch_id)).write.mode(
                    "overwrite").parquet(f"{metrics_path}/batch-{batch_id}")
            if preview_rows:
                batch.show(preview_rows, truncate=False)
                if preview_path:
                    batch.limit(preview_rows).withColumn("batch_id", F.lit(batch_id)).write.mode(
                        "overwrite").parquet(f"{preview_path}/batch-{batch_id}")
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start()


def preview_stream(spark: SparkSession, topics: Topics, checkpoint: str,
                   resolver_factory: Callable[[], object], rows: int = 10,
                   source_topic: str = TOPIC_NEIGHBOURS, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Step three printed to the console: the first ``rows`` rows of every micro-batch, untruncated."""
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)
    enriched, _ = address_step(records, resolver_factory)
    writer = (enriched.writeStream.format("console").option("truncate", "false")
              .option("numRows", str(rows)).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start()


def pipeline_streams(spark: SparkSession, topics: Topics, checkpoints: str, output: str,
                     resolver_factory: Callable[[], object], trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """All three steps as three queries chained through topics, one checkpoint each."""
    return [
        velocity_stream(spark, topics, f"{checkpoints}/velocities", trigger=trigger,
                        max_files_per_trigger=max_files_per_trigger),
        nearest_stream(spark, topics, f"{checkpoints}/neighbours", trigger=trigger,
                       max_files_per_trigger=max_files_per_trigger),
        address_stream(spark, topics, f"{checkpoints}/addresses", output, resolver_factory,
                       trigger=trigger, max_files_per_trigger=max_files_per_trigger),
    ]


def ingest_stream(spark: SparkSession, topics: Topics, checkpoint: str, table: str, quarantine: str,
                  source_topic: str = TOPIC_REPORTS, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously merge raw position records into the reports and quarantine tables.

    Merging by (topic, partition, offset) makes a replayed micro-batch add nothing,
    so stops and restarts neither lose nor double a record.
    """
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ingest_reports(batch, table, quarantine)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
