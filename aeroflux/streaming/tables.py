"""Streams that keep a table from one micro-batch to the next.

* ``latest_positions_stream`` keeps the latest position of each plane.
* ``nearest_seconds_stream`` keeps the reports of open seconds, and searches each second once, whole.
* ``tracked_address_stream`` keeps the queue positions that each batch of step three consumed.
* ``lost_contact_stream`` keeps when each plane was last heard, and records every long silence.

What a batch writes depends only on its records and on the tables as they were before it, and it
replaces what an earlier attempt at the same batch wrote.  So stops, restarts and repeated
batches change no result.  The tables of a stream belong to its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aeroflux.functions.time import SECOND_MS, time_bucket
from aeroflux.operators.contact import SILENT_AFTER, heard_spans, is_sign_of_life, silences
from aeroflux.operators.neighbours import with_nearest
from aeroflux.plans.steps import address_step, decoded_once, encode_step_output
from aeroflux.schemas import TOPIC_NEIGHBOURS, TOPIC_REPORTS, TOPIC_VELOCITIES
from aeroflux.sources.messages import RECORD_KEYS, decode_records, split_reports, split_velocity_records
from aeroflux.sources.revisions import read_revisions, write_revision
from aeroflux.sources.sinks import read_if_exists
from aeroflux.sources.snapshots import newest_batch, read_snapshot, write_snapshot
from aeroflux.sources.transport import Topics, read_topic, write_records

LATE_AFTER_MS = 60_000
# The order in which reports of a plane replace each other, and what else is kept of them.
NEWER = ["timestamp", "ingest_ts", "kafka_partition", "kafka_offset", "topic"]
POSITION = ["planeId", "timestamp", "x", "y", "z", "velocity", "topic", "kafka_partition", "kafka_offset", "ingest_ts"]


def _start(records: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    def run(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            each(batch, number)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


# ---------------------------------------------------------------- latest positions


def newest_positions(reports: DataFrame) -> DataFrame:
    """The report of each plane with the greatest time; equal times go to the later arrival, then position."""
    rest = [c for c in POSITION if c not in ("planeId", *NEWER)]
    return reports.groupBy("planeId").agg(F.max(F.struct(*NEWER, *rest)).alias("_best")).select(
        *[F.col(c if c == "planeId" else f"_best.{c}").alias(c) for c in POSITION])


def latest_positions_stream(spark: SparkSession, topics: Topics, checkpoint: str, table: str, rejects: str,
                            group: str = "latest-positions", source_topic: str = TOPIC_REPORTS,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each plane's latest position at ``table`` (see ``read_snapshot``).

    The greatest event time wins, whatever the order of arrival.  Records that do not bind, and reports
    dated after their arrival, which would hide all later ones, go to ``rejects``.  ``group`` begins
    the name of the consumer group.
    """
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger, group_prefix=group)

    def update(batch: DataFrame, number: int) -> None:
        keep = ["topic", "kafka_partition", "kafka_offset", "ingest_ts"]
        named = batch.withColumnsRenamed({"partition": "kafka_partition", "offset": "kafka_offset"})
        valid, refused = split_reports(named.withColumn("ingest_ts", F.col("timestamp")), keep, max_ahead_ms=0)
        reports = valid.select(*POSITION)
        stored = read_snapshot(spark, table, before=number)
        if stored is not None:
            reports = reports.unionByName(stored)
        write_snapshot(newest_positions(reports), table, number)
        refused.write.mode("overwrite").parquet(f"{rejects}/batch-{number}")

    return _start(records, update, checkpoint, trigger)


# ---------------------------------------------------------------- whole seconds of neighbours


def nearest_seconds_stream(spark: SparkSession, topics: Topics, checkpoint: str, state: str, late: str,
                           source_topic: str = TOPIC_VELOCITIES, sink_topic: str = TOPIC_NEIGHBOURS,
                           rejects: str | None = None, late_after_ms: int = LATE_AFTER_MS, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Step two over whole seconds: each second's reports are gathered over micro-batches, searched once
    and written to ``sink_topic`` when the second closes.

    The clock is the arrival of records, so a report dated in the future closes nothing.  A second closes
    when any further report of it would be late, that is, arrive more than ``late_after_ms`` after its
    time; late records go to the table ``late``.  Reports of open seconds are kept at ``state``.
    When a stream has ended for good, ``close_open_seconds`` writes what is left.
    """
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)

    def gather(batch: DataFrame, number: int) -> None:
        arrived = batch.withColumn("_arrival_ms", F.unix_millis("timestamp"))
        valid, refused = split_velocity_records(arrived, [*RECORD_KEYS, "_arrival_ms"])
        overdue = F.col("timestamp") < F.col("_arrival_ms") - late_after_ms
        valid.filter(overdue).drop("_arrival_ms").write.mode("overwrite").parquet(f"{late}/batch-{number}")
        if rejects:
            refused.drop("_arrival_ms").write.mode("overwrite").parquet(f"{rejects}/batch-{number}")
        rows = valid.filter(~overdue).drop("_arrival_ms")
        clock = arrived.agg(F.max("_arrival_ms").alias("clock"))
        stored = read_snapshot(spark, state, before=number)
        if stored is not None:
            clock = clock.unionByName(stored.select("clock").distinct())
            rows = rows.unionByName(stored.filter(F.col("planeId").isNotNull()).drop("clock"))
        now = clock.agg(F.max("clock")).first()[0]
        closes = F.lit(False) if now is None else time_bucket("timestamp", SECOND_MS) < (now - late_after_ms) // SECOND_MS
        # The clock is kept with the rows, and by a row of its own when all seconds are closed.
        alone = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
        write_snapshot(rows.filter(~closes).unionByName(alone).withColumn("clock", F.lit(now).cast("long")), state, number)
        write_records(encode_step_output(with_nearest(decoded_once(rows.filter(closes)))), topics, sink_topic, f"batch-{number}")

    return _start(records, gather, checkpoint, trigger)


def close_open_seconds(spark: SparkSession, topics: Topics, state: str, sink_topic: str = TOPIC_NEIGHBOURS) -> None:
    """Search and write the seconds that an ended stream left open.  A second call finds none."""
    number = newest_batch(spark, state)
    if number is None:
        return
    stored = read_snapshot(spark, state)
    rows = stored.filter(F.col("planeId").isNotNull()).drop("clock")
    if rows.isEmpty():
        return
    write_records(encode_step_output(with_nearest(rows)), topics, sink_topic, f"end-{number}")
    clock = stored.agg(F.max("clock")).first()[0]
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
    write_snapshot(spark.range(1).select(*nulls, F.lit(clock).cast("long").alias("clock")), state, number)


# ---------------------------------------------------------------- consumed positions


def tracked_address_stream(spark: SparkSession, topics: Topics, checkpoint: str, output: str, positions: str,
                           resolver_factory: Callable[[], object], source_topic: str = TOPIC_NEIGHBOURS,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Step three with a record of what it consumed.

    Once the output of a batch is stored, ``positions`` gets a row for each queue partition that it read
    from: ``from_offset``, ``until_offset`` (not itself included) and the number of distinct offsets.
    Each range begins where the one before it ended, so offsets that the queue never had leave no gap.
    Records below the recorded positions were consumed by an earlier batch and are passed over.
    """
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)

    def consume(batch: DataFrame, number: int) -> None:
        reached = consumed_until(spark, positions, before=number)
        fresh = batch
        if reached is not None:
            fresh = batch.join(F.broadcast(reached), "partition", "left").filter(
                F.coalesce(F.col("offset") >= F.col("reached"), F.lit(True))).drop("reached")
        rows, _ = address_step(fresh, resolver_factory)
        rows.write.mode("overwrite").parquet(f"{output}/batch-{number}")
        read = fresh.groupBy("partition").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                                              F.count_distinct("offset").alias("records"))
        if reached is not None:
            read = read.join(reached, "partition", "left").withColumn(
                "from_offset", F.coalesce("reached", "from_offset")).drop("reached")
        read.write.mode("overwrite").parquet(f"{positions}/batch={number}")

    return _start(records, consume, checkpoint, trigger)


def consumed_positions(spark: SparkSession, positions: str) -> DataFrame:
    """What each batch consumed: batch, partition, from_offset, until_offset and records."""
    return spark.read.parquet(positions).select(
        F.col("batch").cast("long").alias("batch"), "partition", "from_offset", "until_offset", "records")


def consumed_until(spark: SparkSession, positions: str, before: int | None = None) -> DataFrame | None:
    """For each queue partition, the offset that comes next (``reached``): one row a partition."""
    recorded = read_if_exists(spark, positions)
    if recorded is None:
        return None
    earlier = F.lit(True) if before is None else F.col("batch") < before
    return recorded.filter(earlier).groupBy("partition").agg(F.max("until_offset").alias("reached"))


# ---------------------------------------------------------------- lost contact

SENT = T.StructType([T.StructField("planeId", T.LongType()), T.StructField("timestamp", T.LongType())])
SILENCE = "planeId long, last_heard timestamp, heard_again timestamp"


def lost_contact_stream(spark: SparkSession, topics: Topics, checkpoint: str, state: str, table: str,
                        source_topic: str = TOPIC_REPORTS, silent_after: int = SILENT_AFTER, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record each silence of more than ``silent_after`` seconds at ``table`` while it lasts.

    The clock is the arrival of records, whatever they hold, and they are read in order of arrival.  Each
    batch writes one revision: planes that fell silent, without ``heard_again``, are its alarms, and each is
    raised once; silences that ended come with it.  ``recorded_silences`` reads the table.  ``state`` keeps
    the last sign of life of each plane, and the clock as a row without a plane.
    """
    records = read_topic(spark, topics, source_topic, "earliest", max_files_per_trigger)
    silent = silent_after * 1_000_000

    def listen(batch: DataFrame, number: int) -> None:
        arrived = batch.withColumn("heard", F.col("timestamp"))
        sent = decode_records(arrived, SENT, ["heard"])
        spans = heard_spans(sent.filter(F.col("planeId").isNotNull() & is_sign_of_life("timestamp", "heard")), silent_after)
        stored = read_snapshot(spark, state, before=number)
        if stored is None:
            stored = spark.createDataFrame([], "planeId long, heard timestamp")
        known = stored.filter(F.col("planeId").isNotNull())
        clock = stored.filter(F.col("planeId").isNull()).select("heard")
        # As microseconds, so that no time zone comes in between.
        then = clock.agg(F.max(F.unix_micros("heard"))).first()[0]
        now = clock.unionByName(arrived.select("heard")).agg(F.max(F.unix_micros("heard"))).first()[0]
        if now is None:
            return
        found = silences(spans, known, silent_after).persist()
        try:
            last = found.filter(F.col("heard_again").isNull())
            since = F.unix_micros("last_heard")
            raised = F.lit(False) if then is None else F.col("is_known") & (since < then - silent)
            fell_silent = last.filter((since < now - silent) & ~raised)
            ended = found.filter(F.col("heard_again").isNotNull())
            write_revision(fell_silent.unionByName(ended).drop("is_known"), table, number)
            at = spark.range(1).select(F.lit(None).cast("long").alias("planeId"), F.timestamp_micros(F.lit(now)).alias("heard"))
            write_snapshot(last.select("planeId", F.col("last_heard").alias("heard")).unionByName(at), state, number)
        finally:
            found.unpersist()

    return _start(records, listen, checkpoint, trigger)


def recorded_silences(spark: SparkSession, table: str) -> DataFrame:
    """Each silence once: planeId, last_heard and heard_again, which is null while it lasts."""
    rows = read_revisions(spark, table, ["planeId", "last_heard"])
    return spark.createDataFrame([], SILENCE) if rows is None else rows.select("planeId", "last_heard", "heard_again")
