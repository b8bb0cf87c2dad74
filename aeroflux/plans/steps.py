"""The three enrichment steps over queue records, and checks of the records.

Step one reads raw position records (topic ``plane_data``), step two the
velocity-enriched records (``plane_data_with_velocities``), step three the
neighbour-enriched records (``plane_data_with_addresses``).  Each step decodes
the JSON values with its fixed schema, sets aside records that cannot bind,
and adds its columns.  ``*_step`` functions take and return DataFrames and run
unchanged inside a streaming ``foreachBatch``; the ``(spark, root)`` jobs apply
them to stored record tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.functions.validity import all_present
from aeroflux.functions.wire import encode_value, neighbours_to_wire
from aeroflux.operators import reports as rep
from aeroflux.operators.field_profile import field_profile
from aeroflux.operators.lookup import slot_resolver_factory, with_address, with_country
from aeroflux.operators.neighbours import with_nearest, with_stats_and_nearest
from aeroflux.operators.repairs import replay_quarantine
from aeroflux.operators.stage_checks import neighbour_list_violations as list_violations
from aeroflux.operators.stage_checks import velocity_stats_consistency as consistency
from aeroflux.operators.velocity import with_velocity_stats
from aeroflux.schemas import BASE_FIELDS, STAT_FIELDS as STATS
from aeroflux.session import work_folder
from aeroflux.sources.messages import (
    RECORD_KEYS,
    decode_neighbour_records,
    decode_reports,
    neighbour_topic,
    split_neighbour_records,
    split_reports,
    split_velocity_records,
    velocity_topic,
)
from aeroflux.sources.sinks import merge_new_records, read_if_exists
from aeroflux.sources.tables import address_slots, report_messages, stage_messages

RECORD_ID = ["topic", "partition", "offset"]


# ---------------------------------------------------------------- the steps


def velocity_step(records: DataFrame, on_reject: str = "route",
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Step one: (rows with velocity statistics per plane and second, rejected records)."""
    valid, rejects = split_reports(records, keep or RECORD_KEYS, on_reject)
    return with_velocity_stats(decoded_once(valid)), rejects


def nearest_step(records: DataFrame, on_reject: str = "route",
                 keep: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Step two: (rows with the five nearest reports of other planes, rejected records)."""
    valid, rejects = split_velocity_records(records, keep or RECORD_KEYS, on_reject)
    return with_nearest(decoded_once(valid)), rejects


def address_step(records: DataFrame, resolver_factory: Callable[[], object], per_row: bool = False,
                 on_reject: str = "route",
                 keep: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Step three: (rows with an address from the resolver, rejected records)."""
    valid, rejects = split_neighbour_records(records, keep or RECORD_KEYS, on_reject)
    return with_address(valid, resolver_factory, per_row), rejects


def decoded_once(valid: DataFrame) -> DataFrame:
    """Decoded rows checkpointed to the session's checkpoint folder, when it has one.

    Statistics, the neighbour search and the join back each read the decoded
    rows; checkpointing them turns several JSON decodes of every record into one.
    """
    return valid.checkpoint(eager=True) if valid.sparkSession.sparkContext.getCheckpointDir() else valid


def all_steps(records: DataFrame, slots: DataFrame, on_reject: str = "route",
              keep: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Steps one to three in one plan, the address from the slot table."""
    valid, rejects = split_reports(records, keep or RECORD_KEYS, on_reject)
    return with_country(with_stats_and_nearest(decoded_once(valid)), slots), rejects


def encode_step_output(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows as wire records: a JSON ``value`` of all record fields, pairs as ``_1``/``_2``."""
    keep = RECORD_KEYS if keep is None else keep
    fields = [c for c in rows.columns if c not in keep]
    cols = [neighbours_to_wire(F.col(c)).alias(c) if c == "nearestPlanes" else F.col(c) for c in fields]
    return rows.select(*keep, encode_value(cols).alias("value"))


# ---------------------------------------------------------------- step jobs


def velocity_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Step one over the raw position records: velocity statistics per plane and second."""
    return velocity_step(report_messages(spark, root))[0]


def nearest_planes_job(spark: SparkSession, root: str) -> DataFrame:
    """Step two over velocity-enriched records: the five nearest reports of other planes."""
    return nearest_step(velocity_topic(stage_messages(spark, root)))[0]


def address_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Step three over neighbour-enriched records: one resolver per task, every row looked up."""
    factory = slot_resolver_factory(address_slots(spark, root))
    return address_step(neighbour_topic(stage_messages(spark, root)), factory)[0]


def address_enrich_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Step three issuing one lookup per row; returns exactly what ``address_enrich_job`` does."""
    factory = slot_resolver_factory(address_slots(spark, root))
    return address_step(neighbour_topic(stage_messages(spark, root)), factory, per_row=True)[0]


def enrich_all_steps(spark: SparkSession, root: str) -> DataFrame:
    """Raw position records through all three steps: statistics, nearest planes, address."""
    return all_steps(report_messages(spark, root), address_slots(spark, root))[0]


# ---------------------------------------------------------------- decoding jobs


def decode_report_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record decoded to the six report fields, without validation."""
    return decode_reports(report_messages(spark, root))


def report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw records that cannot become valid reports, with their text and a reason."""
    return split_reports(report_messages(spark, root))[1]


def decode_neighbour_messages(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-enriched records decoded, pairs renamed to (distance, planeId)."""
    return decode_neighbour_records(neighbour_topic(stage_messages(spark, root)))


def neighbour_message_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed neighbour pair of the decoded neighbour-enriched records."""
    decoded = decode_neighbour_messages(spark, root)
    flat = decoded.select(*RECORD_KEYS, F.posexplode("nearestPlanes").alias("_pos", "_pair"))
    return flat.select(*RECORD_KEYS, (F.col("_pos") + 1).cast("int").alias("pos"),
                       F.col("_pair.distance").alias("distance"), F.col("_pair.planeId").alias("neighbourId"))


def encode_neighbour_json(spark: SparkSession, root: str) -> DataFrame:
    """Decoded neighbour-enriched rows written back as wire values, pairs as ``_1``/``_2``."""
    decoded = decode_neighbour_messages(spark, root)
    complete = decoded.filter(all_present(BASE_FIELDS))
    return encode_step_output(complete.select(*RECORD_KEYS, *BASE_FIELDS, "nearestPlanes"))


def neighbour_list_violations(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-enriched records whose list is null, has null pairs, is too long,
    names the own plane, repeats a pair or is unsorted."""
    valid, _ = split_neighbour_records(neighbour_topic(stage_messages(spark, root)))
    return list_violations(valid)


def stage_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stage records steps two and three cannot bind, with their raw text."""
    _, rejects = split_velocity_records(stage_messages(spark, root), RECORD_ID)
    return rejects.select(*RECORD_ID, "value")


def velocity_stats_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: stage records whose statistics contradict their own velocity."""
    valid, _ = split_velocity_records(stage_messages(spark, root), ["topic"])
    return consistency(valid)


def stage_stats_recomputed(spark: SparkSession, root: str) -> DataFrame:
    """Velocity-enriched records with their written statistics next to recomputed ones.

    The statistics are recomputed from the bound records of the same topic,
    plane and second, so a record whose producer grouped differently (or
    lost rows) shows ``matches = false``.  Means compare within 1e-9 relative.
    """
    valid, _ = split_velocity_records(velocity_topic(stage_messages(spark, root)))
    written = valid.select(*RECORD_KEYS, "planeId", "timestamp", "velocity",
                           *[F.col(c).alias(f"written_{c}") for c in STATS])
    again = with_velocity_stats(written)
    close = (F.abs(F.col("avgVelocity") - F.col("written_avgVelocity"))
             <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col("avgVelocity"))))
    same = close & (F.col("maxVelocity") == F.col("written_maxVelocity")) & (
        F.col("minVelocity") == F.col("written_minVelocity"))
    return again.withColumn("matches", same)


def neighbour_list_recomputed(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-enriched records with their written list next to one recomputed from the records.

    The list is recomputed among the bound records of the topic (same second,
    other planes, five nearest, equal pairs dropped); ``matches`` tells whether
    the producer wrote the same pairs in the same order.
    """
    valid, _ = split_neighbour_records(neighbour_topic(stage_messages(spark, root)))
    written = valid.select(*RECORD_KEYS, "planeId", "x", "y", "z", "timestamp",
                           F.col("nearestPlanes").alias("written_nearestPlanes"))
    again = with_nearest(written)
    same = F.coalesce(F.col("nearestPlanes") == F.col("written_nearestPlanes"), F.lit(False))
    return again.select(*RECORD_KEYS, "planeId", "timestamp", "written_nearestPlanes", "nearestPlanes",
                        same.alias("matches"))


def partition_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, offset range and gaps."""
    return rep.partition_offset_ranges(report_messages(spark, root))


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, partition, count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM report_messages GROUP BY topic, partition"""


# ---------------------------------------------------------------- ingest


INGEST_COLUMNS = RECORD_ID + ["arrival", "planeId", "x", "y", "z", "timestamp", "velocity"]


def ingest_reports(records: DataFrame, table: str, quarantine: str) -> dict[str, int]:
    """Merge raw position records into a reports table and a quarantine table.

    Both tables are keyed by (topic, partition, offset): a replayed record adds
    nothing, while equal payloads under different offsets stay separate.  Both
    tables are partitioned by (topic, partition), and a merge only reads the
    stored offsets inside the incoming offset range of each queue partition.
    Returns the number of records each table holds afterwards.
    """
    arrived = records.withColumnRenamed("timestamp", "arrival")
    valid, rejects = split_reports(arrived, RECORD_ID + ["arrival"])
    spans = records.select(*RECORD_ID)
    merge_new_records(valid.select(*INGEST_COLUMNS), table, RECORD_ID, position="offset", spans=spans)
    merge_new_records(rejects, quarantine, RECORD_ID, position="offset", spans=spans)
    spark = records.sparkSession
    return {"stored": _rows(spark, table), "quarantined": _rows(spark, quarantine)}


def _rows(spark: SparkSession, path: str) -> int:
    stored = read_if_exists(spark, path)
    return 0 if stored is None else stored.count()


def report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw records into a fresh reports table and return the table."""
    folder = work_folder(spark, "ingest")
    ingest_reports(report_messages(spark, root), f"{folder}/reports", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/reports").select(*INGEST_COLUMNS)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw records, then bring in those from quarantine that only write a number wrongly.

    Returns the records that the replay added to the reports table.
    """
    folder = work_folder(spark, "replay")
    reports, quarantine, released = (f"{folder}/{t}" for t in ("reports", "quarantine", "released"))
    ingest_reports(report_messages(spark, root), reports, quarantine)
    replay_quarantine(spark.read.parquet(quarantine), reports, released)
    return spark.read.parquet(released).select(*INGEST_COLUMNS)


def message_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, field and kind of value: the raw position records that have it, and when they arrived."""
    return field_profile(report_messages(spark, root))
