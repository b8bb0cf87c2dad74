"""Topics: where the steps read records from and write records to.

A topic is either a Kafka topic or a folder of Parquet files holding queue
records (``key, value, topic, partition, offset, timestamp, timestampType``).
Both give the same streaming DataFrame of records, so the steps never know
which one they run on.  The folder form keeps each record's partition and
offset from the record it was derived from; Kafka assigns its own.

Kafka needs the ``spark-sql-kafka`` connector on the cluster's classpath.
A folder topic is read by Spark's file stream source, which processes files
in modification-time order; late files are read however old they are.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.schemas import WIRE_RECORD_SCHEMA
from aeroflux.sources.sinks import read_if_exists

# A file source skips files much older than the newest; a backlog must not be lost.
KEPT_FILES = "36500d"

RECORD_COLUMNS = [f.name for f in WIRE_RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class Topics:
    """Where topics live: a Kafka cluster or a folder with one sub-folder per topic."""

    bootstrap_servers: str | None = None
    folder: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.folder is None):
            raise ValueError("give exactly one of bootstrap_servers and folder")

    def path(self, topic: str) -> str:
        return f"{self.folder.rstrip('/')}/{topic}"


def kafka_source_options(topics: Topics, topic: str, starting: str = "earliest",
                         group_prefix: str | None = None) -> dict[str, str]:
    """Options of a Kafka stream source subscribed to one topic.

    Offsets that expired before they were read stop the query; to go on without
    them, put ``failOnDataLoss`` into the topics' ``kafka_options``.
    """
    options = {"kafka.bootstrap.servers": topics.bootstrap_servers, "subscribe": topic,
               "startingOffsets": starting}
    if group_prefix:
        options["groupIdPrefix"] = group_prefix
    options.update(topics.kafka_options)
    return options


def ensure_topic(spark: SparkSession, topics: Topics, topic: str) -> None:
    """Make sure a folder topic exists, so a consumer can start before its producer writes."""
    spark.createDataFrame([], WIRE_RECORD_SCHEMA).write.mode("append").parquet(topics.path(topic))


def _start_time(spark: SparkSession, marker: str) -> int:
    """When a "latest" consumer first started (epoch microseconds), kept beside its checkpoint."""
    stored = read_if_exists(spark, marker)
    if stored is not None:
        return stored.first()["start_us"]
    start = time.time_ns() // 1000
    spark.createDataFrame([(start,)], "start_us long").write.parquet(marker)
    return start


def read_topic(spark: SparkSession, topics: Topics, topic: str, starting: str = "earliest",
               max_files_per_trigger: int | None = None, group_prefix: str | None = None,
               start_marker: str | None = None) -> DataFrame:
    """A streaming DataFrame of the records of ``topic``.

    ``starting="latest"`` skips what the topic holds when the consumer first
    starts; a restart from its checkpoint resumes where it stopped either way.
    On a folder topic "latest" means files written after the first start, which
    is remembered at ``start_marker`` so restarts keep the same starting point.
    """
    if topics.bootstrap_servers:
        reader = spark.readStream.format("kafka")
        for key, value in kafka_source_options(topics, topic, starting, group_prefix).items():
            reader = reader.option(key, value)
        return reader.load()
    ensure_topic(spark, topics, topic)
    reader = spark.readStream.schema(WIRE_RECORD_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFileAge", KEPT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(topics.path(topic))
    if starting == "latest":
        if not start_marker:
            raise ValueError("a folder topic read from the latest position needs a start_marker path")
        start = _start_time(spark, start_marker)
        written = F.unix_micros(F.col("_metadata.file_modification_time"))
        records = records.filter(written > F.lit(start))
    return records.select(*RECORD_COLUMNS)


def as_records(encoded: DataFrame, topic: str) -> DataFrame:
    """Rows with ``partition``, ``offset`` and a JSON ``value`` as keyless queue records."""
    return encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_records(encoded: DataFrame, topics: Topics, topic: str, batch: str) -> None:
    """Write one batch of encoded rows to ``topic``.

    To a folder, each batch name owns one sub-folder that a retry overwrites, so
    a replayed batch does not add its rows twice.  To Kafka, values are sent keyless.
    """
    if topics.bootstrap_servers:
        writer = encoded.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", topics.bootstrap_servers).option("topic", topic)
        for key, value in topics.kafka_options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    as_records(encoded, topic).write.mode("overwrite").parquet(f"{topics.path(topic)}/{batch}")


def publish_json_lines(rows_with_value: DataFrame, path: str) -> None:
    """Write the JSON values as a JSON-lines folder, one value per line."""
    rows_with_value.select(F.col("value").cast("string").alias("value")).write.mode("overwrite").text(path)


def publish(rows_with_value: DataFrame, topics: Topics, topic: str) -> None:
    """Publish a table of JSON values (with partition and offset) to a topic in one batch."""
    write_records(rows_with_value, topics, topic, f"published-{uuid.uuid4().hex[:12]}")
