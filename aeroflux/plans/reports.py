"""Jobs over the stored position reports (``plane_reports``) and the slot table.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that store results write under a fresh folder inside the
session's checkpoint folder and return what they wrote, read back.

Where a job's result can be stated in SQL, a DuckDB query over the same
tables (as views named after them) sits beside it as ``*_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.functions.slots import coordinate_slot, geocode_request
from aeroflux.functions.time import (
    HOUR_MS, MINUTE_MS, SECOND_MS, bucket_start, event_time, floor_div, time_bucket, utc_day,
)
from aeroflux.functions.wire import decode_value, encode_value
from aeroflux.operators import reports as rep
from aeroflux.operators.address_book import update_address_book
from aeroflux.operators.archive import add_load, read_archive
from aeroflux.operators.conform import conform_reports as conform
from aeroflux.operators.conform import valid_reports
from aeroflux.operators.corrections import correct_statistics, is_late, publish_statistics
from aeroflux.operators.encounters import encounters
from aeroflux.operators.itinerary import itineraries
from aeroflux.operators.lookup import lookup_failures, slot_resolver_factory, with_country
from aeroflux.operators.neighbours import (
    closest_approach,
    lonely_flags,
    neighbour_ids,
    neighbour_pair_counts as pair_counts,
    pair_distances as all_pairs,
    with_nearest,
    with_stats_and_nearest,
)
from aeroflux.operators.quantiles import add_summaries, daily_quantiles
from aeroflux.operators.velocity import velocity_summary as summary
from aeroflux.operators.velocity import with_velocity_stats
from aeroflux.schemas import REPORT_FIELDS, REPORT_SCHEMA
from aeroflux.session import work_folder
from aeroflux.sources.sinks import overwrite_partitions, write_table
from aeroflux.sources.tables import address_slots, crowded_reports, plane_reports

KEYS = ["kafka_partition", "kafka_offset"]
ENRICHED = KEYS + REPORT_FIELDS + ["avgVelocity", "maxVelocity", "minVelocity", "nearestPlanes", "address"]

# Rows of plane_reports that bind to the report type, with their one-second bucket.
VALID_REPORTS_SQL = """
valid AS (
  SELECT *, (timestamp - ((timestamp % 1000) + 1000) % 1000) // 1000 AS bucket
  FROM plane_reports
  WHERE planeId IS NOT NULL AND timestamp IS NOT NULL
    AND isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(velocity)
)"""


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_reports(plane_reports(spark, root))


# ---------------------------------------------------------------- step one


def velocity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Velocity count, mean, maximum and minimum per (one-second bucket, plane)."""
    return summary(_valid(spark, root), SECOND_MS)


VELOCITY_SUMMARY_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT bucket, planeId, count(*) AS reports, avg(velocity) AS avgVelocity,
       max(velocity) AS maxVelocity, min(velocity) AS minVelocity
FROM valid GROUP BY bucket, planeId"""


def velocity_summary_1m(spark: SparkSession, root: str) -> DataFrame:
    """Velocity count, mean, maximum and minimum per (one-minute tumbling window, plane)."""
    s = summary(_valid(spark, root), MINUTE_MS)
    return s.select((F.col("bucket") * MINUTE_MS).alias("window_start"), "planeId", "reports",
                    "avgVelocity", "maxVelocity", "minVelocity")


VELOCITY_SUMMARY_1M_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT timestamp - ((timestamp % 60000) + 60000) % 60000 AS window_start, planeId, count(*) AS reports,
       avg(velocity) AS avgVelocity, max(velocity) AS maxVelocity, min(velocity) AS minVelocity
FROM valid GROUP BY ALL"""


def _stats_rows(spark: SparkSession, root: str, width_ms: int) -> DataFrame:
    v = _valid(spark, root).select(*KEYS, "planeId", "timestamp", "velocity")
    return with_velocity_stats(v, width_ms)


def velocity_stats_1s(spark: SparkSession, root: str) -> DataFrame:
    """Every report with its plane's mean, maximum and minimum velocity over its whole second."""
    return _stats_rows(spark, root, SECOND_MS)


def velocity_stats_1m(spark: SparkSession, root: str) -> DataFrame:
    """Every report with its plane's mean, maximum and minimum velocity over its whole minute."""
    return _stats_rows(spark, root, MINUTE_MS)


def _stats_sql(width: int) -> str:
    return f"""WITH {VALID_REPORTS_SQL}
SELECT kafka_partition, kafka_offset, planeId, timestamp, velocity,
       avg(velocity) OVER w AS avgVelocity, max(velocity) OVER w AS maxVelocity,
       min(velocity) OVER w AS minVelocity
FROM valid
WINDOW w AS (PARTITION BY planeId, timestamp - ((timestamp % {width}) + {width}) % {width})"""


VELOCITY_STATS_1S_SQL = _stats_sql(SECOND_MS)
VELOCITY_STATS_1M_SQL = _stats_sql(MINUTE_MS)


# ---------------------------------------------------------------- time and binding


def event_time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each report's one-second bucket (floor of ms / 1000) and the bucket's first millisecond."""
    r = plane_reports(spark, root).filter(F.col("timestamp").isNotNull())
    return r.select(*KEYS, "timestamp", time_bucket("timestamp", SECOND_MS).alias("bucket"),
                    bucket_start("timestamp", SECOND_MS).alias("bucket_start"))


EVENT_TIME_BUCKET_SQL = """
SELECT kafka_partition, kafka_offset, timestamp,
       (timestamp - ((timestamp % 1000) + 1000) % 1000) // 1000 AS bucket,
       timestamp - ((timestamp % 1000) + 1000) % 1000 AS bucket_start
FROM plane_reports WHERE timestamp IS NOT NULL"""


def event_time_column(spark: SparkSession, root: str) -> DataFrame:
    """Each report's epoch-ms field kept as is, plus the UTC instant it denotes."""
    r = plane_reports(spark, root).filter(F.col("timestamp").isNotNull())
    return r.select(*KEYS, "timestamp", event_time("timestamp").alias("event_time"))


EVENT_TIME_COLUMN_SQL = """
SELECT kafka_partition, kafka_offset, timestamp, make_timestamp(timestamp * 1000) AS event_time
FROM plane_reports WHERE timestamp IS NOT NULL"""


def conform_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports bound to the record type: all six fields present, x, y, z and velocity finite."""
    return conform(plane_reports(spark, root), KEYS)


CONFORM_REPORTS_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT kafka_partition, kafka_offset, planeId, x, y, z, timestamp, velocity FROM valid"""


# ---------------------------------------------------------------- wire format


def json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports encoded as JSON values and decoded back with the report schema."""
    encoded = _valid(spark, root).select(*KEYS, encode_value(REPORT_FIELDS).alias("value"))
    decoded = encoded.select(*KEYS, decode_value("value", REPORT_SCHEMA).alias("r"))
    return decoded.select(*KEYS, *[F.col("r")[f].alias(f) for f in REPORT_FIELDS])


JSON_ROUNDTRIP_SQL = CONFORM_REPORTS_SQL


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports as one keyless JSON value each, the wire format of the first topic."""
    return _valid(spark, root).select(*KEYS, encode_value(REPORT_FIELDS).alias("value"))


# ---------------------------------------------------------------- address lookup


def country_slot(spark: SparkSession, root: str) -> DataFrame:
    """Each report's lookup slot: truncated x + y, remainder by 7 with the sign of the sum."""
    return plane_reports(spark, root).select(*KEYS, "x", "y", coordinate_slot().alias("slot"))


# DuckDB's double-to-int cast rounds, so the truncation is written out with trunc().
SLOT_SQL = """CASE WHEN isfinite(x + y) AND x + y > -2147483649 AND x + y < 2147483648
     THEN CAST(trunc(x + y) AS BIGINT) % 7 END"""

COUNTRY_SLOT_SQL = f"""
SELECT kafka_partition, kafka_offset, x, y, CAST({SLOT_SQL} AS INTEGER) AS slot FROM plane_reports"""


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every report with the country of its slot from the slot table; null when there is none."""
    r = plane_reports(spark, root).select(*KEYS, "x", "y")
    return with_country(r, address_slots(spark, root))


COUNTRY_LOOKUP_SQL = f"""
SELECT p.kafka_partition, p.kafka_offset, p.x, p.y, a.address
FROM (SELECT *, {SLOT_SQL} AS slot FROM plane_reports) p
LEFT JOIN address_slots a ON a.slot = p.slot AND p.slot >= 0"""


def country_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports per (event hour, looked-up country); a null country is its own group."""
    v = _valid(spark, root).select("timestamp", "x", "y")
    return rep.country_counts_per_hour(with_country(v, address_slots(spark, root)))


COUNTRY_REPORT_COUNTS_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT timestamp - ((timestamp % 3600000) + 3600000) % 3600000 AS hour, a.address, count(*) AS reports
FROM (SELECT *, {SLOT_SQL} AS slot FROM valid) p
LEFT JOIN address_slots a ON a.slot = p.slot AND p.slot >= 0
GROUP BY ALL"""


def address_lookup_failures(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports looked up, resolved and failed, so an outage does not pass as nulls."""
    v = _valid(spark, root).select("x", "y")
    return lookup_failures(with_country(v, address_slots(spark, root)))


ADDRESS_LOOKUP_FAILURES_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT count(*) AS rows, count(a.address) AS resolved, count(*) - count(a.address) AS failed
FROM (SELECT *, {SLOT_SQL} AS slot FROM valid) p
LEFT JOIN address_slots a ON a.slot = p.slot AND p.slot >= 0"""


def address_book(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each distinct coordinate with its address and reports, looked up once and stored at ``path``.

    Without ``path`` the book is a new one in the work folder.
    """
    factory = slot_resolver_factory(address_slots(spark, root))
    return update_address_book(_valid(spark, root), path or work_folder(spark, "address-book"), factory)


ADDRESS_BOOK_SQL = f"""WITH {VALID_REPORTS_SQL},
places AS (SELECT x + 0.0 AS x, y + 0.0 AS y, count(*) AS reports FROM valid GROUP BY ALL)
SELECT p.x, p.y, a.address, p.reports FROM (SELECT *, {SLOT_SQL} AS slot FROM places) p
LEFT JOIN address_slots a ON a.slot = p.slot AND p.slot >= 0"""


def geocode_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request path each valid report would send to an external geocoder."""
    return _valid(spark, root).select(*KEYS, geocode_request().alias("request"))


# ---------------------------------------------------------------- feed health


def late_report_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: how late reports arrive, to size an event-time watermark."""
    return rep.late_report_stats(_valid(spark, root))


LATE_REPORT_STATS_SQL = f"""WITH {VALID_REPORTS_SQL},
d AS (SELECT timestamp - ((timestamp % 3600000) + 3600000) % 3600000 AS hour,
             (epoch_us(ingest_ts) // 1000) - timestamp AS delay_ms FROM valid)
SELECT hour, count(*) AS reports, count(*) FILTER (WHERE delay_ms > 1000) AS late_1s,
       count(*) FILTER (WHERE delay_ms > 60000) AS late_60s,
       min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms
FROM d GROUP BY hour"""


def late_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish each plane-second's velocity statistics, then correct those that late reports reached."""
    path = work_folder(spark, "statistics")
    valid = _valid(spark, root).select("planeId", "timestamp", "velocity", "ingest_ts")
    publish_statistics(valid.filter(~is_late()), path)
    return correct_statistics(valid.filter(is_late()), path)


LATE_REPORT_CORRECTIONS_SQL = f"""WITH {VALID_REPORTS_SQL},
d AS (SELECT *, (epoch_us(ingest_ts) // 1000) - timestamp > 60000 AS late FROM valid)
SELECT planeId, bucket, count(*) FILTER (WHERE late) AS late_reports,
       avg(velocity) FILTER (WHERE NOT late) AS published_avg, max(velocity) FILTER (WHERE NOT late) AS published_max,
       min(velocity) FILTER (WHERE NOT late) AS published_min,
       avg(velocity) AS corrected_avg, max(velocity) AS corrected_max, min(velocity) AS corrected_min
FROM d GROUP BY planeId, bucket HAVING bool_or(late)"""


def plane_itinerary(spark: SparkSession, root: str) -> DataFrame:
    """The addresses that each plane passed through, in order, with times of entry and exit."""
    order = [*KEYS, "topic"]
    valid = _valid(spark, root).select("planeId", "timestamp", *order, "x", "y")
    return itineraries(with_country(valid, address_slots(spark, root)), order)


PLANE_ITINERARY_SQL = f"""WITH {VALID_REPORTS_SQL},
placed AS (SELECT p.*, a.address FROM (SELECT *, {SLOT_SQL} AS slot FROM valid) p
           LEFT JOIN address_slots a ON a.slot = p.slot AND p.slot >= 0),
moves AS (SELECT *, row_number() OVER w = 1 OR address IS DISTINCT FROM lag(address) OVER w AS moved FROM placed
          WINDOW w AS (PARTITION BY planeId ORDER BY timestamp, kafka_partition, kafka_offset, topic)),
stays AS (SELECT *, sum(CAST(moved AS BIGINT)) OVER (
            PARTITION BY planeId ORDER BY timestamp, kafka_partition, kafka_offset, topic ROWS UNBOUNDED PRECEDING) AS stay
          FROM moves)
SELECT planeId, CAST(stay AS BIGINT) AS stay, max(address) AS address, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, count(*) AS reports
FROM stays GROUP BY planeId, stay"""


def velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and high velocities per plane and day, and of the whole fleet, from summaries of each minute."""
    path = work_folder(spark, "summaries")
    add_summaries(_valid(spark, root).select("planeId", "timestamp", "velocity"), path, "first")
    return daily_quantiles(spark, path)


def plane_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per plane: volume, first and last report, active seconds and speed."""
    return rep.plane_activity(_valid(spark, root))


PLANE_ACTIVITY_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT planeId, count(*) AS reports, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT bucket) AS seconds, avg(velocity) AS avg_velocity, max(velocity) AS max_velocity
FROM valid GROUP BY planeId"""


def busiest_seconds(spark: SparkSession, root: str) -> DataFrame:
    """The ten one-second buckets with the most valid reports."""
    return rep.busiest_buckets(_valid(spark, root), 10)


BUSIEST_SECONDS_SQL = f"""WITH {VALID_REPORTS_SQL},
b AS (SELECT bucket, count(*) AS reports, count(DISTINCT planeId) AS planes FROM valid GROUP BY bucket)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, bucket) AS INTEGER) AS rank, bucket, reports, planes
FROM b ORDER BY reports DESC, bucket LIMIT 10"""


def repeated_reports(spark: SparkSession, root: str) -> DataFrame:
    """(plane, event time) pairs reported more than once: replays versus conflicting payloads."""
    return rep.repeated_reports(plane_reports(spark, root))


def dedup_reports(spark: SparkSession, root: str) -> DataFrame:
    """Valid reports with repeated deliveries collapsed, keeping the earliest arrival."""
    return rep.dedup_reports(_valid(spark, root))


def second_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per second with every valid report of that second, across planes."""
    return rep.second_snapshots(_valid(spark, root))


# ---------------------------------------------------------------- step two


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).select(*KEYS, "planeId", "x", "y", "z", "timestamp")


def pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """All ordered pairs of reports of different planes in the same second, with their distance."""
    p = _positions(spark, root).withColumnsRenamed({"kafka_partition": "partition", "kafka_offset": "offset"})
    return all_pairs(p, ["partition", "offset"])


PAIR_DISTANCES_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT a.kafka_partition AS a_partition, a.kafka_offset AS a_offset, a.planeId AS a_planeId,
       b.kafka_partition AS b_partition, b.kafka_offset AS b_offset, b.planeId AS b_planeId,
       a.bucket, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS distance
FROM valid a JOIN valid b ON a.bucket = b.bucket AND a.planeId <> b.planeId"""


def nearest_planes(spark: SparkSession, root: str) -> DataFrame:
    """Each report's five closest reports of other planes in its second, as (distance, planeId)."""
    return with_nearest(_positions(spark, root)).select(*KEYS, "planeId", "timestamp", "nearestPlanes")


# Nearest lists by brute force: rank every candidate of the bucket per record.
NEAREST_LISTS_SQL = f"""{VALID_REPORTS_SQL},
q AS (SELECT DISTINCT kafka_partition, kafka_offset, planeId, x, y, z, bucket FROM valid),
ranked AS (
  SELECT q.kafka_partition, q.kafka_offset, c.planeId AS np,
         sqrt((q.x - c.x) * (q.x - c.x) + (q.y - c.y) * (q.y - c.y) + (q.z - c.z) * (q.z - c.z)) AS d
  FROM q JOIN valid c ON q.bucket = c.bucket AND q.planeId <> c.planeId
  QUALIFY row_number() OVER (PARTITION BY q.kafka_partition, q.kafka_offset ORDER BY d, c.planeId) <= 5),
top AS (SELECT DISTINCT kafka_partition, kafka_offset, d, np FROM ranked),
lists AS (SELECT kafka_partition, kafka_offset,
                 list({{'distance': d, 'planeId': np}} ORDER BY d, np) AS nearestPlanes
          FROM top GROUP BY kafka_partition, kafka_offset),
nearest AS (
  SELECT v.*, CASE WHEN l.nearestPlanes IS NULL THEN [] ELSE l.nearestPlanes END AS nearestPlanes
  FROM valid v LEFT JOIN lists l USING (kafka_partition, kafka_offset))"""

NEAREST_PLANES_SQL = f"""WITH {NEAREST_LISTS_SQL}
SELECT kafka_partition, kafka_offset, planeId, timestamp, nearestPlanes FROM nearest"""


def nearest_plane_ids(spark: SparkSession, root: str) -> DataFrame:
    """The plane ids of each report's nearest-planes list, in list order."""
    n = with_nearest(_positions(spark, root))
    return n.select(*KEYS, neighbour_ids().alias("nearestPlaneIds"))


NEAREST_PLANE_IDS_SQL = f"""WITH {NEAREST_LISTS_SQL}
SELECT kafka_partition, kafka_offset, list_transform(nearestPlanes, lambda p: p.planeId) AS nearestPlaneIds
FROM nearest"""


def approx_nearest_planes(spark: SparkSession, root: str) -> DataFrame:
    """Nearest lists by record, for callers that allow distances 5 % above the exact ones.

    The exact search copes with crowded seconds, so these are the exact lists.
    """
    return with_nearest(_positions(spark, root)).select(*KEYS, "nearestPlanes")


def crowded_nearest_planes(spark: SparkSession, root: str) -> DataFrame:
    """``nearest_planes`` over the feed whose busiest seconds hold tens of thousands of reports."""
    valid = valid_reports(crowded_reports(spark, root)).select(*KEYS, "planeId", "x", "y", "z", "timestamp")
    return with_nearest(valid).select(*KEYS, "planeId", "timestamp", "nearestPlanes")


def neighbour_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each plane lists each other plane as a neighbour, and their smallest listed distance."""
    return pair_counts(with_nearest(_positions(spark, root)))


NEIGHBOUR_PAIR_COUNTS_SQL = f"""WITH {NEAREST_LISTS_SQL},
flat AS (SELECT planeId, unnest(nearestPlanes) AS n FROM nearest)
SELECT planeId, n.planeId AS neighbourId, count(*) AS listings, min(n.distance) AS min_distance
FROM flat GROUP BY planeId, n.planeId"""


def closest_approach_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of planes sharing a second: smallest distance, when, and seconds shared."""
    return closest_approach(_positions(spark, root))


CLOSEST_APPROACH_PER_PAIR_SQL = f"""WITH {VALID_REPORTS_SQL},
pb AS (SELECT a.planeId AS plane_a, b.planeId AS plane_b, a.bucket,
              min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS d
       FROM valid a JOIN valid b ON a.bucket = b.bucket AND a.planeId < b.planeId GROUP BY ALL)
SELECT plane_a, plane_b, min(d) AS min_distance, arg_min(bucket, (d, bucket)) AS bucket,
       count(*) AS shared_buckets
FROM pb GROUP BY plane_a, plane_b"""


def plane_encounters(spark: SparkSession, root: str) -> DataFrame:
    """When planes of the crowded feed came close to each other: start, end and smallest distance."""
    valid = valid_reports(crowded_reports(spark, root)).select("planeId", "x", "y", "z", "timestamp")
    return encounters(valid)


PLANE_ENCOUNTERS_SQL = f"""WITH {VALID_REPORTS_SQL.replace("plane_reports", "crowded_reports")},
met AS (SELECT a.planeId AS plane_a, b.planeId AS plane_b, a.bucket,
               min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS d
        FROM valid a JOIN valid b ON a.bucket = b.bucket AND a.planeId < b.planeId AND abs(a.x - b.x) <= 0.05
        GROUP BY ALL HAVING d <= 0.05),
begun AS (SELECT *, coalesce(bucket - lag(bucket) OVER w > 3600, true) AS begins FROM met
          WINDOW w AS (PARTITION BY plane_a, plane_b ORDER BY bucket)),
runs AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (
           PARTITION BY plane_a, plane_b ORDER BY bucket ROWS UNBOUNDED PRECEDING) AS run FROM begun)
SELECT plane_a, plane_b, min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS buckets,
       min(d) AS min_distance
FROM runs GROUP BY plane_a, plane_b, run"""


def reports_without_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: reports, and those alone in their second with no other plane."""
    return rep.lonely_per_hour(lonely_flags(_valid(spark, root).select("planeId", "timestamp")))


REPORTS_WITHOUT_NEIGHBOURS_SQL = f"""WITH {VALID_REPORTS_SQL},
b AS (SELECT bucket, min(planeId) = max(planeId) AS lonely FROM valid GROUP BY bucket)
SELECT timestamp - ((timestamp % 3600000) + 3600000) % 3600000 AS hour, count(*) AS reports,
       count(*) FILTER (WHERE lonely) AS lonely
FROM valid JOIN b USING (bucket) GROUP BY ALL"""


# ---------------------------------------------------------------- all steps in batch


def enrich(reports: DataFrame, slots: DataFrame, keys: list[str]) -> DataFrame:
    """The three steps on stored rows: velocity statistics, nearest planes, address.

    Statistics (per plane and second) and neighbour lists (per distinct point)
    are both keyed by values every copy of a row shares, so they are combined
    first and joined back to the rows once.
    """
    v = valid_reports(reports).select(*keys, *REPORT_FIELDS)
    return with_country(with_stats_and_nearest(v), slots)


def enrich_reports(spark: SparkSession, root: str) -> DataFrame:
    """Valid stored reports with velocity statistics, nearest planes and address, one row each."""
    return enrich(plane_reports(spark, root), address_slots(spark, root), KEYS).select(*ENRICHED)


ENRICH_REPORTS_SQL = f"""WITH {NEAREST_LISTS_SQL}
SELECT n.kafka_partition, n.kafka_offset, n.planeId, n.x, n.y, n.z, n.timestamp, n.velocity,
       avg(n.velocity) OVER w AS avgVelocity, max(n.velocity) OVER w AS maxVelocity,
       min(n.velocity) OVER w AS minVelocity, n.nearestPlanes, a.address
FROM (SELECT *, {SLOT_SQL} AS slot FROM nearest) n
LEFT JOIN address_slots a ON a.slot = n.slot AND n.slot >= 0
WINDOW w AS (PARTITION BY n.planeId, n.bucket)"""


def write_enriched(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the enriched reports at ``path`` and return them as stored."""
    write_table(enrich_reports(spark, root), path)
    return spark.read.parquet(path)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten rows of the enriched output, for inspection."""
    return enrich_reports(spark, root).limit(10)


def archive_by_day(enriched: DataFrame, path: str, days: DataFrame) -> DataFrame:
    """Store enriched rows partitioned by UTC event day, replacing only the days written.

    ``days`` lists the days the rows fall on (one column ``day``), computed
    from a cheap source so the enrichment runs once, for the write.  Returns
    the rows per day as stored, read back from those days only.
    """
    overwrite_partitions(enriched.withColumn("day", utc_day("timestamp")), path, ["day"])
    stored = enriched.sparkSession.read.parquet(path)
    return stored.join(days, "day", "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def enriched_archive_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched reports day by day into a fresh archive and count rows per day."""
    path = work_folder(spark, "archive")
    days = _valid(spark, root).select(utc_day("timestamp").alias("day")).distinct()
    return archive_by_day(enrich_reports(spark, root), path, days)


ENRICHED_ARCHIVE_BY_DAY_SQL = f"""WITH {VALID_REPORTS_SQL}
SELECT DATE '1970-01-01' + CAST((timestamp - ((timestamp % 86400000) + 86400000) % 86400000) // 86400000
                                AS INTEGER) AS day,
       count(*) AS rows
FROM valid GROUP BY ALL"""


ARCHIVED = KEYS + REPORT_FIELDS + ["avgVelocity", "maxVelocity", "minVelocity", "nearestPlanes", "load", "revised"]
LOAD_MS = 6 * HOUR_MS


def incremental_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The archive of reports with statistics and nearest planes after all loads, six hours of arrivals each.

    Without ``path`` the archive is a new one in the work folder.
    """
    path = path or work_folder(spark, "archive")
    valid = _valid(spark, root)
    arrived = valid.select(F.unix_millis("ingest_ts").alias("arrived"))
    # One number for each six hours in which reports arrived.
    loads = sorted(row["load"] for row in arrived.select(floor_div("arrived", LOAD_MS).alias("load")).distinct().collect())
    for load in loads:
        start, end = (F.timestamp_millis(F.lit(i * LOAD_MS)) for i in (load, load + 1))
        add_load(valid.filter((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end)), path, load, KEYS)
    if not loads:
        add_load(valid, path, 0, KEYS)
    return read_archive(spark, path).select(*ARCHIVED)


INCREMENTAL_ARCHIVE_SQL = f"""WITH {NEAREST_LISTS_SQL},
loaded AS (SELECT *, epoch_us(ingest_ts) // 21600000000 AS load FROM nearest)
SELECT kafka_partition, kafka_offset, planeId, x, y, z, timestamp, velocity,
       avg(velocity) OVER w AS avgVelocity, max(velocity) OVER w AS maxVelocity, min(velocity) OVER w AS minVelocity,
       nearestPlanes, load, max(load) OVER (PARTITION BY bucket) AS revised
FROM loaded WINDOW w AS (PARTITION BY planeId, bucket)"""
