"""Streams that keep a table between micro-batches: each run reads what arrived since the last one."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from aeroflux.operators.lookup import SlotResolver
from aeroflux.operators.neighbours import with_nearest
from aeroflux.schemas import TOPIC_NEIGHBOURS, TOPIC_REPORTS, TOPIC_VELOCITIES, WIRE_RECORD_SCHEMA
from aeroflux.sources.messages import decode_neighbour_records
from aeroflux.sources.snapshots import KEPT, newest_batch, read_snapshot, write_snapshot
from aeroflux.sources.transport import Topics
from aeroflux.streaming.tables import (
    close_open_seconds,
    consumed_positions,
    latest_positions_stream,
    lost_contact_stream,
    nearest_seconds_stream,
    recorded_silences,
    tracked_address_stream,
)

T0 = 1704067200000
NOW = {"availableNow": True}


def record(topic: str, offset: int, arrival_ms: int, plane: int, sent_ms: int, part: int = 0, **fields) -> tuple:
    """A queue record made up for the test; times are milliseconds after T0."""
    value = {"planeId": plane, "x": 0.5, "y": 0.25, "z": 1.0, "timestamp": T0 + sent_ms, "velocity": 5.0} | fields
    arrived = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=arrival_ms)
    return None, bytearray(json.dumps(value).encode()), topic, part, offset, arrived, 0


def run_on(spark, topics: Topics, topic: str, batches, start) -> None:
    """One run of a stream for each list of records, from the same checkpoint."""
    for i, records in enumerate(batches):
        spark.createDataFrame(records, WIRE_RECORD_SCHEMA).write.parquet(f"{topics.path(topic)}/slice-{i}")
        query = start()
        query.awaitTermination()
        assert query.exception() is None


def test_latest_positions_do_not_depend_on_arrival(spark, tmp_path):
    topics = Topics(folder=f"{tmp_path}/topics")
    rows = [record(TOPIC_REPORTS, 1, 2000, 1, 1000, x=1.0), record(TOPIC_REPORTS, 2, 3000, 2, 2500),
            record(TOPIC_REPORTS, 3, 4000, 1, 900_000_000, x=9.0),  # dated in the future
            record(TOPIC_REPORTS, 4, 5000, 1, 4000, x=2.0), record(TOPIC_REPORTS, 5, 6000, 1, 500, x=3.0),  # late
            record(TOPIC_REPORTS, 6, 7000, 1, 4000, x=4.0), record(TOPIC_REPORTS, 7, 7000, 3, 1, velocity=None)]
    for name, batches in (("one", [rows]), ("many", [rows[:2], rows[2:4], rows[4:6], [rows[1], rows[6]]]),
                          ("backwards", [rows[4:], rows[:4]])):
        own, table = Topics(folder=f"{topics.folder}/{name}"), f"{tmp_path}/{name}"
        run_on(spark, own, TOPIC_REPORTS, batches, lambda: latest_positions_stream(
            spark, own, f"{table}/checkpoint", f"{table}/positions", f"{table}/rejects", group="fleet", trigger=NOW))
        found = {r["planeId"]: r for r in read_snapshot(spark, f"{table}/positions").collect()}
        assert {p: (r["kafka_offset"], r["timestamp"] - T0, r["x"]) for p, r in found.items()} == {
            1: (6, 4000, 4.0), 2: (2, 2500, 0.5)}
        refused = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/rejects").collect()
        assert sorted((r["kafka_offset"], r["reason"]) for r in refused) == [
            (3, "ahead_of_arrival"), (7, "missing_or_mistyped:velocity")]


def test_a_silence_is_reported_once_while_it_lasts(spark, tmp_path):
    def heard(offset, second, plane, late_ms=0, **fields):
        return record(TOPIC_REPORTS, offset, second * 1000, plane, second * 1000 - late_ms, **fields)

    rows = [heard(0, 0, 1), heard(1, 0, 2), heard(2, 10, 2), heard(3, 600, 3, x="?"), heard(4, 600, 3),
            heard(5, 601, 3),  # plane 1 has been silent for more than 600 seconds
            heard(6, 605, 1, late_ms=60_001), heard(7, 606, 1, late_ms=-1),  # late and future-dated: no signs of life
            heard(8, 610, 2), heard(9, 700, 1), heard(10, 1200, 3, timestamp=None), heard(11, 1301, 3), heard(12, 5000, 4, 90_000)]
    expected = [(1, 0, 700), (1, 700, None), (2, 610, None), (3, 601, 1301), (3, 1301, None)]

    def seconds(found, *others):
        at = [(F.unix_seconds(c) - T0 // 1000).alias(c) for c in ("last_heard", "heard_again")]
        return sorted(map(tuple, found.select("planeId", *at, *others).collect()), key=str)

    for name, batches in (("one", [rows]), ("single", [[r] for r in rows]),
                          ("repeated", [rows[:6], rows[6:9], [*rows[:4], rows[9]], rows[9:12], [*rows[6:], rows[0]]])):
        topics, table = Topics(folder=f"{tmp_path}/topics-{name}"), f"{tmp_path}/{name}"
        run_on(spark, topics, TOPIC_REPORTS, batches, lambda: lost_contact_stream(
            spark, topics, f"{table}/checkpoint", f"{table}/heard", f"{table}/silences", trigger=NOW))
        assert seconds(recorded_silences(spark, f"{table}/silences")) == sorted(expected, key=str), name
        alarms = seconds(spark.read.parquet(f"{table}/silences").filter("heard_again is null"), "revision")
        assert len(alarms) == len({a[:2] for a in alarms})
        if name == "single":
            assert alarms == [(1, 0, None, 5), (1, 700, None, 11), (2, 610, None, 11), (3, 1301, None, 12)]


def test_a_second_over_several_batches_is_searched_once(spark, tmp_path):
    stats = {"avgVelocity": 5.0, "maxVelocity": 5.0, "minVelocity": 5.0}

    def report(offset, arrival, plane, sent, x):
        return record(TOPIC_VELOCITIES, offset, arrival, plane, sent, x=x, **stats)

    batches = [[report(0, 100, 1, 50, 0.0), report(1, 200, 2, 900_000_000, 0.0)],  # the second is dated in the future
               [report(2, 30_000, 2, 900, 1.0), report(2, 30_000, 2, 900, 1.0), report(3, 30_000, 4, 29_000, 7.0)],
               [report(4, 60_900, 3, 950, 3.0)],
               [report(5, 62_000, 5, 990, 0.5), report(6, 62_000, 5, 61_000, 0.5)],  # offset 5 is late
               [report(7, 500_000, 6, 499_000, 0.5)]]
    topics, table = Topics(folder=f"{tmp_path}/topics"), f"{tmp_path}/table"
    counts = []

    def start():
        return nearest_seconds_stream(spark, topics, f"{table}/checkpoint", f"{table}/open", f"{table}/late", trigger=NOW)

    def written():
        stored = spark.read.option("recursiveFileLookup", "true").parquet(topics.path(TOPIC_NEIGHBOURS))
        return decode_neighbour_records(stored)

    for i, records in enumerate(batches):
        spark.createDataFrame(records, WIRE_RECORD_SCHEMA).write.parquet(f"{topics.path(TOPIC_VELOCITIES)}/slice-{i}")
        start().awaitTermination()
        counts.append(written().count())
    assert counts == [0, 0, 0, 4, 6]
    close_open_seconds(spark, topics, f"{table}/open")
    close_open_seconds(spark, topics, f"{table}/open")

    found = written()
    assert sorted(r["offset"] for r in found.collect()) == [0, 1, 2, 2, 3, 4, 6, 7]
    again = with_nearest(found.drop("nearestPlanes"))
    assert sorted(map(str, again.select(found.columns).collect())) == sorted(map(str, found.collect()))
    late = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/late").collect()
    assert [r["offset"] for r in late] == [5]


def test_consumed_positions_join_up_over_restarts(spark, tmp_path):
    stats = {"avgVelocity": 5.0, "maxVelocity": 5.0, "minVelocity": 5.0, "nearestPlanes": []}

    def at(part, *offsets):
        return [record(TOPIC_NEIGHBOURS, o, o, 1, 0, part=part, **stats) for o in offsets]

    unreadable = (None, bytearray(b"nope"), TOPIC_NEIGHBOURS, 0, 9, datetime(2024, 1, 1), 0)
    batches = [at(0, 3, 4, 4) + at(1, 10), at(0, 7) + [unreadable], at(1, 11, 12), at(0, 7, 12) + at(2, 0)]
    topics, table = Topics(folder=f"{tmp_path}/topics"), f"{tmp_path}/table"
    run_on(spark, topics, TOPIC_NEIGHBOURS, batches, lambda: tracked_address_stream(
        spark, topics, f"{table}/checkpoint", f"{table}/output", f"{table}/positions",
        lambda: SlotResolver(["A", "B"]), trigger=NOW))
    found = sorted(map(tuple, consumed_positions(spark, f"{table}/positions").collect()))
    assert found == [(0, 0, 3, 5, 2), (0, 1, 10, 11, 1), (1, 0, 5, 10, 2), (2, 1, 11, 13, 2), (3, 0, 10, 13, 1), (3, 2, 0, 1, 1)]
    output = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}/output")
    assert sorted((r["partition"], r["offset"]) for r in output.collect()) == [
        (0, 3), (0, 4), (0, 4), (0, 7), (0, 12), (1, 10), (1, 11), (1, 12), (2, 0)]


def test_a_snapshot_counts_once_it_is_complete(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert read_snapshot(spark, path) is None
    for batch in range(KEPT + 2):
        write_snapshot(spark.range(batch), path, batch)
    assert read_snapshot(spark, path).count() == KEPT + 1
    assert read_snapshot(spark, path, before=KEPT).count() == KEPT - 1
    spark.range(99).write.parquet(f"{path}/rows-{KEPT + 2}")  # broken off before it was marked
    assert newest_batch(spark, path) == KEPT + 1
