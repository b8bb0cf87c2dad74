"""Streaming steps replayed from folder topics: one file per micro-batch, in file order."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from aeroflux.operators.lookup import SlotResolver
from aeroflux.schemas import TOPIC_NEIGHBOURS, TOPIC_REPORTS, TOPIC_VELOCITIES, WIRE_RECORD_SCHEMA
from aeroflux.sources.messages import decode_velocity_records
from aeroflux.sources.transport import Topics
from aeroflux.streaming import jobs

T0 = 1704067200000
NOW = {"availableNow": True}
# A slot table made up for the test.
COUNTRIES = ["Aldmere", "Brisa Vale", "Corvanne", "Dunholt", "Østerlund", "Fennick Reach", "Çamlıova"]

# Files of one replay, made up for the test: (planeId, offset from T0 in ms, velocity) per record.
FILES = [
    [(1, 100, 100.0), (1, 200, 200.0), (2, 300, 50.0)],
    [(1, 900, 600.0), (2, 1100, 10.0)],
    [(3, 5000, 1.0)],
    [(3, 6000, 2.0)],
    [(1, 500, 999.0)],
    [(3, 60000, 3.0)],
]


def _stage(spark, topics: Topics, topic: str, files, set_times: bool = True) -> None:
    """Write each file of records as its own folder; by default with file times one second apart."""
    offset = 0
    for i, records in enumerate(files):
        rows = []
        for plane, dt_ms, velocity in records:
            value = json.dumps({"planeId": plane, "x": 0.5, "y": 0.25, "z": 1.0,
                                "timestamp": T0 + dt_ms, "velocity": velocity}).encode()
            rows.append((None, bytearray(value), topic, 0, offset, None, 0))
            offset += 1
        folder = f"{topics.path(topic)}/file-{i:02d}"
        (spark.createDataFrame(rows, WIRE_RECORD_SCHEMA)
         .withColumn("timestamp", F.current_timestamp()).coalesce(1).write.parquet(folder))
        if set_times:
            for name in os.listdir(folder):
                os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))


def _velocities(spark, topics: Topics):
    out = spark.read.option("recursiveFileLookup", "true").parquet(topics.path(TOPIC_VELOCITIES))
    return {(r.offset): r.avgVelocity for r in decode_velocity_records(out).collect()}


def _offsets():
    return [(plane, dt) for records in FILES for plane, dt, _ in records]


def test_micro_batch_mode_groups_within_each_batch(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    _stage(spark, topics, TOPIC_REPORTS, FILES)
    query = jobs.velocity_stream(spark, topics, str(tmp_path / "ckpt"), trigger=NOW, max_files_per_trigger=1)
    query.awaitTermination()
    got = _velocities(spark, topics)
    assert [got[i] for i in range(9)] == [150.0, 150.0, 50.0, 600.0, 10.0, 1.0, 2.0, 999.0, 3.0]


def test_a_report_from_the_future_does_not_make_later_ones_late(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    ahead = int(time.time() * 1000) - T0 + 365 * 86_400_000  # made up: a year after it arrives
    _stage(spark, topics, TOPIC_REPORTS, [[(9, ahead, 1.0)], *FILES])
    jobs.velocity_stream(spark, topics, str(tmp_path / "ckpt"), mode="event_time", trigger=NOW,
                         max_files_per_trigger=1).awaitTermination()
    jobs.rejects_stream(spark, topics, str(tmp_path / "ckpt-rejects"), str(tmp_path / "rejects"), trigger=NOW,
                        max_ahead_ms=jobs.MAX_AHEAD_MS).awaitTermination()
    got = _velocities(spark, topics)
    assert 0 not in got and got[1] == got[2] == got[4] == 300.0
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r.offset, r.reason) for r in rejects] == [(0, "ahead_of_arrival")]


def test_event_time_mode_emits_each_second_once_and_drops_late_rows(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    _stage(spark, topics, TOPIC_REPORTS, FILES)
    query = jobs.velocity_stream(spark, topics, str(tmp_path / "ckpt"), mode="event_time", trigger=NOW,
                                 max_files_per_trigger=1)
    query.awaitTermination()
    got = _velocities(spark, topics)
    # Offset 7 arrives after the watermark passed its second; offset 8's second is still open.
    assert got == {0: 300.0, 1: 300.0, 2: 50.0, 3: 300.0, 4: 10.0, 5: 1.0, 6: 2.0}


def test_restart_resumes_after_the_last_batch(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    checkpoint = str(tmp_path / "ckpt")
    _stage(spark, topics, TOPIC_REPORTS, FILES[:2])
    jobs.velocity_stream(spark, topics, checkpoint, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    first = _velocities(spark, topics)
    assert sorted(first) == [0, 1, 2, 3, 4]
    staged = Topics(folder=str(tmp_path / "topics"))
    for i, records in enumerate(FILES[2:], start=2):
        _stage_one(spark, staged, i, records, first_offset=sum(len(f) for f in FILES[:i]))
    jobs.velocity_stream(spark, topics, checkpoint, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    again = _velocities(spark, topics)
    assert sorted(again) == list(range(9))
    assert {k: again[k] for k in first} == first


def _stage_one(spark, topics, i, records, first_offset):
    rows = []
    for n, (plane, dt_ms, velocity) in enumerate(records):
        value = json.dumps({"planeId": plane, "x": 0.5, "y": 0.25, "z": 1.0,
                            "timestamp": T0 + dt_ms, "velocity": velocity}).encode()
        rows.append((None, bytearray(value), TOPIC_REPORTS, 0, first_offset + n, None, 0))
    folder = f"{topics.path(TOPIC_REPORTS)}/file-{i:02d}"
    spark.createDataFrame(rows, WIRE_RECORD_SCHEMA).withColumn(
        "timestamp", F.current_timestamp()).coalesce(1).write.parquet(folder)


def test_all_three_steps_chain_through_topics(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    _stage(spark, topics, TOPIC_REPORTS, FILES)
    checkpoints = str(tmp_path / "ckpt")
    for start in (jobs.velocity_stream, jobs.nearest_stream):
        start(spark, topics, f"{checkpoints}/{start.__name__}", trigger=NOW).awaitTermination()
    out = str(tmp_path / "out")
    query = jobs.address_stream(spark, topics, f"{checkpoints}/address", out, lambda: SlotResolver(COUNTRIES),
                                metrics_path=str(tmp_path / "metrics"), trigger=NOW)
    query.awaitTermination()
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out).collect()
    assert len(rows) == 9
    assert {r.address for r in rows} == {COUNTRIES[0]}
    by_offset = {r.offset: r for r in rows}
    # Offset 0 (plane 1 at +100 ms) shares its second with plane 2 at the same coordinates.
    assert [(p.distance, p.planeId) for p in by_offset[0].nearestPlanes] == [(0.0, 2)]
    metrics = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "metrics"))
    assert metrics.agg(F.sum("rows"), F.sum("failed")).first() == (9, 0)


def test_latest_start_skips_what_was_there(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    neighbours = [[(1, 100, 100.0)], [(2, 200, 50.0)]]
    _stage_neighbours(spark, topics, neighbours[:1], 0)
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "ckpt")
    jobs.address_stream(spark, topics, checkpoint, out, lambda: SlotResolver(COUNTRIES), trigger=NOW,
                        starting="latest").awaitTermination()
    _stage_neighbours(spark, topics, neighbours[1:], 1, future=True)
    jobs.address_stream(spark, topics, checkpoint, out, lambda: SlotResolver(COUNTRIES), trigger=NOW,
                        starting="latest").awaitTermination()
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out).collect()
    assert [r.planeId for r in rows] == [2]


def _stage_neighbours(spark, topics, files, first, future=False):
    for i, records in enumerate(files, start=first):
        rows = []
        for plane, dt_ms, velocity in records:
            value = json.dumps({"planeId": plane, "x": 0.5, "y": 0.25, "z": 1.0, "timestamp": T0 + dt_ms,
                                "velocity": velocity, "avgVelocity": velocity, "maxVelocity": velocity,
                                "minVelocity": velocity, "nearestPlanes": [{"_1": 1.5, "_2": 9}]}).encode()
            rows.append((None, bytearray(value), TOPIC_NEIGHBOURS, 0, i, None, 0))
        folder = f"{topics.path(TOPIC_NEIGHBOURS)}/file-{i:02d}"
        spark.createDataFrame(rows, WIRE_RECORD_SCHEMA).withColumn(
            "timestamp", F.current_timestamp()).coalesce(1).write.parquet(folder)
        if future:
            for name in os.listdir(folder):
                t = os.path.getmtime(os.path.join(folder, name)) + 5
                os.utime(os.path.join(folder, name), (t, t))


def test_published_reports_feed_step_one(spark, tmp_path, small_root):
    from aeroflux.plans import reports
    from aeroflux.sources.transport import publish

    topics = Topics(folder=str(tmp_path / "topics"))
    published = reports.publish_reports(spark, small_root).withColumnsRenamed(
        {"kafka_partition": "partition", "kafka_offset": "offset"})
    publish(published, topics, TOPIC_REPORTS)
    jobs.velocity_stream(spark, topics, str(tmp_path / "ckpt"), trigger=NOW).awaitTermination()
    out = spark.read.option("recursiveFileLookup", "true").parquet(topics.path(TOPIC_VELOCITIES))
    assert out.count() == reports.conform_reports(spark, small_root).count()
    batch = reports.velocity_stats_1s(spark, small_root).select("planeId", "timestamp", "velocity", "avgVelocity")
    streamed = decode_velocity_records(out).select("planeId", "timestamp", "velocity", "avgVelocity")
    assert batch.exceptAll(streamed).isEmpty() and streamed.exceptAll(batch).isEmpty()


def test_console_preview_runs(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    _stage_neighbours(spark, topics, [[(1, 100, 100.0), (2, 200, 50.0)]], 0)
    query = jobs.preview_stream(spark, topics, str(tmp_path / "ckpt"), lambda: SlotResolver(COUNTRIES),
                                trigger=NOW)
    query.awaitTermination()
    assert query.exception() is None
    assert query.lastProgress["numInputRows"] == 2


def test_pipeline_runs_continuously_until_stopped(spark, tmp_path):
    import time

    topics = Topics(folder=str(tmp_path / "topics"))
    out = str(tmp_path / "out")
    queries = jobs.pipeline_streams(spark, topics, str(tmp_path / "ckpt"), out, lambda: SlotResolver(COUNTRIES),
                                    trigger={"processingTime": "1 second"})
    try:
        _stage(spark, topics, TOPIC_REPORTS, FILES, set_times=False)
        deadline = time.time() + 120
        count = 0
        while time.time() < deadline and count < 9:
            time.sleep(2)
            try:
                count = spark.read.option("recursiveFileLookup", "true").parquet(out).count()
            except Exception:
                count = 0
        assert count == 9
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()


def test_kafka_options_name_the_topic_and_start(spark):
    import pytest

    from aeroflux.sources.transport import kafka_source_options

    topics = Topics(bootstrap_servers="broker:9092", kafka_options={"maxOffsetsPerTrigger": "100000"})
    opts = kafka_source_options(topics, TOPIC_NEIGHBOURS, "latest", "address-step")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": TOPIC_NEIGHBOURS,
                    "startingOffsets": "latest", "groupIdPrefix": "address-step",
                    "maxOffsetsPerTrigger": "100000"}
    with pytest.raises(ValueError):
        Topics()
    with pytest.raises(ValueError):
        Topics(bootstrap_servers="broker:9092", folder="/somewhere")


def test_fail_mode_stops_the_stream(spark, tmp_path):
    import pytest

    topics = Topics(folder=str(tmp_path / "topics"))
    rows = [(None, bytearray(b"nope"), TOPIC_REPORTS, 0, 0, None, 0)]  # a made-up unreadable record
    spark.createDataFrame(rows, WIRE_RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp()).write.parquet(
        f"{topics.path(TOPIC_REPORTS)}/file-00")
    query = jobs.velocity_stream(spark, topics, str(tmp_path / "ckpt"), on_reject="fail", trigger=NOW)
    with pytest.raises(Exception, match="record does not bind"):
        query.awaitTermination()


def test_rejects_stream_quarantines_what_cannot_bind(spark, tmp_path):
    topics = Topics(folder=str(tmp_path / "topics"))
    rows = [(None, bytearray(b"nope"), TOPIC_REPORTS, 0, 0, None, 0),  # made-up unreadable record
            (None, bytearray(b'{"planeId":1,"x":1,"y":1,"z":1,"timestamp":5,"velocity":1}'), TOPIC_REPORTS, 0, 1,
             None, 0)]
    spark.createDataFrame(rows, WIRE_RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp()).write.parquet(
        f"{topics.path(TOPIC_REPORTS)}/file-00")
    out = str(tmp_path / "rejects")
    jobs.rejects_stream(spark, topics, str(tmp_path / "ckpt"), out, trigger=NOW).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert [(r.offset, r.value, r.reason) for r in got] == [(0, "nope", "not_json_object")]
