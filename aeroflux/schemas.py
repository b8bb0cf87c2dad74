"""Record types of the three enrichment stages.

Each stage keeps every field of the one before it, in order:

* report:      planeId, x, y, z, timestamp, velocity
* velocities:  + avgVelocity, maxVelocity, minVelocity
* neighbours:  + nearestPlanes, a list of (distance, planeId) pairs
* addressed:   + address

``timestamp`` is the event time in epoch milliseconds, kept as a long.  x is
read as latitude and y as longitude by the address step; the neighbour step
treats (x, y, z) as plain Cartesian coordinates.
"""

from __future__ import annotations

from pyspark.sql import types as T

REPORT_FIELDS = ["planeId", "x", "y", "z", "timestamp", "velocity"]
STAT_FIELDS = ["avgVelocity", "maxVelocity", "minVelocity"]
BASE_FIELDS = REPORT_FIELDS + STAT_FIELDS
COORDINATES = ["x", "y", "z"]
# Fields that must be finite numbers, not only present, for a record to bind.
FINITE_REPORT_FIELDS = ["x", "y", "z", "velocity"]
FINITE_BASE_FIELDS = FINITE_REPORT_FIELDS + STAT_FIELDS

REPORT_SCHEMA = T.StructType([
    T.StructField("planeId", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("velocity", T.DoubleType()),
])

VELOCITY_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [
    T.StructField(name, T.DoubleType()) for name in STAT_FIELDS
])

NEIGHBOUR = T.StructType([
    T.StructField("distance", T.DoubleType()),
    T.StructField("planeId", T.LongType()),
])
NEIGHBOURS = T.ArrayType(NEIGHBOUR)

# On the wire a pair is written as a Scala tuple: {"_1": distance, "_2": planeId}.
WIRE_NEIGHBOUR = T.StructType([
    T.StructField("_1", T.DoubleType()),
    T.StructField("_2", T.LongType()),
])

NEIGHBOURS_WIRE_SCHEMA = T.StructType(VELOCITY_SCHEMA.fields + [
    T.StructField("nearestPlanes", T.ArrayType(WIRE_NEIGHBOUR)),
])

NEIGHBOURS_SCHEMA = T.StructType(VELOCITY_SCHEMA.fields + [
    T.StructField("nearestPlanes", NEIGHBOURS),
])

ADDRESSED_SCHEMA = T.StructType(NEIGHBOURS_SCHEMA.fields + [
    T.StructField("address", T.StringType()),
])

# Columns of a message-queue record, as a Kafka source delivers them.
WIRE_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Topic names of the three-step feed.
TOPIC_REPORTS = "plane_data"
TOPIC_VELOCITIES = "plane_data_with_velocities"
TOPIC_NEIGHBOURS = "plane_data_with_addresses"
