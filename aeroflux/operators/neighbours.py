"""Step two: the k nearest reports of other planes within the same time bucket.

For every report, the candidates are the other reports of its bucket with a
different ``planeId``; repeated rows are separate candidates.  The k candidates
smallest by (distance, planeId) are taken first, then equal (distance, planeId)
pairs are dropped, so fewer than k pairs may remain; the list is ascending.
Neighbours are reports, not distinct planes: one plane may fill several places.

How it runs at scale
--------------------
1. Buckets of at most ``brute_limit`` rows, nearly all of a feed, are clustered by bucket.
   A task pairs the rows of each bucket in memory and appends the lists, so the rows
   themselves move once, and pairs never leave the task.
2. Rows of larger buckets collapse into distinct points (bucket, planeId, x, y, z) with a
   multiplicity; every copy of a point gets the same answer and every copy of a candidate
   holds the same pair.  A replayed segment or a stuck transmitter therefore costs one point,
   however many rows.  The points are searched by regions (see ``crowds``), and their lists joined
   back to the rows.  Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.functions.geometry import distance
from aeroflux.functions.time import SECOND_MS, time_bucket
from aeroflux.operators.crowds import AXES, BLOCK_POINTS, POINT, crowd_lists, first_of_each, pair_lists
from aeroflux.operators.groups import equal_groups, pairs_in_groups, runs, whole_groups
from aeroflux.schemas import NEIGHBOURS

DEFAULT_K = 5
# Rows of a bucket whose pairs a task compares in memory.
BRUTE_LIMIT = 4096
# Planes of a crowded bucket that a task compares with as many others.
CELL_PLANES = 256
# Rows of a crowded bucket that are paired with as many others at a time when every pair is returned.
PAIR_CELL_ROWS = 256
# So many of these cells go to one task, about.
TASK_CELLS = 256
# Stands for the bucket of rows that lack a time, a plane or a position: they are nobody's neighbours.
NOWHERE = -(1 << 63)


def empty_neighbours() -> Column:
    return F.array().cast(NEIGHBOURS)


def distinct_points(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """Distinct (bucket, planeId, x, y, z) with the number of rows at each, ``_mult``."""
    return (reports
            .select(time_bucket("timestamp", width_ms).alias("_bucket"), "planeId", "x", "y", "z")
            .groupBy(*POINT)
            .agg(F.count(F.lit(1)).alias("_mult")))


def _keyed(reports: DataFrame, width_ms: int) -> DataFrame:
    known = F.lit(True)
    for name in ("planeId", *AXES):
        known &= F.col(name).isNotNull()
    return reports.withColumn("_bucket", F.coalesce(F.when(known, time_bucket("timestamp", width_ms)), F.lit(NOWHERE)))


def _crowded(keyed: DataFrame, brute_limit: int) -> tuple[DataFrame, int]:
    """The buckets with more than ``brute_limit`` rows, and the number of rows in them.

    They are few, one for ``brute_limit`` rows at most, so they can be broadcast.
    """
    buckets = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > brute_limit)
    return buckets, buckets.agg(F.sum("_n")).first()[0] or 0


def _nearest_in_groups(own: np.ndarray, group: np.ndarray, plane: np.ndarray, places: tuple, k: int) -> tuple:
    """The first k candidates by (distance, planeId) in its line of ``group`` for each row of ``own``.

    Only candidates as near as the k-th are put in order.
    """
    with np.errstate(over="ignore"):
        dx, dy, dz = (a[own][:, :, None] - a[group][:, None] for a in places)
        apart = np.sqrt(dx * dx + dy * dy + dz * dz)
    apart[plane[own][:, :, None] == plane[group][:, None]] = np.nan  # sorted last
    last = np.inf
    if group.shape[1] > k:
        last = np.partition(apart, k - 1, axis=2)[:, :, k - 1:k]
        last[np.isnan(last)] = np.inf
    line, row, other = np.nonzero(apart <= last)
    far, planes = first_of_each(line * own.shape[1] + row, apart[line, row, other], plane[group[line, other]], own.size, k)
    return far.reshape(*own.shape, k), planes.reshape(*own.shape, k)


def _append_lists(clustered: DataFrame, k: int) -> DataFrame:
    """Append ``nearestPlanes`` to rows that are clustered and sorted by ``_bucket``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_bucket"):
            table = table.combine_chunks()
            bucket = table.column("_bucket").to_numpy()
            plane = table.column("planeId").fill_null(0).to_numpy()
            x, y, z = (table.column(a).to_numpy() for a in AXES)
            far, planes = np.full((len(table), k), np.nan), np.zeros((len(table), k), np.int64)
            for own, group in equal_groups(bucket):
                far[own], planes[own] = _nearest_in_groups(own, group, plane, (x, y, z), k)
            far[bucket == NOWHERE] = np.nan
            there = ~np.isnan(far)
            there[:, 1:] &= (far[:, 1:] != far[:, :-1]) | (planes[:, 1:] != planes[:, :-1])
            yield from table.append_column("nearestPlanes", pair_lists(far, planes, there)).to_batches()

    return clustered.mapInArrow(search, T.StructType([*clustered.schema.fields, T.StructField("nearestPlanes", NEIGHBOURS)]))


def _with_lists(reports: DataFrame, stats: bool, k: int, width_ms: int, brute_limit: int, block_points: int) -> DataFrame:
    if not reports.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("the neighbour search needs spark.checkpoint.dir to be set")
    keyed = _keyed(reports, width_ms)
    mean = F.least(F.greatest(F.avg("velocity"), F.min("velocity")), F.max("velocity"))
    columns = [*reports.columns, *(["avgVelocity", "maxVelocity", "minVelocity"] if stats else []), "nearestPlanes"]

    buckets, rows = _crowded(keyed, brute_limit)
    few = keyed.join(F.broadcast(buckets), "_bucket", "left_anti") if rows else keyed
    few = few.repartition("_bucket")
    if stats:
        of_plane = Window.partitionBy("_bucket", "planeId")
        low, high = F.min("velocity").over(of_plane), F.max("velocity").over(of_plane)
        few = few.withColumns({"avgVelocity": F.least(F.greatest(F.avg("velocity").over(of_plane), low), high),
                               "maxVelocity": high, "minVelocity": low})
    found = _append_lists(few.sortWithinPartitions("_bucket", "planeId"), k).select(*columns)
    if not rows:
        return found

    many = keyed.join(F.broadcast(buckets), "_bucket", "left_semi")
    points = many.filter(F.col("_bucket") != NOWHERE).groupBy(*POINT).agg(F.count(F.lit(1)).alias("_mult"))
    answers = crowd_lists(points, rows, k, block_points)
    if stats:
        answers = answers.join(many.groupBy("_bucket", "planeId").agg(
            mean.alias("avgVelocity"), F.max("velocity").alias("maxVelocity"), F.min("velocity").alias("minVelocity")),
            ["_bucket", "planeId"])
    joined = many.join(answers, POINT, "left").withColumn(
        "nearestPlanes", F.coalesce(F.col("nearestPlanes"), empty_neighbours()))
    return found.unionByName(joined.select(*columns))


def with_nearest(reports: DataFrame, k: int = DEFAULT_K, width_ms: int = SECOND_MS,
                 brute_limit: int = BRUTE_LIMIT, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Append ``nearestPlanes`` to every row; a row without candidates gets an empty list.

    Needs a checkpoint folder, whatever the size of the buckets.
    """
    return _with_lists(reports, False, k, width_ms, brute_limit, block_points)


def with_stats_and_nearest(reports: DataFrame, k: int = DEFAULT_K, width_ms: int = SECOND_MS,
                           brute_limit: int = BRUTE_LIMIT, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Append the velocity statistics of each row's (planeId, bucket) and its neighbour list.

    Both need the rows of a bucket together, so they share one shuffle.
    """
    return _with_lists(reports, True, k, width_ms, brute_limit, block_points)


def nearest_by_point(reports: DataFrame, k: int = DEFAULT_K, width_ms: int = SECOND_MS,
                     brute_limit: int = BRUTE_LIMIT, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Nearest-neighbour lists per distinct point: POINT columns and ``nearestPlanes``."""
    rows = with_nearest(reports.select("planeId", *AXES, "timestamp"), k, width_ms, brute_limit, block_points)
    return (rows.withColumn("_bucket", time_bucket("timestamp", width_ms))
            .groupBy(*POINT).agg(F.first("nearestPlanes").alias("nearestPlanes")))


def neighbour_ids(pairs: str = "nearestPlanes") -> Column:
    """Id-only view of a neighbour list, in the same order."""
    return F.transform(F.col(pairs), lambda p: p["planeId"])


def _crowded_pairs(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """The pairs of crowded buckets.  The rows of a bucket are dealt into its ``_parts``; each two parts, and each
    part with itself, meet in one cell.

    A row is followed by its pairs with a part in one direction and then in the other.  So the two equal distances
    lie near each other, and compressed files hold them once.
    """
    part, other = F.col("_part"), F.col("_other")
    dealt = rows.select("_bucket", "_parts", F.struct(*keys, "planeId", *AXES).alias("_row"),
                        F.pmod(F.xxhash64(*keys, "planeId", *AXES), "_parts").alias("_part"))
    first = (dealt.withColumn("_other", F.explode(F.sequence("_part", F.col("_parts") - 1)))
             .select("_bucket", (part * F.col("_parts") + other).alias("_cell"), "_row", (part == other).alias("_same")))
    second = (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), "_part")))
              .select("_bucket", (other * F.col("_parts") + part).alias("_cell"), "_row"))
    # By number of tasks, not of bytes: the work lies in the pairs.
    first, second = (side.repartition(tasks, "_bucket", "_cell") for side in (first, second))
    parts = second.groupBy("_bucket", "_cell").agg(F.collect_list("_row").alias("_rows"))
    ways = F.when(F.col("_same"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    met = (first.join(parts.hint("merge"), ["_bucket", "_cell"])
           .select("_bucket", "_row", "_rows", F.explode(ways).alias("_back"))
           .select("_bucket", "_row", "_back", F.explode("_rows").alias("_met"))
           .filter(F.col("_row.planeId") != F.col("_met.planeId")))
    pairs = met.select("_bucket", F.when(F.col("_back"), F.col("_met")).otherwise(F.col("_row")).alias("a"),
                       F.when(F.col("_back"), F.col("_row")).otherwise(F.col("_met")).alias("b"))
    return pairs.select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in (*keys, "planeId")],
                        F.col("_bucket").alias("bucket"),
                        distance(*[F.col(f"{side}.{c}") for side in "ab" for c in AXES]).alias("distance"))


def pair_distances(reports: DataFrame, keys: list[str], width_ms: int = SECOND_MS,
                   cell_rows: int = PAIR_CELL_ROWS) -> DataFrame:
    """Every ordered pair of rows of different planes in the same bucket, with their distance.

    The result is quadratic in the bucket by definition.  Buckets are joined with themselves; the pairs of one with
    more than ``cell_rows`` rows are dealt over cells, so no task has to hold or pair a crowded bucket alone.
    """
    keyed = reports.select(*keys, "planeId", *AXES, time_bucket("timestamp", width_ms).alias("_bucket"))
    crowded = (keyed.groupBy("_bucket").agg(F.ceil(F.count(F.lit(1)) / cell_rows).alias("_parts"))
               .filter((F.col("_parts") > 1) & F.col("_bucket").isNotNull()))
    cells = crowded.agg(F.sum(F.col("_parts") * F.col("_parts"))).first()[0]
    few = keyed.join(F.broadcast(crowded), "_bucket", "left_anti") if cells else keyed
    a, b = (few.select(*[F.col(c).alias(f"{side}_{c}") for c in few.columns]) for side in "ab")
    found = a.join(b, (F.col("a__bucket") == F.col("b__bucket")) & (F.col("a_planeId") != F.col("b_planeId"))).select(
        *[F.col(f"{side}_{c}") for side in "ab" for c in (*keys, "planeId")], F.col("a__bucket").alias("bucket"),
        distance(*[F.col(f"{side}_{c}") for side in "ab" for c in AXES]).alias("distance"))
    if not cells:
        return found
    many = keyed.join(F.broadcast(crowded), "_bucket")
    return found.unionByName(_crowded_pairs(many, keys, -(-cells // TASK_CELLS)))


def neighbour_pair_counts(enriched: DataFrame) -> DataFrame:
    """Per ordered (planeId, neighbourId): list entries naming the neighbour and the smallest distance."""
    flat = enriched.select("planeId", F.explode("nearestPlanes").alias("n"))
    return flat.groupBy("planeId", F.col("n.planeId").alias("neighbourId")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("n.distance").alias("min_distance"))


def lonely_flags(reports: DataFrame, width_ms: int = SECOND_MS) -> DataFrame:
    """Rows with ``lonely``: no row of another plane shares the bucket.

    Decided from one (min, max) planeId aggregate per bucket, so no pairs are built.
    """
    keyed = reports.withColumn("_bucket", time_bucket("timestamp", width_ms))
    planes = keyed.groupBy("_bucket").agg(F.min("planeId").alias("_lo"), F.max("planeId").alias("_hi"))
    return keyed.join(planes, "_bucket").withColumn(
        "lonely", F.col("_lo") == F.col("_hi")).drop("_lo", "_hi", "_bucket")


def _cells(points: DataFrame) -> DataFrame:
    """Points of crowded buckets, sent to cells in which each two of their planes meet once.

    The planes of a bucket are dealt into parts.  Each two parts, and each part with itself, are one cell.
    """
    parts = points.groupBy("_bucket").agg(F.ceil(F.count_distinct("planeId") / CELL_PLANES).alias("_parts"))
    dealt = points.join(F.broadcast(parts), "_bucket").withColumn("_part", F.pmod(F.xxhash64("planeId"), "_parts"))
    sent = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    cell = F.least("_part", "_other") * F.col("_parts") + F.greatest("_part", "_other")
    return sent.select(*POINT, cell.alias("_cell"), F.when(F.col("_part") != F.col("_other"), F.col("_part"))
                       .otherwise(-1).alias("_part"))


def _closest_of_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two planes in a cell, the smallest distance between their points."""
    def smallest(pair: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(pair, kind="stable")
        pair, apart = pair[order], apart[order]
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else []
        return pair[starts], np.minimum.reduceat(apart, starts) if len(pair) else apart

    for table in whole_groups(batches, "_bucket", "_cell"):
        bucket, cell, plane, part, x, y, z = (
            table.column(c).to_numpy() for c in ("_bucket", "_cell", "planeId", "_part", *AXES))
        planes = runs(bucket, cell, plane)
        of = np.repeat(np.arange(len(planes)), planes[:, 1] - planes[:, 0])
        found = []
        for own, other in pairs_in_groups(bucket, cell):
            fits = (plane[own] < plane[other]) & ((part[own] != part[other]) | (part[own] < 0))
            own, other = own[fits], other[fits]
            with np.errstate(over="ignore"):
                dx, dy, dz = x[own] - x[other], y[own] - y[other], z[own] - z[other]
                found.append(smallest(of[own] * len(planes) + of[other], np.sqrt(dx * dx + dy * dy + dz * dz)))
        pair, apart = smallest(*map(np.concatenate, zip(*found)))
        first, second = planes[pair // len(planes), 0], planes[pair % len(planes), 0]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (plane[first], plane[second], bucket[first], apart)],
                                         ["plane_a", "plane_b", "bucket", "d"])


def closest_approach(reports: DataFrame, width_ms: int = SECOND_MS, brute_limit: int = 2 * CELL_PLANES) -> DataFrame:
    """Per unordered plane pair sharing a bucket: smallest distance, its earliest bucket, shared buckets.

    The pairs of points stay in the task that holds their bucket, or their cell of a crowded one; only one row
    for each two planes leaves it.
    """
    keyed = _keyed(reports, width_ms).select(*POINT).filter(F.col("_bucket") != NOWHERE)
    buckets, rows = _crowded(keyed, brute_limit)
    few = keyed.join(F.broadcast(buckets), "_bucket", "left_anti") if rows else keyed
    cells = few.select(*POINT, F.lit(0).cast("long").alias("_cell"), F.lit(-1).cast("long").alias("_part"))
    if rows:
        cells = cells.unionByName(_cells(keyed.join(F.broadcast(buckets), "_bucket", "left_semi").select(*POINT).distinct()))
    per_bucket = (cells.repartition("_bucket", "_cell").sortWithinPartitions("_bucket", "_cell", "planeId")
                  .mapInArrow(_closest_of_cells, "plane_a long, plane_b long, bucket long, d double"))
    best = per_bucket.groupBy("plane_a", "plane_b").agg(
        F.min(F.struct("d", "bucket")).alias("best"), F.count(F.lit(1)).alias("shared_buckets"))
    return best.select("plane_a", "plane_b", F.col("best.d").alias("min_distance"),
                       F.col("best.bucket").alias("bucket"), "shared_buckets")
