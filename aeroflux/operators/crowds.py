"""Nearest points of other planes in buckets too crowded to pair everything.

1. Range partitioning deals the points of a bucket over tasks.  What one task gets of a bucket is a
   *region*.  Its points are cut into blocks near each other, and each point looks through the blocks
   from the nearest on, until no other can hold a nearer point.
2. Only a point that may have nearer ones in another region, as the box around that region tells,
   is sent there.  So each point moves once, and few move twice.
3. The lists that a point got in its regions are merged.

Blocks adapt to the points, so dense clusters, coinciding points and far outliers need no special
case.  A region of one plane holds no candidate for its own points; how far these have to look follows
from the boxes around the other regions.

Rounding is monotone, so a distance between boxes, computed in the same steps as one
between points, bounds it without a margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.operators.groups import runs, whole_groups

BLOCK_POINTS = 256
# Blocks in a region, about.
REGION_BLOCKS = 64
AXES = ["x", "y", "z"]
POINT = ["_bucket", "planeId", *AXES]
_POINT = "_bucket long, planeId long, x double, y double, z double"
_LIST = "_found array<struct<distance:double,planeId:long>>"


def halves(places: np.ndarray, own: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cut the rows ``own`` of ``places`` into groups of at most ``size`` near each other."""
    todo = [own]
    while todo:
        own = todo.pop()
        if len(own) <= size:
            yield own
            continue
        with np.errstate(over="ignore"):
            axis = np.argmax(np.ptp(places[own], axis=0))
        middle = len(own) // 2
        order = np.argpartition(places[own, axis], middle)
        todo += [own[order[:middle]], own[order[middle:]]]


def blocks_of(points: dict, size: int) -> list[np.ndarray]:
    """The rows of each block, ordered by ``planeId``.  A plane that fills blocks of its own is kept apart."""
    places = np.column_stack([points[a] for a in AXES])
    _, of, counts = np.unique(points["planeId"], return_inverse=True, return_counts=True)
    large = np.flatnonzero(counts >= size)
    groups = [np.flatnonzero(of == p) for p in large] + [np.flatnonzero(~np.isin(of, large))]
    return [rows[np.argsort(points["planeId"][rows])] for g in groups if len(g) for rows in halves(places, g, size)]


def first_of_each(rows: np.ndarray, far: np.ndarray, planes: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` rows its first k candidates by (distance, planeId); the distance is NaN where there is none."""
    order = np.lexsort((planes, far, rows))
    rows, far, planes = rows[order], far[order], planes[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < k
    best, of = np.full((n, k), np.nan), np.zeros((n, k), np.int64)
    best[rows[kept], place[kept]], of[rows[kept], place[kept]] = far[kept], planes[kept]
    return best, of


def pair_lists(far: np.ndarray, planes: np.ndarray, there: np.ndarray) -> pa.Array:
    """One list of (distance, planeId) for each row, of the places that are ``there``."""
    ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))])
    pairs = pa.StructArray.from_arrays([pa.array(far[there]), pa.array(planes[there])], ["distance", "planeId"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


def _length(x, y, z, root):
    return root(x * x + y * y + z * z)


def nearest_rows(a: dict, b: dict, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k points of ``b`` by (distance, planeId), of other planes and within ``reach``,
    for each point of ``a``: rows of ``a``, rows of ``b`` and distances."""
    far = _length(*(a[c][:, None] - b[c] for c in AXES), np.sqrt)
    fits = (a["planeId"][:, None] != b["planeId"]) & (far <= reach[:, None])
    last = np.full((len(far), 1), np.inf)
    if far.shape[1] > k:
        last = np.partition(np.where(fits, far, np.inf), k - 1, axis=1)[:, k - 1:k]
    ties = fits & (far == last)  # in order of planeId, as the points of b are
    rows, found = np.nonzero(fits & (far < last) | ties & (np.cumsum(ties, axis=1) <= k))
    return rows, found, far[rows, found]


def nearest_in(own: dict, hosts: dict, reach: np.ndarray, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first k of ``hosts``, copies counted, for each point of ``own``, as ``first_of_each`` gives them."""
    blocks = [{c: hosts[c][rows] for c in ("planeId", *AXES, "_mult")} for rows in blocks_of(hosts, size)]
    low, high = (np.array([[f(b[a]) for a in AXES] for b in blocks]) for f in (np.min, np.max))
    one = np.array([b["planeId"][0] == b["planeId"][-1] for b in blocks])
    plane = np.array([b["planeId"][0] for b in blocks])
    best, of = np.full((len(reach), k), np.nan), np.zeros((len(reach), k), np.int64)
    with np.errstate(over="ignore"):
        for rows in blocks_of(own, size):
            mine = {c: own[c][rows] for c in ("planeId", *AXES)}
            places = np.column_stack([mine[a] for a in AXES])
            gap = np.maximum(0.0, np.maximum(places.min(axis=0) - high, low - places.max(axis=0)))
            near = _length(*gap.T, np.sqrt)
            if mine["planeId"][0] == mine["planeId"][-1]:
                near[one & (plane == mine["planeId"][0])] = np.nan  # no candidates there; sorted last
            limit, far, planes = reach[rows], best[rows], of[rows]
            for j in np.argsort(near):
                if not near[j] <= limit.max():
                    break
                at, found, apart = nearest_rows(mine, blocks[j], limit, k)
                if not len(at):
                    continue
                copies = np.minimum(blocks[j]["_mult"][found], k)
                had = np.nonzero(~np.isnan(far))
                far, planes = first_of_each(
                    np.concatenate([had[0], np.repeat(at, copies)]), np.concatenate([far[had], np.repeat(apart, copies)]),
                    np.concatenate([planes[had], np.repeat(blocks[j]["planeId"][found], copies)]), len(rows), k)
                limit = np.fmin(limit, far[:, k - 1])
            best[rows], of[rows] = far, planes
    return best, of


def _around(points: DataFrame, k: int) -> DataFrame:
    """For each region ``_region`` of a bucket how far its points may have to look at most, ``_reach``,
    and the other regions within that distance, ``_others``."""
    ends = [f(a).alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))]
    planes = points.groupBy("_bucket", "_region", "planeId").agg(F.sum("_mult").alias("rows"), *ends)
    regions = planes.groupBy("_bucket", "_region").agg(
        F.sum("rows").alias("rows"), F.min("planeId").alias("p0"), F.max("planeId").alias("p1"),
        # Rows that are certainly not of one plane: all but those of the plane with most.
        (F.sum("rows") - F.max("rows")).alias("others"),
        *[f(f"{a}{i}").alias(f"{a}{i}") for a in AXES for i, f in enumerate((F.min, F.max))])
    a, b = (regions.select(*[F.col(c).alias(side + c) for c in regions.columns]) for side in "ab")
    gap = [F.greatest(F.lit(0.0), F.col(f"a{c}0") - F.col(f"b{c}1"), F.col(f"b{c}0") - F.col(f"a{c}1")) for c in AXES]
    span = [F.greatest(F.col(f"a{c}1") - F.col(f"b{c}0"), F.col(f"b{c}1") - F.col(f"a{c}0")) for c in AXES]
    one = F.col("bp0") == F.col("bp1")
    sure = F.when(one & ~F.col("bp0").between(F.col("ap0"), F.col("ap1")), F.col("brows")).otherwise(F.col("bothers"))
    of_a = Window.partitionBy("a_bucket", "a_region")
    so_far = of_a.orderBy("_far", "b_region").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    box: list[Column] = [F.col(f"b{c}{i}").alias(f"{c}{i}") for c in AXES for i in range(2)]
    return (a.join(b, F.col("a_bucket") == F.col("b_bucket"))
            .withColumns({"_near": _length(*gap, F.sqrt), "_far": _length(*span, F.sqrt), "_sure": sure})
            .withColumn("_enough", F.when(F.sum("_sure").over(so_far) >= k, F.col("_far")))
            .withColumn("_reach", F.coalesce(F.min("_enough").over(of_a), F.lit(float("inf"))))
            .filter((F.col("_near") <= F.col("_reach")) & (F.col("a_region") != F.col("b_region"))
                    & ~(one & (F.col("ap0") == F.col("ap1")) & (F.col("ap0") == F.col("bp0"))))
            .groupBy(F.col("a_bucket").alias("_bucket"), F.col("a_region").alias("_region"))
            .agg(F.first("_reach").alias("_reach"),
                 F.collect_list(F.struct(F.col("b_region").alias("region"), *box)).alias("_others")))


def _columns(rows: pa.Table | pa.RecordBatch, *names: str) -> dict:
    return {name: rows.column(name).to_numpy() for name in names}


def _places_to_look() -> Column:
    """The own region of a point, and each other one that may hold a point within its ``_limit``."""
    def in_reach(other: Column) -> Column:
        gap = [F.greatest(F.lit(0.0), F.col(a) - other[f"{a}1"], other[f"{a}0"] - F.col(a)) for a in AXES]
        return _length(*gap, F.sqrt) <= F.col("_limit")

    others = F.transform(F.filter("_others", in_reach), lambda other: other["region"])
    return F.concat(F.array("_region"), F.coalesce(others, F.array().cast("array<int>")))


def crowd_lists(points: DataFrame, rows: int, k: int, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Each distinct point with its list ``nearestPlanes`` of the first k candidates, copies counted.

    ``points`` has ``_bucket, planeId, x, y, z``, none of them null, and the number of rows at each, ``_mult``;
    ``rows`` is about their number.  The regions are checkpointed, since a task that ran again could
    cut them otherwise.
    """
    tasks = max(1, rows // (REGION_BLOCKS * block_points))
    names = [*POINT, "_mult"]
    dealt = (points.select(*names).repartitionByRange(tasks, "_bucket", *AXES, "planeId")
             .sortWithinPartitions("_bucket").withColumn("_region", F.spark_partition_id()).checkpoint())

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_bucket"):
            for start, end in runs(table.column("_bucket").to_numpy()):
                region = table.slice(start, end - start).combine_chunks()
                own = _columns(region, *names)
                far, planes = nearest_in(own, own, np.full(len(region), np.inf), k, block_points)
                yield from region.append_column("_found", pair_lists(far, planes, ~np.isnan(far))).to_batches()

    def on_visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, hosts = None, []
        for batch in batches:
            for start, end in runs(*_columns(batch, "_to", "_bucket", "_visits").values()):
                part = batch.slice(start, end - start)
                if place != (place := (part.column("_to")[0], part.column("_bucket")[0])):
                    hosts = []
                found = part.column("_found")
                if part.column("_visits")[0].as_py():
                    reach = part.column("_limit").to_numpy()
                    far, planes = nearest_in(_columns(part, *names), _columns(pa.Table.from_batches(hosts), *names),
                                             reach, k, block_points)
                    found = pair_lists(far, planes, ~np.isnan(far))
                else:
                    hosts.append(part)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in POINT], found], [*POINT, "_found"])

    found = dealt.mapInArrow(at_home, f"{_POINT}, _mult long, _region int, {_LIST}")
    last = F.when(F.size("_found") >= k, F.col("_found")[k - 1]["distance"])
    sent = (found.join(F.broadcast(_around(dealt, k)), ["_bucket", "_region"], "left")
            .withColumn("_limit", F.coalesce(F.least("_reach", last), F.lit(float("inf"))))
            .select(*names, "_region", "_limit", "_found", F.explode(_places_to_look()).alias("_to"))
            .withColumn("_visits", (F.col("_to") != F.col("_region")).cast("int")))
    # By number of tasks, not of bytes: the work lies in the pairs of points.
    looked = (sent.select(*names, "_limit", "_to", "_visits", F.when(F.col("_visits") == 0, F.col("_found")).alias("_found"))
              .repartition(tasks, "_to", "_bucket").sortWithinPartitions("_to", "_bucket", "_visits")
              .mapInArrow(on_visit, f"{_POINT}, {_LIST}"))
    first = F.slice(F.array_sort(F.flatten(F.collect_list("_found"))), 1, k)
    return looked.groupBy(*POINT).agg(F.array_distinct(first).alias("nearestPlanes"))
