"""Checks of what an upstream producer wrote between the enrichment steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.neighbours import DEFAULT_K


def velocity_stats_consistency(records: DataFrame) -> DataFrame:
    """Per topic: decoded records and those whose statistics contradict their own velocity.

    A record is consistent when min <= velocity <= max and min <= avg <= max.
    """
    ok = ((F.col("minVelocity") <= F.col("velocity")) & (F.col("velocity") <= F.col("maxVelocity"))
          & (F.col("minVelocity") <= F.col("avgVelocity")) & (F.col("avgVelocity") <= F.col("maxVelocity")))
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"),
                                        F.count(F.when(~ok, True)).alias("violations"))


def neighbour_list_problem(k: int = DEFAULT_K) -> F.Column:
    """The first rule a neighbour list breaks, or null.

    Rules, in order: the list is not null; no pair has a null field; at most k
    pairs; no pair names the row's own plane; no pair repeats; pairs ascend by
    distance, then planeId.
    """
    pairs = F.col("nearestPlanes")
    null_pair = F.exists(pairs, lambda p: p.isNull() | p["distance"].isNull() | p["planeId"].isNull())
    own = F.exists(pairs, lambda p: p["planeId"] == F.col("planeId"))
    repeated = F.size(F.array_distinct(pairs)) < F.size(pairs)
    unsorted = pairs != F.array_sort(pairs)
    return (F.when(pairs.isNull(), F.lit("null_list"))
            .when(null_pair, F.lit("null_pair"))
            .when(F.size(pairs) > k, F.lit("too_long"))
            .when(own, F.lit("own_plane"))
            .when(repeated, F.lit("repeated_pair"))
            .when(unsorted, F.lit("unsorted")))


def neighbour_list_violations(decoded: DataFrame, keys: list[str] | None = None,
                              k: int = DEFAULT_K) -> DataFrame:
    """Rows whose neighbour list breaks a rule, with the first rule broken."""
    keys = ["partition", "offset"] if keys is None else keys
    flagged = decoded.select(*keys, "planeId", neighbour_list_problem(k).alias("problem"))
    return flagged.filter(F.col("problem").isNotNull())
