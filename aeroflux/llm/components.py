"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the edges ``a``, ``b`` (longs): nodes are
    connected exactly if they have the same root.

    Each round points every node at its smallest neighbour, follows that pointer
    once more, and goes on with the edges between different targets.  A graph of
    stars takes one round, and a chain halves at least.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    labels = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to")),
                      "nearest")
        further = near.select(F.col("node").alias("to"), F.col("to").alias("root"))
        step = stored(near.join(further, "to").select("node", "root"), "roots")
        of = [step.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        edges = stored(edges.join(of[0], "a").join(of[1], "b").where("a_root <> b_root")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "edges")
        if labels is None:
            labels = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        if edges.isEmpty():
            return labels
        labels = stored(labels, "labels")
