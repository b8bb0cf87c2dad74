"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Each vector is turned by a fixed random rotation and only the signs of its
coordinates are kept, packed into bits, with two scalars: its length, and how
well the signs match its direction.  From those, the inner product with any
query can be estimated without bias, and the error has a known spread.

The queries are compared with every vector in blocks.  In a pair of blocks the
codes give an estimate for each pair; the best few are scored exactly, which
says what a neighbour must reach; and only vectors whose estimate plus error
bound reaches it are scored as well.  Each pair of blocks returns a query's best
few, and the best of those are the result.

Vectors that are null, zero or hold null or non-finite values take no part.
Only vectors of equal length are compared.  A repeated row takes part once;
different vectors under one id each take part, and none is compared with its own
id.  Equal scores are ordered by the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflux.llm.batches import stored

NEIGHBOURS = 20
QUERY_EVERY = 20
ROW_BLOCK = 8192
QUERY_BLOCK = 4096
ERROR_SPREADS = 3.0
AT_ONCE = 256


def rotation(size: int) -> np.ndarray:
    """The random rotation of vectors of ``size`` values, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length, and match of signs and direction (0 to 1) of each row."""
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    turned = (vectors / lengths[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    match = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths.astype(np.float32), match.astype(np.float32)


def estimates(bits: np.ndarray, lengths: np.ndarray, match: np.ndarray, queries: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (a row for each query), and for each code the spread
    of its error for a query of length one."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    guess = (queries @ rotation(size)) @ signs.T
    guess *= lengths / match / np.float32(np.sqrt(size))
    spread = lengths * np.sqrt(np.maximum(1 - match ** 2, 0)) / match / np.float32(np.sqrt(max(size - 1, 1)))
    return guess, spread


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products in double precision, summed in one order for all rows."""
    return np.sum(a.astype(np.float64) * b.astype(np.float64), axis=-1)


def best_in_block(codes: tuple, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the ids and exact scores of its ``k`` best vectors of the block."""
    sizes = codes[1]
    for start in range(0, len(queries), AT_ONCE):
        group, own = queries[start:start + AT_ONCE], query_ids[start:start + AT_ONCE]
        guess, spread = estimates(*codes, group)
        guess[own[:, None] == ids[None, :]] = -np.inf
        lengths = np.linalg.norm(group, axis=1)
        first = min(k, len(ids))
        top = np.argpartition(-guess, first - 1, axis=1)[:, :first]
        for i, query in enumerate(group):
            others = top[i][np.isfinite(guess[i, top[i]])]
            if not len(others):
                continue
            if len(others) == k:
                needed = inner(vectors[others], query).min()
                close = guess[i] + np.float32(ERROR_SPREADS * lengths[i]) * spread >= needed
                close[others] = True
                others = np.flatnonzero(close & np.isfinite(guess[i]))
            if len(others) > 2 * k:  # a quick product leaves the best, and all that may tie with them
                quick = vectors[others] @ query
                slack = 1e-5 * lengths[i] * sizes[others].max()
                others = others[quick >= np.partition(quick, -k)[-k] - slack]
            scores = inner(vectors[others], query)
            order = np.lexsort((ids[others], -scores))[:k]
            yield np.full(len(order), own[i]), ids[others[order]], scores[order]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code every usable vector."""
    for batch in batches:
        column = batch.column("embedding")
        sizes = np.array([len(v) if v is not None else 0 for v in column.to_pylist()]) if batch.num_rows else []
        for size in np.unique(sizes)[np.unique(sizes) > 0] if len(sizes) else ():
            rows = np.flatnonzero(sizes == size)
            vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
            rows, vectors = rows[good], vectors[good].astype(np.float32)
            if not len(rows):
                continue
            bits, lengths, match = encode(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(np.full(len(rows), size, np.int32)),
                 pa.array([v.tobytes() for v in vectors]), pa.array([b.tobytes() for b in bits]), pa.array(lengths),
                 pa.array(match)], ["vec_id", "size", "vector", "bits", "length", "match"])


def _search(k: int):
    def search(block: pa.Table) -> pa.Table:
        size = block.column("size")[0].as_py()
        asks = np.asarray(block.column("asks"))
        ids = block.column("vec_id").to_numpy()
        vectors = np.frombuffer(b"".join(block.column("vector").to_pylist()), np.float32).reshape(-1, size)
        bits = np.frombuffer(b"".join(block.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
        rows = ~asks
        found = []
        if rows.any() and asks.any():
            codes = bits[rows], block.column("length").to_numpy()[rows], block.column("match").to_numpy()[rows]
            found = list(best_in_block(codes, vectors[rows], ids[rows], vectors[asks], ids[asks], k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``vec_id``,
    ``embedding`` for which the condition ``is_query`` holds: ``query_id``, ``rank``,
    ``vec_id``, ``score``."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>"))
    index = stored(rows.where("vec_id is not null").mapInArrow(
        _index, "vec_id long, size int, vector binary, bits binary, length float, match float")
        .dropDuplicates(["vec_id", "vector"]), "codes")
    n, asked = index.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    row_blocks, query_blocks = 1 + n // ROW_BLOCK, 1 + asked // QUERY_BLOCK

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))).withColumn(
            "asks", F.lit(asks))

    both = dealt(index, "rows", row_blocks, "queries", query_blocks, False).unionByName(
        dealt(index.where(is_query), "queries", query_blocks, "rows", row_blocks, True))
    found = both.groupBy("size", "rows", "queries").applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest ``embeddings`` of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)
