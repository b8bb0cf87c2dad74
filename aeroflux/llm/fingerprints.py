"""Document fingerprints whose agreement estimates how alike two texts are.

A text is taken as its words with their counts.  For each of ``SAMPLES`` samples,
every word draws two Gamma(2, 1) numbers ``r`` and ``c`` and a uniform ``b`` from
hashes of itself and the sample.  With weight ``w`` it gets the level
``t = floor(ln w / r + b)`` and the score ``ln c - r * (t - b + 1)``; the word with
the smallest score, together with its level, is the sample.  Two texts then agree in a
sample with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.

Everything runs as built-in expressions.  Score and sample share one long integer, the
score in its upper half, so a plain ``min`` finds the sample and partial results combine.

Null and empty texts, and texts of white space, have no words and an empty fingerprint;
two such texts are wholly alike, and one is not at all like a text with words.  Rows that
repeat both id and text count as one document; rows that share an id but not the text are
separate documents, in the order of a hash of their texts.  A null id comes before all others.
Columns other than ``doc_id`` and ``text`` are left out, so none can clash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflux.llm.batches import stored

SAMPLES = 64
# Samples that one row works out; the rest of the row's fields are few.
LANE = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY = ["_doc", "_hash"]
NO_ID = -(1 << 63)
# The score takes 31 bits: from -128 to 128 in steps of 2 ** -23.
SCORE_RANGE, SCORE_STEPS = 128.0, float(1 << 23)
LOW = (1 << 32) - 1
# Gamma draws are taken from so many equally likely values, since looking one up is cheaper than its
# logarithms.  The table fits a core's nearest cache, and shifts the similarity by less than 0.001.
QUANTILES = 1 << 8
# Stands for the logarithm of a zero weight.  Its scores lie above 70, those of weights from 1 below 10.
NO_WEIGHT = -100.0
WEIGHTED_BELOW = int((SCORE_RANGE + 40) * SCORE_STEPS) << 32
# Tells the levels of one word apart within its code.
LEVEL_STEP = 2654435769


def gamma_quantiles(count: int = QUANTILES) -> np.ndarray:
    """``count`` equally likely values of the Gamma(2, 1) distribution, in ascending order."""
    share = (np.arange(count) + 0.5) / count
    low, high = np.zeros(count), np.full(count, 64.0)
    for _ in range(60):  # halve until 1 - (1 + x) * exp(-x) equals the share
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return middle


def _table(values: np.ndarray) -> Column:
    """Constant numbers to be looked up by position."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def _bits(value: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def _entry(table: Column, at: Column) -> Column:
    return F.coalesce(F.get(table, at.cast("int")), F.lit(0.0))


def signatures(weighted: DataFrame, keys: list[str], weights: list[str]) -> DataFrame:
    """For each of ``keys``, one array of ``SAMPLES`` 32-bit codes per column of ``weights``.

    ``weighted`` has a row for each key and ``term`` (a long), with weights from 1.  A term whose
    weight is zero or null takes no part; a key without any such term has a null array.
    """
    each, sides = range(LANE), range(len(weights))
    lanes = F.explode(F.array(*[F.lit(i) for i in range(SAMPLES // LANE)]))
    logs = [F.coalesce(F.ln(F.col(w).cast("double")), F.lit(NO_WEIGHT)).alias(f"_ln{i}") for i, w in enumerate(weights)]
    quantiles, width = gamma_quantiles(), QUANTILES.bit_length() - 1
    r_of, c_of = _table(quantiles), _table(np.log(quantiles))
    passed = [*keys, "_lane", *[f"_ln{i}" for i in sides]]
    # One hash gives the draws of a sample, and its upper half tells the word.
    hashed = weighted.select(*keys, "term", *logs, lanes.alias("_lane")).select(
        *passed, *[F.xxhash64("term", F.col("_lane") * LANE + j).alias(f"_h{j}") for j in each])
    # Columns that cannot be null make for shorter generated code, which is compiled only up to some length.
    drawn = hashed.select(
        *passed, *[F.shiftrightunsigned(f"_h{j}", 32).alias(f"_code{j}") for j in each],
        *[_entry(r_of, _bits(F.col(f"_h{j}"), 0, width)).alias(f"_r{j}") for j in each],
        *[_entry(c_of, _bits(F.col(f"_h{j}"), width, width)).alias(f"_c{j}") for j in each],
        *[((_bits(F.col(f"_h{j}"), 2 * width, 24) + 0.5) * 2.0 ** -24).alias(f"_b{j}") for j in each])
    # A cast rounds down here, as no logarithm of a weight is negative.
    levels = drawn.select("*", *[(F.coalesce(F.col(f"_ln{i}") / F.col(f"_r{j}"), F.lit(0.0)) + F.col(f"_b{j}")).cast("long").alias(f"_t{i}_{j}")
                                 for i in sides for j in each])

    def packed(i: int, j: int) -> Column:
        level = F.col(f"_t{i}_{j}")
        score = F.col(f"_c{j}") - F.col(f"_r{j}") * (level - F.col(f"_b{j}") + 1.0)
        steps = ((score + SCORE_RANGE) * SCORE_STEPS).cast("long")
        code = (F.col(f"_code{j}") + level * F.lit(LEVEL_STEP)).bitwiseAND(F.lit(LOW))
        return F.shiftleft(steps, 32).bitwiseOR(code)

    best = levels.groupBy(*keys, "_lane").agg(*[F.min(packed(i, j)).alias(f"_m{i}_{j}") for i in sides for j in each])
    codes = [F.when(F.col(f"_m{i}_0") < WEIGHTED_BELOW, F.struct("_lane", F.array(
        *[F.col(f"_m{i}_{j}").bitwiseAND(F.lit(LOW)) for j in each]).alias("codes"))).alias(f"_s{i}") for i in sides]
    found = best.select(*keys, *codes).groupBy(*keys).agg(
        *[F.flatten(F.array_sort(F.collect_list(f"_s{i}"))["codes"]).alias(w) for i, w in enumerate(weights)])
    return found.select(*keys, *[F.when(F.size(w) > 0, F.col(w)).alias(w) for w in weights])


def word_weights(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """How often each word occurs in each of the text ``columns``: ``keys``, ``term`` (a hash of
    the word) and a count under each column's name."""
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("text"))
                                for i, c in enumerate(columns)]))
    words = (texts.select(*keys, sides.alias("_s"))
             .select(*keys, F.col("_s.side").alias("_side"), F.explode(F.split("_s.text", WHITE_SPACE)).alias("_word"))
             .filter(F.col("_word") != ""))
    return words.select(*keys, "_side", F.xxhash64("_word").alias("term")).groupBy(*keys, "term").agg(
        *[F.sum((F.col("_side") == i).cast("long")).alias(c) for i, c in enumerate(columns)])


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two signatures agree; null stands for a text without words."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s)) / float(SAMPLES)
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(same)


def fingerprint(signature: Column) -> Column:
    """A signature as text, eight hexadecimal digits a sample; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(signature, lambda c: F.lpad(F.lower(F.hex(c)), 8, "0")), ""), F.lit(""))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"),
                       F.xxhash64(text).alias("_hash"), text.alias("_text"))


def _doc_id() -> Column:
    return F.nullif(F.col("_doc"), F.lit(NO_ID)).alias("doc_id")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``signature`` of each document; compare two with ``likeness``."""
    texts = _texts(docs).dropDuplicates(KEY)
    signed = signatures(word_weights(texts, KEY, ["_text"]), KEY, ["_text"])
    return texts.select(*KEY).join(signed, KEY, "left").select(_doc_id(), F.col("_text").alias("signature"))


def _followers(texts: DataFrame) -> DataFrame:
    """Each document's length and the key of the one after it; the first follows the last.

    Ids are dealt over tasks in ranges, and each range is ordered by itself.  What stands at its
    end is followed by the beginning of the next range, which is one row for each task.
    """
    ids = texts.select(*KEY, F.char_length("_text").cast("long").alias("n_chars")).distinct()
    ranges = stored(ids.repartitionByRange(*KEY).withColumn("_range", F.spark_partition_id()), "followers")
    key, by_range = F.struct(*KEY), Window.orderBy("_range")
    firsts = ranges.groupBy("_range").agg(F.min(key).alias("_first"))
    borders = firsts.select("_range", F.coalesce(
        F.lead("_first").over(by_range), F.first("_first").over(
            by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_border"))
    inside = ranges.withColumn("_next", F.lead(key).over(Window.partitionBy("_range").orderBy(*KEY)))
    follower = F.coalesce("_next", "_border")
    return inside.join(F.broadcast(borders), "_range").select(
        *KEY, "n_chars", follower["_doc"].alias("_next_doc"), follower["_hash"].alias("_next_hash"))


def edited_texts(texts: DataFrame, followers: DataFrame) -> DataFrame:
    """Each text beside a version whose last quarter is replaced by the beginning of the next text."""
    heads = texts.join(followers.select(
        F.col("_next_doc").alias("_doc"), F.col("_next_hash").alias("_hash"), F.col("_doc").alias("_of_doc"),
        F.col("_hash").alias("_of_hash"), "n_chars"), KEY)
    heads = heads.select(F.col("_of_doc").alias("_doc"), F.col("_of_hash").alias("_hash"), "n_chars",
                         F.expr("substring(_text, 1, int(n_chars div 4))").alias("_head"))
    kept = F.expr("substring(_text, 1, int(n_chars - n_chars div 4))")
    return texts.join(heads, KEY).select(*KEY, "n_chars", "_text", F.concat(kept, "_head").alias("_edited"))


def edited_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How alike each of ``documents`` is to itself with a quarter replaced, and to the next document."""
    raw = _texts(spark.read.parquet(f"{root}/documents.parquet"))
    texts = raw.dropDuplicates(KEY)
    followers = stored(_followers(raw), "followers")
    edited = edited_texts(texts, followers)
    # Read twice below, by the document itself and by the one before it.
    signed = stored(signatures(word_weights(edited, KEY, ["_text", "_edited"]), KEY, ["_text", "_edited"]), "signatures")
    following = signed.select(F.col("_doc").alias("_next_doc"), F.col("_hash").alias("_next_hash"),
                              F.col("_text").alias("_after"))
    digests = edited.select(*KEY, F.sha2("_edited", 256).alias("edited_sha256"))
    compared = (followers.join(following, ["_next_doc", "_next_hash"], "left").join(signed, KEY, "left")
                .join(digests, KEY))
    return compared.select(
        _doc_id(), "n_chars", "edited_sha256", fingerprint(F.col("_text")).alias("fingerprint"),
        fingerprint(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_text"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_text"), F.col("_after")).alias("near_next"))
