"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder with the
``labels`` and ``benchmark`` tables, and returns a DataFrame.  All but the last
return the columns of ``docs``.  ``run`` writes the result of each stage to the
shared work folder and hands the written table to the next, so no stage is
computed twice and each can restart from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.llm.batches import stored
from aeroflux.llm.decontaminate import remove_contamination
from aeroflux.llm.lines import drop_repeated_lines
from aeroflux.llm.near_copies import drop_near_copies
from aeroflux.llm.piece_tokens import encode_documents, model_path
from aeroflux.llm.quality import drop_low_quality


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of lines that occurred before; drop documents that had nothing else."""
    return drop_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return drop_near_copies(docs, shingle=5, similarity=80)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    return remove_contamination(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document that is left."""
    return encode_documents(docs, model_path())


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("decontaminate", decontaminate),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
