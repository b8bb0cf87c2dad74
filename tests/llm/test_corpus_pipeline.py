"""The stages of the corpus pipeline, on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from aeroflux.llm import near_copies


def test_near_copies_above_four_fifths_are_dropped(spark):
    words = [f"w{k}" for k in range(245)]
    rows = [(1, " ".join(words[:200])), (2, " ".join(words)), (3, " ".join(words[100:]))]  # 1 and 2 share 81 %
    left = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_bands_find_pairs_at_the_limit():
    for similarity in (50, 80, 85, 95, 100):
        apart = 1 - (similarity / 100) ** near_copies.ROWS
        assert 1 - (1 - apart ** near_copies.bands_for(similarity)) ** 2 <= near_copies.MISSED
