"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    docs = spark.createDataFrame([(1, one), (2, one), (2, other), (3, third), (3, third), (None, third), (None, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, other), (3, third), (None, None)])
