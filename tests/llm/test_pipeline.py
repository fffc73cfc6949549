"""Stages of the corpus pipeline on documents whose ids are missing or repeat."""

from __future__ import annotations

import corpus_pipeline

UNIQUE = " ".join(f"u{k}" for k in range(40))
COPIED = " ".join(f"c{k}" for k in range(40))
OTHER = " ".join(f"o{k}" for k in range(40))
ROWS = [(None, UNIQUE), (None, COPIED), (1, COPIED), (2, COPIED), (2, COPIED), (2, OTHER), (3, OTHER), (None, None)]


def _kept(spark, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, stage(spark, docs, "").collect()), key=str)


def test_one_document_of_each_text_stays(spark):
    want = [(None, UNIQUE), (2, COPIED), (3, OTHER), (None, None)]
    assert _kept(spark, corpus_pipeline.drop_copies, ROWS) == sorted(want, key=str)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    want = [(None, UNIQUE), (1, COPIED), (2, OTHER), (None, None)]
    assert _kept(spark, corpus_pipeline.drop_near_copies, ROWS) == sorted(want, key=str)


def test_documents_that_share_four_fifths_are_near_duplicates(spark):
    words = [f"w{k}" for k in range(54)]
    changed = [*words[:27], "changed", *words[28:]]  # 45 of 55 five-word shingles are shared
    rows = [(1, " ".join(words)), (2, " ".join(changed))]
    assert _kept(spark, corpus_pipeline.drop_near_copies, rows) == rows[:1]
