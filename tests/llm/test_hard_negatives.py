"""Hard negatives against all inner products of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrondi.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row long, score long, rank int"


def _rows(n: int = 400) -> list[tuple]:
    """Vectors around three centres, with ties, missing and odd values, and a shorter vector."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(3, 12)) + 1
    vectors = [[float(v) for v in np.float32(centres[k % 3] + rng.normal(size=12) * 0.6)] for k in range(n)]
    vectors[10], vectors[20], vectors[30] = vectors[11], vectors[21], vectors[30][:5]
    vectors[40], vectors[41], vectors[42], vectors[43] = None, [None] * 12, [math.nan] * 12, [math.inf] * 12
    return [(k, v, None if k == 50 else k % 3 if k % 9 else 1, 0, 0, 0) for k, v in enumerate(vectors)]


def _direct(rows: list[tuple]) -> set[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, vector, label in kept:
        if i % 20:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, v, other in kept if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            close = [(s, k) for s, k, other in scored if other != label and -80 * positive <= -100 * s <= -100 * positive]
            out |= {(i, j, rank + 1, k, -positive, -s) for rank, (s, k) in enumerate(close[:5])}
    return out


@pytest.mark.parametrize("block", [20_000, 60])
def test_hard_negatives_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", block // 10)
    rows = _rows()
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == _direct(rows) and len(found) > 100


def test_rows_without_partners_give_nothing(spark):
    one = spark.createDataFrame([(0, [1.0], 1, 0, 0, 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(one, F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(one.limit(0), F.lit(True)).collect() == []
