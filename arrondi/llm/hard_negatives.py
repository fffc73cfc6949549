"""Hard negatives for contrastive training: rows of another label almost as close as a positive.

Rows are stored in blocks, one column of integers per dimension. An anchor reads the
dimensions in the order of its own largest components first. After every few of them, the
least and greatest product that the remaining dimensions can still add bound each row's
final score, and rows that can no longer matter leave the anchor's set of candidates. Only
the rows that stay to the end get a full score, so results are exact.

A first scan finds every anchor's best rows of its own label, and a second one the rows of
other labels whose scores fall in the window below each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrondi.session import cut_lineage

BLOCK_ROWS = 20_000
CHUNK_ANCHORS = 500
# Dimensions that an anchor reads between two looks at its candidates.
STEP = 8
# Components beyond this size after scaling are set to it, so that scores fit 64 bits.
LARGEST = 1 << 28


# ---------------------------------------------------------------------------
# Vertical scan of one block
# ---------------------------------------------------------------------------


class Block:
    """Rows of a block by dimension, and the range of values of every dimension.

    ``rows`` tells rows apart, also those that share an id.
    """

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.rows, self.ids, self.labels = rows, ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Scores of those ``rows`` that ``keep`` never drops.

        ``keep(least, greatest)`` gets the bounds of the rows' scores and returns which rows
        can still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        left = ends.sum(axis=1)
        score = np.zeros(len(rows), dtype=np.int64)
        for k in range(0, len(order), STEP):
            some = order[k : k + STEP]
            for d in some[anchor[some] != 0]:
                score += anchor[d] * self.columns[d][rows]
            left = left - ends[:, k : k + STEP].sum(axis=1)
            stay = keep(score + left[0], score + left[1])
            if not stay.all():
                rows, score = rows[stay], score[stay]
            if not len(rows):
                break
        return rows, score

    def best(self, at: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` highest scores, ties by smaller id."""
        return np.lexsort((self.rows[at], self.ids[at], -score))[:count]

    def positives(self, row: int, label: int, anchor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` rows of the anchor's label with the highest scores."""

        def keep(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
            if len(least) <= count:
                return np.ones(len(least), dtype=bool)
            return greatest >= np.partition(least, -count)[-count]

        at, score = self.scan(anchor, np.flatnonzero((self.labels == label) & (self.rows != row)), keep)
        top = self.best(at, score, count)
        return at[top], score[top]

    def negatives(self, label: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: int):
        """For every window ``low`` to ``high``, the ``count`` rows of other labels with the highest scores in it."""

        def keep(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(least), dtype=bool)
            for a, b in zip(low, high):
                inside = (greatest >= a) & (least <= b)
                sure = least[inside & (least >= a) & (greatest <= b)]
                if len(sure) > count:
                    inside &= greatest >= np.partition(sure, -count)[-count]
                stay |= inside
            return stay

        at, score = self.scan(anchor, np.flatnonzero(self.labels != label), keep)
        for k, (a, b) in enumerate(zip(low, high)):
            inside = np.flatnonzero((score >= a) & (score <= b))
            top = inside[self.best(at[inside], score[inside], count)]
            yield k, at[top], score[top]


# ---------------------------------------------------------------------------
# Blocks of rows against chunks of anchors
# ---------------------------------------------------------------------------

_NUMBERS = ("row", "id", "label")
_PACKED = "part long, size long, row binary, id binary, label binary, vector binary, scores binary"


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with zeros."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), max(lengths.max(), 1)), dtype="<i8")
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _pack(table: pa.Table) -> pa.Table:
    """One row that holds all rows of a group, each column as the bytes of 64-bit integers."""
    made = {"part": table["part"][:1], "size": pa.array([len(table)])}
    for name in _NUMBERS:
        made[name] = pa.array([table[name].to_numpy().astype("<i8").tobytes()], pa.binary())
    for name in ("vector", "scores"):
        made[name] = pa.array([_matrix(table[name]).tobytes()], pa.binary())
    return pa.table(made)


def _packs(rows: DataFrame, size: int) -> DataFrame:
    """Deal rows at random to groups of about ``size``, and pack each group into one row."""
    groups = max(1, math.ceil(rows.count() / size))
    return rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("part").applyInArrow(_pack, _PACKED)


def _pairs(blocks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every chunk of ``anchors`` with every block; the columns of anchors begin with ``a_``."""
    last = blocks.agg(F.max("part")).first()[0] or 0
    chunks = _packs(anchors, CHUNK_ANCHORS).drop("part")
    asked = chunks.select(*[F.col(c).alias("a_" + c) for c in chunks.columns], F.explode(F.sequence(F.lit(0), F.lit(last))).alias("part"))
    return asked.join(blocks, "part")


def _numbers(row: dict, prefix: str = "") -> list[np.ndarray]:
    flat = [np.frombuffer(row[prefix + name], "<i8") for name in _NUMBERS]
    return [*flat, *[np.frombuffer(row[prefix + n], "<i8").reshape(row[prefix + "size"], -1) for n in ("vector", "scores")]]


def _each_anchor(find, names: list[str]):
    """Apply ``find(block, row, label, vector, scores)`` to each anchor of each pair; it yields columns of ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                pair = batch.slice(k, 1).to_pylist()[0]
                rows, ids, labels, vectors, _ = _numbers(pair)
                a_rows, _, a_labels, a_vectors, a_scores = _numbers(pair, "a_")
                width = max(vectors.shape[1], a_vectors.shape[1])
                vectors, a_vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, a_vectors))
                block = Block(rows, ids, labels, vectors)
                found = [f for a in zip(a_rows.tolist(), a_labels.tolist(), a_vectors, a_scores) for f in find(block, *a)]
                columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in range(len(names))]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores within ``keys``, ranked from 1; ties by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    inside = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: inside(x).cast("long")))


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """Find, for each anchor and each of its closest positives, the closest rows of other labels.

    ``anchors`` is a condition on ``rows``. An anchor's positives are the ``positives`` other
    rows of its label with the highest inner product of integer components. A negative's
    score is at most the positive's, and at least ``least_percent`` percent of it. Return
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score; higher
    scores come first, ties by smaller id. Positives without such negatives give no rows.

    Rows take no part without an id, a label or a vector, or with a null or non-finite
    component. Shorter vectors count as filled up with zeros, and scaled components beyond
    2**28 as that number. Rows that repeat an id are rows of their own. Other columns are
    ignored; an empty table gives an empty result.
    """
    ready = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        scaled_components(F.col(vector_col)).alias("vector"), F.array().cast("array<long>").alias("scores"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    ready = cut_lineage(ready.dropna(subset=["id", "label", "vector"]), "vectors")
    blocks = cut_lineage(_packs(ready.drop("asks"), BLOCK_ROWS), "vector_blocks")
    asking = ready.where("asks").drop("asks")

    def near(block: Block, row: int, label: int, vector: np.ndarray, _: np.ndarray) -> Iterator[tuple]:
        at, score = block.positives(row, label, vector, positives)
        yield np.full(len(at), row), block.rows[at], block.ids[at], score

    names = ["anchor", "row", "id", "score"]
    found = _pairs(blocks, asking).mapInArrow(_each_anchor(near, names), ", ".join(f"{n} long" for n in names))
    best = cut_lineage(_first(found, ["anchor"], positives), "positives")
    scores = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))

    def hard(block: Block, row: int, label: int, vector: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        # Unused places of the matrix hold zeros, whose results no positive has the rank for.
        low = [-(-least_percent * s // 100) for s in scores.tolist()]
        for k, at, score in block.negatives(label, vector, low, scores.tolist(), negatives):
            yield np.full(len(at), row), np.full(len(at), k + 1), block.rows[at], block.ids[at], score

    names = ["anchor", "place", "row", "id", "score"]
    found = _pairs(blocks, asking.drop("scores").join(scores, "row")).mapInArrow(_each_anchor(hard, names), ", ".join(f"{n} long" for n in names))
    last = _first(found, ["anchor", "place"], negatives)
    of = best.select("anchor", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return last.join(of, ["anchor", "place"]).join(named, "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
