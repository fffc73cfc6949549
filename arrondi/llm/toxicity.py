"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of its words, so that inflected forms share
evidence. Beside a weight, every term has a vector, and the product of two terms' vectors is
the weight of their meeting in one text. A pair such as an insult and the name of a group can
thus count for more, or less, than its parts.

The model is fitted on a bounded sample of labelled texts, in one task. Terms that don't
differ between the labels there by more than chance are left out, so it stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.llm.hashing import Words, text_slices

SAMPLE_ROWS = 10_000
PREFIX_BYTES = (4, 6)
FACTORS = 4
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[ord(c) for c in ".,;:!?\"')"]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and 64-bit hashes of the terms of a slice of texts, repeated as they occur."""
    words = Words(data, offsets)
    end = words.end - (_MARKS[data[words.end - 1]] & (words.end - words.start > 1))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    rows, hashes = [row], [words.span_hash(words.start, end)]
    for size in PREFIX_BYTES:
        long = end - words.start > size
        rows.append(row[long])
        hashes.append(words.span_hash(words.start[long], words.start[long] + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(hashes)


@dataclass
class FactorizationMachine:
    """Weights of terms, sorted by hash, with an intercept and a vector per term."""

    hashes: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes & np.uint64((1 << 22) - 1)] = True

    def known_terms(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and place of every different known term, by row."""
        likely = self.maybe[hashes & np.uint64((1 << 22) - 1)]
        rows, hashes = rows[likely], hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        hit = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(at), dtype=bool)
        pairs = np.unique(rows[hit] * (len(self.hashes) + 1) + at[hit])
        return pairs // (len(self.hashes) + 1), pairs % (len(self.hashes) + 1)

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of n texts, and the sums of their terms' vectors."""
        vectors = self.vectors[terms]
        total = np.stack([np.bincount(rows, vectors[:, f], n) for f in range(vectors.shape[1])], axis=1)
        pairs = (total**2).sum(axis=1) - np.bincount(rows, (vectors**2).sum(axis=1), n)
        return self.intercept + np.bincount(rows, self.weights[terms], n) + pairs / 2, total

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for a slice of texts."""
        rows, terms = self.known_terms(*_terms(data, offsets))
        return 1 / (1 + np.exp(-np.clip(self.margins(rows, terms, len(offsets) - 1)[0], -30, 30)))


def select_terms(rows: np.ndarray, hashes: np.ndarray, labels: np.ndarray, least_z: float = 4.0) -> np.ndarray:
    """Terms of at least five texts whose share of texts differs between the labels by ``least_z`` deviations."""
    names, which = np.unique(hashes, return_inverse=True)
    with_label = np.bincount(which, labels[rows], len(names))
    texts = np.bincount(which, minlength=len(names))
    positives = max(labels.sum(), 1)
    negatives = max(len(labels) - labels.sum(), 1)
    share = texts / len(labels)
    spread = np.sqrt(share * (1 - share) * (1 / positives + 1 / negatives)) + 1e-12
    z = (with_label / positives - (texts - with_label) / negatives) / spread
    return names[(texts >= 5) & (np.abs(z) >= least_z)]


def fit_machine(rows: np.ndarray, hashes: np.ndarray, labels: np.ndarray, steps: int = 300) -> FactorizationMachine:
    """Fit by Adam on the whole sample; ``rows`` and ``hashes`` name every text's different terms."""
    n, rate = len(labels), np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    names = select_terms(rows, hashes, labels) if n else np.zeros(0, np.uint64)
    vectors = np.random.default_rng(1).normal(0, 0.05, (len(names), FACTORS))
    machine = FactorizationMachine(names, np.zeros(len(names)), vectors, float(np.log(rate / (1 - rate))))
    if not len(names):
        return machine
    rows, terms = machine.known_terms(rows, hashes)
    flat = np.zeros(1 + len(names) * (1 + FACTORS))
    flat[0], flat[1 + len(names) :] = machine.intercept, vectors.ravel()
    first, second = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        machine.intercept, machine.weights = flat[0], flat[1 : 1 + len(names)]
        machine.vectors = flat[1 + len(names) :].reshape(-1, FACTORS)
        margin, total = machine.margins(rows, terms, n)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        pull = error[rows][:, None] * (total[rows] - machine.vectors[terms])
        slope = [np.bincount(terms, pull[:, f], len(names)) for f in range(FACTORS)]
        gradient = np.concatenate(([error.sum()], np.bincount(terms, error[rows], len(names)), np.stack(slope, axis=1).ravel()))
        gradient[1:] += 1e-4 * flat[1:]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        flat = flat - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return machine


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(0)):
            rows, hashes = _terms(data, offsets)
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            rows, hashes = rows[new], hashes[new]
            cuts = np.searchsorted(rows, np.arange(last - first + 1))
            terms = pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.record_batch([batch.column(1).slice(first, last - first), terms], names=["label", "terms"])


def _fit(table: pa.Table) -> pa.Table:
    terms = [np.frombuffer(x, np.uint64) for x in table["terms"].to_pylist()]
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    machine = fit_machine(rows, np.concatenate(terms), table["label"].to_numpy().astype(float))
    made = {"hashes": machine.hashes, "weights": machine.weights, "vectors": machine.vectors}
    binary = {name: pa.array([values.tobytes()], pa.binary()) for name, values in made.items()}
    return pa.table(binary | {"intercept": pa.array([machine.intercept])})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = SAMPLE_ROWS
) -> FactorizationMachine:
    """Learn toxicity from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has an id column and a label of 0 or 1; null ids and labels are ignored, and of
    several labels of one id the largest counts. Without labelled documents every text scores
    the same.
    """
    named = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    sample = named.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = docs.join(F.broadcast(sample), id_col).select(F.col(text_col).cast("string"), F.col("_label").cast("double"))
    fitted = (
        texts.mapInArrow(_sample_terms, "label double, terms binary")
        .groupBy()
        .applyInArrow(_fit, "hashes binary, weights binary, vectors binary, intercept double")
        .first()
    )
    if fitted is None:
        return fit_machine(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))
    vectors = np.frombuffer(fitted["vectors"]).reshape(-1, FACTORS)
    return FactorizationMachine(np.frombuffer(fitted["hashes"], np.uint64), np.frombuffer(fitted["weights"]), vectors, fitted["intercept"])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without known terms. All other columns and
    repeated rows stay; a column already named ``score_col`` is replaced.
    """
    ready = docs.drop(score_col)
    at = ready.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [machine.scores(data, offsets) for _, _, data, offsets in text_slices(batch.column(at))]
            found = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, score_col])

    return ready.mapInArrow(score, ready.select("*").schema.add(score_col, "double"))
