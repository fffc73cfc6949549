"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

A word scores the count of its n-gram over the count of the n-gram's context; if no other
document holds the n-gram, it scores ``BACKOFF`` times what the shorter n-gram gives. All
counts leave out the scored document itself, so a text can't vouch for its own wording.

The count table is partitioned by n-gram hash. Documents are dealt into blocks of a bounded
size, and a block sends every partition the different n-grams that it holds, packed in one
row. The partition adds up the counts of all blocks and sends them back, and the block joins
them to its documents and sums the scores. A frequent n-gram thus costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.llm.hashing import Words, partition_bounds, sequence_hash, text_slices

BACKOFF = 0.4
BLOCK_BYTES = 16 << 20
PARTITION_BYTES = 8 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = size = 0
        for _, _, data, offsets in text_slices(batch.column(0)):
            words, size = words + len(Words(data, offsets)), size + len(data)
        yield pa.record_batch([pa.array([words], pa.int64()), pa.array([size], pa.int64())], names=["words", "bytes"])


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of every text, and per length the hash of the n-gram that ends at each word.

    Where an n-gram would begin before its text, the hash is 0.
    """
    counts, hashes = [], [[] for _ in range(order)]
    for _, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        n = np.diff(words.first)
        place = np.arange(len(words)) - np.repeat(words.first[:-1], n)
        counts.append(n)
        for k in range(order):
            ending = np.zeros(len(words), dtype=np.uint64)
            ending[k:] = sequence_hash(words.hash, k + 1)
            ending[place < k] = 0
            hashes[k].append(ending)
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(counts or [np.zeros(0, np.int64)]), [np.concatenate(h or none) for h in hashes]


def _ask(order: int, partitions: int):
    def ask(table: pa.Table) -> pa.Table:
        _, hashes = _ngrams(table["text"].combine_chunks(), order)
        keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
        bounds = partition_bounds(keys, partitions)
        filled = np.flatnonzero(np.diff(bounds))
        cut = lambda values: pa.array([values[bounds[k] : bounds[k + 1]].tobytes() for k in filled], pa.binary())
        block = table["block"][0].as_py()
        return pa.table(
            {"block": pa.array([block] * len(filled), pa.int64()), "part": pa.array(filled), "keys": cut(keys), "counts": cut(counts.astype("<u4"))}
        )

    return ask


def _add_up(table: pa.Table) -> pa.Table:
    """The corpus counts of the n-grams that each block asked one partition for."""
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, weights=counts)[which]
    totals = totals.astype("<u4" if totals.max() < 1 << 32 else "<u8")
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([x.tobytes() for x in np.split(totals, cuts)], pa.binary())})


def log_scores(counts: np.ndarray, hashes: list[np.ndarray], keys: np.ndarray, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """Natural logarithm of every word's score, from the corpus counts of the n-grams ``keys``."""
    document = np.repeat(np.arange(len(counts)), counts)
    others = []
    for ending in hashes:
        at = np.searchsorted(keys, ending)
        _, which, own = np.unique(document * len(keys) + at, return_inverse=True, return_counts=True)
        others.append(np.where(ending == 0, 0, totals[at] - own[which]))
    words = np.maximum(corpus_words - np.repeat(counts, counts), 1)
    longest = len(hashes)
    score = np.log(np.maximum(others[0], BACKOFF) / words) + (longest - 1) * np.log(BACKOFF)
    for k in range(1, longest):
        context = np.concatenate(([0], others[k - 1][:-1]))
        seen = others[k] > 0
        score[seen] = np.log(others[k][seen] / np.maximum(context[seen], 1)) + (longest - 1 - k) * np.log(BACKOFF)
    return score


def _score(order: int, partitions: int, corpus_words: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        counts, hashes = _ngrams(docs["text"].combine_chunks(), order)
        keys = np.unique(np.concatenate(hashes))
        bounds, totals = partition_bounds(keys, partitions), np.zeros(len(keys), np.int64)
        for part, found in zip(answers["part"].to_pylist(), answers["totals"].to_pylist()):
            a, b = bounds[part], bounds[part + 1]
            totals[a:b] = np.frombuffer(found, f"<u{len(found) // (b - a)}")
        sums = np.concatenate(([0], np.cumsum(log_scores(counts, hashes, keys, totals, corpus_words))))
        ends = np.concatenate(([0], np.cumsum(counts)))
        return pa.table({"id": docs["id"], "n_words": pa.array(counts), "log_score": pa.array(np.diff(sums[ends]))})

    return score


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Return one row per row of ``docs``: the id, n_words, log_score and mean_log_score.

    ``order`` is the length of the longest n-grams. ``log_score`` sums the natural logarithms
    of the words' scores. A word that no other document holds counts as ``BACKOFF`` words.

    A null or empty text has no words, a log_score of 0 and a null mean. Rows that repeat are
    documents of their own and vouch for each other; a null id stays null. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.select("text").mapInArrow(_count_words, "words long, bytes long").agg(F.sum("words"), F.sum("bytes")).first()
    corpus_words, corpus_bytes = size[0] or 0, size[1] or 0
    blocks, partitions = 1 + corpus_bytes // BLOCK_BYTES, 1 + corpus_bytes // PARTITION_BYTES
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(int(blocks), "block")
    asked = dealt.groupBy("block").applyInArrow(_ask(order, partitions), "block long, part long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_add_up, "block long, part long, totals binary")
    id_type = texts.schema["id"].dataType.simpleString()
    scored = (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_score(order, partitions, corpus_words), f"id {id_type}, n_words long, log_score double")
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", mean.alias("mean_log_score"))
