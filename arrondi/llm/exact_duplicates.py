"""Removal of equal texts with an index of the texts seen before.

The index holds each different text of the history once. It is cut into shards by digest,
and a shard is a minimal perfect hash: a table of exactly as many slots as it has digests,
each with the full digest, the id of the document that stays and the number of copies. A
new text looks up one slot and compares the whole digest there, so a text that isn't in the
history is never taken for one that is. A hit updates the slot's count and winner. New texts
without a slot are grouped among themselves. Texts are equal if they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.llm.hashing import mix
from arrondi.session import cut_lineage

SHARD_DIGESTS = 50_000
DIGEST_BYTES = 32
LARGE_GROUPS = 20_000


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((text or b"").lower()).digest() for text in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary())], names=["id", "digest"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest): the SHA-256 of every text with A-Z lower-cased; null counts as empty."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    ready = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return ready.mapInArrow(_digest, f"id {id_type}, digest binary")


class PerfectHash:
    """A minimal perfect hash of different digests, in levels of bitmaps.

    A digest belongs to the first level where no other digest falls on its bit. Its slot is
    the number of set bits before that one.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = [np.concatenate(([0], np.cumsum(bits))) for bits in levels]
        self.base = np.concatenate(([0], np.cumsum([b[-1] for b in self.before])))

    @staticmethod
    def _bit(words: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(words[:, 0] ^ mix(words[:, 1] + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        """Hash of digests given as rows of 64-bit words."""
        levels = []
        while len(words):
            size = 2 * len(words) + 1
            at = cls._bit(words, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            words = words[~alone[at]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of every digest that was built in; any slot or -1 for others."""
        out = np.full(len(words), -1, dtype=np.int64)
        open_ = np.arange(len(words))
        for level, bits in enumerate(self.levels):
            at = self._bit(words[open_], level, len(bits))
            hit = bits[at]
            out[open_[hit]] = self.base[level] + self.before[level][at[hit]]
            open_ = open_[~hit]
        return out


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, DIGEST_BYTES // 8)


def _build_shard(table: pa.Table) -> pa.Table:
    words = _words(table["digest"])
    hashed = PerfectHash.build(words)
    order = np.argsort(hashed.slots(words))
    slots = table.select(["id", "copies"]).take(pa.array(order)).combine_chunks()
    one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), slots[column].combine_chunks())
    return pa.table(
        {
            "shard": table["shard"].slice(0, 1),
            "levels": pa.array([[len(bits) for bits in hashed.levels]], pa.list_(pa.int64())),
            "bits": pa.array([b"".join(np.packbits(bits).tobytes() for bits in hashed.levels)], pa.binary()),
            "digests": pa.array([words[order].tobytes()], pa.binary()),
            "ids": one("id"),
            "copies": one("copies"),
        }
    )


def different_texts(digests: DataFrame, name: str) -> DataFrame:
    """(digest, id, copies) of the different texts of (id, digest) rows; the largest id of a text is its winner."""
    return cut_lineage(digests.groupBy("digest").agg(F.max("id").alias("id"), F.count("*").alias("copies")), name)


def shard_count(*tables: DataFrame) -> int:
    """How many shards keep each table's different texts at about SHARD_DIGESTS a shard."""
    return 1 + max(table.count() for table in tables) // SHARD_DIGESTS


def build_index(different: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the index of different texts. No rows give no shards."""
    id_type = different.schema["id"].dataType.simpleString()
    built = _sharded(different, shards).groupBy("shard").applyInArrow(
        _build_shard, f"shard long, levels array<long>, bits binary, digests binary, ids array<{id_type}>, copies array<long>"
    )
    return cut_lineage(built, "text-index")


def _sharded(different: DataFrame, shards: int) -> DataFrame:
    return different.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    """One row (digest, id, rival, group_size, in_history) for every different text of a shard.

    A new text that has a slot adds its copies to the slot and brings its id as the rival of
    the slot's winner. New texts without a slot follow with their own ids and counts.
    """
    copies = new["copies"].to_numpy()
    if not len(index):
        return _groups(new["digest"], new["id"], pa.nulls(len(new), new["id"].type), copies, False)
    row = {name: index[name][0].as_py() for name in ("levels", "bits", "digests")}
    levels, at = [], 0
    for size in row["levels"]:
        packed = np.frombuffer(row["bits"], np.uint8, (size + 7) // 8, at)
        levels.append(np.unpackbits(packed, count=size).astype(bool))
        at += len(packed)
    raw = row["digests"]
    stored = np.frombuffer(raw, dtype="<u8").reshape(-1, DIGEST_BYTES // 8)
    winners = index["ids"].combine_chunks().flatten()
    counts = index["copies"].combine_chunks().flatten().to_numpy().copy()
    slot, known = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    if len(new):
        words = _words(new["digest"])
        slot = PerfectHash(levels).slots(words)
        known = (slot >= 0) & (stored[slot] == words).all(axis=1)
    counts[slot[known]] += copies[known]
    rival = np.full(len(stored), -1, dtype=np.int64)
    rival[slot[known]] = np.flatnonzero(known)
    rivals = new["id"].combine_chunks().take(pa.array(rival, mask=rival < 0))
    digests = pa.array([raw[k : k + DIGEST_BYTES] for k in range(0, len(raw), DIGEST_BYTES)], pa.binary())
    others = new.filter(pa.array(~known))
    return pa.concat_tables(
        [
            _groups(digests, winners, rivals, counts, True),
            _groups(others["digest"], others["id"], pa.nulls(len(others), others["id"].type), copies[~known], False),
        ]
    )


def _groups(digests: pa.Array, ids: pa.Array, rivals: pa.Array, sizes: np.ndarray, known: bool) -> pa.Table:
    history = np.full(len(sizes), known)
    return pa.table({"digest": digests, "id": ids, "rival": rivals, "group_size": sizes, "in_history": history})


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join every row (id, digest) with the group of its text.

    Fewer than LARGE_GROUPS groups can each hold more than one in LARGE_GROUPS of all rows.
    These are broadcast, so that their rows stay where they are.
    """
    large = F.col("group_size") > rows.count() // LARGE_GROUPS
    largest = F.broadcast(groups.where(large))
    others = rows.join(largest.select("digest"), "digest", "left_anti")
    return rows.join(largest, "digest").unionByName(others.join(groups.where(~large), "digest"))


def duplicate_groups(arrivals: DataFrame, history: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per row of both tables: id, digest, keep_id, group_size, kept, in_history.

    ``keep_id`` is the largest id among all rows of equal text, and ``kept`` is true for the
    row of that id. ``in_history`` tells whether the text has a slot in the index of the history.

    A null text counts as empty. Rows that repeat an id and a text count each and are kept or
    dropped together. A row with a null id is kept only if no row of its text has an id.
    Either table may be empty; other columns are ignored.
    """
    old = cut_lineage(text_digests(history, id_col, text_col), "digests")
    new = cut_lineage(text_digests(arrivals, id_col, text_col), "digests")
    seen, asked = different_texts(old, "history"), different_texts(new, "arrivals")
    shards = shard_count(seen, asked)
    index = build_index(seen, shards)
    id_type = new.schema["id"].dataType.simpleString()
    groups = (
        _sharded(asked, shards)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(_look_up, f"digest binary, id {id_type}, rival {id_type}, group_size long, in_history boolean")
        .select("digest", F.greatest("id", "rival").alias("keep_id"), "group_size", "in_history")
    )
    return _with_groups(old.unionByName(new), cut_lineage(groups, "text-groups")).select(
        F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "in_history"
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``duplicate_groups`` of one table, with half of the ids, chosen by their hash, as the history."""
    older = F.xxhash64(id_col) % 2 == 0
    return duplicate_groups(docs.where(~older), docs.where(older), id_col, text_col)
