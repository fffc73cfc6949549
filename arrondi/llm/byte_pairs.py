"""Byte-level byte-pair encoding of texts by a table of ranks, and decoding.

A text is cut by a split pattern, and every match is encoded on its own: the pair of
neighbouring parts with the lowest rank merges first, the leftmost on a tie. The parts
form a linked list, and the pairs wait in a queue of one bucket of positions per rank. A
two-level bitmap of the ranks in use finds the lowest by its lowest set bit, so the cost
grows with the bytes, also in a match of a million of them. Merges leave outdated pairs in
the buckets, which are skipped when met. All new matches of a batch share one queue.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encodings that a worker carries from one step to the next, at about 200 bytes each.
REMEMBERED = 250_000
# Texts that are encoded in one step.
STEP_BYTES = 2 << 20
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_STRETCH = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|.+", re.DOTALL)
_UNEVEN = re.compile(f"[{_SPACES}] |\\0")


def _stretches(text: str) -> list[str]:
    """Cut a text before white space that follows other characters; no match of the pattern crosses that."""
    if _UNEVEN.search(text):
        return _STRETCH.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class RankQueue:
    """Positions in buckets by rank; a two-level bitmap finds the lowest rank in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for a, b in zip(starts[:-1], starts[1:]):
            if a == b:
                continue
            rank = int(ranks[a])
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            self.groups[rank >> 8] = self.groups.get(rank >> 8, 0) | 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions; call it only while ``top`` is not zero."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        lowest = bits & -bits
        self.groups[group] = bits ^ lowest
        if bits == lowest:
            self.top &= self.top - 1
        rank = group << 8 | lowest.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class BytePairs:
    """Encoder and decoder of one rank file."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.single = np.array([self.ranks[bytes([k])] for k in range(256)], dtype=np.int64)
        self.nothing = max(self.tokens) + 1
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.nothing + 1) + right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of two neighbouring tokens as one, or ``nothing``."""
        keys = left * (self.nothing + 1) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.nothing)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of matches of the split pattern, which merge side by side in one queue.

        Equal pairs in different matches share a rank, so one step merges them all. A rank
        file may let a merge make a pair of a lower rank than its own; matches in which that
        happens are merged again alone, one pair at a time.
        """
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        starts = np.cumsum(sizes + 1) - sizes
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0\0", dtype=np.uint8)
        part = self.single[data]
        part[0] = part[-1] = self.nothing
        part[starts + sizes] = self.nothing
        after, before = np.arange(1, len(part) + 1), np.arange(-1, len(part) - 1)
        waiting = np.append(self._pair_rank(part[:-1], part[1:]), self.nothing)
        queue, alone = RankQueue(), []
        filled = np.flatnonzero(waiting < self.nothing)
        queue.push(waiting[filled], filled)
        while queue.top:
            rank, at = queue.pop()
            at = at[waiting[at] == rank]
            if len(at) > 1:
                at = np.sort(at)
                at = self._apart(at[np.append(True, at[1:] != at[:-1])], after)
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            part[at], part[gone] = rank, self.nothing
            after[at], before[end] = end, at
            waiting[gone] = self.nothing
            changed = np.concatenate((at, before[at]))
            ranks = self._pair_rank(part[changed], part[after[changed]])
            waiting[changed] = ranks
            new = ranks < self.nothing
            changed, ranks = changed[new], ranks[new]
            if len(ranks):
                if len(pieces) > 1 and ranks.min() <= rank:
                    alone.extend(np.searchsorted(starts, changed[ranks <= rank], side="right") - 1)
                queue.push(ranks, changed)
        left = np.flatnonzero(part < self.nothing)
        bounds = np.searchsorted(left, np.append(starts, len(part)))
        ids = part[left].astype("<u4").tobytes()
        out = [ids[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for k in set(alone):
            out[k] = self._merge_alone(pieces[k])
        return out

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of equal pairs that overlap, as in a run of one letter, every other one from the left."""
        overlaps = after[at[:-1]] == at[1:]
        if not overlaps.any():
            return at
        run_start = np.flatnonzero(np.concatenate(([True], ~overlaps)))
        place = np.arange(len(at)) - np.repeat(run_start, np.diff(np.append(run_start, len(at))))
        return at[place % 2 == 0]

    def _merge_alone(self, piece: bytes) -> bytes:
        """Ids of one match by single merges: always the lowest rank, then the leftmost."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, self.nothing), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.nothing:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return b"".join(self.ranks[p].to_bytes(4, "little") for p in parts)

    def _learn(self, stretches: set[str]) -> None:
        """Encode stretches of text that aren't known yet, all at once."""
        cut = {s: self.split(s) for s in stretches}
        pieces = {p for parts in cut.values() for p in parts} - self.known.keys()
        long = []
        for piece in pieces:
            whole = self.ranks.get(data := piece.encode())
            if whole is None:
                long.append((piece, data))
            else:
                self.known[piece] = whole.to_bytes(4, "little")
        if long:
            self.known.update(zip([p for p, _ in long], self.merge([data for _, data in long])))
        for stretch, parts in cut.items():
            if len(parts) != 1:
                self.known[stretch] = b"".join([self.known[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(_stretches(text))
        self._learn(new - self.known.keys())
        known = self.known.__getitem__
        return [b"".join(map(known, _stretches(text))) for text in texts]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that ids stand for."""
        token = self.tokens.__getitem__
        return [b"".join(map(token, memoryview(x).cast("I"))) for x in ids]


@lru_cache(maxsize=2)
def _byte_pairs(rank_file: str, pattern: str) -> BytePairs:
    return BytePairs(rank_file, pattern)


def _each_batch(rank_file: str, pattern: str, make: Callable[[BytePairs, list[bytes]], list[bytes]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(rank_file, pattern)
        for batch in batches:
            column = batch.schema.names.index("_in")
            sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
            steps = np.cumsum(sizes, dtype=np.int64) // STEP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(first, last - first)
                out = make(pairs, part.column(column).to_pylist())
                yield part.set_column(column, "_out", pa.array(out, pa.binary()))

    return run


def _apply(df: DataFrame, source: Column, out: str, make: Callable, rank_file: str, pattern: str) -> DataFrame:
    ready = df.select(*[F.col(f"`{c}`") for c in df.columns if c != out], source.cast("binary").alias("_in"))
    schema = ready.drop("_in").schema.add("_out", "binary")
    return ready.mapInArrow(_each_batch(rank_file, pattern, make), schema).withColumnRenamed("_out", out)


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids_col``: the token ids of every text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. All other columns stay as they are, and so do repeated
    rows; a column already named ``ids_col`` is replaced. ``rank_file`` must be readable
    under the same path on every worker.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return _apply(docs, text, ids_col, lambda p, x: p.encode([t.decode() for t in x]), rank_file, pattern)


def decode_ids(
    encoded: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``bytes_col``: the bytes that the ids of ``ids_col`` stand for; null ids give no bytes."""
    ids = F.coalesce(F.col(ids_col), F.lit(b""))
    return _apply(encoded, ids, bytes_col, lambda p, x: p.decode(x), rank_file, pattern)
