"""Token ids in binary files of fixed-width integers, which Spark writes and reads.

Every id takes as few bits as the vocabulary needs. Documents follow each other in the
order of their ids, within a file and from one file to the next, so a position in the
corpus is enough to find any of them. A file consists of

* the 8 bytes ``IDBITS01`` and six unsigned 64-bit integers (big-endian): bits of an id,
  ids of a block, part of the corpus, ids of that part before the file, ids of the file,
  bytes of the directory;
* the directory: an Arrow stream with the id and the number of tokens of every document;
* the offset of every block from the end of the offsets, and the end of the last one;
* the blocks: 64 ids at a time fill as many 64-bit words (little-endian) as an id has bits.

Whatever follows the last block is ignored. ``TokenFile`` reads any stretch of ids from
such bytes, a memory-mapped file included, and unpacks only the blocks that it touches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrondi.llm.hashing import mix, text_slices
from arrondi.session import broadcast_if_small

MAGIC = b"IDBITS01"
BLOCK_IDS = 1 << 16
# Ids after which a file ends, at the end of the megabyte of text that passes the limit.
FILE_IDS = 1 << 23
# Text that one task encodes.
PART_BYTES = 64 << 20
# Stretches of text that a worker carries from one slice to the next, at about 40 bytes each.
REMEMBERED = 1_000_000

_RANDOM = np.random.default_rng(7_004)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 2 + 1
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[*range(9, 14), 32]] = True
# Bytes that end a white-space character beyond the six above, or a control character near them.
_MAYBE_WHITE = np.zeros(256, dtype=bool)
_MAYBE_WHITE[[*range(0x1C, 0x20), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_LATIN_LEAD = 0xC3
# Kinds of bytes: 1 letters, 2 digits, 3 other printable ASCII characters, 0 unknown.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1


# ---------------------------------------------------------------------------
# Fixed-width integers
# ---------------------------------------------------------------------------


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each; the last group of 64 is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 64), 64), dtype=np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), bits), dtype="<u8")
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= groups[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, k] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(data: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes, as unsigned 32-bit integers."""
    words = data[: -(-count // 64) * 8 * bits].view("<u8").reshape(-1, bits)
    groups = np.empty((len(words), 64), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        groups[:, k] = value & mask
    return groups.reshape(-1)[:count]


class FileWriter:
    """Collects the ids of documents as packed blocks and makes a file of them."""

    def __init__(self, bits: int, part: int = 0, first: int = 0) -> None:
        self.bits, self.part, self.first, self.size = bits, part, first, 0
        self.names, self.counts, self.blocks, self.rest = [], [], [], np.zeros(0, "<u4")

    def add(self, ids: list[np.ndarray], names: pa.Array) -> None:
        """Add documents by their ids' arrays and their own ids ``names``."""
        self.names.append(names)
        self.counts.extend([len(x) for x in ids])
        waiting = np.concatenate([self.rest, *ids])
        self.size += len(waiting) - len(self.rest)
        full = len(waiting) // BLOCK_IDS * BLOCK_IDS
        self.blocks.extend([pack_bits(waiting[k : k + BLOCK_IDS], self.bits) for k in range(0, full, BLOCK_IDS)])
        self.rest = waiting[full:].copy()

    def to_bytes(self) -> bytes:
        """The whole file."""
        blocks = [*self.blocks, pack_bits(self.rest, self.bits)] if len(self.rest) else self.blocks
        sink = pa.BufferOutputStream()
        table = pa.record_batch([pa.concat_arrays(self.names), pa.array(self.counts, pa.int64())], names=["id", "n_tokens"])
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_batch(table)
        directory = sink.getvalue().to_pybytes()
        offsets = np.cumsum([0, *map(len, blocks)]).astype("<u8")
        head = np.array([self.bits, BLOCK_IDS, self.part, self.first, self.size, len(directory)], dtype=">u8")
        return b"".join([MAGIC, head.tobytes(), directory, offsets.tobytes(), *blocks])


class TokenFile:
    """Random access to the ids of one file, given its bytes or a memory-mapped array of them."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        data = np.frombuffer(data, dtype=np.uint8) if isinstance(data, (bytes, memoryview)) else data
        if data[:8].tobytes() != MAGIC:
            raise ValueError("not a file of packed token ids")
        head = [int(x) for x in data[8:56].view(">u8")]
        self.bits, self.block, self.part, self.first, self.size, directory = head
        table = pa.ipc.open_stream(data[56 : 56 + directory].tobytes()).read_all()
        self.names, self.counts = table["id"], table["n_tokens"].to_numpy()
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))
        at = 56 + directory
        blocks = -(-self.size // self.block)
        self.offsets = np.frombuffer(data[at : at + 8 * blocks + 8].tobytes(), dtype="<u8").astype(np.int64)
        self.blocks = data[at + 8 * blocks + 8 :]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to before ``end`` of the file."""
        out = []
        while start < min(end, self.size):
            k = start // self.block
            stop = min(end, self.size, (k + 1) * self.block)
            block = np.frombuffer(self.blocks[self.offsets[k] : self.offsets[k + 1]].tobytes(), dtype=np.uint8)
            skipped = (start - k * self.block) // 64 * 64
            held = unpack_bits(block[skipped * self.bits // 8 :], self.bits, stop - k * self.block - skipped)
            out.append(held[start - k * self.block - skipped :])
            start = stop
        return np.concatenate(out) if out else np.zeros(0, "<u4")

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``, from 0."""
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that each part is encoded as it is within the text.

    That is at a text's start, where white space follows another character, and between
    letters, digits and marks, for the tokenizer never joins them. It may join an
    apostrophe to letters after it. Characters of unknown kind are left uncut.
    """
    white, maybe, kind = _WHITE[data], _MAYBE_WHITE[data], _KIND[data]
    latin = np.flatnonzero((data[:-1] == _LATIN_LEAD) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = 1
    maybe[latin + 1] = False
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = white[1:] & ~white[:-1] & ~maybe[:-1]
    cut[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (data[:-1] != 39)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class StretchTokenizer:
    """A byte-level tokenizer that encodes each different stretch of text once.

    Stretches begin where white space follows other characters and are told apart by
    64-bit hashes of their bytes.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bits = max(vocabulary.values()).bit_length()
        # In a byte-level vocabulary every character of a token stands for one byte.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Remember the ids of new stretches of ``data``.

        Stretches of a single space before other known characters stay apart when laid end
        to end, so many are encoded at once; the lengths of the tokens tell which is whose.
        """
        plain = (data[start] == 32) & (end - start > 1) & (_KIND[data[np.minimum(start + 1, end - 1)]] > 0) & (_KIND[data[end - 1]] > 0)
        order = np.argsort(~plain, kind="stable")
        raw, split = data.tobytes(), int(plain.sum())
        parts = [raw[a:b] for a, b in zip(start[order].tolist(), end[order].tolist())]
        texts = [b"".join(parts[k : min(k + 200, split)]).decode() for k in range(0, split, 200)]
        encoded = self.tokenizer.encode_batch_fast(texts + [x.decode() for x in parts[split:]], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *[np.array(e.ids, dtype="<u4") for e in encoded]])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum((end - start)[order])) + 1
        count, first = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        count[order] = np.diff(ends, prepend=0)
        first[order] = ends - count[order] + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.first = np.insert(self.first, place, first)
        self.count = np.insert(self.count, place, count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of texts laid end to end in ``data``, as unsigned 32-bit integers."""
        start = _stretches(data, offsets)
        end = np.append(start[1:], len(data)).astype(np.int64)
        power, inverse = _powers(1 << max(len(data), 1 << 20).bit_length())
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
        names, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, names)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != names) if len(self.hashes) else np.arange(len(names))
        if len(new):
            self._learn(names[new], data, start[sample[new]], end[sample[new]])
            at = np.searchsorted(self.hashes, names)
        count = self.count[at][which]
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[at][which] - ends[:-1], count) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> StretchTokenizer:
    return StretchTokenizer(path)


# ---------------------------------------------------------------------------
# Writing and reading with Spark
# ---------------------------------------------------------------------------


def _write_files(path: str, end_id: int, file_ids: int):
    ending = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(path), TaskContext.get().partitionId()
        file = FileWriter(max(tokenizer.bits, end_id.bit_length()), part)
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                file.add([np.concatenate((ids, ending)) for ids in tokenizer.encode(data, offsets)], batch.column(0).slice(a, b - a))
                if file.size >= file_ids:
                    yield pa.record_batch([pa.array([file.to_bytes()], pa.binary())], names=["data"])
                    file = FileWriter(file.bits, part, file.first + file.size)
        if file.size:
            yield pa.record_batch([pa.array([file.to_bytes()], pa.binary())], names=["data"])

    return run


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, text_col: str = "text", id_col: str = "doc_id", end_id: int = 2,
    file_ids: int = FILE_IDS,
) -> None:
    """Encode all texts and write their ids to files in the new folder ``folder``.

    Documents are written in ascending order of ``id_col``, null first; rows that share an
    id are all written, in the order of the table. Every document ends with ``end_id``, so
    a null or empty text has that id alone. Other columns are ignored, and an empty table
    gives no files. A range of ids is dealt to each task, by row number within equal ids.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    ready = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    size = ready.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PART_BYTES))
    placed = ready.repartitionByRange(parts, "id", "row").sortWithinPartitions("id", "row").select("id", "text")
    files = placed.mapInArrow(_write_files(tokenizer_file, end_id, file_ids), "data binary")
    files.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            held = TokenFile(data.as_buffer().to_pybytes())
            for a in range(0, len(held.counts), 1000):
                b = min(a + 1000, len(held.counts))
                every = held.ids(int(held.starts[a]), int(held.starts[b]))
                bounds = (held.starts[a : b + 1] - held.starts[a]).tolist()
                ids = [every[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
                columns = [
                    held.names.slice(a, b - a).combine_chunks(),
                    pa.array(np.full(b - a, held.part)),
                    pa.array(held.first + held.starts[a:b]),
                    pa.array(held.counts[a:b]),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["id", "part", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Read files of token ids back: one row per document.

    Return ``id_col``, start (the ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers). ``id_type`` is the type of the documents' ids
    when they were written. A folder without files gives no rows.
    """
    files = spark.read.format("binaryFile").load(folder).where(F.col("length") > 56)
    number = lambda k: F.conv(F.hex(F.substring("content", 9 + 8 * k, 8)), 16, 10).cast("long")
    parts = files.select(number(2).alias("part"), number(4).alias("size")).groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    found = files.select("content").mapInArrow(_read_files, f"id {id_type}, part long, start long, n_tokens long, ids binary")
    return found.join(broadcast_if_small(parts), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
