"""Packing of tokenized documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. The pieces are dealt at random
into groups, and each group is packed on its own by first-fit decreasing: the longest piece
first, into the first sequence with room. A tournament tree over the sequences' free room
finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrondi.llm.hashing import Words, text_slices
from arrondi.session import cut_lineage

# Words that a worker carries from one batch to the next, at about 50 bytes each.
REMEMBERED = 1_500_000
GROUP_PIECES = 20_000
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in ".,;:!?"]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """Bytes of A-Z, a-z and the accented letters U+00C0 to U+00FF in UTF-8."""
    lead = data == 0xC3
    accented = lead[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letters = _LETTER[data]
    letters[:-1] |= accented
    letters[1:] |= accented
    return letters


class WordTokenizer:
    """A tokenizer that drops white space and letter case, applied to each different word once.

    A word of Latin letters and a single mark after it count as two words, as they do for
    the tokenizer. Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[bytes], plain: np.ndarray) -> None:
        """Remember the ids of new words; plain ones are one word to the tokenizer and go 200 at a time."""
        count, flat = np.zeros(len(words), np.int64), []
        order = np.argsort(~plain, kind="stable")
        split = int(plain.sum())
        for k in range(0, split, 200 * 64):
            at = order[k : min(k + 200 * 64, split)]
            some = [words[i] for i in at]
            ids = self._ids([b" ".join(some[j : j + 200]).decode() for j in range(0, len(some), 200)])
            ids = np.array([i for run in ids for i in run], dtype="<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(some):
                alone = self._ids([w.decode() for w in some])
                ids = np.array([i for run in alone for i in run], dtype="<u4")
                ends = np.cumsum([len(run) for run in alone])
            count[at] = np.diff(ends, prepend=0)
            flat.append(ids)
        other = self._ids([words[i].decode() for i in order[split:]])
        count[order[split:]] = [len(run) for run in other]
        flat.append(np.array([i for run in other for i in run], dtype="<u4"))
        first = np.empty(len(words), np.int64)
        first[order] = np.cumsum(count[order]) - count[order] + len(self.ids)
        self.ids = np.concatenate([self.ids, *flat])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.first = np.insert(self.first, place, first)
        self.count = np.insert(self.count, place, count)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text as unsigned 32-bit integers; null is empty."""
        return [ids for first, last, _, _ in text_slices(texts) for ids in self._encode_slice(texts.slice(first, last - first))]

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, starts, ends, plains, firsts, slices = [], [], [], [], [np.zeros(1, np.int64)], []
        for _, _, data, offsets in text_slices(texts):
            words = Words(data, offsets)
            odd = np.concatenate(([0], np.cumsum(~_latin_letters(data))))
            marked = _MARK[data[words.end - 1]] & (words.end - words.start > 1) & (odd[words.end - 1] == odd[words.start])
            parts = 1 + marked
            first = np.concatenate(([0], np.cumsum(parts)))
            start, end = np.repeat(words.start, parts), np.repeat(words.end, parts)
            mark = first[1:][marked] - 1
            start[mark] = end[mark] - 1
            end[mark - 1] -= 1
            plain = odd[end] == odd[start]
            plain[mark] = True
            hashes.append(words.span_hash(start, end))
            starts.append(start)
            ends.append(end)
            plains.append(plain)
            firsts.append(firsts[-1][-1] + first[words.first[1:]])
            slices.append(data)
        if not hashes:
            return []
        every = np.concatenate(hashes)
        names, sample, which = np.unique(every, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, names)
        new = np.append(self.hashes, np.uint64(0))[at] != names
        new |= at == len(self.hashes)
        new = np.flatnonzero(new)
        if len(new):
            piece = np.repeat(np.arange(len(slices)), [len(h) for h in hashes])[sample[new]]
            start, end = np.concatenate(starts)[sample[new]].tolist(), np.concatenate(ends)[sample[new]].tolist()
            raw = [data.tobytes() for data in slices]
            words = [raw[k][a:b] for k, a, b in zip(piece.tolist(), start, end)]
            self._learn(names[new], words, np.concatenate(plains)[sample[new]])
            at = np.searchsorted(self.hashes, names)
        count = self.count[at][which]
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[at][which] - ends[:-1], count) + np.arange(ends[-1])]
        bounds = ends[np.concatenate(firsts)]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _cut(path: str, end_id: int, length: int, id_bytes: int):
    ending = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        if max(end_id + 1, tokenizer.tokenizer.get_vocab_size()) > 1 << 8 * id_bytes:
            raise ValueError(f"the vocabulary has ids of more than {id_bytes} bytes")
        for batch in batches:
            column = batch.schema.names.index("_text")
            # A batch holds far more text than is worth having as ids at once.
            for first, last, _, _ in text_slices(batch.column(column)):
                texts = batch.slice(first, last - first)
                row, start, ids, total = [], [], [], []
                for k, whole in enumerate(tokenizer.encode(texts.column(column))):
                    whole = np.concatenate((whole, ending)).astype(f"<u{id_bytes}")
                    for at in range(0, len(whole), length):
                        row.append(k)
                        start.append(at)
                        ids.append(whole[at : at + length].tobytes())
                        total.append(len(whole))
                part = texts.remove_column(column).take(pa.array(row, pa.int64()))
                made = [
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // id_bytes for x in ids], pa.int64()),
                    pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.record_batch([*part.columns, *made], names=[*part.schema.names, "start", "length", "doc_tokens", "ids"])

    return run


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    end_id: int = 2,
    length: int = 4096,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``length`` ids.

    Return one row per piece: the id column, start (the document's ids before the piece),
    length, doc_tokens and ids (little-endian unsigned integers of ``id_bytes`` bytes: 2 or 4;
    a vocabulary that needs more is an error). Every document ends with ``end_id``, so a
    null, empty or blank text is one piece of that id alone.
    Other columns are ignored; repeated rows give repeated pieces, and null ids stay null.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    ready = docs.select(F.col(id_col), text.alias("_text"))
    schema = ready.drop("_text").schema.add("start", "long").add("length", "long").add("doc_tokens", "long").add("ids", "binary")
    return ready.mapInArrow(_cut(tokenizer_file, end_id, length, id_bytes), schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put sizes into bins of ``capacity``; return each one's bin and its offset there."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[k]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["packing_group"][0].as_py()
        return pa.table({"piece": table["piece"], "sequence_id": (group << 32) + bins, "offset": offsets})

    return run


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset: where each piece stands in the packed sequences.

    ``pieces`` has a column length of 1 to ``capacity``; all its other columns stay. Groups
    hold about ``group_pieces`` pieces each, dealt by a hash of their place in the written
    table, so neither long documents nor repeated rows gather in one task. Only lengths are
    dealt; the pieces themselves are joined to their places. A sequence's pieces follow each
    other from offset 0 without gaps. Sequence ids are unique but not consecutive. An empty
    table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key = "piece"
    while key in pieces.columns:
        key += "_"
    pieces = cut_lineage(pieces.withColumn(key, F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.select(F.col(key).alias("piece"), F.col("length").cast("long"), F.pmod(F.xxhash64(key), F.lit(groups)).alias("packing_group"))
    places = dealt.groupBy("packing_group").applyInArrow(_pack(capacity), "piece long, sequence_id long, offset long")
    return pieces.join(places.withColumnRenamed("piece", key), key).drop(key)
