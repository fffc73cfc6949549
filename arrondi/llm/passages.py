"""Passages that stand in more than one document.

Texts are cut into paragraphs at line breaks and at the ends of sentences, because copied
passages often begin or end within a line. Bands of MinHash samples bring paragraphs with
similar five-word shingles together, their similarity is confirmed on the full sets, and
linked paragraphs form a class. A run of paragraphs whose classes occur in other documents
is repeated.

Word-for-word copies are found wherever they begin and end. Of every 15 successive runs of 16
words, the one with the smallest hash is a window, so two copies of 30 words or more have a
window in common. Equal windows are extended word by word as far as another document goes
along. Repeated paragraphs and windows that touch make up a repeated passage.

Most paragraphs and windows with another document. To find out, documents are
dealt into blocks of a bounded size, and each block asks the partitions of a key table which of
its keys occur elsewhere, with each different key packed once per block. Only the paragraphs
and windows with such a key become rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrondi.llm.hashing import SHINGLE_WORDS, Words, partition_bounds, sequence_hash, shingles, text_slices
from arrondi.llm.near_duplicates import band_keys, coarse_groups, minhash, set_digest, similar_sets
from arrondi.session import cut_lineage

# A pair at a similarity of 0.8 shares no band with a probability of 0.002.
BANDS, ROWS = 6, 2
BLOCK_BYTES = 16 << 20
PARTITION_BYTES = 8 << 20
MIN_WORDS = 30
WINDOW_WORDS = 16
# Copies of MIN_WORDS words hold so many successive runs of WINDOW_WORDS words.
WINDOW_CHOICE = MIN_WORDS - WINDOW_WORDS + 1
PIECE = ["id", "first_word", "last_word", "start", "end", "keep_id"]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def choose_windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows in texts laid end to end."""
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = sequence_hash(words, WINDOW_WORDS)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[: len(hashes)] == text[WINDOW_WORDS - 1 :]
    largest = np.uint64(0xFFFFFFFFFFFFFFFF)
    order = np.pad(np.where(inside, hashes, largest), WINDOW_CHOICE - 1, constant_values=largest)
    smallest = _sliding(np.maximum, _sliding(np.minimum, order, WINDOW_CHOICE), WINDOW_CHOICE)
    at = np.flatnonzero(inside & (hashes == smallest))
    return at, hashes[at]


class Paragraphs:
    """The paragraphs of at least five words in a table of texts, with their shingles and band keys, and the windows."""

    def __init__(self, texts: pa.Array) -> None:
        parts = {name: [] for name in ("row", "place", "first_word", "last_word", "start", "end", "keys")}
        self.sets: list[tuple[np.ndarray, np.ndarray]] = []
        self.slices: list[tuple[np.ndarray, ...]] = []
        window_keys, window_rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first_row, _, data, offsets in text_slices(texts):
            words = Words(data, offsets)
            if not len(words):
                continue
            at, hashes = choose_windows(words.hash, words.first)
            if len(at):
                row = np.searchsorted(words.first, at, side="right") - 1
                window_keys.append(hashes)
                window_rows.append(row + first_row)
                spans = [(x - np.repeat(offsets[:-1], np.diff(words.first))).astype(np.int32) for x in (words.start, words.end)]
                self.slices.append((words.first, at, words.hash.astype("<u4"), *spans))
            last_byte = data[words.end - 1]
            lines = np.concatenate(([0], np.cumsum(data == 10)))
            ends = (last_byte == 46) | (last_byte == 63)
            ends[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
            ends[words.first[1:][words.first[1:] > 0] - 1] = True
            bounds = np.concatenate(([0], np.flatnonzero(ends) + 1))
            long = np.flatnonzero(np.diff(bounds) >= SHINGLE_WORDS)
            if not len(long):
                continue
            values, starts = shingles(words.hash, bounds)
            row = np.searchsorted(words.first, bounds[:-1][long], side="right") - 1
            new = np.concatenate(([True], row[1:] != row[:-1]))
            place = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
            parts["row"].append(row + first_row)
            parts["place"].append(place)
            parts["first_word"].append(bounds[:-1][long] - words.first[row])
            parts["last_word"].append(bounds[1:][long] - 1 - words.first[row])
            parts["start"].append(words.start[bounds[:-1][long]] - offsets[row])
            parts["end"].append(words.end[bounds[1:][long] - 1] - offsets[row])
            parts["keys"].append(band_keys(minhash(values, starts[:-1], BANDS * ROWS)[long], ROWS))
            self.sets.append((values, np.stack((starts[:-1][long], starts[1:][long]), axis=1)))
        none = np.zeros(0, np.int64)
        self.columns = {name: np.concatenate(found) if found else none for name, found in parts.items()}
        self.keys = self.columns.pop("keys").reshape(-1, BANDS).astype(np.uint64)
        self.window_keys, self.window_rows = np.concatenate(window_keys), np.concatenate(window_rows)

    def all_keys(self) -> np.ndarray:
        """The band keys of all paragraphs, then the keys of all windows."""
        return np.concatenate((self.keys.ravel(), self.window_keys))

    def shingle_sets(self, wanted: np.ndarray) -> list[np.ndarray]:
        """The distinct shingles of the marked paragraphs."""
        out, at = [], 0
        for values, spans in self.sets:
            out += [np.unique(values[a:b]) for a, b in spans[wanted[at : at + len(spans)]]]
            at += len(spans)
        return out

    def windows(self, wanted: np.ndarray) -> pa.Table:
        """The marked windows, with the hashes of the words before (nearest first) and after them.

        Where no marked window touches one, the positions of those words come along.
        """
        reach, done, out = WINDOW_CHOICE - 1, 0, {name: [] for name in WINDOW_TYPES}
        for first, every, hashes, start, end in self.slices:
            at = every[wanted[done : done + len(every)]]
            done += len(every)
            text = np.searchsorted(first, at, side="right") - 1
            apart = (np.diff(at) > WINDOW_WORDS) | (np.diff(text) > 0)
            opens, closes = np.concatenate(([True], apart)), np.concatenate((apart, [True]))
            for a, low, high, opening, closing in zip(at.tolist(), first[text].tolist(), first[text + 1].tolist(), opens, closes):
                b = a + WINDOW_WORDS
                before, after = slice(max(low, a - reach), a), slice(b, min(high, b + reach))
                out["first_word"].append(a - low)
                out["last_word"].append(b - 1 - low)
                out["start"].append(int(start[a]))
                out["end"].append(int(end[b - 1]))
                out["before"].append(hashes[before][::-1].tobytes())
                out["after"].append(hashes[after].tobytes())
                out["starts"].append(start[before][::-1] if opening else None)
                out["ends"].append(end[after] if closing else None)
        return pa.table({name: pa.array(out[name], kind) for name, kind in WINDOW_TYPES.items()})


WINDOW_TYPES = dict.fromkeys(("first_word", "last_word", "start", "end"), pa.int64()) | {
    "before": pa.binary(), "after": pa.binary(), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()),
}


def _ask(partitions: int):
    def ask(table: pa.Table) -> pa.Table:
        found = Paragraphs(table["text"].combine_chunks())
        keys, which = np.unique(found.all_keys(), return_inverse=True)
        document = table["id"].combine_chunks().dictionary_encode().indices.to_numpy()
        row = document[np.concatenate((np.repeat(found.columns["row"], BANDS), found.window_rows))]
        first, last = np.full(len(keys), len(table)), np.full(len(keys), -1)
        np.minimum.at(first, which, row)
        np.maximum.at(last, which, row)
        bounds = partition_bounds(keys, partitions)
        filled = np.flatnonzero(np.diff(bounds))
        cut = lambda values: pa.array([values[bounds[k] : bounds[k + 1]].tobytes() for k in filled], pa.binary())
        blocks = pa.array([table["block"][0].as_py()] * len(filled), pa.int64())
        return pa.table({"block": blocks, "part": pa.array(filled), "keys": cut(keys), "many": cut(first < last)})

    return ask


def _find_shared(table: pa.Table) -> pa.Table:
    """Which keys of each block occur in more than one document."""
    keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    many = np.frombuffer(b"".join(table["many"].to_pylist()), dtype=bool)
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    shared = (np.bincount(which) + np.bincount(which, weights=many) > 1)[which]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    answers = pa.array([np.packbits(x).tobytes() for x in np.split(shared, cuts)], pa.binary())
    return pa.table({"block": table["block"], "part": table["part"], "shared": answers})


def _candidates(partitions: int):
    def candidates(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = Paragraphs(docs["text"].combine_chunks())
        keys, which = np.unique(found.all_keys(), return_inverse=True)
        bounds, shared = partition_bounds(keys, partitions), np.zeros(len(keys), dtype=bool)
        for part, bits in zip(answers["part"].to_pylist(), answers["shared"].to_pylist()):
            a, b = bounds[part], bounds[part + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        by_band = shared[which[: found.keys.size]].reshape(-1, BANDS)
        copied = shared[which[found.keys.size :]]
        wanted = by_band.any(axis=1)
        sets = found.shingle_sets(wanted)
        columns = {name: pa.array(values[wanted], pa.int64()) for name, values in found.columns.items()}
        ids = docs["id"].combine_chunks().take(columns.pop("row"))
        bands = [k[m].astype(np.int64) for k, m in zip(found.keys[wanted], by_band[wanted])]
        paragraphs = pa.table(
            {"id": ids, **columns}
            | {
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([set_digest(s) for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "full": pa.array([s.tobytes() for s in sets], pa.binary()),
            }
        )
        windows = found.windows(copied)
        windows = windows.append_column("id", docs["id"].combine_chunks().take(pa.array(found.window_rows[copied])))
        windows = windows.append_column("window", pa.array(found.window_keys[copied].astype(np.int64)))
        return pa.concat_tables([paragraphs, windows], promote_options="default")

    return candidates


def _copied_pieces(windows: DataFrame) -> DataFrame:
    """(id, first_word, last_word, start, end, keep_id) of the windows in several documents and of their extensions."""
    keepers = windows.groupBy("window").agg(
        F.min("id").alias("keep_id"), F.max("id").alias("last_id"), F.max(F.col("starts").isNotNull()).alias("opens"), F.max(F.col("ends").isNotNull()).alias("closes")
    )
    copied = windows.join(keepers.where("keep_id <> last_id"), "window")
    side = lambda asked, words, places, left: F.struct(asked.alias("asked"), F.col(words).alias("words"), F.col(places).alias("places"), F.lit(left).alias("left"))
    sides = F.array(side(F.col("opens"), "before", "starts", True), side(F.col("closes"), "after", "ends", False))
    steps = (
        copied.select(*PIECE[:-1], "window", F.explode(sides).alias("side"))
        .select(*PIECE[:-1], "window", "side.*")
        .where(F.col("asked") & (F.octet_length("words") > 0))
        .withColumn("n", F.explode(F.sequence(F.lit(1), (F.octet_length("words") / 4).cast("int"))))
        .withColumn("longer", F.xxhash64("window", "left", F.substring("words", F.lit(1), F.col("n") * 4)))
        .withColumn("place", F.get("places", F.col("n") - 1))
        .drop("words", "places", "window", "asked")
    )
    shared = steps.groupBy("longer").agg(F.min("id").alias("keep_id"), F.max("id").alias("last_id")).where("keep_id <> last_id")
    longer = steps.where("place is not null").join(shared, "longer").select(
        "id",
        F.when(F.col("left"), F.col("first_word") - F.col("n")).otherwise(F.col("first_word")).alias("first_word"),
        F.when(F.col("left"), F.col("last_word")).otherwise(F.col("last_word") + F.col("n")).alias("last_word"),
        F.when(F.col("left"), F.col("place")).otherwise(F.col("start")).alias("start"),
        F.when(F.col("left"), F.col("end")).otherwise(F.col("place")).alias("end"),
        "keep_id",
    )
    return copied.select(*PIECE).unionByName(longer)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return one row per repeated passage: the id, start, end, n_words, removable_words, keep_id.

    A passage is made up of paragraphs that each have, in another document, a paragraph linked
    to it by Jaccard similarities of at least ``percent`` / 100, and of words that stand in
    another document word for word; every such copy of MIN_WORDS words or more is found, to its
    exact ends. ``start`` and ``end`` are positions in the text's UTF-8 bytes. Paragraphs of
    under five words join the run they stand in. Passages of fewer than ``min_words`` words are
    left out: common phrases aren't copies. Each paragraph or copy stays in the document of the
    smallest id; ``removable_words`` counts the words of those that stay elsewhere, and
    ``keep_id`` is the smallest of their documents.

    Null, empty and short texts have no passages. Rows with a null id are ignored, and rows
    that repeat an id count as one document. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, partitions = 1 + size // BLOCK_BYTES, 1 + size // PARTITION_BYTES
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition(int(blocks), "block")
    asked = dealt.groupBy("block").applyInArrow(_ask(partitions), "block long, part long, keys binary, many binary")
    answers = asked.groupBy("part").applyInArrow(_find_shared, "block long, part long, shared binary")
    id_type = texts.schema["id"].dataType.simpleString()
    found = cut_lineage(
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _candidates(partitions),
            f"id {id_type}, place long, first_word long, last_word long, start long, end long,"
            " size long, set_key binary, bands array<long>, full binary,"
            " window long, before binary, after binary, starts array<int>, ends array<int>",
        ),
        "paragraphs",
    )
    paragraphs = found.where("set_key is not null")
    sets = cut_lineage(
        paragraphs.groupBy("set_key").agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
            F.first("full").alias("full"),
        ),
        "paragraph-sets",
    )
    roots = similar_sets(sets.select("set_key", "full").join(coarse_groups(sets), "set_key"), percent)
    classed = sets.select("set_key", "first_id", "last_id").join(roots.toDF("set_key", "root"), "set_key", "left")
    classed = classed.withColumn("root", F.coalesce("root", "set_key"))
    repeated = classed.groupBy("root").agg(F.min("first_id").alias("keep_id"), F.max("last_id").alias("last_id"))
    keepers = classed.select("set_key", "root").join(repeated.where("keep_id <> last_id"), "root").select("set_key", "keep_id")

    similar = (
        paragraphs.select("id", "place", "first_word", "last_word", "start", "end", "set_key")
        .join(keepers, "set_key")
        .withColumn("run", F.col("place") - F.dense_rank().over(Window.partitionBy("id").orderBy("place")))
    )
    # A run also covers the short paragraphs within it, which stay where they are.
    runs = similar.groupBy("id", "run").agg(
        *[pick(c).alias(c) for pick, c in ((F.min, "first_word"), (F.max, "last_word"), (F.min, "start"), (F.max, "end"))],
        F.max("id").alias("keep_id"),
    )
    pieces = similar.select(*PIECE).unionByName(runs.select(*PIECE)).unionByName(_copied_pieces(found.where("window is not null")))
    in_order = Window.partitionBy("id").orderBy("first_word", "last_word")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    removable = F.col("keep_id") < F.col("id")
    removed = F.coalesce(F.max(F.when(removable, F.col("last_word"))).over(earlier), F.lit(-1))
    apart = F.col("first_word") > F.coalesce(F.max("last_word").over(earlier), F.lit(-2)) + 1
    joined = (
        pieces.withColumn("new_words", F.when(removable, F.greatest(F.col("last_word") - F.greatest(F.col("first_word") - 1, removed), F.lit(0))).otherwise(0))
        .withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last_word") - F.min("first_word") + 1).alias("n_words"),
            F.sum("new_words").alias("removable_words"),
            F.min("keep_id").alias("keep_id"),
        )
    )
    return joined.where(F.col("n_words") >= min_words).drop("passage").withColumnRenamed("id", id_col)
