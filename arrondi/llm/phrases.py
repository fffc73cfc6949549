"""Fixed phrases of a corpus: words that stand together far more often than apart.

All phrases of up to three words are counted in automata. Documents are read in shards;
the sorted phrases of a shard make a minimal acyclic automaton, in which phrases share
their beginnings and equal endings, and the arc of a phrase's last word carries its count.
It is cut into ranges by the phrases' first two words, so that the automata of one range
can be united, and their counts added, on their own. A range that a very common beginning
makes too large is cut again by the third word. Phrases that reach the least count stay as
automata of their own, in which the counts of all parts of longer phrases are looked up.

Words and pairs are counted first. A phrase of three words can be no more common than the
pairs in it, so those with a rare pair are never built. A bitmap of fixed size tells which
pairs are common: the more pairs share its bits, the fewer rare ones it finds, but no
common one is missed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrondi.llm.hashing import Words, mix, text_slices
from arrondi.session import broadcast_if_small, cut_lineage

MOST_WORDS = 3
# Words of a shard; fewer than 2**21 different ones fit the sort key.
SHARD_WORDS = 600_000
# Text whose phrases make one range.
RANGE_BYTES = 16 << 20
# Phrases of all shards in one range, beyond which it is cut again.
RANGE_PHRASES = 10_000_000
# Ranges, as a power of two, that one exchange tells apart.
EXCHANGE_BITS = 6
# Shared counters that rule out rare phrases, as a power of two.
COUNTER_BITS = 22
# Bits that tell common pairs of words, as a power of two.
SIEVE_BITS = 26
# Lookups in one task.
LOOKUPS = 2_000_000
_BREAK = np.arange(256, dtype=np.uint8)
_BREAK[[ord(c) for c in ".,;:!?\v\f\r"]] = 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# ---------------------------------------------------------------------------
# Automata
# ---------------------------------------------------------------------------


class CountAutomaton:
    """Phrases and their counts as a minimal acyclic automaton.

    Arcs are sorted by state and label. State 0 has none, and phrases begin at the last
    state. A word is a number other than 0; phrases are rows of MOST_WORDS numbers, filled
    up with zeros.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        """Build the automaton from sorted phrases, its last states first."""
        self._arcs, self._sizes, self._states = [], [np.zeros(1, np.int64)], 1
        new = [words[:, d] != 0 for d in range(MOST_WORDS)]
        for d in range(MOST_WORDS):
            new[d][1:] &= (words[1:, : d + 1] != words[:-1, : d + 1]).any(axis=1)
        after = np.zeros(len(words), np.int64)
        for d in reversed(range(MOST_WORDS)):
            at = np.flatnonzero(new[d])
            whole = words[at, d + 1] == 0 if d + 1 < MOST_WORDS else np.ones(len(at), dtype=bool)
            # Arcs after the same words leave the same state.
            begins = np.ones(len(at), dtype=bool)
            begins[1:] = (words[at[1:], :d] != words[at[:-1], :d]).any(axis=1)
            begins = np.flatnonzero(begins)
            states = self._add(words[at, d], np.where(whole, counts[at], 0), after[at], begins)
            after = np.zeros(len(words), np.int64)
            if d:
                before = np.flatnonzero(new[d - 1])
                after[before[np.cumsum(new[d - 1])[at[begins]] - 1]] = states
        self.labels, self.weights, self.targets = (np.concatenate(x) for x in zip(*self._arcs))
        self.first = np.concatenate(([0], np.cumsum(np.concatenate(self._sizes))))
        self.root = int(states[0]) if len(states) else 0
        del self._arcs, self._sizes

    def _add(self, labels: np.ndarray, weights: np.ndarray, targets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Add a state for each run of arcs, one for all equal runs; return the states."""
        sizes = np.diff(np.append(begins, len(labels)))
        if not len(begins):
            self._arcs.append((labels, weights, targets))
            return begins
        hashes = mix(labels ^ mix(weights.astype(np.uint64) + (targets.astype(np.uint64) << np.uint64(32))))
        _, sample, which = np.unique(np.add.reduceat(hashes, begins), return_index=True, return_inverse=True)
        like = sample[which]
        like[sizes != sizes[like]] = np.flatnonzero(sizes != sizes[like])
        here, there = np.arange(len(labels)), np.arange(len(labels)) + np.repeat(begins[like] - begins, sizes)
        differ = (labels[here] != labels[there]) | (weights[here] != weights[there]) | (targets[here] != targets[there])
        odd = np.unique(np.repeat(np.arange(len(begins)), sizes)[differ])
        like[odd] = odd
        kept = like == np.arange(len(begins))
        number = np.cumsum(kept) - 1 + self._states
        self._states += int(kept.sum())
        arcs = np.repeat(kept, sizes)
        self._arcs.append((labels[arcs], weights[arcs], targets[arcs]))
        self._sizes.append(sizes[kept])
        return number[like]

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases and their counts, shorter ones first."""
        words, counts = [np.zeros((0, MOST_WORDS), np.uint64)], [np.zeros(0, np.int64)]
        state, prefix = np.array([self.root]), np.zeros((1, MOST_WORDS), np.uint64)
        for d in range(MOST_WORDS):
            sizes = self.first[state + 1] - self.first[state]
            arcs = np.repeat(self.first[state] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            prefix = np.repeat(prefix, sizes, axis=0)
            prefix[:, d] = self.labels[arcs]
            counted = self.weights[arcs] > 0
            words.append(prefix[counted])
            counts.append(self.weights[arcs][counted])
            state = self.targets[arcs]
            prefix, state = prefix[state > 0], state[state > 0]
        return np.concatenate(words), np.concatenate(counts)

    def single_words(self) -> np.ndarray:
        """The phrases of one word, sorted."""
        arcs = slice(self.first[self.root], self.first[self.root + 1])
        return self.labels[arcs][self.weights[arcs] > 0]

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """The counts of phrases, 0 for those that the automaton doesn't hold."""
        state, count = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for d in range(words.shape[1]):
            asked = np.flatnonzero(words[:, d] != 0)
            low, high = self.first[state[asked]], self.first[state[asked] + 1]
            end, label = high, words[asked, d]
            while (low < high).any():
                middle = (low + high) // 2
                less = self.labels[np.minimum(middle, len(self.labels) - 1)] < label
                low, high = np.where((low < high) & less, middle + 1, low), np.where((low < high) & ~less, middle, high)
            found = low < end
            found[found] = self.labels[low[found]] == label[found]
            count[asked], state[asked] = 0, 0
            count[asked[found]], state[asked[found]] = self.weights[low[found]], self.targets[low[found]]
        return count

    def to_bytes(self) -> bytes:
        """A compressed form: labels by their place among the different ones, all numbers as short as possible."""
        names, labels = np.unique(self.labels, return_inverse=True)
        parts = (labels, self.weights, self.targets, np.diff(self.first))
        small = [x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in parts]
        return zstandard.compress(pickle.dumps((self.root, names, *small), protocol=5), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        made = cls.__new__(cls)
        made.root, names, labels, weights, targets, sizes = pickle.loads(zstandard.decompress(data))
        made.labels, made.weights, made.targets = names[labels], weights.astype(np.int64), targets.astype(np.int64)
        made.first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        return made


def _place(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The range of every phrase, set by its first two words; ranges of more bits lie within those of fewer."""
    place = mix(first + mix(second + np.uint64(1)))
    return (place >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(first), np.int64)


def _counter(words: np.ndarray) -> np.ndarray:
    return (mix(words[:, 0] + mix(words[:, 1] + mix(words[:, 2]))) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def unite(automata: list[bytes], least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The sorted phrases of all automata with their counts added up, from a count of ``least``."""
    totals = np.zeros(1 << COUNTER_BITS if least > 1 else 0, np.int64)
    if least > 1:
        # Phrases share counters, so one below ``least`` rules out every phrase on it.
        for data in automata:
            words, counts = CountAutomaton.from_bytes(data).phrases()
            np.add.at(totals, _counter(words), counts)
    found = []
    for data in automata:
        words, counts = CountAutomaton.from_bytes(data).phrases()
        if least > 1:
            may = totals[_counter(words)] >= least
            words, counts = words[may], counts[may]
        found.append((words, counts))
    words, counts = np.concatenate([w for w, _ in found]), np.concatenate([c for _, c in found])
    del found, totals
    order = np.lexsort(words.T[::-1])
    words, counts = words[order], counts[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    counts = np.add.reduceat(counts, np.flatnonzero(new)) if len(words) else counts
    words = words[new]
    return words[counts >= least], counts[counts >= least]


# ---------------------------------------------------------------------------
# Counting
# ---------------------------------------------------------------------------

_PART = "lang string, range long, phrases long, words long, automaton binary, names binary"


def _parts(lang: str, place: np.ndarray, phrases, total: int = 0) -> pa.RecordBatch:
    """One automaton for each range, with the spelling of its single words.

    ``place`` is the range of each of the sorted phrases, and ``phrases`` gives the words and
    counts of some of them and the spelling of the single words among those.
    """
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order], prepend=-1))
    rows = []
    for at in np.split(order, cuts[1:]) if len(order) else []:
        words, counts, names = phrases(at)
        rows.append((lang, int(place[at[0]]), len(at), 0 if rows else total, CountAutomaton(words, counts).to_bytes(), b"\n".join(names)))
    types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _PART.split(", ")])


class Shard:
    """Words of one language that wait to be counted."""

    def __init__(self) -> None:
        self.held, self.size, self.bytes = [], 0, 0

    def add(self, texts: pa.Array) -> None:
        for _, _, data, offsets in text_slices(texts):
            data = _BREAK[data]
            words = Words(data, offsets)
            breaks = np.concatenate(([0], np.cumsum(data == 10)))[words.start]
            text = np.searchsorted(offsets, words.start, side="right")
            joined = np.append((breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]), False)[: len(words)]
            self.held.append((np.maximum(words.hash, np.uint64(1)), joined, (words.start + self.bytes).astype("u4"), (words.end + self.bytes).astype("u4"), data))
            self.size += len(words)
            self.bytes += len(data)

    def count(self, lang: str, bits: int, sieve: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Automata for SHARD_WORDS first words at a time: of words and pairs, or of three words if there is a ``sieve``."""
        hashes, joined, start, end, data = (np.concatenate(x) for x in zip(*self.held))
        self.held = []
        for a in range(0, len(hashes), SHARD_WORDS):
            n = min(SHARD_WORDS, len(hashes) - a)
            some, sample, word = np.unique(hashes[a : a + n + 2], return_index=True, return_inverse=True)
            word = np.append(word + 1, [0, 0])
            some = np.append(np.zeros(1, np.uint64), some)
            two = np.append(joined[a : a + n + 2], [False, False])
            keys = word[:n] << 42 | word[1 : n + 1] << 21
            if sieve is None:
                keys = np.concatenate((word[:n] << 42, keys[two[:n]]))
            else:
                common = np.append(hashes[a : a + n + 2], np.zeros(2, np.uint64))
                bit = _place(common[:-1], common[1:], SIEVE_BITS)
                common = two[:-1] & (sieve[bit >> 3] >> (bit & 7) & 1).astype(bool)[: len(two) - 1]
                keys = (keys | word[2 : n + 2])[common[:n] & common[1 : n + 1]]
            keys, counts = np.unique(keys, return_counts=True)
            place = _place(some[keys >> 42], some[keys >> 21 & 0x1FFFFF], bits)

            def phrases(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
                single = sample[(keys[at][keys[at] << 22 == 0] >> 42) - 1] + a
                names = [data[x:y] for x, y in zip(start[single].tolist(), end[single].tolist())]
                return np.stack([some[keys[at] >> k & 0x1FFFFF] for k in (42, 21, 0)], axis=1), counts[at], [_LOWER[x].tobytes() for x in names]

            yield _parts(lang, place, phrases, n)


def _count_shards(bits: int, sieve: Broadcast | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = {}
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(langs, lang))
                for a in range(0, len(texts), 1000):
                    shards.setdefault(lang, Shard()).add(texts.slice(a, 1000))
                    if sum(s.size for s in shards.values()) >= SHARD_WORDS:
                        for name, shard in shards.items():
                            yield from shard.count(name, bits, sieve and sieve.value)
                        shards = {}
        for name, shard in shards.items():
            if shard.size:
                yield from shard.count(name, bits, sieve and sieve.value)

    return run


def _spellings(automata: list[bytes], spelt: list[bytes]) -> dict[int, bytes]:
    names: dict[int, bytes] = {}
    for data, words in zip(automata, spelt):
        names.update(zip(CountAutomaton.from_bytes(data).single_words().tolist(), words.split(b"\n")))
    return names


def _unite_parts(bits: int, least: int):
    """Unite the automata of a range; the result is cut into ranges of ``bits``."""

    def run(rows: pa.Table) -> pa.Table:
        automata = [x.as_buffer() for chunk in rows["automaton"].chunks for x in chunk]
        words, counts = unite(automata, least)
        names = _spellings(automata, rows["names"].to_pylist())

        def phrases(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
            return words[at], counts[at], [names[w] for w in words[at][words[at, 1] == 0, 0].tolist()]

        return pa.Table.from_batches([_parts(rows["lang"][0].as_py(), _place(words[:, 0], words[:, 1], bits), phrases)])

    return run


def _cut_by_last_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut automata into as many as ``cuts`` says, by the phrases' third word."""
    for batch in batches:
        for row in batch.to_pylist():
            words, counts = unite([row["automaton"]])
            cut = (mix(words[:, 2]) % np.uint64(row["cuts"])).astype(np.int64)
            single = int(mix(np.zeros(1, np.uint64))[0]) % row["cuts"]
            for k in np.unique(cut).tolist():
                made = row | {"cut": k, "automaton": CountAutomaton(words[cut == k], counts[cut == k]).to_bytes(),
                              "names": row["names"] if k == single else b""}
                yield pa.RecordBatch.from_pylist([made], schema=batch.schema)


def count_phrases(texts: DataFrame, least: int, bits: int, sieve: Broadcast | None = None) -> tuple[DataFrame, DataFrame]:
    """Count the words and pairs in ``texts`` (lang, text), or with a ``sieve`` the phrases of three words that pass it.

    Return automata of the phrases with a count of ``least`` or more, one or more for each
    of 2**``bits`` ranges and language, and the number of all words by language.
    """
    told = min(bits, EXCHANGE_BITS)
    parts = cut_lineage(texts.mapInArrow(_count_shards(told, sieve), _PART), "shard_phrases")
    totals = parts.groupBy("lang").agg(F.sum("words").alias("n"))
    while told < bits:
        # Unite some shards at a time before finer ranges are told apart, so that parts don't multiply.
        told = min(bits, told + EXCHANGE_BITS)
        batches = max(1, math.ceil(parts.count() / 4 ** EXCHANGE_BITS))
        dealt = parts.withColumn("batch", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches)))
        parts = cut_lineage(dealt.groupBy("lang", "range", "batch").applyInArrow(_unite_parts(told, 1), _PART), "shard_phrases")
    cuts = parts.groupBy("lang", "range").agg(F.ceil(F.sum("phrases") / RANGE_PHRASES).alias("cuts"))
    parts = parts.join(broadcast_if_small(cuts), ["lang", "range"]).withColumn("cut", F.lit(0).cast("long"))
    large = parts.where("cuts > 1")
    parts = parts.where("cuts = 1").unionByName(large.mapInArrow(_cut_by_last_word, large.schema))
    return cut_lineage(parts.groupBy("lang", "range", "cut").applyInArrow(_unite_parts(bits, least), _PART), "phrases"), totals


def _common_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0).to_pylist():
            words, _ = CountAutomaton.from_bytes(data).phrases()
            bits = np.unique(_place(*words[words[:, 1] != 0, :2].T, SIEVE_BITS))
            yield pa.record_batch([pa.array(bits >> 6), pa.array(np.left_shift(np.int64(1), bits & 63))], names=["word", "bits"])


def common_pairs(automata: DataFrame) -> Broadcast:
    """A bitmap of 2**SIEVE_BITS bits with those of all pairs in the automata set."""
    found = automata.select("automaton").mapInArrow(_common_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    sieve = np.zeros(1 << max(SIEVE_BITS - 6, 0), dtype="<i8")
    sieve[found["word"].to_numpy()] = found["bits"].to_numpy()
    return automata.sparkSession.sparkContext.broadcast(sieve.view(np.uint8))


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

_WORDS = [f"w{k}" for k in range(1, MOST_WORDS + 1)]
_ASKED = "lang string, range long, p1 long, p2 long, " + ", ".join(f"{w} long" for w in _WORDS) + ", a long, side int"


def _ask_parts(bits: int):
    """For every cut of every longer phrase, ask for the counts of both parts (sides 0 and 1 of the first cut, 2 and 3 of the second)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["lang", "automaton"]).to_pylist():
                words, counts = CountAutomaton.from_bytes(row["automaton"]).phrases()
                for size in range(2, MOST_WORDS + 1):
                    some = (words != 0).sum(axis=1) == size
                    for cut in range(1, size):
                        for side, (a, b) in enumerate(((0, cut), (cut, size))):
                            part = np.zeros((int(some.sum()), MOST_WORDS), np.uint64)
                            part[:, : b - a] = words[some, a:b]
                            numbers = [_place(part[:, 0], part[:, 1], bits), *part[:, :2].T.copy().view(np.int64), *words[some].T.copy().view(np.int64), counts[some]]
                            columns = [pa.array([row["lang"]] * len(part), pa.string()), *map(pa.array, numbers),
                                       pa.array(np.full(len(part), 2 * cut - 2 + side, np.int32))]
                            yield pa.record_batch(columns, names=[c.split()[0] for c in _ASKED.split(", ")])

    return run


def _answer(asked: pa.Table, automata: pa.Table) -> pa.Table:
    parts = np.stack([asked[p].to_numpy() for p in ("p1", "p2")], axis=1).view(np.uint64)
    count = np.zeros(len(parts), np.int64)
    for data in automata["automaton"].to_pylist():
        count += CountAutomaton.from_bytes(data).look_up(parts)
    return asked.select(["lang", *_WORDS, "a", "side"]).append_column("count", pa.array(count))


def _part_counts(automata: DataFrame, bits: int) -> DataFrame:
    """Every phrase of several words with the counts of its parts, ``s0`` to ``s3``."""
    asked = cut_lineage(automata.select("lang", "automaton").mapInArrow(_ask_parts(bits), _ASKED), "asked_parts")
    # A part that very many phrases have is looked up in several tasks.
    tasks = asked.groupBy("lang", "range").agg(F.ceil(F.count("*") / LOOKUPS).alias("tasks"))
    tasks = broadcast_if_small(tasks)
    asked = asked.join(tasks, ["lang", "range"]).withColumn("task", F.pmod(F.xxhash64(*_WORDS), F.col("tasks"))).drop("tasks")
    copies = automata.join(tasks, ["lang", "range"]).select("lang", "range", "automaton", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    keys = ["lang", "range", "task"]
    schema = "lang string, " + ", ".join(f"{w} long" for w in _WORDS) + ", a long, side int, count long"
    counts = asked.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(_answer, schema)
    sides = [F.max(F.when(F.col("side") == k, F.col("count"))).alias(f"s{k}") for k in range(4)]
    return counts.groupBy("lang", *_WORDS, "a").agg(*sides)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            names = _spellings([row["automaton"]], [row["names"]])
            words = np.fromiter(names, np.uint64, len(names)).view(np.int64)
            columns = [pa.array([row["lang"]] * len(words), pa.string()), pa.array(words), pa.array([n.decode() for n in names.values()], pa.string())]
            yield pa.record_batch(columns, names=["lang", "word", "name"])


def fixed_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, contained_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two or three words in every language by how firmly their words belong together.

    Texts are lower-cased (A-Z only) and cut at marks and line ends, which no phrase crosses.
    A phrase needs ``least`` occurrences, ``a``. Its score is floor(1000000 * a * a / (l * r)),
    with the counts l and r of the two parts that a cut leaves; the cut with the lowest score
    counts, the first on a tie. A phrase is dropped if ``contained_percent`` percent or more of
    its occurrences lie in one longer phrase. Return lang, rank, phrase, a, l, r, n (all words
    of the language) and score; higher scores come first, then higher counts, then the
    phrases in the order of their bytes.

    A null language is ``und``, and null or blank texts have no words. Rows that repeat count
    each time, and other columns are ignored. An empty table gives an empty result. Words are
    told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(size / RANGE_BYTES, 1))))
    short, totals = count_phrases(texts, least, bits)
    long, _ = count_phrases(texts, least, bits, common_pairs(short))
    automata = short.unionByName(long)
    found = cut_lineage(_part_counts(automata, bits), "phrase_parts")
    pairs = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    longer = found.where("w3 <> 0").select("lang", "a", pairs.alias("pair")).groupBy("lang", "pair.w1", "pair.w2").agg(F.max("a").alias("within"))
    kept = found.join(longer.withColumn("w3", F.lit(0).cast("long")), ["lang", *_WORDS], "left")
    kept = kept.where(F.coalesce(100 * F.col("within") < contained_percent * F.col("a"), F.lit(True)))

    # Decimals keep the products exact beyond 64 bits.
    exact = "cast({} as decimal(16, 0))"
    square = f"cast(1000000 as decimal(7, 0)) * ({exact.format('a')} * {exact.format('a')})"
    score = lambda left, right: F.expr(f"({square}) div ({exact.format(left)} * {exact.format(right)})")
    cuts = F.array_sort(F.array_compact(F.array(
        F.struct(score("s0", "s1").alias("score"), F.lit(1).alias("cut"), F.col("s0").alias("l"), F.col("s1").alias("r")),
        F.when(F.col("w3") != 0, F.struct(score("s2", "s3").alias("score"), F.lit(2).alias("cut"), F.col("s2").alias("l"), F.col("s3").alias("r"))),
    )))
    scored = kept.select("lang", *_WORDS, "a", cuts[0].alias("best")).select("lang", *_WORDS, "a", "best.l", "best.r", "best.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    names = automata.select("lang", "automaton", "names").mapInArrow(_spell, "lang string, word long, name string")
    columns = ["lang", *_WORDS, "a", "l", "r", "score"]
    spelt = leading.select(*columns, F.posexplode(F.array(*_WORDS)).alias("place", "word")).join(names, ["lang", "word"])
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "name"))), lambda x: x["name"]), " ")
    spelt = spelt.groupBy(*columns).agg(phrase.alias("phrase"))
    ranked = spelt.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
