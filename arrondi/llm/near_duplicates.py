"""Groups of documents whose word shingles are nearly the same.

MinHash samples of a document's shingle set give band keys, which bring likely partners
together, and an odd sketch: a bitmap of the parity of hashed samples, in which the bits
that differ between two documents count the samples that differ. The sketch rules out
most pairs cheaply; every link is then confirmed on the full shingle sets.

Equal sets are collapsed first, so exact copies cost one comparison in all. Documents that
share a band are gathered into coarse groups, and a coarse group is compared block by
block: a task holds two blocks, whatever the size of the group, and returns only the links
that join parts of the group not joined before. The comparisons of one coarse group grow
with the square of its number of different sets; their output doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.llm.components import connected_components
from arrondi.llm.hashing import Words, mix, shingles, text_slices
from arrondi.session import cut_lineage

# A pair at a similarity of 0.85 shares no band with a probability of 3e-7.
BANDS, ROWS = 32, 6
SKETCH_BITS = 1024
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 19
BROADCAST_SETS = 250_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SAMPLE_NUMBERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def minhash(values: np.ndarray, starts: np.ndarray, samples: int = BANDS * ROWS) -> np.ndarray:
    """MinHash samples, one row per non-empty run of ``values`` that begins at ``starts``."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), samples), dtype=np.uint32)
    for k, multiplier in enumerate(_MULTIPLIERS[:samples]):
        out[:, k] = np.minimum.reduceat(short * multiplier, starts)
    return out


def band_keys(samples: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key per band of ``rows`` samples, different between bands."""
    parts = mix(samples.astype(np.uint64) + _SAMPLE_NUMBERS[: samples.shape[1]])
    return mix(parts.reshape(len(samples), samples.shape[1] // rows, rows).sum(axis=2, dtype=np.uint64))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the hashed samples, packed into bytes."""
    bits = mix(samples.astype(np.uint64) ^ _SAMPLE_NUMBERS) % np.uint64(SKETCH_BITS)
    at = bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1)


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits that a pair of at least this similarity exceeds in about one case of 10**9."""
    k = BANDS * ROWS
    samples = k * (1 - similarity) + 6 * np.sqrt(k * similarity * (1 - similarity))
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * samples / SKETCH_BITS)) + 12)


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Per slice: its first row, the sorted distinct shingles of every text, and all shingles with their starts."""
    for first, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        values, starts = shingles(words.hash, words.first)
        yield first, [np.unique(values[a:b]) for a, b in zip(starts[:-1], starts[1:])], values, starts


def set_digest(distinct: np.ndarray) -> bytes:
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets, values, starts in _shingle_sets(batch.column(1)):
            filled = np.flatnonzero(np.diff(starts))
            samples = minhash(values, starts[:-1][filled]) if len(filled) else np.zeros((0, BANDS * ROWS), np.uint32)
            keys, odd = band_keys(samples).astype(np.int64), odd_sketches(samples)
            bands, bitmaps = [None] * len(sets), [None] * len(sets)
            for row, k in enumerate(filled):
                bands[k], bitmaps[k] = keys[row], odd[row].tobytes()
            yield pa.record_batch(
                [
                    batch.column(0).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(bitmaps, pa.binary()),
                ],
                names=["id", "n_shingles", "set_key", "bands", "odd"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of every candidate text that still has the set it was chosen for."""
    for batch in batches:
        wanted = batch.column(1).to_pylist()
        for first, sets, _, _ in _shingle_sets(batch.column(0)):
            rows = [k for k, s in enumerate(sets) if set_digest(s) == wanted[first + k]]
            part = batch.slice(first, len(sets)).take(pa.array(rows, pa.int64()))
            full = pa.array([sets[k].tobytes() for k in rows], pa.binary())
            yield pa.record_batch([*part.columns[1:], full], names=["set_key", "grp", "blocks", "odd", "full"])


class Forest:
    """Parts of a small graph, joined link by link."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: int, b: int) -> bool:
        """Join the parts of a and b; False if they were one part already."""
        x, y = self.root[a], self.root[b]
        if x == y:
            return False
        self.root[self.root == max(x, y)] = min(x, y)
        return True


def block_links(
    sets: list[np.ndarray], odd: np.ndarray | None, side: np.ndarray, across: bool, percent: int
) -> list[tuple[int, int]]:
    """Links that join everything similar among the sets; ``across``: only between the two sides.

    Sets are similar if 100 * intersection >= percent * union. ``odd`` holds their sketches
    as 64-bit words, if there are any.
    """
    n, links, forest = len(sets), [], Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate(([0], np.cumsum(sizes)))
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    most = most_differing_bits(percent / 100)
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        likely = forest.root[rest] != forest.root[i]
        likely &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        if across:
            likely &= side[rest] != side[i]
        rest = rest[likely]
        if odd is not None:
            rest = rest[np.bitwise_count(odd[rest] ^ odd[i]).sum(axis=1) <= most]
        if not len(rest):
            continue
        mine = np.zeros(len(names), dtype=bool)
        mine[flat[ends[i] : ends[i + 1]]] = True
        if len(rest) > 8:
            counts = np.concatenate(([0], np.cumsum(mine[flat])))
            common = counts[ends[rest + 1]] - counts[ends[rest]]
        else:
            common = np.array([np.count_nonzero(mine[flat[ends[j] : ends[j + 1]]]) for j in rest])
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
            if forest.join(i, int(j)):
                links.append((i, int(j)))
    return links


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["set_key"].to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["full"].to_pylist()]
        odd = None
        if "odd" in table.column_names:
            odd = np.frombuffer(b"".join(table["odd"].to_pylist()), dtype=np.uint64).reshape(len(keys), -1)
        side = table["block"].to_numpy()
        across = table["low"][0].as_py() != table["high"][0].as_py()
        found = block_links(sets, odd, side, across, percent) if len(keys) > 1 else []
        return pa.table(
            {"a": pa.array([keys[i] for i, _ in found], pa.binary()), "b": pa.array([keys[j] for _, j in found], pa.binary())}
        )

    return compare


def coarse_groups(sets: DataFrame) -> DataFrame:
    """(set_key, grp, blocks) of the sets that share a band with another, from set_key, size and bands.

    ``grp`` joins everything that bands lead to, and ``blocks`` says into how many parts it is cut.
    """
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b <> last")
    groups = connected_components(banded.join(hubs.select("band", "b"), "band").select(F.col("set_key").alias("a"), "b"))
    members = sets.select("set_key", "size").join(groups.toDF("set_key", "grp"), "set_key")
    blocks = members.groupBy("grp").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    return members.join(blocks, "grp").select("set_key", "grp", "blocks")


def similar_sets(full: DataFrame, percent: int) -> DataFrame:
    """(node, root) of the sets linked by similarity, from set_key, grp, blocks, full and perhaps odd."""
    others = [c for c in full.columns if c != "blocks"]
    dealt = (
        full.withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*others, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = dealt.groupBy("grp", "low", "high").applyInArrow(_compare(percent), "a binary, b binary")
    return connected_components(cut_lineage(links, "confirmed-links"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Return one row per input row: id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a document of one to four words has its whole
    sequence as its only shingle. ``component_id`` is the smallest id that links lead to,
    ``kept`` is true for the document of that id.

    A null or empty text, or one without words, has no shingles and is linked with nothing.
    Rows that repeat get a row each. A row with a null id is counted as a document of its
    text's group, but is kept only if that group has no id at all. Other columns are ignored.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = cut_lineage(
        texts.mapInArrow(_sketch, f"id {id_type}, n_shingles long, set_key binary, bands array<long>, odd binary"),
        "sketches",
    )
    sets = cut_lineage(
        rows.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("odd").alias("odd")
        ),
        "distinct-sets",
    )
    members = cut_lineage(sets.select("id", "set_key", "odd").join(coarse_groups(sets), "set_key"), "coarse-groups")
    few = members.count() <= BROADCAST_SETS
    full = (
        texts.join(F.broadcast(members) if few else members, "id")
        .select("text", "set_key", "grp", "blocks", "odd")
        .mapInArrow(_full_sets, "set_key binary, grp binary, blocks int, odd binary, full binary")
    )
    roots = similar_sets(full, percent)

    placed = sets.select("set_key", "id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = placed.select("set_key", "id", F.coalesce("root", "set_key").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    named = placed.join(smallest, "root").select("set_key", "component_id")
    return (
        rows.select("id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
