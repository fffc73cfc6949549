"""Fingerprints of documents that tell how much two versions share.

A text is cut into paragraphs, and each different paragraph's digest is added to a few cells
of an invertible Bloom lookup table. Subtracting the tables of two texts cancels what they
share. A cell left with a single digest reveals it, and taking it out of its other cells
reveals more, until every digest in which the texts differ is known.

A table consists of parts with cells of their own, and the number of digests sets that of the
parts. Where a part's difference can't be peeled, its digests are hashed anew to more parts.

All expressions are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrondi.session import cut_lineage

# Each digest goes to one of CELLS cells in each of TABLES tables.
TABLES, CELLS = 4, 8
PEELING_ROUNDS = 12
RANGE_ROWS = 2_000
MOST_RANGES = 10_000
# A line, cut at the first sentence end after the given number of characters or 240 later.
PARAGRAPH = r"[^\n]{1,%d}[^\n.!?]{0,240}[.!?]*\n?|\n"
# The opening of a text is cut more finely, so that short texts have several paragraphs.
OPENING = 800

# A hash's upper bits choose the part, and a byte for each table the cell.
PART_DIGESTS = 5
FIRST_PART_BIT = 63

_IN_CELL = f"pmod(shiftright({{hash}}, 8 * (cell div {CELLS})), {CELLS}) = cell % {CELLS}"
_EVERY_CELL = f"sequence(0, {TABLES * CELLS - 1})"


def paragraph_digests(text: Column) -> Column:
    """The different 64-bit digests of a text's paragraphs; none for an empty text."""
    cut = lambda part, size: F.regexp_extract_all(part, F.lit(PARAGRAPH % size), F.lit(0))
    opening, rest = F.left(text, F.lit(OPENING)), F.substring(text, OPENING + 1, (1 << 31) - 1)
    return F.array_distinct(F.transform(F.concat(cut(opening, 60), cut(rest, 300)), lambda p: F.xxhash64(p)))


def _splits(digests: str) -> str:
    """SQL for how often a table for this many digests is cut in two."""
    return f"int(ceil(log2(greatest(1, size({digests}) / {PART_DIGESTS}))))"


def _parts(digests: str, seed: int, splits: str) -> str:
    """SQL for the digests with their hashes, dealt to parts by cutting every part in two ``splits`` times."""
    bit = f"shiftrightunsigned(x.h, {FIRST_PART_BIT} - split) & 1L"
    return f"""aggregate(filter(sequence(0, {splits}), split -> split < {splits}),
        array(transform({digests}, d -> struct(d as k, xxhash64(d, {seed}) as h))),
        (parts, split) -> flatten(transform(parts, part -> array(
            filter(part, x -> {bit} = 0L), filter(part, x -> {bit} = 1L)))))"""


def _cells(part: str) -> str:
    """SQL for the cells of a part: number of digests, their exclusive or, and that of their hashes."""
    return f"""transform({_EVERY_CELL}, cell -> aggregate(
        filter({part}, x -> {_IN_CELL.format(hash="x.h")}),
        struct(0L as n, 0L as k, 0L as h),
        (c, x) -> struct(c.n + 1L as n, c.k ^ x.k as k, c.h ^ x.h as h)))"""


def fingerprint(digests: str) -> Column:
    """The table of a column of digests as a string: for each cell, how many digests, and their exclusive or."""
    cell = "if(c.n = 0L, '', concat(hex(c.n), '-', hex(c.k)))"
    part = f"array_join(transform({_cells('part')}, c -> {cell}), '.')"
    return F.expr(f"array_join(transform({_parts(digests, 0, _splits(digests))}, part -> {part}), '/')")


def _peeled(one: str, other: str, seed: int) -> str:
    """SQL for how many digests two parts don't share, by peeling the difference of their cells; null on failure."""
    take_out = f"""transform(state.cells, (c, cell) -> aggregate(
        filter(single, s -> {_IN_CELL.format(hash="s.h")}), c,
        (c, s) -> struct(c.n - s.n as n, c.k ^ s.k as k, c.h ^ s.h as h)))"""
    singles = f"array_distinct(filter(state.cells, c -> abs(c.n) = 1L and c.h = xxhash64(c.k, {seed})))"
    peel = f"""if(state.done, state, transform(array({singles}), single -> struct(
        {take_out} as cells, state.found + size(single) as found, size(single) = 0 as done))[0])"""
    difference = f"zip_with({_cells(one)}, {_cells(other)}, (a, b) -> struct(a.n - b.n as n, a.k ^ b.k as k, a.h ^ b.h as h))"
    return f"""aggregate(sequence(1, {PEELING_ROUNDS}),
        struct({difference} as cells, 0 as found, false as done), (state, round) -> {peel},
        state -> if(forall(state.cells, c -> c.n = 0L and c.k = 0L and c.h = 0L), state.found, null))"""


def _compared(state: str, attempt: int) -> Column:
    """Compare the digests left in a column (found, one, other).

    ``found`` grows by how many digests the two sides don't share, and only the digests of
    parts that can't be peeled are left.
    """
    one, other = f"{state}.one", f"{state}.other"
    splits = f"(greatest({_splits(one)}, {_splits(other)}) + {attempt})"
    parts = f"""zip_with({_parts(one, attempt, splits)}, {_parts(other, attempt, splits)}, (a, b) -> struct(
        a, b, if(a = b, 0, {_peeled('a', 'b', attempt)}) as found))"""
    failed = lambda side: f"flatten(transform(filter(parts, p -> p.found is null), p -> transform(p.{side}, x -> x.k)))"
    return F.expr(f"""transform(array({parts}), parts -> struct(
        aggregate(parts, {state}.found, (sum, p) -> sum + coalesce(p.found, 0)) as found,
        {failed('a')} as one, {failed('b')} as other))[0]""")


def likeness(rows: DataFrame, *pairs: tuple[str, str, str]) -> DataFrame:
    """Add the likeness of pairs of columns of digests, each given as (one, other, new column).

    Likeness is the share of all different digests of both that both have, from 0 to 1; two
    texts without paragraphs are alike (1). It is found by subtracting the tables that
    ``fingerprint`` writes; of two tables of different size, the smaller is made as large as
    the other first. Digests of parts that can't be peeled are hashed anew to more parts,
    until none is left.
    """
    left = rows.withColumns(
        {out: F.struct(F.lit(0).alias("found"), F.col(one).alias("one"), F.col(other).alias("other")) for one, other, out in pairs}
    )
    peeled = " and ".join(f"size({out}.one) + size({out}.other) = 0" for *_, out in pairs)
    alike = {}
    for one, other, out in pairs:
        both = F.size(one) + F.size(other)
        differing = F.col(f"{out}.found")
        alike[out] = F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))
    solved, attempt = None, 0
    while True:
        tried = cut_lineage(left.withColumns({out: _compared(out, attempt) for *_, out in pairs}), "peeled")
        done = tried.where(peeled).withColumns(alike)
        solved = done if solved is None else solved.unionByName(done)
        left = tried.where(f"not ({peeled})")
        if left.isEmpty():
            return solved
        attempt += 1


def with_next(docs: DataFrame, id_col: str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row with the next larger id, and after the last that of the first.

    Rows are cut into ranges of ids, so no task holds them all; a range takes the value after
    its end from the first row of the next. Null ids come first, and rows of one id follow each
    other by ``value``. ``value`` must not be null.
    """
    ranges = min(MOST_RANGES, 1 + docs.count() // RANGE_ROWS)
    found = docs.agg(F.percentile_approx(id_col, [k / ranges for k in range(ranges)], 100 * ranges)).first()[0]
    edges = sorted(set(found or []))[1:]
    inside = F.coalesce(F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col(id_col))), F.lit(0)) if edges else F.lit(0)
    if edges:
        inside = F.when(F.col(id_col).isNull(), 0).otherwise(inside)
    ranged = docs.withColumn("_range", inside.cast("int"))
    order = [F.col(id_col).asc_nulls_first(), F.col(value)]
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(F.col(id_col), F.col(value))).getField(value).alias("_first"))
    firsts = firsts.withColumn("_range", F.pmod(F.col("_range") - 1, F.lit(len(edges) + 1)))
    following = F.lead(value).over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn(out, following).join(firsts, "_range").withColumn(out, F.coalesce(out, "_first")).drop("_range", "_first")


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, and compare it with that and with the next text.

    The edited version has the last half of the characters replaced by the beginning of the
    next document. Return one row per row: the id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. Equal texts have equal fingerprints.

    Null counts as empty; an empty text has no paragraphs and is like another empty one only.
    Repeated rows follow each other as documents. Ids must be numbers. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    half = "int(length(text) div 2)"
    edited = F.expr(f"concat(left(text, length(text) - {half}), left(next, {half}))")
    sketched = cut_lineage(
        with_next(texts, "id", "text", "next")
        .select("id", F.length("text").cast("long").alias("n_chars"), "text", "next", edited.alias("edited"))
        .select(
            "id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            paragraph_digests(F.col("text")).alias("own"),
            paragraph_digests(F.col("edited")).alias("changed"),
            paragraph_digests(F.col("next")).alias("following"),
        ),
        "paragraph-digests",
    )
    near = likeness(sketched, ("own", "changed", "near_edited"), ("own", "following", "near_next"))
    return near.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        fingerprint("own").alias("fingerprint"),
        fingerprint("changed").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
