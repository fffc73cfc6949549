"""Phrases against a direct count on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arrondi.llm import phrases

LOWER = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
SCHEMA = "id long, text string, lang string, phrase string, word long, range int"


def _rows(n: int = 150) -> list[tuple]:
    """Made-up sentences with fixed phrases, odd white space, blank and missing texts and languages, and repeated rows."""
    rng = random.Random(2)
    words = ["new", "York", "city", "É", "of", "the", "in", "fact", "a", "rare", "b\x85c"]
    fixed = ["New york City", "in fact", "of the", "É É"]
    rows = []
    for k in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)
        rows.append((k, None if k % 17 == 0 else text, None if k % 5 == 0 else rng.choice(["en", "fr"]), "x", k, 0))
    return rows + rows[:20]


def _direct(rows: list[tuple], least: int, top: int) -> set[tuple]:
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().translate(LOWER)):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, c in count.items():
        common = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inside = {q for p, a in common.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        found = []
        for p, a in common.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, b" ".join(p).decode(), c[p[:k]], c[p[k:]]))
        found.sort(key=lambda f: (f[0], f[1], f[2].encode()))
        out |= {(lang, i + 1, p, -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(found[:top])}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_a_direct_count(spark, monkeypatch, small):
    if small:
        for name, value in {"RANGE_BYTES": 1000, "EXCHANGE_BITS": 1, "RANGE_PHRASES": 40, "LOOKUPS": 20}.items():
            monkeypatch.setattr(phrases, name, value)
    rows = _rows()
    found = phrases.fixed_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), top=15).collect()
    assert {tuple(r) for r in found} == _direct(rows, 10, 15) and len(found) > 20


def test_no_texts_give_no_phrases(spark):
    assert phrases.fixed_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.fixed_phrases(spark.createDataFrame([(1, " ", None, "", 1, 1), (2, None, "en", "", 1, 1)], SCHEMA)).collect() == []


def test_automata_keep_all_counts():
    rng = np.random.default_rng(4)
    words = rng.integers(1, 9, (400, 3)).astype(np.uint64)
    words[rng.random(400) < 0.3, 2] = 0
    words[rng.random(400) < 0.2, 1:] = 0
    words = np.unique(words, axis=0)
    counts = rng.integers(1, 3, len(words))
    automaton = phrases.CountAutomaton.from_bytes(phrases.CountAutomaton(words, counts).to_bytes())
    # Shared endings leave fewer arcs than there are beginnings of phrases.
    beginnings = {tuple(w[:d]) for w in words.tolist() for d in (1, 2, 3) if w[d - 1]}
    assert len(automaton.labels) < len(beginnings)
    found, back = automaton.phrases()
    order = np.lexsort(found.T[::-1])
    assert (found[order] == words).all() and (back[order] == counts).all()
    assert (automaton.look_up(words) == counts).all() and automaton.look_up(np.array([[99, 1]], np.uint64)) == 0
    both, sums = phrases.unite([automaton.to_bytes()] * 2, 3)
    assert (both == words[counts > 1]).all() and (sums == 4).all()
