"""Operators against plain computations of the same results on small made-up corpora."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from arrondi.llm import byte_pairs, exact_duplicates, fingerprints, near_duplicates, ngram_scores, packing, passages, queries, secret_scan, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentences(rng: random.Random, n: int) -> str:
    words = [f"w{k}" for k in range(400)]
    return " ".join(" ".join(rng.choice(words) for _ in range(rng.randint(5, 12))) + "." for _ in range(n))


def _corpus(rng: random.Random, n: int = 60) -> dict[int, str]:
    """Random texts, of which every third is an earlier one with up to four words changed."""
    texts: dict[int, str] = {}
    for k in range(n):
        words = _sentences(rng, 12).split()
        if k % 3 == 2:
            words = texts[rng.randrange(k)].split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
        texts[k] = " ".join(words)
    return texts


def _frame(spark, texts: dict[int, str]):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def _shingles(text: str) -> set:
    words = [w.lower() for w in WORD.findall(text)]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [256, 5])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "BROADCAST_SETS", 0 if block == 5 else 1000)
    texts = _corpus(random.Random(3))
    sets, root = {k: _shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(_frame(spark, texts)).collect()}
    assert found == root and len(set(root.values())) < len(texts)


def test_exact_duplicates_keep_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "SHARD_DIGESTS", 7)
    texts = {k: f"Text {k % 23} É" if k % 2 else f"tEXT {k % 23} É" for k in range(100)}
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t.encode().lower()].append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    found = exact_duplicates.deduplicate(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want


def test_new_texts_are_dealt_to_shards_without_a_history(spark, monkeypatch):
    shards = spark.sparkContext.accumulator(0)
    look_up = exact_duplicates._look_up

    def counted(new, index):
        shards.add(1)
        return look_up(new, index)

    monkeypatch.setattr(exact_duplicates, "SHARD_DIGESTS", 10)
    monkeypatch.setattr(exact_duplicates, "_look_up", counted)
    docs = _frame(spark, {k: f"text {k % 100}" for k in range(200)})
    found = exact_duplicates.duplicate_groups(docs, docs.limit(0)).collect()
    assert sorted(r.doc_id for r in found if r.kept) == list(range(100, 200))
    assert shards.value >= 11


def test_a_known_text_updates_its_slot():
    digest = lambda k: bytes([k]) * exact_duplicates.DIGEST_BYTES
    rows = lambda keys, ids: pa.table({"shard": [0] * len(keys), "digest": [digest(k) for k in keys], "id": ids, "copies": [2] * len(keys)})
    index = exact_duplicates._build_shard(rows([1, 2, 3], [10, 20, None]))
    found = exact_duplicates._look_up(rows([2, 3, 4], [25, 5, 40]), index).to_pylist()
    assert {r["digest"][0]: (r["id"], r["rival"], r["group_size"], r["in_history"]) for r in found} == {
        1: (10, None, 2, True), 2: (20, 25, 4, True), 3: (None, 5, 4, True), 4: (40, None, 2, False)
    }
    assert len(found) == 4


def test_perfect_hash_fills_every_slot_once():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    assert sorted(exact_duplicates.PerfectHash.build(words).slots(words).tolist()) == list(range(5000))


def test_byte_pairs_equal_the_tokenizer_library():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    pairs = byte_pairs.BytePairs(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'s", "é", "漢", "🎉", "1", "the ", "tion", "\x1c", "\0", "　"]
    texts = ["", "a" * 3001, "ab" * 2000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    found = pairs.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode_ordinary(t) for t in texts]
    assert pairs.decode(found) == [t.encode() for t in texts]


def test_packing_loses_no_token(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path, texts = os.path.join(folder, "word_bpe_49k.json"), _corpus(random.Random(4)) | {99: "Été: it's 12 ΣΑΣ !!"}
    rows = packing.pack(packing.token_pieces(_frame(spark, texts), path, length=100), capacity=100).collect()
    tokenizer = packing.WordTokenizer(path).tokenizer
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids = [i for _, piece in sorted(documents[k]) for i in piece]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 100


def test_scores_equal_direct_backoff(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(ngram_scores, "PARTITION_BYTES", 3000)
    texts = _corpus(random.Random(6), 30)
    words = {k: WORD.findall(t) for k, t in texts.items()}
    own = {k: Counter(tuple(w[i - m : i + 1]) for m in (0, 1) for i in range(m, len(w))) for k, w in words.items()}
    every = sum(own.values(), Counter())
    total = sum(map(len, words.values()))
    for r in ngram_scores.score_documents(_frame(spark, texts)).collect():
        w, score = words[r.doc_id], 0.0
        count = lambda *gram: every[gram] - own[r.doc_id][gram]
        for i, word in enumerate(w):
            if i and count(w[i - 1], word):
                score += log(count(w[i - 1], word) / count(w[i - 1]))
            else:
                score += log(0.4) + log(max(count(word), 0.4) / (total - len(w)))
        assert r.log_score == pytest.approx(score)


def test_corpus_scores_judge_words_by_two_words_before(spark, tmp_path):
    texts = _corpus(random.Random(9), 30)
    _frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    words = {k: WORD.findall(t) for k, t in texts.items()}
    own = {k: Counter(tuple(w[i - m : i + 1]) for m in (0, 1, 2) for i in range(m, len(w))) for k, w in words.items()}
    every = sum(own.values(), Counter())
    total = sum(map(len, words.values()))
    for r in queries.corpus_scores(spark, str(tmp_path)).collect():
        w, score = words[r.doc_id], 0.0
        count = lambda gram: every[gram] - own[r.doc_id][gram]
        for i in range(len(w)):
            three, two = tuple(w[i - 2 : i + 1]) if i > 1 else (), tuple(w[i - 1 : i + 1]) if i else ()
            if count(three):
                score += log(count(three) / count(three[:2]))
            elif count(two):
                score += log(0.4) + log(count(two) / count(two[:1]))
            else:
                score += 2 * log(0.4) + log(max(count((w[i],)), 0.4) / (total - len(w)))
        assert r.log_score == pytest.approx(score)


def test_passages_are_found_inside_other_text(spark):
    rng = random.Random(7)
    texts = {k: _sentences(rng, 20) for k in range(12)}
    passage = _sentences(rng, 9)
    for k in (3, 8):
        texts[k] = f"{texts[k]} {passage}\n{_sentences(rng, 6)}"
    found = passages.repeated_passages(_frame(spark, texts)).collect()
    cut = {r.doc_id: texts[r.doc_id].encode()[r.start : r.end].decode() for r in found}
    assert cut == {3: passage, 8: passage}
    assert {r.doc_id: r.removable_words > 0 for r in found} == {3: False, 8: True}


def test_copies_are_found_to_their_exact_ends(spark):
    rng = random.Random(11)
    plain = lambda n: " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))
    texts, copies = {k: plain(200) for k in range(40)}, {}
    for k in range(0, 40, 2):
        copy = plain(30 + k)
        for j in (k, k + 1):
            texts[j] = f"{plain(rng.randint(1, 90))} {copy} {texts[j]}"
            copies[j] = copy
    # One more document holds all of another, and the last has only a part of one.
    texts[40] = f"{plain(90)} {texts[2]}"
    texts[41] = " ".join(texts[10].split()[-35:-3])
    found = {k: [] for k in texts}
    for r in passages.repeated_passages(_frame(spark, texts)).collect():
        found[r.doc_id].append((texts[r.doc_id].encode()[r.start : r.end].decode(), r.n_words, r.removable_words, r.keep_id))
    want = {k: [(c, len(c.split()), len(c.split()) * (k % 2), k - k % 2)] for k, c in copies.items()}
    size = len(texts[2].split())
    want |= {2: [(texts[2], size, 0, 2)], 40: [(texts[2], size, size, 2)], 41: [(texts[41], 32, 32, 10)]}
    want[10] = [*want[10], (texts[41], 32, 0, 10)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def test_short_ids_are_the_same_ids(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    docs = _frame(spark, _corpus(random.Random(4), 9))
    read = lambda size: {
        (r.doc_id, r.start): (r.length, np.frombuffer(r.ids, f"<u{size}").tolist())
        for r in packing.token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), length=50, id_bytes=size).collect()
    }
    assert read(2) == read(4)


def test_fingerprints_measure_shared_paragraphs(spark):
    rng = random.Random(8)
    texts = {k: "\n".join(_sentences(rng, 1) for _ in range(60)) for k in range(8)}
    texts[5] = texts[4]
    found = {r.doc_id: r for r in fingerprints.compare_versions(_frame(spark, texts)).collect()}
    assert found[4].fingerprint == found[5].fingerprint != found[6].fingerprint
    assert found[4].near_next == 1.0 and found[6].near_next < 0.05
    assert all(0.2 < r.near_edited <= 1 for r in found.values())


def test_likeness_is_the_exact_share_of_common_digests(spark):
    rng = random.Random(9)
    pairs = []
    for size in [0, 1, 2, 9, 40, 300, 3000] * 3:
        one = rng.sample(range(10**6), size)
        kept = rng.sample(one, rng.randint(0, size))
        pairs.append((len(pairs), one, kept + [-k for k in rng.sample(range(1, 10**6), rng.choice([0, 3, size]))]))
    found = fingerprints.likeness(spark.createDataFrame(pairs, "id int, one array<long>, other array<long>"), ("one", "other", "near"))
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    assert {r.id: r.near for r in found.collect()} == pytest.approx({k: share(set(a), set(b)) for k, a, b in pairs})


def test_long_texts_are_compared_in_steps_linear_in_their_length(spark):
    lines = [f"Line {k} of a long text." for k in range(20_000)]
    texts = {1: "\n".join(lines), 2: "\n".join(lines[:-1] + ["Another end."])}
    found = {r.doc_id: r for r in fingerprints.compare_versions(_frame(spark, texts)).collect()}
    assert 0.999 < found[1].near_next < 1


def test_toxicity_learns_words_and_pairs():
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(3000):
        insult, group = rng.random(2) < 0.5
        common = " ".join(f"w{k}" for k in rng.integers(0, 50, 20))
        texts.append(common + " insult" * int(insult) + " group" * int(group))
        labels.append(float(insult and group))
    hashed = [toxicity._terms(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])) for t in texts]
    hashed = [np.unique(h) for _, h in hashed]
    rows = np.repeat(np.arange(len(texts)), [len(h) for h in hashed])
    machine = toxicity.fit_machine(rows[rows < 2000], np.concatenate(hashed[:2000]), np.array(labels[:2000]))
    data = pa.array(texts[2000:]).cast(pa.binary()).to_pylist()
    scores = machine.scores(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(x) for x in data]))
    assert np.mean((scores >= 0.5) == np.array(labels[2000:])) > 0.98


def test_secrets_on_held_out_examples(spark):
    rows = secret_scan.example_findings(spark)
    model = secret_scan.fit_findings(rows.where("hash(value) % 4 <> 0"))
    scored = model.transform(secret_scan.with_features(rows.where("hash(value) % 4 = 0"))).select("label", "prediction").collect()
    assert np.mean([r.label == r.prediction for r in scored]) > 0.95


def test_secrets_are_masked_in_texts(spark):
    # A made-up token; the checksum and the address are not secrets.
    secret, checksum = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    docs = _frame(spark, {1: f'set token = "{secret}" here', 2: f"see {checksum} now", 3: "write to a.b@mail2.example.com"})
    found = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert found == {1: 'set token = "[secret]" here', 2: f"see {checksum} now", 3: "write to a.b@mail2.example.com"}


def test_every_secret_of_a_word_is_masked(spark):
    # Made-up keys.
    one, two, three = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "Zk3vQ9xT7mB2rL8wY5nC1dF6", "q7Hs2Lp9Xv4Nd8Rb3Wc6Jt1K"
    texts = {
        1: f'{{"api_key":"{one}","secret":"{two}","token":"{three}"}}',
        2: f"https://example.org/a?token={one}&secret={two}",
        3: f"api_key:{one},password:{two},token:{three}",
    }
    found = {r.doc_id: r.text for r in secret_scan.redact_secrets(_frame(spark, texts)).collect()}
    assert found == {k: t.replace(one, "[secret]").replace(two, "[secret]").replace(three, "[secret]") for k, t in texts.items()}
    parts = secret_scan.find_candidates(_frame(spark, {1: f'set "a":"{one}","b":"{two}" now'}), "doc_id", "text").collect()
    assert [(r.value, r.before, r.after) for r in parts] == [(one, 'set "a":"', '","b":"'), (two, f'"a":" {one} ","b":"', "now")]
