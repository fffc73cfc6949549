"""Files of token ids: packing, random access, and a round trip through Spark."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from arrondi.llm import token_files


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), "byte_bpe_50k.json")


def _ids(vocabulary: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_stretches_are_encoded_like_whole_texts(vocabulary):
    rng = random.Random(6)
    parts = ["a", "b", " ", "  ", "\n", "'s", "é", " é", "à ", "漢", "🎉", "1", "the ", "tion", "\x1c", "\0", "　", "\xa0", "\t", "<|endoftext|>", "\r\n", "\x85"]
    texts = ["", "a" * 3001] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    tokenizer, found = token_files.StretchTokenizer(vocabulary), []
    for _, _, data, offsets in token_files.text_slices(pa.array(texts)):
        found += tokenizer.encode(data, offsets)
    assert [x.tolist() for x in found] == _ids(vocabulary, texts)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_any_stretch_of_a_file_can_be_read(monkeypatch, bits):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 128)
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
    writer = token_files.FileWriter(bits)
    for a, b in ((0, 300), (300, 300), (300, 1000)):
        writer.add([ids[a:b]], pa.array([f"document {a}-{b}"]))
    file = token_files.TokenFile(writer.to_bytes() + b"\n")
    assert all((file.ids(a, b) == ids[a:b]).all() for a, b in ((0, 1000), (5, 6), (127, 129), (640, 999), (999, 2000)))
    assert file.document(1).size == 0 and (file.document(2) == ids[300:]).all() and file.names.to_pylist()[0] == "document 0-300"


def test_documents_come_back_in_order(spark, vocabulary, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "two,", "Été", "x1"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(None if k == 7 else 5 if k in (8, 9) else 1000 - k, None if k == 3 else t, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, part string").repartition(4)
    token_files.write_token_files(docs, vocabulary, str(tmp_path / "files"), file_ids=500)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    sizes = [r.n_tokens for r in found]
    assert [r.start for r in found] == [sum(sizes[:k]) for k in range(len(sizes))]
    want = [(r[0] or 0, [*ids, 2]) for r, ids in zip(rows, _ids(vocabulary, [r[1] or "" for r in rows]))]
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(want)


def test_an_empty_table_gives_no_rows(spark, vocabulary, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).collect() == []
