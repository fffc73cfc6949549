"""Every operator on odd rows: nulls, empty and long texts, repeats, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest

from arrondi.llm import byte_pairs, chats, exact_duplicates, fingerprints, near_duplicates, ngram_scores, packing, passages, secret_scan, toxicity

SCHEMA = "doc_id long, text string, score double, id string, block int"
LONG = "ab" * 50_000 + " word" * 20_000
ROWS = [
    (1, None, None, None, None),
    (2, "", 0.0, "x", 1),
    (3, "one two three. four five six seven eight", 1.0, "x", 1),
    (3, "one two three. four five six seven eight", 1.0, "x", 1),
    (4, "ONE two three. four five six seven eight", None, "y", 2),
    (5, LONG, 0.5, None, None),
    (None, "one two three. four five six seven eight", 0.5, None, None),
    (None, None, None, None, None),
]


def _tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _ranks() -> str:
    return os.path.join(_tokenizers(), "byte_bpe_multi_50k.tiktoken")


def _toxicity(docs):
    labels = docs.sparkSession.createDataFrame([(3, 1), (5, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


# Each operator, and how many rows it returns for ROWS; None where another test tells.
OPERATORS = {
    "packing": (lambda d: packing.pack(packing.token_pieces(d, os.path.join(_tokenizers(), "word_bpe_49k.json"))), None),
    "encoding": (lambda d: byte_pairs.decode_ids(byte_pairs.encode_texts(d, _ranks()), _ranks()), len(ROWS)),
    "secrets": (secret_scan.find_secrets, 0),
    "redaction": (secret_scan.redact_secrets, len(ROWS)),
    "toxicity": (_toxicity, len(ROWS)),
    "near duplicates": (near_duplicates.near_duplicate_groups, len(ROWS)),
    "exact duplicates": (exact_duplicates.deduplicate, len(ROWS)),
    "fingerprints": (fingerprints.compare_versions, len(ROWS)),
    "passages": (passages.repeated_passages, 0),
    "scores": (ngram_scores.score_documents, len(ROWS)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(spark, name):
    run, count = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = run(docs).collect()
    if count is not None:
        assert len(found) == count
    assert run(docs.limit(0)).collect() == []


def test_chats_keep_only_the_longest_snapshot(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "hello"),
        (2, 0, "user", "hello"), (2, 1, "assistant", "hi"),
        (3, 0, "user", "hello"), (3, 1, "assistant", "hi"),
        (4, 0, "user", None), (4, None, None, "lost"), (None, 0, "user", "nobody"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r.chat for r in chats.format_chats(turns).collect()}
    assert found == {2: "<|user|>\nhello\n<|assistant|>\nhi\n", 4: "<|unknown|>\nlost\n<|user|>\n\n"}
    assert chats.format_chats(turns.limit(0)).collect() == []
