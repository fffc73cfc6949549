"""Each operator over a whole folder of tables, with its results as compact columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.llm import byte_pairs, chats, exact_duplicates, fingerprints, near_duplicates, ngram_scores, packing
from arrondi.llm import passages, phrases, secret_scan, token_files, toxicity
from arrondi.session import work_path


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_documents(spark, base_dir), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-pair ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_documents(spark, base_dir).select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, base_dir))


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    groups = exact_duplicates.deduplicate(_documents(spark, base_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "in_history")


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts every document's wording."""
    return ngram_scores.score_documents(_documents(spark, base_dir), order=3)


def copied_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that stand in several documents, with the document that keeps each."""
    return passages.repeated_passages(_documents(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of the training labels."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    machine = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def compared_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return fingerprints.compare_versions(_documents(spark, base_dir))


def formatted_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat texts of all conversations that no longer one continues."""
    return chats.format_chats(spark.read.parquet(f"{base_dir}/conversations.parquet"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible secrets in all documents, by digest instead of value, and how likely they are real."""
    found = secret_scan.find_secrets(_documents(spark, base_dir))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "score", "is_secret")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in binary files, as read back from them."""
    folder = work_path(spark, "token_files")
    token_files.write_token_files(_documents(spark, base_dir), _tokenizer("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return phrases.fixed_phrases(_documents(spark, base_dir))
