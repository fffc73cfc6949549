"""Preparation of documents for language-model training, in stages that follow each other.

Every stage works on all that the one before it kept. ``run`` writes each stage's result to
the shared checkpoint folder and returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.llm import exact_duplicates, near_duplicates, packing, secret_scan, toxicity
from arrondi.session import cut_lineage

TOXIC_SCORE = 0.3
# Documents that share this part of their wording are near-duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that score below TOXIC_SCORE."""
    machine = toxicity.fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, machine, score_col="_score").where(F.col("_score") < TOXIC_SCORE).select(*docs.columns)


def with_row_keys(docs: DataFrame, missing: int) -> DataFrame:
    """Write the documents with a ``_key`` of their own each, in the order of their ids.

    Ids can be missing or repeat. Documents without an id come before all others if
    ``missing`` is 0 and after them if it is 2.
    """
    place = F.when(F.col("doc_id").isNull(), missing).otherwise(1)
    key = F.struct(place.alias("place"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    return cut_lineage(docs.withColumn("_key", key), "keyed-documents")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text, that of the largest id; one without an id only if no copy has one."""
    keyed = with_row_keys(docs, missing=0)
    kept = exact_duplicates.deduplicate(keyed, id_col="_key").where("kept").select("_key")
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the smallest id; one without an id only if no other has one."""
    keyed = with_row_keys(docs, missing=2)
    kept = near_duplicates.near_duplicate_groups(keyed, id_col="_key", percent=NEAR_PERCENT).where("kept").select("_key")
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces into sequences of 16-bit ids."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), id_bytes=2)
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
