"""The text operators applied to the ``documents`` table of a data folder.

Every job takes (spark, data_dir) and returns one table over all documents.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    byte_pairs, lexical_search, licenses, minhash, packing, quality, secret_scan, simhash, token_counts, token_store)
from transitlens.llm import toxicity as tox
from transitlens.llm.texts import tokenizer_path
from transitlens.session import checkpoint_root
from transitlens.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and bytes of each document, to budget a training run."""
    return token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = byte_pairs.round_trip(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents name."""
    return licenses.find_licenses(read_documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids in ORC files, and index the files' contents."""
    path = f"{checkpoint_root(spark)}/transitlens-tokens/{uuid.uuid4().hex}"
    token_store.write_tokens(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), path)
    return token_store.token_index(token_store.read_tokens(spark, path))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the quality rules."""
    return quality.judge_documents(read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity under a model trained on the labelled ones."""
    documents = read_documents(spark, data_dir)
    return tox.score_documents(documents, tox.fit(documents, read_table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets, with digests of those that the base rules find."""
    found = secret_scan.find_secrets(read_documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(of(*kinds)), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to look for leaked test data."""
    return lexical_search.search(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), 10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with mostly the same four-word shingles that each document belongs to."""
    return minhash.near_duplicates(read_documents(spark, data_dir), 4, 80)
