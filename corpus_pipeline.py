"""A pipeline that turns a table of documents into packed training sequences.

Each stage takes the documents that the stage before kept. Toxic and poor
documents go, one document of each group of near-duplicates stays, secrets are
masked, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import packing, quality, secret_scan, simhash
from transitlens.llm import toxicity as tox
from transitlens.llm.texts import tokenizer_path
from transitlens.session import scratch_table
from transitlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with a toxicity below 0.7, under a model trained on the labelled ones."""
    model = tox.fit(documents, read_table(spark, data_dir, "labels"))
    return documents.where(tox.toxicity(F.col("text"), model) < 0.7)


def drop_poor(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.good_documents(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows that repeat a doc_id are told apart by their fingerprints, so different
    texts under one id all stay and exact repeats count once. Rows without a
    doc_id stay: nothing tells them apart.
    """
    named = documents.where("doc_id is not null")
    groups = scratch_table(simhash.near_duplicates(named))
    repeated = scratch_table(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    others = groups.where("not kept").select("doc_id").unionByName(repeated).distinct()
    kept = documents.join(others, "doc_id", "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    texts = groups.where("kept").join(repeated, "doc_id", "left_semi").select("doc_id", "fingerprint").distinct()
    digits = F.lower(F.lpad(F.hex(simhash.simhash(F.col("text"))), 16, "0"))
    single = (named.join(repeated, "doc_id", "left_semi").withColumn("fingerprint", digits)
              .join(texts, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"]))
    return kept.unionByName(single.select(documents.columns))


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars counted anew."""
    masked = documents.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else masked


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack(documents, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each one's result is stored and read again."""
    table = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        table = scratch_table(stage(spark, table, data_dir))
    return table
