"""Storage of tokenised documents in ORC files.

Documents are dealt out by ranges of doc_id and written in ascending order, so
every file holds one range. ORC stores the ids with its integer run-length
encoding, in stripes that separate tasks can read, and keeps row indexes and
Bloom filters on doc_id: a reader that asks for single documents skips the
files, stripes and row groups that can't hold them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.byte_pairs import byte_codec
from transitlens.llm.texts import list_array

SCHEMA = "doc_id long, shard int, ids array<int>"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}


def write_tokens(documents: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode every document, close it with ``end_id`` and write all to a new folder ``path``.

    The rows are doc_id, shard (the number of the file's range) and ids. Null
    and empty texts are stored as the end id alone. Rows without a doc_id come
    first; rows that repeat a doc_id stand side by side. An empty table gives a
    folder without rows.
    """
    end = np.array([end_id], np.int32).tobytes()

    def encode(batches):
        codec, shard = byte_codec(vocabulary), TaskContext.get().partitionId()
        for batch in batches:
            coded = [codec.encode_whole(text.as_py() or "") + end for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(coded), shard, np.int32)),
                 list_array(np.frombuffer(b"".join(coded), np.int32), [len(ids) // 4 for ids in coded])],
                ["doc_id", "shard", "ids"])

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA)
     .write.options(**ORC_OPTIONS).mode("errorifexists").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, shard, ids."""
    return spark.read.schema(SCHEMA).orc(path)


def crc32(ids: Column) -> Column:
    """Unsigned crc32 of token ids written as little-endian 32-bit integers."""

    def sums(rows: pa.Array) -> pa.Array:
        values, edges = rows.values.to_numpy(zero_copy_only=False).astype("<u4"), rows.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.int64())

    return arrow_udf(sums, "long")(ids)


def token_index(stored: DataFrame) -> DataFrame:
    """Where each stored document begins in the whole run of ids: doc_id, start, n_tokens, ids_crc32.

    Only lengths are sorted, within each file's range; one total per file is
    added up over all files.
    """
    rows = stored.select("doc_id", "shard", F.size("ids").cast("long").alias("n_tokens"),
                         crc32(F.col("ids")).alias("ids_crc32"))
    totals = stored.groupBy("shard").agg(F.sum(F.size("ids").cast("long")).alias("total"))
    files = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("base"))
    in_order = Window.partitionBy("shard").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
    before = F.sum("n_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return (rows.withColumn("before", before).join(files, "shard")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
