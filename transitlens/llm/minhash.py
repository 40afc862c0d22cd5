"""Near-duplicates by MinHash: texts whose sets of word shingles are alike by four fifths or more.

Each set gets the minima of many universal hash functions. Sets that agree in a
whole band of them meet in a bucket, where their signatures, the low bytes of
all minima, are verified. Sets that stay linked form families. Their shingles
are then read once more and compared in full, so every link is certain.

Neither a bucket nor a family is ever compared pair by pair: a search goes from
one set to all those like it and from these on to the rest, until nothing is
left. Large buckets and families are cut into parts, of which any two meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.components import connected_components, join_uneven
from transitlens.llm.texts import WordCache, blocks
from transitlens.session import scratch_table

BANDS, ROWS = 30, 5  # sets alike by 0.8 miss each other in all bands once in 150,000 times
MARGIN = 0.2  # six standard deviations of the similarity as the signatures tell it
LOAD = 300_000  # shingles of a family's part; each set counts for SET more
SET = 1000
NO_ID = (1 << 63) - 1

_random = np.random.default_rng(12)
FACTORS = _random.integers(1 << 63, size=BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(1 << 63, size=BANDS * ROWS).astype(np.uint64)
MIXERS = _random.integers(1 << 63, size=64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes. Words are hashed once and kept."""

    def __init__(self, size: int):
        self.size = size
        self.words = WordCache(lambda words: [xxhash.xxh64_intdigest(word) for word in words])

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """A text with fewer words than a shingle is one shingle; a text without words has none."""
        rows = [text.encode().lower().split() for text in texts]
        self.words.fill(rows)
        for row in rows:
            hashes = np.fromiter(map(self.words.__getitem__, row), np.uint64, len(row))
            size = min(self.size, len(row))
            joined = np.zeros(len(row) - size + 1 if size else 0, np.uint64)
            for k in range(size):
                joined += hashes[k:k + len(joined)] * MIXERS[k]
            yield np.unique(joined ^ joined >> np.uint64(29))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each set, which must not be empty."""
    data, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    return np.stack([np.minimum.reduceat(data * a + b >> np.uint64(32), starts)
                     for a, b in zip(FACTORS, OFFSETS, strict=True)], 1)


def sketch(text: Column, size: int) -> Column:
    """n_shingles, node (a digest of the set), signature and bands of a text column."""
    shinglers: list[Shingler] = []

    def sketched(texts: pa.Array) -> pa.Array:
        if not shinglers:
            shinglers.append(Shingler(size))
        counts, nodes, signatures, bands = [], [], [], []
        for block in blocks(texts):
            sets = list(shinglers[0].sets(block))
            counts += map(len, sets)
            nodes += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            full = [i for i, s in enumerate(sets) if len(s)]
            own, keys = [None] * len(sets), [None] * len(sets)
            if full:
                least = minima([sets[i] for i in full])
                low = least.astype(np.uint8)
                mixed = (least.reshape(-1, BANDS, ROWS) * MIXERS[:ROWS]).sum(2)
                mixed = ((mixed ^ mixed >> np.uint64(31)) * MIXERS[ROWS] + np.arange(BANDS, dtype=np.uint64)) * MIXERS[ROWS + 1]
                for i, signature, band in zip(full, low, mixed.view(np.int64), strict=True):
                    own[i], keys[i] = signature.tobytes(), band
            signatures += own
            bands += keys
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["n_shingles", "node", "signature", "bands"])

    return arrow_udf(sketched, "struct<n_shingles:long,node:binary,signature:binary,bands:array<long>>")(text)


def link_all(count: int, like: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever hangs together; ``like(i, others)`` tells which others are like i."""
    left, waiting, a, b = np.arange(count), [], [], []
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        one = waiting.pop()
        hits = like(one, left)
        found, left = left[hits], left[~hits]
        a += [one] * len(found)
        b += found.tolist()
        waiting += found.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def meet(rows: DataFrame, key: str, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links between the nodes of each key, whose rows come in ``parts`` parts: any two of them meet."""
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = (rows.withColumn("own", own).select("*", other.alias("other"))
             .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
             .drop("own", "other", "parts"))

    def linked(table: pa.Table) -> pa.Table:
        a, b = compare(table)
        nodes = table["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    return pairs.groupBy(key, "first", "second").applyInArrow(linked, "a binary, b binary")


def like_signatures(least: float) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)
        return link_all(len(signs), lambda i, others: (signs[others] == signs[i]).mean(1) >= least)

    return compare


def like_sets(percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        data, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes

        def like(one: int, others: np.ndarray) -> np.ndarray:
            own = sets[one]
            known = own[np.minimum(np.searchsorted(own, data), len(own) - 1)] == data
            common = np.add.reduceat(known, starts, dtype=np.int64)[others]
            return 100 * common >= percent * (len(own) + sizes[others] - common)

        return link_all(len(sets), like)

    return compare


def families(classes: DataFrame, least: float) -> DataFrame:
    """Nodes that may belong together: node, root."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("members")).where("n > 1")
    # Many bands bring the same sets together: one of them is enough.
    once = shared.groupBy("members", "n").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("n") / (LOAD // SET)).cast("int").alias("parts")
    rows = bands.join(once.select("band", parts), "band").join(classes.select("node", "signature"), "node")
    return connected_components(meet(rows, "band", like_signatures(least)))


def full_sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """node and shingles of the documents with certain ids; their texts are shuffled only if the ids are many."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = [s.tobytes() for s in shingler.sets(block)]
                yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                                                  pa.array(sets, pa.binary())], ["node", "shingles"])

    ids_of = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("first_id")
    texts = documents.select(ids_of, "text").join(ids, "first_id", "left_semi")
    return texts.select("text").mapInArrow(shingled, "node binary, shingles binary")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Texts are linked if the sets of their shingles of ``size`` words have at
    least ``percent`` (80 or more) of their union in common; only A-Z are put in
    lower case. component_id is the smallest doc_id that can be reached over
    links, and kept marks the document that has it. Null texts and texts without
    words have no shingles and are linked with nothing. Repeated rows stay. Rows
    without a doc_id are linked, but never give their group its id; if no other
    row does, it is null and they are kept. Columns other than doc_id and text
    are not looked at.
    """
    if percent < 80:
        raise ValueError("the bands find sets that are alike by 80 percent or more")
    sketched = documents.select(F.col("doc_id").cast("long"), sketch(F.coalesce("text", F.lit("")), size).alias("sketch"))
    rows = scratch_table(sketched.select("doc_id", "sketch.*"))
    classes = scratch_table(rows.where("n_shingles > 0").groupBy("node").agg(
        F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("first_id"), F.count("*").alias("n"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    family = families(classes, percent / 100 - MARGIN)
    members = scratch_table(classes.select("node", "first_id", "n_shingles").join(family, "node"))
    load = members.groupBy("root").agg(F.count("*").alias("n"), F.ceil(F.sum(F.col("n_shingles") + SET) / LOAD)
                                       .cast("int").alias("parts"))
    parts = join_uneven(members.select("node", "root"), load, "root", members.count())
    sets = full_sets(documents, scratch_table(members.select("first_id")), size)
    roots = connected_components(meet(sets.join(parts, "node"), "root", like_sets(percent)))

    linked = scratch_table(classes.select("node", "first_id", "n").join(roots, "node", "left")
                           .withColumn("root", F.coalesce("root", "node")))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    sizes = linked.select("node", F.col("n").alias("copies"), "root")
    groups = join_uneven(sizes, least, "root", linked.count()).select("node", "component_id", F.col("copies").alias("n"))
    found = (join_uneven(rows.where("n_shingles > 0").select("doc_id", "n_shingles", "node"), groups, "node", rows.count())
             .select("doc_id", "n_shingles", F.when(F.col("component_id") < NO_ID, F.col("component_id")).alias("component_id")))
    return (found.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
