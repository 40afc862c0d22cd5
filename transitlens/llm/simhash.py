"""Near-duplicates by SimHash, found around the anchors of a covering code.

If two 64-bit fingerprints differ in at most four bits, they differ in at most
one bit of one of three blocks. The anchors of a block are the words of a
covering code: a perfect Hamming code on its first 15 bits, so every value lies
within one bit of an anchor, and the other bits as they are. A fingerprint's
home is its nearest anchor; it is also sent to every anchor within the covering
radius plus the one bit that may differ. So linked fingerprints meet at a home
of one of them, where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.components import connected_components, join_uneven
from transitlens.session import scratch_table

BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and size
CODE_BITS = 15
HOMES = 4096  # fingerprints at home at one anchor from which the anchor is split
PAIRS = 4_000_000  # compared at a time


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit number; 0 for a text without words.

    Words are parted by ASCII white space and A-Z count as a-z. A bit is set if
    it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size, joined, digest = min(shingle, len(words)), b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts.tolist(), ends[size - 1:].tolist(), strict=False)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column, as long; null counts as empty."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or "", shingle) for text in texts], pa.int64())

    return arrow_udf(hashed, "long")(text)


def code_words() -> np.ndarray:
    """The bit that takes each 15-bit value to its anchor: none, or the one its syndrome names."""
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors that fingerprints are sent to: anchor, index of the fingerprint, whether it is its home."""
    nearest, low = code_words(), (1 << CODE_BITS) - 1
    every, keys, owners, homes = np.arange(len(prints)), [], [], []
    for block, (first, size) in enumerate(BLOCKS):
        value = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & (1 << size) - 1
        home = value ^ nearest[value & low]
        for bit in range(-1, size):
            if bit < 0:
                key, new = home, np.ones(len(prints), bool)
            elif bit < CODE_BITS:
                other = value ^ 1 << bit
                key = other ^ nearest[other & low]
                # Two flipped bits lead to each anchor at distance two: the lower one stands for both.
                new = (key != home) & (nearest[other & low] > 1 << bit)
            else:
                key, new = home ^ 1 << bit, np.ones(len(prints), bool)
            keys.append((key | block << 32)[new])
            owners.append(every[new])
            homes.append(np.full(int(new.sum()), bit < 0))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(homes)


def send(prints: DataFrame, only_homes: bool = False) -> DataFrame:
    """One row for each fingerprint and anchor that it is sent to: anchor, print, home."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            key, owner, home = anchors(values)
            if only_homes:
                key, owner, home = key[home], owner[home], home[home]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[owner]), pa.array(home)],
                                             ["anchor", "print", "home"])

    return prints.select("print").mapInArrow(sent, "anchor long, print long, home boolean")


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the links a-b, one for each node but the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[other], nodes[root[other]]


def compare(most: int):
    """A function that links the fingerprints at each anchor; rows come by anchor, those at home first."""

    def near(home: np.ndarray, sent: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compares each fingerprint sent with the ``sizes`` ones at home from ``first`` on."""
        found = []
        edges = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS, sizes.sum() + PAIRS, PAIRS), "right")
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)], strict=True):
            each = sizes[a:b]
            right = np.repeat(sent[a:b], each)
            left = home[np.repeat(first[a:b] - (np.cumsum(each) - each), each) + np.arange(each.sum())]
            close = (np.bitwise_count((left ^ right).view(np.uint64)) <= most) & (left != right)
            if close.any():
                found.append(stars(left[close], right[close]))
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (home[:0], home[:0])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting = None, np.zeros(0, np.int64)  # the anchor of the last row so far, and who is at home there
        for batch in batches:
            anchor, part, prints = (batch.column(i).to_numpy() for i in range(3))
            home = batch.column(3).to_numpy(zero_copy_only=False)
            if not len(prints):
                continue
            new = np.concatenate([[(anchor[0], part[0]) != key],
                                  (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
            if new[0]:
                waiting = waiting[:0]
            group = np.cumsum(new) - new[0]
            at_home = np.concatenate([waiting, prints[home]])
            count = np.bincount(group[home], minlength=group[-1] + 1)
            count[0] += len(waiting)
            start = np.cumsum(count) - count
            a, b = near(at_home, prints, count[group], start[group])
            if len(a):
                a, b = stars(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            key, waiting = (anchor[-1], part[-1]), at_home[start[-1]:]

    return linked


def links(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``most`` (up to 4) bits: a, b.

    They join what belongs together without naming every pair. An anchor at
    home to many fingerprints is split: each part gets some of those, and all
    that are sent there.
    """
    if not 0 <= most <= 4:
        raise ValueError("the anchors find fingerprints that differ in up to 4 bits")
    crowded = (send(prints, only_homes=True).groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > HOMES)
               .select("anchor", F.ceil(F.col("n") / HOMES).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    rows = (send(prints).join(crowded, "anchor", "left")
            .select("anchor", "print", "home", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
            .withColumn("home", F.col("home") & (F.col("part") == F.col("own"))))
    return (rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part", F.desc("home"))
            .select("anchor", "part", "print", "home").mapInArrow(compare(most), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id, kept.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints that differ in at most ``most`` bits. Texts without words,
    nulls included, have the fingerprint zero and are linked like any other.
    Repeated rows stay. Rows without a doc_id are linked, but never give their
    group its id. kept marks the rows that stand for their group: those with its
    component_id and, if texts of the group share that id, with the smallest
    fingerprint among them. Columns other than doc_id and text are not looked at.

    Only fingerprints are shuffled, never texts, and equal ones are one node.
    """
    rows = scratch_table(documents.select("doc_id", simhash(F.col("text"), shingle).alias("print")))
    prints = scratch_table(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    roots = connected_components(links(prints.select("print"), most))
    linked = scratch_table(prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", "copies", F.coalesce("root", "print").alias("root")))
    # Null ids come last, so a group without any id keeps its first fingerprint.
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "print"))
    least = linked.groupBy("root").agg(first.alias("first"), F.count("*").alias("n"))
    groups = join_uneven(linked.select("print", "copies", "root"), least, "root", linked.count()).select(
        "print", F.col("first.first_id").alias("component_id"), F.col("first.print").alias("kept_print"),
        F.col("copies").alias("n"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("print") == F.col("kept_print"))
    return (join_uneven(rows, groups, "print", rows.count())
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", kept.alias("kept")))
