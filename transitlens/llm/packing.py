"""Packing of tokenised documents into sequences of a fixed length.

Minimum bin slack: each sequence takes the fullest combination of the lengths
that are left, found by dynamic programming over subset sums held as bits of
one integer. Pieces of one length are interchangeable, so the plan is made on
the number of pieces of each length, at most one count per length whatever the
size of the corpus, and a combination is taken as often as those counts allow.
Spark then deals the pieces out to their places in the plan.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.byte_pairs import byte_letters
from transitlens.session import scratch_table

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "shard int, nth long")


# How the vocabulary splits a text in lower case, for the characters of LATIN.
PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-įı-ſ]+|[0-9]|[^\sa-z0-9ß-öø-įı-ſ]+")
LATIN = re.compile("[\t\n\r -~À-įı-ſ]*")


class WordCoder:
    """Token ids under a ``tokenizer.json`` whose tokens mark the ends of words.

    Texts of Latin letters and common signs go through tiktoken, with a zero
    byte for the end of each word; the tokenizers library takes the others.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        letters, ending = byte_letters(), spec["model"]["end_of_word_suffix"]
        special = {t["content"] for t in spec["added_tokens"]}

        def raw(token: str) -> bytes:
            ends = token.endswith(ending)
            return bytes(letters[c] for c in token.removesuffix(ending)) + b"\0" * ends

        merges = [raw("".join(m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        ids = {raw(token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        single = [bytes([b]) for b in range(256)]
        ranks = list(dict.fromkeys([*single, *(b + b"\0" for b in single), *merges]))
        self.ids = np.array([ids.get(token, 0) for token in ranks], "<u4")
        self.coder = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks={token: i for i, token in enumerate(ranks)})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if LATIN.fullmatch(text) and "<|" not in text:
            words = "\0".join([*PIECES.findall(text.lower()), ""])
            return self.ids[self.coder.encode_to_numpy(words, disallowed_special=())].tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(2)
def word_coder(path: str) -> WordCoder:
    """The coder of a vocabulary file; a Python worker keeps it for its later tasks."""
    return WordCoder(path)


def pieces(documents: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    shard is the task that cut the piece and nth the piece's number among the
    shard's pieces of its length, so that pieces can be told apart later
    without sorting those of a common length.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, seen = word_coder(path), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = coder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id.as_py(), piece, at // 4, length, zlib.crc32(part), shard, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, PIECE_SCHEMA))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of lengths that leaves the least slack and holds the longest length left.

    Bit s of a number says whether some of the lengths seen so far add up to s.
    """
    longest = max(counts)
    room = capacity - longest
    left = counts | {longest: counts[longest] - 1}
    lengths = [x for x in sorted(left, reverse=True) if left[x] and x <= room]
    mask, sums = (1 << room + 1) - 1, [1]
    for length in lengths:
        reached, times, step = sums[-1], min(left[length], room // length), 1
        while times:
            step = min(step, times)
            reached |= reached << step * length & mask
            times -= step
            step *= 2
        sums.append(reached)
        if reached >> room:
            break
    taken, total = {longest: 1}, sums[-1].bit_length() - 1
    for k in range(len(sums) - 1, 0, -1):
        while not sums[k - 1] >> total & 1:
            taken[lengths[k - 1]] = taken.get(lengths[k - 1], 0) + 1
            total -= lengths[k - 1]
    return taken


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, times, sequence, offset).

    From its piece number ``first`` on, ``times`` pieces of the length stand
    side by side from ``offset`` in each sequence, from ``sequence`` on.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, out, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        taken = fullest(counts, capacity)
        repeats, offset = min(counts[x] // n for x, n in taken.items()), 0
        for length, n in taken.items():
            out.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * repeats
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return sorted(out)


def places(number: Column, length: Column, steps: list[tuple[int, int, int, int, int]],
           counts: dict[int, int]) -> Column:
    """sequence_id and offset of piece ``number`` of its length, as the plan has them."""
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0] + [counts[x] for x in lengths]).tolist(), strict=False))
    table = np.array([(before[x] + first, times, sequence, offset) for x, first, times, sequence, offset in steps],
                     np.int64).reshape(-1, 4)
    base = np.zeros(max(lengths, default=0) + 1, np.int64)
    base[lengths] = [before[x] for x in lengths]

    def place(numbers: pa.Array, sizes: pa.Array) -> pa.Array:
        size = sizes.to_numpy(zero_copy_only=False)
        number = base[size] + numbers.to_numpy(zero_copy_only=False)
        first, times, sequence, offset = table[np.searchsorted(table[:, 0], number, "right") - 1].T
        sequences, nth = np.divmod(number - first, times)
        return pa.StructArray.from_arrays([pa.array(sequence + sequences), pa.array(offset + nth * size)],
                                          ["sequence_id", "offset"])

    return arrow_udf(place, "struct<sequence_id:long,offset:long>")(number, length)


def pack(documents: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the method finds.

    One row per piece: doc_id, piece, start (ids of its document before it),
    length, ids_crc32, sequence_id, offset. Only documents longer than a
    sequence are cut. Null and empty texts are their end id alone; repeated
    rows and rows without a doc_id are packed like any other. An empty table
    gives no rows. Columns other than doc_id and text are not looked at.

    The pieces are stored once in the session's shared folder, so a lost
    executor can't change their numbers.
    """
    stored = scratch_table(pieces(documents, path, capacity, end_id))
    shards = stored.groupBy("length", "shard").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in shards.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    place = places(F.col("base") + F.col("nth"), F.col("length"), plan(counts, capacity), counts)
    return (stored.join(bases, ["length", "shard"]).withColumn("place", place)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
