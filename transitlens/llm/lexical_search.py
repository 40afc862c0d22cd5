"""Ranked lexical search: the best documents of a corpus for each item of a query set.

Pipelined term partitioning: the terms of the items are dealt to a few owners,
the rarest to the first. Items travel in bundles from owner to owner. At each,
they meet the postings of its terms (a cogroup by bundle and block of
documents), and what a term adds to a document's score goes to the accumulator
of that item and document. A document leaves a bundle when the owners to come
can't lift it to the ``k`` best of its block any more, so accumulators stay few
until the frequent terms come last. Scores are whole numbers, so their order
never depends on the order of the sums.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.session import scratch_table

ITEM_BYTES = 8_000_000  # of item texts that are searched for at a time
BUNDLE = 256  # items
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 4096, 400_000
OWNERS = 3

# Terms are runs of letters, digits and all signs beyond ASCII; only A-Z have a lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

POSTINGS = "block long, doc int, doc_id long, n_terms long, term int, times long"
ACCUMULATORS = "bundle int, block long, item int, doc int, doc_id long, score long"


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often each document holds each term of the vocabulary.

    Documents are numbered within blocks of bounded size. Each has one more row
    with the term -1, which brings its length to the statistics.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, doc, held = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            each, found, times = [], [], []
            for doc_id, text in zip(*batch.columns, strict=True):
                words = split_terms(text.as_py())
                counts = Counter(words)
                hits = list(counts.keys() & vocabulary.keys())
                if doc == BLOCK_DOCUMENTS or held + len(hits) > BLOCK_POSTINGS:
                    block, doc, held = block + 1, 0, 0
                each.append((block, doc, doc_id.as_py(), len(words), len(hits) + 1))
                found += [-1, *map(vocabulary.__getitem__, hits)]
                times += [0, *map(counts.__getitem__, hits)]
                doc, held = doc + 1, held + len(hits)
            if each:
                blocks, docs, ids, lengths, sizes = zip(*each, strict=True)
                at = pa.array(np.repeat(np.arange(len(each)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()).take(at), pa.array(docs, pa.int32()).take(at),
                     pa.array(ids, pa.int64()).take(at), pa.array(lengths, pa.int64()).take(at),
                     pa.array(found, pa.int32()), pa.array(times, pa.int64())],
                    ["block", "doc", "doc_id", "n_terms", "term", "times"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, POSTINGS)


def deal_terms(frequency: dict[int, int], owners: int = OWNERS) -> dict[int, int]:
    """The owner of each term: rare terms come first, and all owners get about as many postings."""
    total, before, owner = sum(frequency.values()), 0, {}
    for term in sorted(frequency, key=lambda t: (frequency[t], t)):
        owner[term] = before * owners // total
        before += frequency[term]
    return owner


def add_contributions(wanted: dict[tuple[int, int], np.ndarray], sizes: list[int], rest: np.ndarray, k: int):
    """The work of one owner on one bundle and block.

    ``wanted`` names the items of a bundle that hold a term, and ``rest`` is the
    most that later owners can add to each item's scores.
    """

    def add(key: tuple, held: pa.Table, new: pa.Table) -> pa.Table:
        bundle, block = (x.as_py() for x in key)
        docs, first, place = np.unique(np.concatenate([held["doc"].to_numpy(), new["doc"].to_numpy()]),
                                       return_index=True, return_inverse=True)
        ids = np.concatenate([held["doc_id"].to_numpy(), new["doc_id"].to_numpy()])[first]
        scores = np.zeros((sizes[bundle], len(docs)), np.int64)
        scores[held["item"].to_numpy(), place[:len(held)]] = held["score"].to_numpy()
        term, gain, place = new["term"].to_numpy(), new["gain"].to_numpy(), place[len(held):]
        order = np.argsort(term, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(term[order])) + 1) if len(order) else []:
            scores[np.ix_(wanted[bundle, int(term[run[0]])], place[run])] += gain[run]
        later = rest[bundle * BUNDLE:bundle * BUNDLE + len(scores), None]
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(docs) > k else 0
        item, doc = np.nonzero((scores > 0) & (scores + later >= least))
        score = scores[item, doc]
        if not rest.any():
            order = np.lexsort((ids[doc], -score, item))
            item, doc, score = item[order], doc[order], score[order]
            best = np.arange(len(item)) - np.searchsorted(item, item) < k
            item, doc, score = item[best], doc[best], score[best]
        return pa.table({"bundle": pa.array(np.full(len(item), bundle, np.int32)),
                         "block": pa.array(np.full(len(item), block, np.int64)), "item": pa.array(item.astype(np.int32)),
                         "doc": pa.array(docs[doc]), "doc_id": pa.array(ids[doc]), "score": pa.array(score)})

    return add


def search_batch(documents: DataFrame, items: list[set[bytes]], k: int) -> DataFrame | None:
    """The ``k`` best documents for each of some items, given by their terms: item, doc_id, score."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    found = scratch_table(postings(documents, vocabulary))
    n, length = found.where("term = -1 and n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    frequency = {row.term: row.n for row in found.where("term >= 0").groupBy("term").agg(F.count("*").alias("n")).collect()}
    if not frequency:
        return None
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in frequency.items()}
    owner = deal_terms(frequency)

    wanted: dict[tuple[int, int], list[int]] = {}
    rest = np.zeros((OWNERS, len(items)), np.int64)  # a term adds less than a million times its weight
    for i, terms in enumerate(items):
        for term in {vocabulary[t] for t in terms} & owner.keys():
            wanted.setdefault((i // BUNDLE, term), []).append(i % BUNDLE)
            rest[:owner[term], i] += 1_000_000 * weight[term]
    holders = {key: np.array(value) for key, value in wanted.items()}
    sizes = [min(BUNDLE, len(items) - at) for at in range(0, len(items), BUNDLE)]

    # The share of a document's length in the mean one is worked out in decimals: its product outgrows 64 bits.
    spark = documents.sparkSession
    terms = spark.createDataFrame([(term, bundle, owner[term], weight[term]) for bundle, term in wanted],
                                  "term int, bundle int, owner int, weight long")
    damping = F.expr(f"10 + (cast(90 * n_terms as decimal(38, 0)) * {n}) div {length}")
    gain = F.expr("weight * ((1000000000 * times) div (1000 * times + 8 * damping))")
    gains = (found.where("doc_id is not null").withColumn("damping", damping).join(terms, "term")
             .select("bundle", "block", "doc", "doc_id", "term", "owner", gain.alias("gain")))
    keys, scores = ["bundle", "block"], spark.createDataFrame([], ACCUMULATORS)
    for stage in range(OWNERS):
        own = gains.where(F.col("owner") == stage).drop("owner")
        work = add_contributions(holders, sizes, rest[stage], k)
        scores = scores.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(work, ACCUMULATORS)
    return scores.select((F.col("bundle") * BUNDLE + F.col("item")).alias("item"), "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    ``items`` has the columns item_id and text; rows that share an item_id, or
    have none, are one item with the terms of all. Equal scores are ranked by
    doc_id. Null and empty texts have no terms: such documents are never found
    and such items find nothing. Documents without a doc_id count in the
    statistics only. Documents that repeat a doc_id are ranked one by one. Other
    columns are not looked at.

    Items are searched for in batches of bounded size, each against all documents.
    """
    spark = documents.sparkSession
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches, results = 1 + size // ITEM_BYTES, []
    kind = items.schema["item_id"].dataType.simpleString()
    for batch in range(batches):
        terms: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch).select("item_id", "text").collect():
            terms.setdefault(row.item_id, set()).update(split_terms(row.text))
        found = search_batch(documents, list(terms.values()), k) if terms else None
        if found is not None:
            numbers = spark.createDataFrame(list(enumerate(terms)), f"item int, item_id {kind}")
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
            results.append(found.withColumn("rank", place).where(F.col("rank") <= k).join(numbers, "item")
                           .select("item_id", "rank", "doc_id", "score"))
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, results) if results else empty
