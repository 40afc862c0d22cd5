"""Hard negatives for contrastive training: rows that look like an anchor's positives but have another label.

Every anchor is searched for among all rows, by coordinates: rows are read in
buckets of similar length, and a bucket keeps a sorted list of each coordinate.
If a row is to reach a certain inner product with an anchor, each of its
coordinates must lie within a range that follows from the anchor's own. The
ranges of the anchor's largest coordinates are looked up in the sorted lists and
intersected, and only the rows that remain are multiplied with the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.session import scratch_table

ANCHORS = 8192  # searched for at a time
FOCUS = 4  # coordinates of an anchor whose ranges are intersected
SLACK = 1e-9


def clean_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, vector (whole numbers) and length of the rows that take part, longest first."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    single = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
              .select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")))
    return (single.select("vec_id", "row.*").withColumn("length", length)
            .repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class Bucket:
    """Rows of similar length, with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.longest = ids, labels, lengths.max()
        self.vectors = {np.int64: vectors}
        self.directions = vectors / np.maximum(lengths, SLACK)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.lists = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, vector: np.ndarray, least: float) -> np.ndarray:
        """The rows whose inner product with ``vector`` may be ``least`` or more."""
        length = np.sqrt(vector @ vector.astype(float))
        if least <= 0 or not length:
            return np.arange(len(self.ids)) if least <= 0 else np.zeros(0, np.int64)
        cosine = least / (length * self.longest) - SLACK if self.longest else 2
        if cosine > 1:
            return np.zeros(0, np.int64)
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        own, turn = np.arccos(np.clip(vector[focus] / length, -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(own + turn, np.pi)) - SLACK, np.cos(np.maximum(own - turn, 0)) + SLACK
        ends = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right"))
                for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(ends)), key=lambda i: ends[i][1] - ends[i][0])
        rows = self.order[slice(*ends[shortest]), focus[shortest]]
        for i, f in enumerate(focus):
            if i != shortest and ends[i][1] - ends[i][0] < len(self.ids):
                value = self.directions[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows

    def products(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Exact inner products, in the fastest type that holds every sum on the way."""
        most = np.sqrt(vector @ vector.astype(float)) * self.longest
        kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
        if kind not in self.vectors:
            self.vectors[kind] = self.vectors[np.int64].astype(kind)
        vectors, vector = self.vectors[kind], vector.astype(kind)
        few = 8 * len(rows) < len(vectors)
        return (vectors[rows] @ vector if few else (vectors @ vector)[rows]).astype(np.int64)


@dataclass
class Search:
    """The ``k`` best rows for an anchor with the same or another label, for each range of scores."""

    anchor: int
    label: int
    vector: np.ndarray
    k: int
    same: bool
    ranges: list[tuple[float, float]]
    best: list[tuple[np.ndarray, np.ndarray]] = field(init=False)  # scores and ids so far

    def __post_init__(self):
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.ranges]

    def visit(self, bucket: Bucket) -> None:
        least = [max(low, scores[-1]) if len(scores) == self.k else low
                 for (low, _), (scores, _) in zip(self.ranges, self.best, strict=True)]
        rows = bucket.candidates(self.vector, min(least))
        scores = bucket.products(rows, self.vector)
        hits = np.flatnonzero(scores >= min(least))
        rows, scores = rows[hits], scores[hits]
        hits = ((bucket.labels[rows] == self.label) == self.same) & (bucket.ids[rows] != self.anchor)
        ids, scores = bucket.ids[rows[hits]], scores[hits]
        for i, ((_, high), (old_scores, old_ids)) in enumerate(zip(self.ranges, self.best, strict=True)):
            fitting = (scores >= least[i]) & (scores <= high)
            if fitting.any():
                both, names = np.concatenate([old_scores, scores[fitting]]), np.concatenate([old_ids, ids[fitting]])
                first = np.lexsort((names, -both))[:self.k]
                self.best[i] = both[first], names[first]


def run_searches(vectors: DataFrame, searches: list[Search], width: int, k: int) -> DataFrame:
    """The best rows of each search over all vectors: search and range (their places), vec_id, score, rank."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, labels, rows, lengths = batch.columns
                bucket = Bucket(ids.to_numpy(), labels.to_numpy(), matrix(rows, width), lengths.to_numpy())
                for search in searches:
                    search.visit(bucket)
        found = [(number, i, *row) for number, search in enumerate(searches)
                 for i, best in enumerate(search.best) for row in zip(*(x.tolist() for x in best), strict=True)]
        columns = list(zip(*found, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["search", "range", "score", "vec_id"])

    found = (vectors.select("vec_id", "label", "vector", "length")
             .mapInArrow(scan, "search long, range long, score long, vec_id long"))
    place = F.row_number().over(Window.partitionBy("search", "range").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the rows of other labels with ``low`` to ``high`` percent of its score.

    ``rows`` has the columns vec_id, embedding and label. A score is the inner
    product of two vectors whose components were multiplied by ``scale`` and
    rounded down; it must fit 64 bits. An anchor's ``positives`` are the other
    rows of its label with the highest scores, and each positive gets up to
    ``negatives`` rows, highest scores first; ties go by vec_id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without a vec_id, label or vector, or with a component that is null or
    not finite, take no part. Of rows that share a vec_id only one does, that
    with the smallest label and vector. Components that a shorter vector lacks
    count as 0. Other columns are not looked at.

    Anchors are taken in blocks of bounded size, each against all rows.
    """
    spark = rows.sparkSession
    vectors = scratch_table(clean_vectors(rows, scale))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = vectors.where(is_anchor)
    blocks, found = -(-anchors.count() // ANCHORS), []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "vector").collect()
        looks = [Search(a.vec_id, a.label, np.array([*a.vector, *[0] * (width - len(a.vector))], np.int64), positives,
                        True, [(-np.inf, np.inf)]) for a in own]
        pairs: dict[int, list] = {}
        for row in run_searches(vectors, looks, width, positives).where("score >= 0").collect():
            pairs.setdefault(row.search, []).append(row)
        looks = [Search(looks[i].anchor, looks[i].label, looks[i].vector, negatives, False,
                        [(-(-low * p.score // 100), high * p.score // 100) for p in own]) for i, own in pairs.items()]
        names = spark.createDataFrame(
            [(i, j, look.anchor, p.vec_id, p.score) for i, (look, own) in enumerate(zip(looks, pairs.values(), strict=True))
             for j, p in enumerate(own)], "search long, range long, anchor_id long, positive_id long, positive_score long")
        found.append(scratch_table(run_searches(vectors, looks, width, negatives).join(names, ["search", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                    "positive_score long, negative_score long")
    for part in found:
        out = out.unionByName(part)
    return out
