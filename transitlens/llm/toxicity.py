"""Toxicity of texts from the character n-grams of their words.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a linear softmax over that mean tells toxic passages from
others. Vectors and softmax are trained together in numpy. Words never seen
before, such as misspellings, share n-grams with known ones.

Passages are short, so a few insults are not lost among the other words. A text
is as toxic as its worst passage, but for every 200 passages one of the worst is
passed over: long texts have more chances of a bad-looking passage, and clean
texts should stay clean when they are joined.

As everything up to the softmax is a mean, each n-gram adds a single number to
the score. Tasks get those numbers, one per bucket, not the vectors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.texts import WordCache, blocks

WORD = re.compile(r"\w+")
PASSAGE = 2  # words
SHARE = 0.005  # of a text's passages that are passed over
BUCKETS = 1 << 17
SCHEDULE = (64, 32, 16, 12, 8, 2, 2, 2, 2, 2)  # words in a passage, turn by turn
STEPS = 40
RATE = 1.0
SIZES = (3, 4, 5, 6)


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the n-grams of all words, whose ends count as characters, and each one's word."""
    parts = [f"<{word}>" for word in words]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner, ends = np.repeat(np.arange(len(parts)), lengths), np.repeat(np.cumsum(lengths), lengths)
    buckets, owners = [], []
    for size in SIZES:
        at = np.flatnonzero(np.arange(len(data)) + size <= ends)
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = (key ^ data[at + k]) * np.uint64(0x100000001B3)
        buckets.append(((key ^ key >> np.uint64(29)) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[at])
    return np.concatenate(buckets), np.concatenate(owners)


def ngrams_by_word(words: list[str], chunk: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, one word after another, and how many each has."""
    buckets, counts = [], []
    for at in range(0, len(words), chunk):
        part = words[at:at + chunk]
        bucket, owner = ngrams(part)
        buckets.append(bucket[np.argsort(owner, kind="stable")].astype(np.int32))
        counts.append(np.bincount(owner, minlength=len(part)))
    return np.concatenate(buckets), np.concatenate(counts)


def split_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket of n-grams adds to the score of a word, and the softmax's offset."""

    weights: np.ndarray
    offset: float

    def word_scores(self, words: list[str]) -> list[float]:
        buckets, owners = ngrams(words)
        count = np.maximum(np.bincount(owners, minlength=len(words)), 1)
        return (np.bincount(owners, self.weights[buckets], len(words)) / count).tolist()

    def scores(self, texts: list[str], cache: WordCache) -> list[float]:
        """The probability that the worst passages of each text make it toxic."""
        rows = [split_words(text) for text in texts]
        cache.fill(rows)
        words = np.fromiter((cache[word] for row in rows for word in row), float)
        sizes = np.array([len(row) for row in rows])
        passages, means = passage_means(words, sizes, PASSAGE)
        # A text's passages stand together; the one that decides follows those that are worse.
        count = np.bincount(passages, minlength=len(rows))
        order = np.lexsort((-means, passages))
        decides = np.minimum(np.cumsum(count) - count + (SHARE * count).astype(int), max(len(means) - 1, 0))
        worst = np.where(count > 0, means[order][decides], 0) if len(means) else np.zeros(len(rows))
        return (1 / (1 + np.exp(-np.clip(worst + self.offset, -30, 30)))).tolist()


def passage_means(scores: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the mean score of each passage of ``length`` words; the last one of a text may be shorter.

    Short passages count as if they were filled up with words of score 0.
    """
    owners = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(place % length == 0)
    return owners[starts], np.add.reduceat(scores, starts) / length if len(starts) else np.zeros(0)


def worst_passages(scores: np.ndarray, words: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """The words of each text's passage with the highest mean score; -1 fills up."""
    owners, means = passage_means(scores[words], sizes, length)
    order = np.lexsort((-means, owners))
    first = order[np.searchsorted(owners[order], np.arange(len(sizes)))] if len(sizes) else order
    starts = np.cumsum(sizes) - sizes
    passage = first - np.searchsorted(owners, np.arange(len(sizes)))
    at = starts[:, None] + passage[:, None] * length + np.arange(length)
    return np.where(at < (starts + sizes)[:, None], words[np.minimum(at, len(words) - 1)], -1)


def train(texts: list[str], labels: list[int], seed: int = 0, dimensions: int = 8) -> ToxicityModel:
    """Fit a model to whole texts that are marked as toxic (1) or not (0).

    Only few words of a toxic text are toxic. So the model learns from one
    passage of each text, toxic or not: the one that looks worst so far. Passages
    start long and shrink to the length that scores use.
    """
    vocabulary: dict[str, int] = {}
    rows = [[vocabulary.setdefault(word, len(vocabulary)) for word in split_words(text)] for text in texts]
    marks = np.array([label for label, row in zip(labels, rows, strict=True) if row], float)
    rows = [row for row in rows if row]
    if len(set(marks.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0 if sum(labels) else -30.0)
    words, sizes = np.concatenate(rows).astype(np.int64), np.array([len(row) for row in rows])
    grams, count = ngrams_by_word(list(vocabulary))
    first = np.cumsum(count) - count

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer = random.normal(0, 0.5, dimensions).astype(np.float32)  # the difference of the softmax's two classes
    offset, seen, seen_layer = 0.0, np.full(BUCKETS, 1e-8), 1e-8
    scores = random.random(len(vocabulary))
    toxic, clean = np.flatnonzero(marks == 1), np.flatnonzero(marks == 0)
    for size in SCHEDULE:
        bags = worst_passages(scores, words, sizes, size)
        for _ in range(STEPS):
            batch = np.concatenate([random.choice(toxic, 128), random.choice(clean, 256)])
            row, slot = np.nonzero(bags[batch] >= 0)
            word = bags[batch[row], slot]
            each = count[word]
            at = np.repeat(first[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            gram, text = grams[at], np.repeat(row, each)
            share = np.repeat(1 / (size * np.maximum(each, 1)), each)
            mean = np.stack([np.bincount(text, vectors[gram, d] * share, len(batch)) for d in range(dimensions)], 1)
            error = (1 / (1 + np.exp(-np.clip(mean @ layer + offset, -30, 30))) - marks[batch]) / len(batch)
            slope = np.bincount(gram, error[text] * share, BUCKETS)
            seen += slope ** 2
            touched = np.flatnonzero(slope)
            vectors[touched] -= RATE * (slope[touched] / np.sqrt(seen[touched]))[:, None] * layer
            slope = error @ mean
            seen_layer += float((slope ** 2).sum())
            layer -= 0.1 * slope / np.sqrt(seen_layer)
            offset -= float(error.sum())
        model = ToxicityModel((vectors @ layer).astype(np.float32), offset)
        total = np.concatenate([[0], np.cumsum(model.weights[grams], dtype=float)])
        scores = (total[first + count] - total[first]) / np.maximum(count, 1)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def fit(documents: DataFrame, labels: DataFrame, most: int = 4000) -> ToxicityModel:
    """Train on labelled documents that aren't held out, at most ``most`` of them, half of them toxic at best.

    The labels are picked by their ids' hashes before any text is read, so the
    driver reads as much at every size of the corpus, and no text is shuffled.
    Labels without a mark and documents without a text don't count.
    """
    marked = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .where(~held_out(F.col("doc_id"))))
    marks = {row.doc_id: row.toxic for mark in (0, 1) for row in marked.where(F.col("toxic") == mark)
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2).collect()}
    rows = (documents.where(F.col("doc_id").isin(list(marks)) & F.col("text").isNotNull())
            .select("doc_id", "text").limit(most).collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in rows], [marks[row.doc_id] for row in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a text column from 0 to 1; null counts as empty."""
    caches: list[WordCache] = []

    def score(texts: pa.Array) -> pa.Array:
        if not caches:
            caches.append(WordCache(model.word_scores))
        return pa.array([x for block in blocks(texts) for x in model.scores(block, caches[0])], pa.float64())

    return arrow_udf(score, "double")(text)


def score_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from ``threshold`` on).

    Null and empty texts get the score of no words, repeated rows stay, and
    columns other than doc_id and text are not looked at. Nothing is shuffled.
    """
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
