"""Token counts of whole texts under a SentencePiece BPE model.

The text is cut into pre-tokens where no piece of the vocabulary can span the
cut. The distinct pre-tokens of a batch lie one after another in flat numpy
arrays, and every step applies the lowest-ranked pair of each of them at once,
until no pair is left. The surviving symbols are counted, never built.
"""

from __future__ import annotations

import functools
import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.texts import WordCache, blocks

NONE = np.iinfo(np.int64).max
SPACE = "▁"  # what the model writes for a space
LONG = 512  # symbols from which a pre-token is merged alone, with a heap


class PieceCounter:
    """Counts the pieces that a SentencePiece BPE model cuts a text into."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = {model.id_to_piece(i): i for i in range(model.vocab_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.symbol = np.full(0x110000, -1, np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        scores = np.unique([-model.get_score(i) for i in pieces.values()])
        pairs = sorted((pieces[piece[:k]] << 32 | pieces[piece[k:]], i)
                       for piece, i in pieces.items() for k in range(1, len(piece))
                       if piece[:k] in pieces and piece[k:] in pieces)
        self.pairs = np.array([key for key, _ in pairs] or [-1], np.int64)
        self.merged = np.array([i for _, i in pairs] or [0], np.int64)
        rank = {i: int(np.searchsorted(scores, -model.get_score(i))) for i in pieces.values()}
        self.rank = np.array([rank[i] for _, i in pairs] or [0], np.int64)
        # Pre-tokens start with their spaces; white space that no longer piece holds stands alone.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in pieces if len(p) > 1))
        spaced = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.pattern = re.compile(f"[{alone}]+|[^{alone}]+" if spaced else
                                  f" +[^ {alone}]*|[^ {alone}]+" + f"|[{alone}]+" * bool(alone), re.S)
        self.counts = WordCache(self.count_words)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an empty text has none."""
        rows = [self.pattern.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        self.counts.fill(rows)
        return [sum(map(self.counts.__getitem__, row)) for row in rows]

    def count_words(self, words: list[str]) -> list[int]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols = self.symbol[points]
        # A character outside the vocabulary becomes its bytes.
        size = np.where(symbols >= 0, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        starts = np.cumsum(lengths) - lengths
        counts = np.add.reduceat(size, starts)
        order = np.argsort(lengths, kind="stable")
        short = order[(lengths[order] > 1) & (lengths[order] < LONG)]
        for part in np.array_split(short, 1 + lengths[short].sum() // 200_000):
            if len(part):
                counts[part] -= self.merges(symbols, starts[part], lengths[part])
        for i in order[lengths[order] >= LONG]:
            counts[i] -= self.merges_alone(symbols[starts[i]:starts[i] + lengths[i]])
        return counts.tolist()

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and row in the pair table of symbols side by side; NONE where they don't merge."""
        key = left << 32 | right
        row = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[row] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank[row], NONE), row

    def merges(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many pairs merge in each pre-token; every step merges one pair in each of them."""
        total = np.zeros(len(starts), np.int64)
        own = np.arange(len(starts))
        at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        symbols = symbols[at]
        while len(own):
            # Flat arrays of the pre-tokens that still merge: neighbours by index, -1 at the ends.
            n = len(symbols)
            first = np.cumsum(lengths) - lengths
            after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
            after[first + lengths - 1], before[first] = -1, -1
            best, row = np.full(n, NONE), np.zeros(n, np.int64)
            inner = np.flatnonzero(after >= 0)
            rank, row[inner] = self.lookup(symbols[inner], symbols[inner + 1])
            best[inner] = np.where(rank < NONE, rank << 32 | inner, NONE)  # the leftmost of equal ranks
            kept = np.ones(n, bool)
            while True:
                lowest = np.minimum.reduceat(best, first)
                live = lowest < NONE
                if 2 * live.sum() <= len(own):
                    break
                total[own[live]] += 1
                here = lowest[live] & 0xFFFFFFFF
                gone = after[here]
                symbols[here] = self.merged[row[here]]
                kept[gone], best[gone] = False, NONE
                after[here] = after[gone]
                ends = after[here] >= 0
                before[after[here[ends]]] = here[ends]
                previous = before[here]
                changed = np.concatenate([here, previous[previous >= 0]])
                right = after[changed]
                rank, row[changed] = self.lookup(symbols[changed], np.where(right >= 0, symbols[right], -1))
                best[changed] = np.where(rank < NONE, rank << 32 | changed, NONE)
            left = np.add.reduceat(kept.astype(np.int64), first)
            symbols = symbols[kept & np.repeat(live, lengths)]
            own, lengths = own[live], left[live]
        return total

    def merges_alone(self, symbols: np.ndarray) -> int:
        """The same for one long pre-token, in time n log n."""
        symbols, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        table = self.table

        def push(i: int) -> None:
            j = after[i]
            if j < n and (found := table.get((symbols[i], symbols[j]))):
                heapq.heappush(heap, (found[0], i, j, symbols[i], symbols[j], found[1]))

        heap: list = []
        for i in range(n):
            push(i)
        count = 0
        while heap:
            _, i, j, left, right, merged = heapq.heappop(heap)
            if symbols[i] != left or after[i] != j or symbols[j] != right:
                continue
            count += 1
            symbols[i], symbols[j], after[i] = merged, None, after[j]
            if after[j] < n:
                before[after[j]] = i
            push(i)
            if before[i] >= 0:
                push(before[i])
        return count

    @functools.cached_property
    def table(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {(key >> 32, key & 0xFFFFFFFF): (rank, merged) for key, rank, merged in
                zip(self.pairs.tolist(), self.rank.tolist(), self.merged.tolist(), strict=True)}


@functools.lru_cache(2)
def piece_counter(model_path: str) -> PieceCounter:
    """The counter of a model file; a Python worker keeps it for its later tasks."""
    return PieceCounter(model_path)


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of a text column, as long; null and empty texts have 0."""

    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(model_path)
        return pa.array([n for block in blocks(texts) for n in counter.count(block)], pa.int64())

    return arrow_udf(count, "long")(text)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    Null texts count as empty, repeated rows stay, a null doc_id is returned as
    it is, and columns other than doc_id and text are not looked at. Nothing is
    shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                             token_count(text, model_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
