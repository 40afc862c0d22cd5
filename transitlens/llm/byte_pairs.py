"""Byte-level BPE encoding and decoding with forced boundaries.

Two bytes that never stand side by side inside any token of the vocabulary can
never share a token, so a text may be cut between them before it is encoded.
The fragments are encoded on their own, each distinct one once, and their ids
are put together again. Cuts are taken where the vocabulary's split pattern
reads both sides alike, so not within white space, and after it only behind a
single line break.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.texts import WordCache, blocks, list_array

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PLAIN = re.compile(r" ?\S+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteCodec:
    """Encodes and decodes texts with the vocabulary of a byte-level ``tokenizer.json``."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        tokens = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        merged = [vocabulary[a + b] for a, b in (m if isinstance(m, list) else m.split(" ")
                                                 for m in spec["model"]["merges"])]
        if merged != sorted(merged):
            raise ValueError(f"{path}: its ids do not follow the order of its merges")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special)
        self.tokens = {i: token for token, i in tokens.items()} | {i: t.encode() for t, i in special.items()}
        apart = np.ones((256, 256), bool)
        for token in [*tokens, *(t.encode() for t in special)]:
            both = np.frombuffer(token, np.uint8)
            apart[both[:-1], both[1:]] = False
        codes = np.arange(256)
        self.space = np.isin(codes, list(b" \t\n\r\v\f"))
        plain = (codes < 0x80) & ~self.space
        # An apostrophe may open a contraction, but not within a run of other signs.
        word = np.array([chr(c).isalnum() for c in range(128)] + [False] * 128)
        self.certain = apart & (plain[:, None] & (codes != ord("'")) | word[:, None]
                                | ~self.space[:, None] & self.space)
        self.after_break = apart & (codes == ord("\n"))[:, None] & ~self.space
        self.line_break = tokens[b"\n"]
        self.fragments = WordCache(self.encode_fragments)

    def encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment; fragments without line breaks are encoded together, one a line."""
        texts = [f.decode() for f in fragments]
        plain = [bool(PLAIN.fullmatch(t)) and "<|" not in t for t in texts]
        ids = self.coder.encode_to_numpy("\n".join([*itertools.compress(texts, plain), ""]), disallowed_special=())
        data, edges = ids.tobytes(), (np.flatnonzero(ids == self.line_break) * 4).tolist()
        lines = (data[a:b] for a, b in zip([0, *(e + 4 for e in edges)], edges, strict=False))
        return [next(lines) if together else self.coder.encode_to_numpy(t, allowed_special="all").tobytes()
                for t, together in zip(texts, plain, strict=True)]

    def cut(self, text: str) -> list[bytes]:
        """The fragments between certain cuts."""
        data = text.encode()
        if len(data) < 2:
            return [data] if data else []
        codes = np.frombuffer(data, np.uint8)
        alone = self.after_break[codes[:-1], codes[1:]]
        alone[1:] &= ~self.space[codes[:-2]]  # of several line breaks, the split pattern takes off the last
        alone |= self.certain[codes[:-1], codes[1:]]
        edges = (np.flatnonzero(alone) + 1).tolist()
        return [data[a:b] for a, b in zip([0, *edges], [*edges, len(data)], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of 32-bit integers."""
        rows = [self.cut(text) for text in texts]
        self.fragments.fill(rows)
        return [b"".join(map(self.fragments.__getitem__, row)) for row in rows]

    def encode_whole(self, text: str) -> bytes:
        """The same for one text, without cuts: quicker where few fragments come again."""
        return self.coder.encode_to_numpy(text, allowed_special="all").tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(2)
def byte_codec(path: str) -> ByteCodec:
    """The codec of a vocabulary file; a Python worker keeps it for its later tasks."""
    return ByteCodec(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as array<int>; null and empty texts have none."""

    def ids(texts: pa.Array) -> pa.Array:
        codec = byte_codec(path)
        coded = [x for block in blocks(texts) for x in codec.encode(block)]
        return list_array(np.frombuffer(b"".join(coded), np.int32), [len(x) // 4 for x in coded])

    return arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, path: str) -> Column:
    """The text of a column of token ids (null: empty)."""

    def text(rows: pa.Array) -> pa.Array:
        codec = byte_codec(path)
        values, edges = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy().tolist()
        valid = rows.is_valid().to_pylist()
        return pa.array([codec.decode(values[a:b].tolist() if there else [])
                         for a, b, there in zip(edges[:-1], edges[1:], valid, strict=True)], pa.string())

    return arrow_udf(text, "string")(ids)


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Every document's token ids and the text they decode to: doc_id, ids, decoded.

    Null texts count as empty: no ids and an empty text. Repeated rows stay,
    and columns other than doc_id and text are not looked at. Each text is
    encoded once, and nothing is shuffled.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(path)
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1)):
                ids = [np.frombuffer(x, np.int32) for x in codec.encode(block)]
                texts = pa.array([codec.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), list_array(np.concatenate(ids), [len(x) for x in ids]), texts],
                    ["doc_id", "ids", "decoded"])
                at += len(block)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, ids array<int>, decoded string")
