"""Token counts, encoding, packing and storage against the tokenizer libraries."""

import functools
import hashlib
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from transitlens.llm import byte_pairs, jobs, packing, token_counts, token_store
from transitlens.llm.texts import tokenizer_path

PIECES, BYTES, WORDS = "piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = ["a", "The", "th", "'s", "'", " ", "  ", "\n", "\n\n", "\t", ".", "é", "日", "　", "\xa0", "<|endoftext|>",
         "1", "23", "Σ", "É", "###", "🙂", "▁", "\x00", "don't", "<s>", "ing", "tion"]
TEXTS = [None, "", " ", "Plain words.\nAnd a second line, with 123 numbers.", "same", "same", "日本語" * 300,
         "a" * 3000, "x\n" * 400, "  indented\n\n\n   text  ", "<|endoftext|> twice <|endoftext|>",
         "word " * 5000, "###&&& ***"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokenizers.Tokenizer.from_file(tokenizer_path(BYTES))


@functools.cache
def library(name):
    path = tokenizer_path(name)
    return (sentencepiece.SentencePieceProcessor(model_file=path) if name == PIECES
            else tokenizers.Tokenizer.from_file(path))


def check_encoders(text):
    counter, codec = token_counts.piece_counter(tokenizer_path(PIECES)), byte_pairs.byte_codec(tokenizer_path(BYTES))
    coder = packing.word_coder(tokenizer_path(WORDS))
    assert counter.count([text]) == [len(library(PIECES).encode(text))]
    for name, ids in ((BYTES, codec.encode([text])[0]), (BYTES, codec.encode_whole(text)), (WORDS, coder.encode(text))):
        assert np.frombuffer(ids, "<u4").tolist() == library(name).encode(text, add_special_tokens=False).ids
    assert codec.decode(np.frombuffer(codec.encode([text])[0], np.int32).tolist()) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60).map("".join) | st.text(max_size=40))
def test_encoders_equal_the_libraries(text):
    check_encoders(text)


def test_encoders_know_every_latin_letter():
    for code in range(1, 0x250):
        check_encoders(f"{chr(code)} c{chr(code)}ur {chr(code)}{chr(code)} A{chr(code)} 1{chr(code)}. -{chr(code)}")


def test_jobs_return_digests_of_whole_documents(spark, tmp_path, byte_tokenizer):
    # The credentials are made up for this test.
    texts = {1: "Plain words, cœur.\n", 2: None, 4: 'é token = "abcdef123" AKIA' + "B" * 16 + " " + "0a" * 12}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.encoded_documents(spark, str(tmp_path)).collect():
        ids = byte_tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = byte_tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    secrets = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    spans = "assign:2:20,access:22:42,hex:43:67"
    assert secrets[4][1:] == (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert secrets[1][1:] == secrets[2][1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_token_counts(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    rows = token_counts.count_tokens(documents, tokenizer_path(PIECES), limit=1000).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id") or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 1000)


def test_round_trip(documents, byte_tokenizer):
    for row in byte_pairs.round_trip(documents, tokenizer_path(BYTES)).collect():
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id") or ""
        assert row.ids == byte_tokenizer.encode(text, add_special_tokens=False).ids and row.decoded == text


def test_bytes_that_are_no_text(byte_tokenizer):
    ids = [200, 150, 33]
    assert byte_pairs.byte_codec(tokenizer_path(BYTES)).decode(ids) == byte_tokenizer.decode(ids)


def test_packing_loses_nothing(documents):
    capacity, tokenizer = 256, tokenizers.Tokenizer.from_file(tokenizer_path(WORDS))
    rows = packing.pack(documents, tokenizer_path(WORDS), capacity).collect()
    places: dict = {}
    for row in rows:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id") or ""
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        part = ids[row.start:row.start + row.length]
        assert row.start == row.piece * capacity and len(part) == row.length == min(capacity, len(ids) - row.start)
        assert row.ids_crc32 == zlib.crc32(part.tobytes())
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in places.values():
        spans.sort()
        assert [offset for offset, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= capacity
    total = sum(row.length for row in rows)
    assert len(places) <= -(-total // capacity) + 1


def test_fullest_combination():
    assert packing.fullest({6: 1, 5: 2, 3: 1}, 11) == {6: 1, 5: 1}
    assert packing.fullest({7: 1, 4: 1, 2: 5}, 11) == {7: 1, 4: 1}
    assert packing.fullest({7: 1, 2: 1}, 8) == {7: 1}
    steps = packing.plan({4: 5, 2: 10}, 8)
    assert sum(1 for _ in steps) >= 2 and max(sequence for _, _, _, sequence, _ in steps) < 5


def test_stored_tokens(spark, documents, byte_tokenizer, tmp_path):
    path = f"file://{tmp_path}/tokens"
    token_store.write_tokens(documents, tokenizer_path(BYTES), path)
    stored = token_store.read_tokens(spark, path)
    assert stored.where("doc_id = 11").first().ids[-1] == 0
    rows = token_store.token_index(stored).orderBy("start").collect()
    at, ids = 0, []
    for row in rows:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id") or ""
        coded = np.array([*byte_tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(coded), zlib.crc32(coded.tobytes()))
        at += len(coded)
        ids.append(-1 if row.doc_id is None else row.doc_id)
    assert ids == sorted(ids) and len(ids) == len(TEXTS) + 2


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, tokenizer_path(PIECES)).isEmpty()
    assert byte_pairs.round_trip(none, tokenizer_path(BYTES)).isEmpty()
    assert packing.pack(none, tokenizer_path(WORDS)).isEmpty()
    token_store.write_tokens(none, tokenizer_path(BYTES), f"file://{tmp_path}/none")
    assert token_store.token_index(token_store.read_tokens(spark, f"file://{tmp_path}/none")).isEmpty()


def test_folder_of_vocabularies():
    assert tokenizer_path("x", "/folder") == os.path.join("/folder", "x")
