"""Encoding equals the tokenizers library on whole texts, however they are cut; decoding likewise."""

import hashlib
import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from riskloom.llm import bpe, encoder
from riskloom.llm.encoder import WordEncoder, load_tokenizer

PIECES = ["a", "b", "tion", "the", " ", " ", "\n", "\t", "\xa0", "\x1c", "é", "é", "́", "'s", "'", "'re", "12", "!", "??", "<|endoftext|>", "A", "ß", "İ", "　", "漢字", "😀"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return bpe.tokenizer_json(request.param)


def random_texts(n, length, pieces=PIECES, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randint(0, length))) for _ in range(n)]


def test_word_encoder_equals_direct_encoding(tokenizer):
    texts = [None, "", " ", "  ", " a", "a ", "a  b"] + random_texts(3000, 30)
    encoder, direct = WordEncoder(tokenizer, bpe.encode_tree, long_word=20), load_tokenizer(tokenizer)
    ids, ends = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == direct.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_large_batch_is_neither_copied_whole_nor_its_ids_held_twice(monkeypatch):
    monkeypatch.setattr(encoder, "SLICE_BYTES", 1 << 18)
    texts = pa.array([None] + [" ".join(random.Random(i % 50).choices(["one", "word", "after", "another"], k=800)) for i in range(2000)])
    coder, pool = WordEncoder(bpe.tokenizer_json("word_bpe_49k.json")), pa.default_memory_pool()
    counted = pa.proxy_memory_pool(pool)
    pa.set_memory_pool(counted)
    tracemalloc.start()
    try:
        ids, ends = coder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(pool)
    assert len(ends) == len(texts) + 1 and ends[-1] == len(ids) == 2000 * 800
    assert counted.max_memory() < texts.nbytes
    assert peak < 1.8 * ids.nbytes


@pytest.mark.parametrize("leaf", [1, 3, 17, 64])
def test_tree_equals_direct_encoding(tokenizer, leaf):
    direct = load_tokenizer(tokenizer)
    unsplit = [p for p in PIECES if not p.isspace()]
    texts = random_texts(60, 400) + random_texts(60, 400, unsplit) + ["a" * 1500, "ab" * 700, "'" * 900 + "s" * 40, "=" * 999]
    for text in texts:
        assert bpe.encode_tree(direct, text, leaf) == direct.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_round_trip_columns(spark, tokenizer):
    texts = [None, "", "Hello there  World", "x" * 9000, "Hello there  World"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, token_ids int")
    coded = bpe.encode_documents(docs, tokenizer)
    assert coded.columns == ["doc_id", "text", "token_ids"]
    direct = load_tokenizer(tokenizer)
    for row in coded.select("*", bpe.decode_ids("token_ids", tokenizer).alias("back")).collect():
        ids = direct.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.back == direct.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs.where("false"), tokenizer).count() == 0


def test_every_document_matches_direct_encoding(spark, sf001):
    direct = load_tokenizer(bpe.tokenizer_json("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = bpe.encoded_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = direct.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(direct.decode(ids, skip_special_tokens=False).encode()).hexdigest()
