"""The pipeline's stages one after the other: what each one drops, changes and keeps."""

import os
import random

import corpus_pipeline
from riskloom.llm.bpe import tokenizer_json
from riskloom.llm.encoder import load_tokenizer

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n))


def test_stages(spark):
    secret = "0a1b" * 10  # made up for this test
    rows = [(1, words(1)), (2, words(1)), (3, words(1) + " tail"), (4, words(4) + f' token = "{secret}"'), (5, "short"), (6, None), (7, words(7)), (7, words(7)), (None, words(9))]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, "")
    assert sorted(r.doc_id or 0 for r in good.collect()) == [0, 1, 2, 3, 4, 7, 7]
    single = stages["near duplicates"](spark, good, "")
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 1, 4, 7]
    clean = stages["secrets"](spark, single, "")
    assert all(secret not in r.text and r.n_chars == len(r.text) for r in clean.collect())
    mixed = stages["source mix"](spark, clean, "")
    assert mixed.columns == clean.columns == single.columns == good.columns == docs.columns
    tokenizer = load_tokenizer(tokenizer_json("word_bpe_49k.json"))
    for r in stages["token ids"](spark, mixed, "").collect():
        assert r.token_ids == tokenizer.encode(r.text, add_special_tokens=False).ids


def test_empty_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_all_documents(spark, sf001):
    got = corpus_pipeline.run(spark, sf001)
    before = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert got.columns == [*before.columns, "token_ids"]
    assert 0 < got.select("doc_id").distinct().count() < before.count()
