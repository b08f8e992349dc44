"""Token files give back exactly the ids that were written, in key order."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import token_files
from riskloom.llm.bpe import tokenizer_json
from riskloom.llm.encoder import load_tokenizer

TOKENIZER = tokenizer_json("byte_bpe_50k.json")


def test_round_trip(spark, tmp_path):
    texts = [(5, "five words of short text"), (None, "no key"), (1, None), (1, ""), (7, "long " * 50000), (5, "five words of short text"), (-1, "minus"), (-(2**63), "least"), (2**63 - 1, "most")]
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts], "doc_id bigint, text string, key int")
    folder = f"file://{tmp_path}/corpus"
    token_files.write_token_files(docs, folder, TOKENIZER, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == [None, -(2**63), -1, 1, 1, 5, 5, 7, 2**63 - 1]
    direct, start = load_tokenizer(TOKENIZER), 0
    want = {str(k) + str(t): [*direct.encode(t or "", add_special_tokens=False).ids, 2] for k, t in texts}
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids in want.values()
        start += r.n_tokens


def test_shards_are_read_by_tasks_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "READ_IDS", 10)
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text number ', id) as text")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        shards = token_files.write_token_files(docs, f"{tmp_path}/corpus", TOKENIZER, end_id=2).count()
    finally:
        spark.conf.set(merging, before)
    found = token_files.read_token_files(spark, f"{tmp_path}/corpus").withColumn("task", F.spark_partition_id()).toPandas().sort_values("key")
    assert shards > 1 and found.task.nunique() == shards
    assert found.key.tolist() == list(range(2000)) and (found.start.to_numpy()[1:] == found.n_tokens.cumsum().to_numpy()[:-1]).all()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, f"file://{tmp_path}/none", TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = {r.doc_id: r for r in token_files.document_token_files(spark, sf001).collect()}
    direct, start = load_tokenizer(TOKENIZER), 0
    for key in sorted(texts):
        ids = [*direct.encode(texts[key], add_special_tokens=False).ids, 2]
        assert (rows[key].start, rows[key].n_tokens) == (start, len(ids))
        assert rows[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)
