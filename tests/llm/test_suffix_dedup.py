"""Removed bytes against a dictionary of all 200-byte strings, and merged transforms against plain sorting."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from riskloom.llm import anchors, suffix_dedup


def brute(rows, width=200):
    data = [(k, (t or "").encode()) for k, t in rows]
    seen = Counter(hash(d[i : i + width]) for _, d in data for i in range(len(d) - width + 1))
    out = []
    for key, d in data:
        edges = np.zeros(len(d) + 1, np.int64)
        for i in range(len(d) - width + 1):
            if seen[hash(d[i : i + width])] > 1:
                edges[i] += 1
                edges[i + width] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        out.append((key, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return sorted(out)


def make_texts(rng, n):
    letters = "abcdefgh é漢"
    shared = ["".join(rng.choices(letters, k=rng.randint(150, 500))) for _ in range(5)] + ["=" * 450, "ab" * 230]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(shared) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randint(1, 200)))
            if rng.random() < 0.4 and len(part) > 2:
                i = rng.randrange(len(part))
                part = part[:i] + "X" + part[i + 1 :]
            parts.append(part)
        texts.append("".join(parts))
    return texts


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(anchors, "PIECE", 700)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 3000)
    rng = random.Random(4)
    rows = list(enumerate(make_texts(rng, 150)))
    rows += [(3, rows[5][1]), (5, rows[5][1]), (7, None), (8, ""), (900, "".join(rng.choices("abcdefghijklmnop", k=60000)))]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id bigint, text string, n_spans int").repartition(5)
    got = suffix_dedup.drop_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "kept_bytes", "n_bytes", "n_removed", "n_spans"]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got.collect()) == brute(rows)
    assert suffix_dedup.drop_repeated_passages(docs.where("false")).count() == 0


def test_passage_shared_by_all_documents_is_not_indexed_in_one_shard(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(anchors, "CROWDED", 20)
    monkeypatch.setattr(suffix_dedup, "run_dir", lambda *_: f"file://{tmp_path}/run")
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefgh é漢", k=n))
    passage = letters(700)
    rows = [(k, letters(250) + rng.choice("xy") * 3 + passage + letters(250)) for k in range(120)] + list(enumerate(make_texts(rng, 60), 200))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = suffix_dedup.drop_repeated_passages(docs)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got.collect()) == brute(rows)
    few, crowded = anchors.part_requests(spark.read.parquet(f"file://{tmp_path}/run/segments"))
    assert crowded.count() >= 120
    assert max(r["count"] for r in few.groupBy("anchor").count().collect()) <= 20
    divided = spark.read.parquet(f"file://{tmp_path}/run/blocks").union(spark.read.parquet(f"file://{tmp_path}/run/single"))
    assert 0 < divided.count() < crowded.groupBy().sum("n").first()[0] / 5  # rows for blocks, not for every window


def test_merged_blocks_equal_sorting():
    rng = random.Random(2)
    texts = [t.encode() for t in make_texts(rng, 30)]
    parts = [suffix_dedup.Transform(texts[a : a + 10]) for a in (0, 10, 20)]
    part, block = suffix_dedup.merge_transforms(parts)
    starts: list = [None] * len(part)
    for i, transform in enumerate(parts):
        end = bytes(suffix_dedup.STEP)
        whole = b"".join(bytes(x + 1 for x in t) + end for t in texts[i * 10 : i * 10 + 10])
        for place, s in zip(np.flatnonzero(part == i), transform.suffixes):
            starts[place] = (whole[s:] + whole)[:200]
    assert [a != b for a, b in zip(starts, starts[1:])] == (np.diff(block) > 0).tolist()
    assert len(set(starts)) == block[-1] + 1


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in suffix_dedup.documents_without_repeated_passages(spark, sf001).collect())
    assert got == [(k, n, gone, spans, hashlib.sha256(left).hexdigest()) for k, n, gone, spans, left in brute(rows)]


def test_periodic_text_travels_as_few_segments(spark):
    rows = [(1, "=" * 5000), (2, "a" * 50 + "-" * 201), (3, "-" * 150), (4, "x" + "ab" * 101), (5, "xyz" * 66 + "xy"), (6, "." * 200)]
    got = suffix_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got.collect()) == brute(rows)
    for text in ("=" * 300_000, "ab" * 150_000):
        found = suffix_dedup.WINDOWS.segments(*suffix_dedup.byte_symbols(pa.array([text])))
        assert len(found["lo"]) < 1300 and found["n"].sum() == 300_000 - 199
