"""Removed passages against a dictionary of all windows, and the index against plain search."""

import hashlib
import os
import random

import numpy as np

from riskloom.llm import anchors, fm_dedup
from riskloom.llm.quality import WORD


def brute(rows):
    first = {}
    words = [(k, WORD.findall(t or "")) for k, t in rows]
    for key, w in words:
        for i in range(len(w) - 12):
            window = tuple(w[i : i + 13])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, w in words:
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < key:
                gone.update(range(i, i + 13))
        out.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def passages(rng, n, vocabulary=200):
    shared = [[f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(10, 40))] for _ in range(6)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, 30))]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edit"
            words += part
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(anchors, "PIECE", 100)
    rng = random.Random(8)
    for vocabulary in (2, 300):
        rows = list(enumerate(passages(rng, 150, vocabulary)))
        rows += [(3, rows[5][1]), (3, None), (4, ""), (200, " ".join(f"v{i % 5000}" for i in range(30000)))]
        docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id bigint, text string, n_words int").repartition(5)
        got = fm_dedup.drop_known_passages(docs)
        assert got.columns == ["doc_id", "text", "kept_text", "n_words", "n_removed"]
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == brute(rows)


def test_passage_shared_by_all_documents_is_not_indexed_in_one_shard(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(anchors, "CROWDED", 20)
    monkeypatch.setattr(fm_dedup, "run_dir", lambda *_: f"file://{tmp_path}/run")
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = words(40)
    rows = [(k, " ".join(words(20) + ["edge"] * (k % 3) + passage + words(20))) for k in range(120)]
    got = fm_dedup.drop_known_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == brute(rows)
    few, crowded = anchors.part_requests(spark.read.parquet(f"file://{tmp_path}/run/segments"))
    assert crowded.count() >= 100
    assert max((r["count"] for r in few.groupBy("anchor").count().collect()), default=0) <= 20


def test_empty_table_and_null_keys(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (1, text)], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in fm_dedup.drop_known_passages(docs).collect()} == {None: 20, 1: 0}
    assert fm_dedup.drop_known_passages(docs.where("false")).count() == 0


def test_matching_statistics():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 5, n), 0) for n in (150, 1, 200, 40)])
    text = np.unique(text, return_inverse=True)[1]
    plain = "".join(map(str, text))
    for depth in (1, 4, 13):
        index = fm_dedup.FmIndex(text, depth)
        sizes = np.array([30, 0, 90, 1, 7])
        codes = np.concatenate([rng.integers(0, 5, 60), text[20:60], rng.integers(1, 5, 28)])
        begin = np.cumsum(sizes) - sizes
        seen = set()
        for row, at, length, low, high in index.stream(codes, begin, sizes):
            for t, i, n, a, b in zip(*(x.tolist() for x in (row, at, length, low, high))):
                rest = "".join(map(str, codes[begin[t] + i : begin[t] + sizes[t]]))[:depth]
                longest = max(k for k in range(len(rest) + 1) if "0" not in rest[:k] and rest[:k] in plain)
                assert n == longest
                starts = [j for j in range(len(plain)) if plain.startswith(rest[:n], j)]
                assert sorted(index.suffixes[a:b].tolist()) == starts
                seen.add((t, i))
        assert len(seen) == sizes.sum()


def test_one_word_over_and_over(spark):
    rows = [(1, "na " * 3000), (2, "x " + "na " * 400 + "y"), (3, "na " * 12), (4, "na " * 13 + "z"), (5, "ba na " * 700), (6, "na ba " * 9)]
    got = fm_dedup.drop_known_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == brute(rows)


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in fm_dedup.documents_without_known_passages(spark, sf001).collect())
    assert got == [(k, n, gone, hashlib.sha256(left.encode()).hexdigest()) for k, n, gone, left in brute(rows)]
