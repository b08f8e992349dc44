"""Near-duplicate classes and link counts against all pairs of shingle sets."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import groups, jaccard_join


def brute(rows, similarity=0.8):
    """Links and classes of (doc_id, text) rows from every pair."""
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for _, t in rows]
    linked = np.array([[bool(a and b) and len(a & b) >= similarity * len(a | b) for b in grams] for a in grams])
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in rows])
    order = np.argsort(ids)
    roots = groups.local_roots(linked[np.ix_(order, order)])
    return {int(ids[o]): (int(linked[o].sum()), int(ids[order][r])) for o, r in zip(order, roots)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_depth_is_shortened_for_recall():
    assert jaccard_join.prefix_depth(0.8, 0.9) > jaccard_join.prefix_depth(0.8, 0.999) >= 1
    assert jaccard_join.prefix_depth(0.99) == jaccard_join.DEPTH


def test_subtree_is_matched_from_full_depth_up():
    rng = np.random.default_rng(1)
    signs = rng.integers(0, 60000, (5, jaccard_join.TREES * jaccard_join.DEPTH))
    signs[:, :5] = signs[0, :5]  # all five share the shortest prefix
    signs[1] = np.where(rng.random(signs.shape[1]) < 0.97, signs[0], signs[1])
    signs[1, :8] = signs[0, :8]
    signs[3] = np.where(rng.random(signs.shape[1]) < 0.8, signs[4], signs[3])
    signs[:, 5:8] += np.arange(5)[:, None] * (np.arange(5) > 1)[:, None]
    least = 0.64 * signs.shape[1]
    assert jaccard_join.match_subtree(signs[:, :8], signs, 5, least).tolist() == [0, 0, 2, 3, 3]
    assert jaccard_join.match_subtree(signs[:, :8], signs, 8, least).tolist() == [0, 0, 2, 3, 4]


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 16)
    rng = random.Random(1)
    base = [[f"w{rng.randrange(3000)}" for _ in range(200)] for _ in range(12)]
    texts = [edited(rng, base[i % 12], rng.randrange(6)) for i in range(240)] + [" ".join(base[0])] * 5 + ["a b", "a b", "one two three four five"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, copies int")
    got = {r.doc_id: (r.n_links, r.class_id) for r in jaccard_join.near_duplicates(docs).collect()}
    want = brute(rows)
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert sum(v[0] for v in got.values()) >= 0.99 * sum(v[0] for v in want.values())
    assert all(got[k][0] <= want[k][0] for k in want)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60000))
    rows = [(3, "x y z"), (3, "x y z"), (None, "x  y\nz"), (5, None), (6, None), (7, ""), (8, " \t"), (9, long), (10, long + " end"), (11, "x y z")]
    docs = spark.createDataFrame([(a, b, a, "k") for a, b in rows], "doc_id bigint, text string, class_id bigint, text_hash string").withColumn("kept_text", F.lit("as it was"))
    got = sorted(((r.doc_id, r.n_links, r.class_id) for r in jaccard_join.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(3, 3, 3), (3, 3, 3), (None, 3, 3), (11, 3, 3), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8), (9, 1, 9), (10, 1, 9)], key=str)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8, 9]
    assert {(r.text_hash, r.kept_text, r.class_id == r.doc_id) for r in kept.collect()} == {("k", "as it was", True)}
    assert jaccard_join.near_duplicates(docs.where("false")).count() == 0


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_links, r.class_id) for r in jaccard_join.document_links(spark, sf001).collect()}
    assert got == brute(rows)
