"""The mix meets its targets, never repeats a document too often, and reruns agree."""

import os

from riskloom.llm import mixing


def make(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, size string")


def test_targets_are_met(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], " ".join(["w"] * (i % 50 + 1)), "x") for i in range(4000)]
    mixed = mixing.mix_sources(make(spark, rows))
    assert mixed.columns == ["doc_id", "source", "text", "size", "source_size", "target", "copies", "taken"]
    got = mixed.toPandas()
    assert len(got) == 4000 and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), given=("source_size", "first"))
    assert (by["size"] == by.given).all()
    assert ((by.taken - by.target).abs() <= 50).all()
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6
    again = mixing.mix_sources(make(spark, rows[::-1]).repartition(5)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.take_mix(make(spark, rows)).count() == got.copies.sum()


def test_excess_is_shared_again():
    targets = mixing.share_out([("b", 100), ("a", 10), (None, 0), ("c", 500)], (5, 2, 1), 1.0, 3)
    assert [t.source for t in targets] == ["a", "b", "c", None]
    assert [round(t.target, 6) for t in targets] == [30.0, 300.0, 280.0, 0.0]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "a", "", None), (2, "a", "one\ttwo three  four", None), (2, "a", "one\ttwo three  four", None), (3, "b", "w " * 60000, None)]
    got = mixing.mix_sources(make(spark, rows)).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 3, 3, 60000]
    assert len({r.copies for r in got if r.doc_id == 2}) == 1
    assert mixing.mix_sources(make(spark, [])).count() == 0
    assert mixing.take_mix(make(spark, rows)).columns == ["doc_id", "source", "text", "size"]


def test_all_documents(spark, sf01):
    got = mixing.source_mix(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "source"), "doc_id").toPandas()
    by = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert ((by.taken - by.target).abs() <= by.largest).all()
