"""Links of the pivot index against all cosines, and components against a plain union-find."""

import os

import numpy as np
import pyarrow as pa

from riskloom.llm import groups, pivot_index


def brute(vectors, threshold=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    return linked


def test_recall_on_all_embeddings(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(os.path.join(path, "embeddings.parquet")).toPandas().sort_values("vec_id")
    linked = brute(np.stack(table.embedding).astype(float))
    got = pivot_index.embedding_duplicates(spark, path).toPandas().sort_values("vec_id")
    exact = linked.sum(1)
    assert (got.n_links.to_numpy() <= exact).all()
    assert got.n_links.sum() >= 0.97 * exact.sum()
    roots = table.vec_id.to_numpy()[groups.local_roots(linked)]
    assert (got.component_id.to_numpy() == roots).mean() > 0.97


def test_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 16))
    vectors = np.concatenate([centres[i % 3] + 0.02 * rng.normal(size=16) for i in range(150)]).reshape(150, 16)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = pivot_index.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == [49] * 150
    assert got.component_id.tolist() == [i % 3 for i in range(150)]


def test_recall_in_a_group_with_a_third_of_all_vectors(spark):
    rng = np.random.default_rng(6)
    group = rng.normal(size=64) + 0.19 * rng.normal(size=(6700, 64))
    vectors = np.concatenate([group, rng.normal(size=(13400, 64))])
    rows = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64).cast(pa.list_(pa.float64()))})
    got = pivot_index.near_vectors(spark.createDataFrame(rows)).toPandas().sort_values("vec_id")
    exact = brute(group).sum(1)
    assert exact.sum() > 1_000_000
    assert (got.n_links.to_numpy()[:6700] <= exact).all()
    assert got.n_links.sum() >= 0.97 * exact.sum()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [2.0, 0.01]), (6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (1, [inf, 1.0]), (2, [None, 1.0]), (3, []), (10, [1.0, 0.0, 0.0]), (4, [1.0, 0.0])]
    docs = spark.createDataFrame([(a, b, True) for a, b in rows], "vec_id bigint, embedding array<double>, kept boolean")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in pivot_index.near_vectors(docs).collect())
    assert got == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 3, 4, True), (4, 3, 4, True), (5, 3, 4, False), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True), (9, 3, 4, False), (10, 0, 10, True)]
    assert pivot_index.near_vectors(docs.where("false")).count() == 0


def test_components_of_paths_and_stars(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.component for r in groups.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), f"file://{tmp_path}/c").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}
