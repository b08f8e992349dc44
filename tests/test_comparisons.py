"""Paired model comparison, correlations, reconciliation and exact quantiles against plain computations."""

import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import comparison, correlation, lookup, ordering, reconcile
from riskloom.plans import default_model, landing, reports
from riskloom.plans.accounts import prepared


def compare(rows):
    """{(model_a, model_b): result} from every pair of accounts."""
    out = {}
    for a, b in combinations(sorted({r[0] for r in rows}), 2):
        sa, sb = ({r[1]: (r[2], r[3]) for r in rows if r[0] == m} for m in (a, b))
        both = [(sa[u][0], sb[u][0], sa[u][1]) for u in sa if u in sb]
        if not both:
            continue
        x = np.array(both, float)
        pos, neg = x[x[:, 2] == 1], x[x[:, 2] == 0]
        aucs, placed = [], []
        for k in (0, 1):
            wins = (pos[:, None, k] > neg[None, :, k]) + 0.5 * (pos[:, None, k] == neg[None, :, k])
            aucs.append(wins.mean() if wins.size else None)
            placed.append((wins.mean(axis=1), wins.mean(axis=0)) if wins.size else None)
        error = None
        if min(len(pos), len(neg)) > 1:
            error = sum(np.var(placed[0][c] - placed[1][c], ddof=1) / len(placed[0][c]) for c in (0, 1)) ** 0.5
        out[a, b] = (len(both), len(pos), len(neg), *aucs, error, (aucs[0] - aucs[1]) / error if error and error > 1e-12 else None)
    return out


@pytest.mark.parametrize("frequent", [2, 1000])
def test_paired_comparison(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(lookup, "FREQUENT", frequent)
    draw = random.Random(frequent)
    label = {u: int(draw.random() < 0.3) for u in range(400)}
    rows = [(m, u, 0.5 if draw.random() < tied else round(draw.random() + 0.3 * label[u], 3), label[u]) for m, tied in (("a", 0.0), ("b", 0.4), ("Z", 1.0)) for u in label if draw.random() < 0.9]
    rows += [("copy of a", u, s, y) for m, u, s, y in rows if m == "a"]
    rows += [("few", 1, 0.2, label[1]), ("few", 2, 0.4, label[2]), ("apart", 900, 0.1, 1)]
    got = comparison.compare_rankings(spark.createDataFrame(rows, "model_name string, account_id bigint, score double, label bigint"), f"{tmp_path}/c").collect()
    want = compare(rows)
    assert {(r.model_a, r.model_b) for r in got} == set(want)
    for r in got:
        found, expected = (np.array(x, float) for x in (tuple(r)[2:], want[r.model_a, r.model_b]))  # None as NaN
        assert found == pytest.approx(expected, rel=1e-9, abs=1e-12, nan_ok=True)
    same = next(r for r in got if (r.model_a, r.model_b) == ("a", "copy of a"))
    assert (same.std_error, same.z) == (0.0, None)


@pytest.mark.parametrize("frequent", [3, 1000])
def test_correlations(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(lookup, "FREQUENT", frequent)
    draw = np.random.default_rng(2)
    table = pd.DataFrame({"x": draw.normal(size=500), "ties": draw.integers(0, 4, 500), "constant": 0.1, "tiny": draw.normal(size=500) * 1e-9})
    table["curve"] = np.exp(3 * table.x)
    got = {(r.feature_a, r.feature_b): (r.pearson, r.spearman) for r in correlation.correlations(spark.createDataFrame(table), list(table), f"{tmp_path}/c").collect()}
    assert list(got) == list(combinations(table, 2))
    for (a, b), found in got.items():
        if "constant" in (a, b):
            assert found == (None, None)
        else:
            assert found == pytest.approx((table[a].corr(table[b]), table[a].rank().corr(table[b].rank())), abs=1e-10)
    assert got["x", "curve"][1] == pytest.approx(1)
    none = correlation.correlations(spark.createDataFrame(table).where("false"), ["x", "ties"], f"{tmp_path}/none").collect()
    assert [tuple(r) for r in none] == [("x", "ties", None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_correlation_of_accounts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = prepared(spark, path).select(*reports.CORRELATED).toPandas().astype(float)
    got = reports.feature_correlation(spark, path).toPandas()
    assert len(got) == 325
    linear, ranked = table.corr(), table.rank().corr()
    assert np.allclose(got.pearson.astype(float), [linear.loc[a, b] for a, b in zip(got.feature_a, got.feature_b)], atol=1e-9, equal_nan=True)
    assert np.allclose(got.spearman.astype(float), [ranked.loc[a, b] for a, b in zip(got.feature_a, got.feature_b)], atol=1e-9, equal_nan=True)


def test_wide_rows_are_looked_up_in_all_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("key"), *[F.lit(0).alias(f"c{i}") for i in range(9)])
    table = spark.range(100).select(F.col("id").alias("key"), F.lit(False).alias("often"), F.col("id").alias("value"))
    met = lookup.lookup(rows, table, ["key"], "often", "left", wide=True)
    assert met.count() == 1000 and met.where("value = key").count() == 1000
    assert met.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("frequent", [2, 1000])
def test_reconcile_many_versions(spark, monkeypatch, frequent):
    monkeypatch.setattr(lookup, "FREQUENT", frequent)
    nan = float("nan")
    files = spark.createDataFrame([(1, 1.0, 5), (2, None, 5), (3, 3.0, None), (4, 0.0, 0), (5, 7.0, 7)], "id bigint, amount double, code bigint")
    versions = [(1, 1.0, 6), (1, 2.0, 5), (2, nan, 5), (3, 3.5, 4), (6, 1.0, 1)] + [(5, float(i), 7) for i in range(6)] + [(6, None, None)]
    table = spark.createDataFrame(versions * 3, "id bigint, a double, b bigint")
    got = reconcile.reconcile(files, table, "id", {"amount": "a", "code": "b"}, "files", "table")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "equal", []), (2, "equal", []), (3, "different", ["amount", "code"]), (4, "files", None), (5, "different", ["amount"]), (6, "table", None)]


def test_landing_again_changes_nothing(spark, sf01, tmp_path):
    for name in ("card_accounts", "account_updates", "account_csv_lines"):
        table = spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
        if name == "account_csv_lines":  # made up: every file lands once more, a year later
            table = table.unionByName(table.selectExpr("file_name", "line_no", "line", "landed_at + interval 1 year as landed_at"))
        if name == "card_accounts":
            table = table.union(table)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    once, again = (sorted(map(str, landing.reconcile_landed_accounts(spark, path).collect())) for path in (sf01, str(tmp_path)))
    assert once == again


def test_exact_quantiles(spark):
    draw = random.Random(5)
    rows = [(g, round(draw.gauss(0, 1), places)) for g, n, places in (("a", 1, 2), ("b", 2, 2), ("c", 999, 1), ("d", 3000, 6)) for _ in range(n)]
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").count()
    got = ordering.exact_quantiles(counts, ["g"], "v", "count", {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}).collect()
    for r in got:
        values = [v for g, v in rows if g == r.g]
        assert r.total == len(values)
        assert (r.low, r.third, r.median, r.high) == pytest.approx(np.quantile(values, [0, 1 / 3, 0.5, 1]), abs=1e-12)


def test_backtest_and_retraining(spark, sf01, tmp_path):
    report = default_model.default_model_report(spark, sf01).first()
    found = {r.population: r for r in default_model.default_model_backtest(spark, sf01).collect()}
    holdout = found["holdout"]
    assert (holdout.n, holdout.auc, holdout.accuracy) == pytest.approx((report.n_test, report.auc, report.accuracy), rel=1e-4)
    assert found["changed"].n > 0 and 0 < found["changed"].default_rate < 1
    models = {r.model: r for r in default_model.default_model_retrain(spark, sf01, str(tmp_path)).collect()}
    assert models["saved"].n_train == report.n_train and models["saved"].n_test == models["retrained"].n_test > 0
    assert models["retrained"].chosen == (models["retrained"].auc > models["saved"].auc) != models["saved"].chosen
