"""Exact curves and class metrics on small hand-built score tables, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import curves

# (score, positives, negatives): ten scored rows given as counts per score.
TEN_ROWS = [(0.9, 1, 0), (0.8, 1, 0), (0.7, 1, 0), (0.6, 1, 1), (0.5, 1, 0), (0.3, 0, 1), (0.2, 0, 1), (0.1, 1, 1)]


def _rows(spec, model="m"):
    out = []
    for s, p, n in spec:
        out += [(model, s, 1)] * p + [(model, s, 0)] * n
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "model_name string, score double, label bigint")


def _brute(rows):
    """Per model and distinct score: pos, neg, tp, fp, computed by scanning every row."""
    out = {}
    for m in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == m]
        for t in {r[1] for r in mine}:
            pos = sum(1 for r in mine if r[1] == t and r[2] == 1)
            neg = sum(1 for r in mine if r[1] == t and r[2] == 0)
            tp = sum(1 for r in mine if r[1] >= t and r[2] == 1)
            fp = sum(1 for r in mine if r[1] >= t and r[2] == 0)
            out[(m, t)] = (pos, neg, tp, fp)
    return out


def _brute_auc(rows):
    pos = [r[1] for r in rows if r[2] == 1]
    neg = [r[1] for r in rows if r[2] == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 2, 3, 8])
def test_ten_rows_roc_thinning_and_auc(spark, buckets):
    df = _df(spark, _rows(TEN_ROWS))
    roc = curves.roc_curve(df, group=["model_name"], buckets=buckets).collect()
    kept = sorted(r.threshold for r in roc if r.threshold is not None)
    assert kept == [0.1, 0.2, 0.5, 0.6, 0.7, 0.9]
    origin = [r for r in roc if r.threshold is None]
    assert [(r.fpr, r.tpr) for r in origin] == [(0.0, 0.0)]
    auc = curves.roc_auc(df, group=["model_name"], buckets=buckets).collect()[0]
    assert (auc.n_pos, auc.n_neg) == (6, 4)
    assert auc.auc == pytest.approx(19 / 24, abs=1e-12)


def test_ten_rows_confusion_and_accuracy(spark):
    df = _df(spark, _rows(TEN_ROWS))
    cells = {(r.label, r.prediction): r.n for r in curves.confusion_matrix(df, group=["model_name"]).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 4}
    acc = curves.accuracy(df, group=["model_name"]).collect()[0]
    assert acc.accuracy == pytest.approx(0.7)


def test_ten_rows_pr_curve(spark):
    df = _df(spark, _rows(TEN_ROWS))
    pr = {r.threshold: (r.precision, r.recall) for r in curves.pr_curve(df, group=["model_name"], buckets=3).collect()}
    assert pr[None] == (1.0, 0.0)
    assert pr[0.6] == pytest.approx((4 / 5, 4 / 6))
    assert pr[0.1] == pytest.approx((6 / 10, 1.0))
    assert len(pr) == len(TEN_ROWS) + 1


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_threshold_counts_match_brute_force(spark, seed, buckets):
    rnd = random.Random(seed)
    rows = []
    for m in ["a", "b", "c"]:
        for _ in range(rnd.randint(1, 120)):
            rows.append((m, round(rnd.random(), rnd.choice([1, 2, 4])), rnd.randint(0, 1)))
    got = {
        (r.model_name, r.threshold): (r.pos, r.neg, r.tp, r.fp)
        for r in curves.threshold_counts(_df(spark, rows), group=["model_name"], buckets=buckets).collect()
    }
    assert got == _brute(rows)
    aucs = {r.model_name: r.auc for r in curves.roc_auc(_df(spark, rows), group=["model_name"], buckets=buckets).collect()}
    for m in aucs:
        mine = [r for r in rows if r[0] == m]
        if {r[2] for r in mine} == {0, 1}:
            assert aucs[m] == pytest.approx(_brute_auc(mine), abs=1e-12)
        else:
            assert aucs[m] is None


def test_ungrouped_and_edge_tables(spark):
    empty = _df(spark, [])
    assert curves.threshold_counts(empty).count() == 0
    assert curves.roc_curve(empty, group=["model_name"]).count() == 0
    tied = _df(spark, [("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.5, 0)])
    auc = curves.roc_auc(tied, group=["model_name"]).collect()[0]
    assert auc.auc == pytest.approx(0.5)
    one_class = _df(spark, [("m", 0.2, 1), ("m", 0.7, 1)])
    r = curves.roc_auc(one_class, group=["model_name"]).collect()[0]
    assert (r.n_pos, r.n_neg, r.auc) == (2, 0, None)
    roc = curves.roc_curve(one_class, group=["model_name"]).collect()
    assert all(x.fpr is None for x in roc if x.threshold is not None)
    flat = curves.roc_auc(_df(spark, _rows(TEN_ROWS)).drop("model_name"), buckets=3).collect()[0]
    assert flat.auc == pytest.approx(19 / 24)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(7)
    rows = [("m", rnd.random(), 1 if rnd.random() < 0.3 + 0.4 * i / 5000 else 0) for i in range(5000)]
    df = _df(spark, rows)
    exact = curves.roc_auc(df, group=["model_name"]).collect()[0].auc
    approx = curves.roc_auc_binned(df, group=["model_name"], bins=100).collect()[0].auc_approx
    assert abs(exact - approx) < 0.005


def test_no_python_worker_in_curve_plans(spark):
    df = _df(spark, _rows(TEN_ROWS))
    plan = curves.roc_curve(df, group=["model_name"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [1, 5, 64, 65, 100, 999])
def test_two_level_cut_search_matches_a_scan(spark, n):
    rnd = random.Random(n)
    cuts = sorted(round(rnd.random(), 2) for _ in range(n))
    values = [rnd.random() for _ in range(50)] + cuts[:5] + [-1.0, 2.0]
    df = spark.createDataFrame([(v, cuts) for v in values], "v double, cuts array<double>")
    got = [r.k for r in df.select(curves.cuts_below("cuts", F.col("v"), n).alias("k")).collect()]
    assert got == [sum(1 for c in cuts if c < v) for v in values]


@pytest.mark.parametrize("shared", [0.2, 0.5, 0.8])
def test_binned_auc_with_most_rows_on_few_scores(spark, shared):
    """Many distinct scores of few rows each, and one score that most rows share."""
    rows = [("m", shared, i % 50 == 0) for i in range(20000)] + [("m", i / 3000, i > 1500) for i in range(3000)]
    df = _df(spark, [(m, s, int(y)) for m, s, y in rows])
    exact = curves.roc_auc(df, group=["model_name"]).collect()[0].auc
    for bins in (1000, 400):
        assert abs(exact - curves.roc_auc_binned(df, group=["model_name"], bins=bins).collect()[0].auc_approx) < 0.005
    assert abs(exact - curves.roc_auc_binned(df.drop("model_name")).collect()[0].auc_approx) < 0.005
