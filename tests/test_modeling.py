"""Model fitting, validation and scoring against closed forms and an independent solve."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import modeling
from riskloom.plans import default_model
from riskloom.plans.accounts import prepared
from riskloom.plans.feed import current_prepared, updates


def _rank_auc(score, label):
    ranks = pd.Series(score).rank().to_numpy()
    pos = label == 1
    p, n = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - p * (p + 1) / 2) / (p * n)


def test_closed_form_equals_spark_ml_fit(spark):
    rows = [(0, 0)] * 80 + [(0, 1)] * 20 + [(1, 0)] * 30 + [(1, 1)] * 45
    df = spark.createDataFrame(rows, "x int, y int")
    exact = modeling.binary_logistic_fit(df, "x", "y").first()
    assert exact.rate_x0 == pytest.approx(0.2) and exact.rate_x1 == pytest.approx(0.6)
    assert exact.intercept == pytest.approx(np.log(0.2 / 0.8))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df.withColumn("label", df.y.cast("double")))
    fit = LogisticRegression(regParam=0.0, tol=1e-10, maxIter=200).fit(data)
    assert fit.intercept == pytest.approx(exact.intercept, abs=1e-4)
    assert fit.coefficients[0] == pytest.approx(exact.coefficient, abs=1e-4)


def test_closed_form_is_null_without_a_maximum(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 0)], "x int, y int")
    r = modeling.binary_logistic_fit(df, "x", "y").first()
    assert r.rate_x0 == 0.0 and r.intercept is None and r.coefficient is None
    assert r.rate_x1 == 0.5


def test_default_model_matches_newton_solve(spark, sf01):
    rows = default_model.model_rows(prepared(spark, sf01)).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    x = train[S.FEATURES].to_numpy(float)
    y = train[S.LABEL].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = np.c_[np.ones(len(x)), (x - mu) / sd]
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        step = np.linalg.lstsq((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p), rcond=None)[0]
        w += step
        if np.abs(step).max() < 1e-12:
            break
    zt = np.c_[np.ones(len(test)), (test[S.FEATURES].to_numpy(float) - mu) / sd]
    pt = 1 / (1 + np.exp(-zt @ w))
    yt = test[S.LABEL].to_numpy()
    scored = default_model.default_model_test_scores(spark, sf01).toPandas()
    assert sorted(scored.id) == sorted(test.id)
    exact = np.array(sorted(zip(test.id, pt)))[:, 1]
    found = np.array(sorted(zip(scored.id, scored.score)))[:, 1]
    assert np.all(np.abs(found - exact) <= np.maximum(0.005 * exact, 1e-4))
    report = default_model.default_model_report(spark, sf01).first()
    assert (report.n_train, report.n_test) == (len(train), len(test))
    assert report.accuracy == pytest.approx(((pt > 0.5) == yt).mean(), abs=0.005)
    assert report.auc == pytest.approx(_rank_auc(pt, yt), abs=0.005)
    assert report.tn + report.fp + report.fn + report.tp == len(test)
    assert 0.5 < report.cv_auc < 1.0
    majority = max(yt.mean(), 1 - yt.mean())
    assert report.accuracy >= majority - 0.005


def test_fold_auc_equals_auc_of_the_feature(spark, sf01):
    got = {r.fold: r for r in default_model.cross_validate_auc(spark, sf01).collect()}
    rows = default_model.with_split(prepared(spark, sf01)).where("split = 'train'").select("fold", "pay_sep", S.LABEL).toPandas()
    for k in range(3):
        part = rows[rows.fold == k]
        assert got[k].n_holdout == len(part)
        assert got[k].auc == pytest.approx(_rank_auc(part.pay_sep.to_numpy(float), part[S.LABEL].to_numpy()), abs=1e-12)
    assert got[0].mean_auc == pytest.approx(np.mean([got[k].auc for k in range(3)]))


def test_feature_table_order(spark):
    df = spark.createDataFrame([(7, 1.0, 2.0, 3.0)], "id bigint, a double, b double, c double")
    got = [(r.position, r.feature, r.value) for r in modeling.feature_table(df, "id", ["c", "a", "b"]).orderBy("position").collect()]
    assert got == [(0, "c", 3.0), (1, "a", 1.0), (2, "b", 2.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_accounts_are_scored_by_the_saved_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    current = current_prepared(spark, data_dir)
    scored = default_model.score_current_accounts(spark, data_dir)
    assert scored.columns == ["id", "score"]
    assert scored.groupBy("id").count().exceptAll(current.groupBy("id").count()).isEmpty()
    assert scored.count() == current.count()
    assert scored.where("score IS NULL").count() == current.where("age_group IS NULL").count()
    assert scored.where("score < 0 OR score > 1").isEmpty()


def test_accounts_without_changes_keep_their_holdout_scores(spark, sf01):
    unchanged = default_model.default_model_test_scores(spark, sf01).join(
        updates(spark, sf01), F.col("id") == F.col("account_id"), "left_anti"
    )
    before = {(r.id, round(r.score, 9)) for r in unchanged.collect()}
    after = {(r.id, round(r.score, 9)) for r in default_model.score_current_accounts(spark, sf01).dropna().collect()}
    assert before and before <= after
