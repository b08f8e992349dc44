"""Model queries without a closed answer, held against the rows that they describe."""

import numpy as np
import pytest

from riskloom import schema as S
from riskloom.plans import default_model
from riskloom.plans.accounts import prepared


def plain_auc(labels, scores):
    above = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return ((above > 0) + (above == 0) / 2).mean()


@pytest.fixture(scope="module")
def holdout(spark, sf01):
    return default_model.default_model_test_scores(spark, sf01).toPandas()


def test_curves_follow_the_holdout_scores(spark, sf01, holdout):
    points = default_model.default_model_curves(spark, sf01).toPandas()
    labels, scores = holdout[S.LABEL].to_numpy(), holdout.score.to_numpy()
    for curve, threshold, x, y in points.dropna().itertuples(index=False):
        flagged = scores >= threshold - 1e-9
        hit = (flagged & (labels == 1)).sum()
        recall, other = hit / (labels == 1).sum(), (flagged & (labels == 0)).sum() / (labels == 0).sum()
        assert (x, y) == pytest.approx((other, recall) if curve == "roc" else (recall, hit / flagged.sum()))
    roc = points[points.curve == "roc"].sort_values(["x", "y"])
    assert np.trapezoid(roc.y, roc.x) == pytest.approx(plain_auc(labels, scores))


def test_classifiers_share_the_holdout(spark, sf01, holdout):
    rows = {r.model: r for r in default_model.classifier_comparison(spark, sf01).collect()}
    assert len(rows) == 5
    defaults = int((holdout[S.LABEL] == 1).sum())
    for r in rows.values():
        assert r.n_test == len(holdout) == r.tn + r.fp + r.fn + r.tp
        assert r.fn + r.tp == defaults
        assert r.accuracy == pytest.approx((r.tn + r.tp) / r.n_test)
        assert r.auc > 0.5
    assert rows["logistic_regression"].auc == pytest.approx(plain_auc(holdout[S.LABEL].to_numpy(), holdout.score.to_numpy()), abs=0.002)


def test_best_penalty_has_the_highest_mean(spark, sf01):
    rows = default_model.default_model_cv_grid(spark, sf01).collect()
    assert len({(r.reg_param, r.elastic_net_param) for r in rows}) == len(rows) == 7
    assert [r.mean_auc for r in rows if r.is_best] == [max(r.mean_auc for r in rows)]


def test_segments_partition_the_accounts(spark, sf01):
    rows = default_model.kmeans_client_segments(spark, sf01).toPandas()
    accounts = prepared(spark, sf01).select("limit_bal", "age", "total_bill", "total_pay", S.LABEL).toPandas()
    assert sorted(rows.segment) == list(range(default_model.SEGMENTS))
    assert (rows.n.sum(), rows.defaults.sum()) == (len(accounts), (accounts[S.LABEL] == 1).sum())
    for c in ("limit_bal", "age", "total_bill", "total_pay"):
        assert (rows.n * rows[f"mean_{c}"]).sum() == pytest.approx(accounts[c].sum())
    assert (rows.default_rate * rows.n).to_numpy() == pytest.approx(rows.defaults.to_numpy())
    assert rows.silhouette.between(-1, 1).all()
