"""Round-trip and property checks for the CSV round trip and the decile reports."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import accounts, accounts_sql, reports, scores
from riskloom.plans.accounts import prepared
from tests.support import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_equals_export(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(accounts.account_export_csv_round_trip(spark, data_dir), accounts_sql.ACCOUNT_EXPORT_CSV_ROUND_TRIP_SQL, data_dir)


def test_limit_deciles_partition_the_rows(spark, sf01):
    rows = sorted(reports.default_rate_by_limit_decile(spark, sf01).collect(), key=lambda r: r.decile)
    assert sum(r.n for r in rows) == prepared(spark, sf01).count()
    assert all(1 <= r.decile <= 10 for r in rows)
    assert all(a.max_limit_bal < b.min_limit_bal for a, b in zip(rows, rows[1:]))
    assert all(0 <= r.default_rate <= 1 for r in rows)


def test_calibration_deciles_cover_each_model(spark, sf01):
    got = scores.score_calibration_by_decile(spark, sf01).collect()
    per_model = {}
    for r in got:
        assert 1 <= r.decile <= 10
        per_model[r.model_name] = per_model.get(r.model_name, 0) + r.n
    counts = {r.model_name: r["count"] for r in scores.labelled(spark, sf01).groupBy("model_name").count().collect()}
    assert per_model == counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_within_tolerance_of_exact(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {r.model_name: r for r in scores.roc_auc(spark, data_dir).collect()}
    for r in scores.roc_auc_binned(spark, data_dir).collect():
        assert (r.n_pos, r.n_neg) == (exact[r.model_name].n_pos, exact[r.model_name].n_neg)
        assert abs(r.auc_approx - exact[r.model_name].auc) < 0.005


def _rank_ok(sorted_vals, value, p, slack):
    """Some 1-based rank of ``value`` among ``sorted_vals`` lies within ``slack`` of ``p * n``.

    The slack is at least one rank: below 100 rows no whole rank need lie
    within 0.01 * n of p * n (17 rows, p = 0.25 gives 4.25 +/- 0.17).
    """
    slack = max(1.0, slack)
    lo = sum(1 for v in sorted_vals if v < value) + 1
    hi = sum(1 for v in sorted_vals if v <= value)
    target = p * len(sorted_vals)
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approximate_quantiles_within_stated_rank_error(spark, sf01):
    rows = prepared(spark, sf01).select("age_group", "limit_bal").collect()
    by_band = {}
    for r in rows:
        if r.age_group is not None:
            by_band.setdefault(r.age_group, []).append(r.limit_bal)
    for q in reports.approx_limit_quartiles_by_age(spark, sf01).collect():
        vals = sorted(by_band[q.age_group])
        assert q.n == len(vals) and q.q1 <= q.median <= q.q3
        for p, v in [(0.25, q.q1), (0.5, q.median), (0.75, q.q3)]:
            assert _rank_ok(vals, v, p, 0.01 * len(vals))
    limits = sorted(r.limit_bal for r in rows)
    cuts = sorted(reports.approx_limit_deciles(spark, sf01).collect(), key=lambda r: r.decile)
    assert [r.decile for r in cuts] == list(range(1, 10))
    assert all(a.cut <= b.cut for a, b in zip(cuts, cuts[1:]))
    for r in cuts:
        assert _rank_ok(limits, r.cut, r.decile / 10, 0.01 * len(limits))


def test_approximate_distinct_accounts_within_five_percent(spark, sf01):
    from riskloom.plans import feed
    from riskloom.functions import utc_month

    exact = {
        r.month: (r.n_rows, r.n_acc)
        for r in feed.updates(spark, sf01)
        .groupBy(utc_month("event_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("account_id").alias("n_acc"))
        .collect()
    }
    got = feed.approx_distinct_updated_accounts(spark, sf01).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        assert r.n_rows == exact[r.month][0]
        assert abs(r.estimated_accounts - exact[r.month][1]) <= 0.05 * exact[r.month][1]
