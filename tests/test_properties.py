"""Properties over generated inputs, and the shape of the physical plans that matter at scale."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import bin_right_closed
from riskloom.operators import aggregates, curves, reshape
from riskloom.plans import reports, scores
from riskloom.plans.accounts import prepared

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 1000)), min_size=1, max_size=60))
def test_age_bands_never_overlap(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r.g for r in df.select(bin_right_closed("age", S.AGE_EDGES, S.AGE_LABELS).alias("g")).collect()]
    for a, g in zip(ages, got):
        if a is None or a <= 0:
            assert g is None
        else:
            hits = [lab for lo, hi, lab in zip(S.AGE_EDGES, S.AGE_EDGES[1:], S.AGE_LABELS) if lo < a <= hi]
            assert [g] == hits


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=80))
def test_share_counts_sum_to_rows(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = aggregates.group_share(df, "k").collect()
    assert sum(r["count"] for r in rows) == len(keys)
    assert abs(sum(r.ratio for r in rows) - 100.0) <= 0.005 * len(rows) + 1e-9


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9, 0.33]), st.integers(0, 1)), min_size=2, max_size=80),
    st.integers(1, 6),
)
def test_roc_monotone_and_counts_stable_under_repartition(spark, rows, parts):
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "model_name string, score double, label bigint")
    a = sorted(tuple(r) for r in curves.threshold_counts(df, group=["model_name"], buckets=3).collect())
    b = sorted(tuple(r) for r in curves.threshold_counts(df.repartition(parts), group=["model_name"], buckets=5).collect())
    assert a == b
    roc = sorted(
        (r for r in curves.roc_curve(df, group=["model_name"], drop_intermediate=False).collect() if r.threshold is not None),
        key=lambda r: -r.threshold,
    )
    for x, y in zip(roc, roc[1:]):
        for f in ("fpr", "tpr"):
            if getattr(x, f) is not None:
                assert getattr(x, f) <= getattr(y, f)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(-1e6, 1e6), st.floats(-1e6, 1e6)), min_size=1, max_size=40))
def test_melt_preserves_sums(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, x double, y double")
    long = reshape.melt(df, ["k"], ["x", "y"])
    got = long.groupBy("type").agg(F.sum("amount").alias("s")).collect()
    want = {"x": sum(r[1] for r in rows), "y": sum(r[2] for r in rows)}
    for r in got:
        assert abs(r.s - want[r.type]) <= 1e-6 * max(1.0, abs(want[r.type]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_keep_hot_keys_cheap_and_stay_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    latest = _plan(scores.latest_model_scores(spark, d))
    assert "partial_max_by" in latest
    assert "WindowGroupLimit" in _plan(scores.top_scored_accounts(spark, d))
    for df in [reports.default_ratio(spark, d), reports.credit_limit_by_age(spark, d), scores.roc_curve(spark, d)]:
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    scan = _plan(prepared(spark, d).select("id"))
    pushed = scan[scan.index("PushedFilters: ["):].split("]", 1)[0]
    assert "IsNotNull(education)" in pushed and "Not(EqualTo(education,0))" in pushed
