"""Operators on small hand-built tables with edge rows."""

import datetime as dt
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions.special import chi2_sf_value
from riskloom.operators import aggregates, changes, modeling, projection, ranking, reshape, stats
from riskloom.plans import reports
from riskloom.plans.accounts import prepare_accounts


def _raw(spark, rows):
    """Export-shaped rows from (id, sex, education, marriage, age, limit_bal) and fixed other fields."""
    full = []
    for rid, sex, edu, mar, age, lim in rows:
        full.append(
            (rid, lim, sex, edu, mar, age, 0, 0, 0, 0, 0, 0)
            + tuple(float(100 * rid + m) for m in range(6))
            + tuple(float(10 * rid + m) for m in range(6))
            + (rid % 2,)
        )
    return spark.createDataFrame(full, S.RAW_SCHEMA)


# id, sex, education, marriage, age, limit_bal: the cleaning and banding edge rows.
EDGE_ROWS = [
    (1, 1, 1, 1, 20, 1000.0),
    (2, 2, 2, 2, 21, 1000.0),
    (3, 2, 5, 3, 30, 1000.0),
    (4, 3, 6, 1, 70, 1000.0),
    (5, 1, 1, 2, 71, 1000.0),
    (6, 1, 0, 1, 40, 1000.0),
    (7, 1, 1, 0, 40, 1000.0),
    (8, 1, None, 1, 40, 1000.0),
    (9, 2, 1, 1, None, 1000.0),
    (10, 2, 1, 1, 40, float("nan")),
    (11, 2, 1, 1, 0, 1000.0),
]


def test_cleaning_and_bands(spark):
    acc = prepare_accounts(_raw(spark, EDGE_ROWS))
    bands = {r.id: r.age_group for r in acc.collect()}
    assert bands == {1: "0-20", 2: "21-30", 3: "21-30", 4: "61-70", 5: "71+", 11: None}
    row = acc.where("id = 2").first()
    assert row.total_bill == sum(200.0 + m for m in range(6))
    assert row.total_pay == sum(20.0 + m for m in range(6))


def test_sex_ratio_keeps_one_female_row_per_stray_code(spark):
    acc = prepare_accounts(_raw(spark, EDGE_ROWS))
    got = sorted((r.sex, r["count"], r.ratio) for r in reports.sex_ratio_of(acc).collect())
    assert got == [("female", 1, 16.67), ("female", 3, 50.0), ("male", 2, 33.33)]


def test_bill_vs_payment_keeps_top_band_in_order(spark):
    acc = prepare_accounts(_raw(spark, EDGE_ROWS))
    rows = reports.bill_vs_payment_by_age_of(acc).collect()
    assert {(r.age_group, r.position) for r in rows} == {("0-20", 1), ("21-30", 2), ("61-70", 6), ("71+", 7)}
    assert len(rows) == 8


def test_empty_input_gives_no_share_rows(spark):
    acc = prepare_accounts(_raw(spark, EDGE_ROWS)).where("false")
    assert reports.default_ratio_of(acc).count() == 0


@pytest.mark.parametrize(
    "values,quartiles,whiskers,outliers",
    [
        (list(range(1, 10)) + [100], (3.25, 5.5, 7.75), (1, 9), 1),
        ([5], (5, 5, 5), (5, 5), 0),
        ([1, 2], (1.25, 1.5, 1.75), (1, 2), 0),
        ([0, 100, 100, 100], (75, 100, 100), (75, 100), 1),
    ],
)
def test_box_summary_examples(spark, values, quartiles, whiskers, outliers):
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("g", None), ("g", float("nan"))], "k string, v double")
    r = aggregates.box_summary(df, "k", "v").first()
    assert (r.q1, r.median, r.q3) == pytest.approx(quartiles)
    assert (r.whisker_low, r.whisker_high) == pytest.approx(whiskers)
    assert r.n_outliers == outliers and r.n == len(values)
    assert aggregates.box_outliers(df, "k", "v").count() == outliers


def test_frequency_index_ties_by_label(spark):
    df = spark.createDataFrame([(x,) for x in "zzzaabb"] + [(None,)], "g string")
    got = {r.g: r.idx for r in modeling.frequency_index(df, "g", "idx").collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0}
    applied = {r.g: r.idx for r in modeling.apply_index(df, "g", modeling.frequency_index(df, "g", "idx"), "idx").collect()}
    assert applied[None] is None and applied["b"] == 2.0


def test_rename_by_position_rejects_wrong_length_and_handles_dots(spark):
    df = spark.createDataFrame([(1, 2.0)], "`a.b` bigint, c double")
    with pytest.raises(ValueError):
        projection.rename_by_position(df, ["x"])
    assert projection.rename_by_position(df, ["x", "y"]).columns == ["x", "y"]
    assert projection.drop_missing(df).count() == 1
    assert projection.drop_by_position(df, 0).columns == ["c"]


def test_keyed_split_matches_md5_rule_and_ignores_layout(spark):
    ids = [1000000001, 1000000002, 999000017, 1234567890123, 5]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    a = {r.id: r.split for r in modeling.keyed_split(df, "id", 123, 8000).collect()}
    b = {r.id: r.split for r in modeling.keyed_split(df.repartition(3), "id", 123, 8000).collect()}
    assert a == b
    con = duckdb.connect()
    for i in ids:
        h = con.execute(f"SELECT ('0x' || substr(md5('123:{i}'), 1, 8))::BIGINT % 10000").fetchone()[0]
        assert a[i] == ("train" if h < 8000 else "test")


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    out = modeling.random_split(df, [0.8, 0.2], 123).collect()
    assert sorted(r.k for r in out) == list(range(2000))
    share = sum(r.split == "train" for r in out) / 2000
    assert abs(share - 0.8) < 3 * math.sqrt(0.16 / 2000)


def test_melt_and_unpivot_preserve_sums(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", None, 4.0)], "k string, x double, y double")
    long = reshape.melt(df, ["k"])
    assert long.count() == 4
    assert long.agg(F.sum("amount")).first()[0] == 7.0
    groups = {"one": {"v": "x"}, "two": {"v": "y"}}
    u = reshape.unpivot_groups(df, ["k"], groups, "part", "i").collect()
    assert sorted((r.k, r.part, r.i, r.v) for r in u) == [("a", "one", 1, 1.0), ("a", "two", 2, 2.0), ("b", "one", 1, None), ("b", "two", 2, 4.0)]


def test_latest_events_sort_shares_of_the_feed_and_not_what_a_task_reads(spark):
    rows = [(i, i % 7 if i % 3 else 1, dt.datetime(2024, 1, 1 + i % 5), float(i)) for i in range(300)]
    feed = spark.createDataFrame(rows + rows[:50], "change_id bigint, account_id bigint, event_time timestamp, amount double")
    latest = changes.latest_events(feed)
    best = {}
    for change, account, at, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        best[account] = (change, at, amount)
    assert {r.account_id: (r.change_id, r.event_time, r.amount) for r in latest.collect()} == best
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_latest_per_key_breaks_ties_by_larger_id(spark):
    t = dt.datetime(2005, 10, 1)
    df = spark.createDataFrame(
        [(1, "m", t, 10, 0.1), (1, "m", t, 11, 0.2), (1, "m", t - dt.timedelta(days=1), 99, 0.9), (2, "m", t, 5, None)],
        "account_id bigint, model_name string, scored_at timestamp, score_id bigint, score double",
    )
    got = {r.account_id: r.score for r in ranking.latest_per_key(df, ["account_id", "model_name"], ["scored_at", "score_id"]).collect()}
    assert got == {1: 0.2, 2: None}


def _event(cid, acc, op, minutes, limit):
    t = dt.datetime(2005, 5, 1) + dt.timedelta(minutes=minutes)
    return (cid, acc, op, t, t + dt.timedelta(hours=1)) + (limit,) + (None,) * 23


def test_apply_changes_orders_by_event_time_not_arrival(spark):
    base = spark.createDataFrame(
        [(1,) + (1.0,) + (None,) * 23, (1,) + (1.0,) + (None,) * 23, (2,) + (2.0,) + (None,) * 23, (3,) + (3.0,) + (None,) * 23],
        S.RAW_SCHEMA,
    )
    feed = spark.createDataFrame(
        [
            _event(10, 2, "U", 5, 20.0),
            _event(11, 2, "D", 10, None),
            _event(9, 2, "U", 1, 99.0),
            _event(12, 3, "U", 7, 30.0),
            _event(12, 3, "U", 7, 30.0),
            _event(13, 4, "I", 3, 40.0),
            _event(14, 4, "U", 3, 41.0),
        ],
        S.UPDATES_SCHEMA,
    )
    cur = changes.apply_changes(base, feed, S.SNAPSHOT_COLUMNS).collect()
    got = sorted((r.account_id, r.limit_bal, r.last_change_id) for r in cur)
    assert got == [(1, 1.0, None), (1, 1.0, None), (3, 30.0, 12), (4, 41.0, 14)]


def test_next_in_order_matches_plain_lead_on_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    cid = 0
    for acc, n in [(1, 400), (2, 3), (3, 1), (4, 25)]:
        for _ in range(n):
            cid += 1
            rows.append((cid, acc, dt.datetime(2005, 5, 1) + dt.timedelta(minutes=rnd.randint(0, 3000))))
    df = spark.createDataFrame(rows, "change_id bigint, account_id bigint, event_time timestamp")
    got = {r.change_id: r.next_time for r in changes.next_in_order(df, "account_id", "event_time", "change_id", bucket_seconds=600).collect()}
    want = {}
    for acc in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == acc), key=lambda r: (r[2], r[0]))
        for a, b in zip(mine, mine[1:] + [None]):
            want[a[0]] = b[2] if b else None
    assert got == want


def test_chi_square_matches_direct_formula(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([1, 2]), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "f1 string, f2 bigint, y bigint")
    got = {r.feature: r for r in stats.chi_square_independence(df, ["f1", "f2"], "y").collect()}
    for i, name in enumerate(["f1", "f2"]):
        vals = sorted({r[i] for r in rows})
        n = len(rows)
        stat = 0.0
        for v in vals:
            for y in (0, 1):
                o = sum(1 for r in rows if r[i] == v and r[2] == y)
                e = sum(1 for r in rows if r[i] == v) * sum(1 for r in rows if r[2] == y) / n
                stat += (o - e) ** 2 / e
        assert got[name].statistic == pytest.approx(stat, rel=1e-9)
        assert got[name].dof == len(vals) - 1


def test_chi2_tail_known_values():
    assert chi2_sf_value(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf_value(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf_value(0.0, 3) == 1.0
    assert chi2_sf_value(500.0, 10) < 1e-90
    assert chi2_sf_value(1.0, 0) is None


def test_string_indexer_agrees_with_frequency_index(spark):
    df = spark.createDataFrame([(x,) for x in "zzzaabbc"] + [(None,)], "g string")
    a = {r.g: r.idx for r in modeling.string_index(df, "g", "idx").collect()}
    b = {r.g: r.idx for r in modeling.apply_index(df, "g", modeling.frequency_index(df, "g", "idx"), "idx").collect()}
    assert a == b == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0, None: None}


def test_walks_over_events_equal_plain_loops(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 1, 2, 3]), dt.datetime(2005, 5, 1) + dt.timedelta(minutes=15 * draw.randrange(60)), i, draw.choice("IUD"), draw.random() < 0.4) for i in range(200)]
    events = spark.createDataFrame(rows, "account bigint, at timestamp, id bigint, op string, flag boolean")
    before, counts, wanted = {}, {}, {}
    for account, at, i, op, flag in sorted(rows):
        wanted[i] = (before.get(account), counts.get(account, 0))
        before[account], counts[account] = op, counts.get(account, 0) + flag
    for seconds in (900, 3600, 10**6):
        got = changes.previous_in_order(events, "account", "at", "id", "op", bucket_seconds=seconds)
        assert {r.id: r.previous for r in got.collect()} == {i: p for i, (p, _) in wanted.items()}
        got = changes.count_before(events, "account", "at", "id", "flag", bucket_seconds=seconds)
        assert {r.id: r.n_before for r in got.collect()} == {i: n for i, (_, n) in wanted.items()}
