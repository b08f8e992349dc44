"""Batch queries over the account change feed.

The feed holds full snapshots after each change (``I`` insert, ``U`` update,
``D`` delete), with redelivered copies and late, out-of-order arrivals.
Events are ordered by ``(event_time, change_id)``; ``ingest_time`` never
decides which version wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import seconds_between, utc_date, utc_month
from riskloom.operators.aggregates import approx_distinct_by_group, group_rate
from riskloom.operators.changes import apply_changes, change_history, distinct_events, state_as_of
from riskloom.operators.curves import running_counts
from riskloom.operators.ranking import top_k
from riskloom.operators.reshape import melt
from riskloom.plans.accounts import prepare_accounts, prepared, raw_accounts
from riskloom.sources.tables import read_table
from riskloom.workspace import write_output

# Accounts listed by the skew report.
BUSIEST_K = 20
# Point in event time of the as-of query.
AS_OF = dt.datetime(2005, 7, 1, tzinfo=dt.timezone.utc)
# A change arriving more than this long after its event time is late.
LATE_AFTER_SECONDS = 3600
# Model inputs and label whose drift is reported.
DRIFT_FEATURES = [*S.COLUMNS[1:-1], "total_bill", "total_pay", S.LABEL]


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_updates")


def _ts_literal(t: dt.datetime):
    micros = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def current_accounts_of(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The export after applying the feed: one row per live touched account, untouched rows as they were."""
    return apply_changes(base, feed, S.SNAPSHOT_COLUMNS, base_key="id", key="account_id")


def current_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared accounts of the current state after the feed, as a lazy plan."""
    cur = current_accounts_of(raw_accounts(spark, data_dir), updates(spark, data_dir))
    return prepare_accounts(cur.select("account_id", *S.SNAPSHOT_COLUMNS))


# --- queries -------------------------------------------------------------------


def dedup_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_events(updates(spark, data_dir))


def accounts_apply_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the current account table after the feed, and return it.

    The merge is a pure function of its inputs, so a rerun writes the same table.
    """
    cur = current_accounts_of(raw_accounts(spark, data_dir), updates(spark, data_dir))
    return write_output(spark, cur, out, "accounts_apply_updates", "current_accounts")


def current_prepared_accounts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Prepared accounts built from the current state after the feed; written, then returned."""
    current = current_prepared(spark, data_dir)
    return write_output(spark, current, out, "current_prepared_accounts", "current_prepared_accounts")


def account_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every account version; only the columns it reports are shuffled."""
    needed = ["change_id", "account_id", "op", "event_time", "limit_bal", S.RAW_LABEL]
    return change_history(updates(spark, data_dir).select(*needed)).select(
        "account_id",
        "change_id",
        "op",
        "valid_from",
        "valid_to",
        "is_current",
        "limit_bal",
        F.col(S.RAW_LABEL).alias("def_pay"),
    )


def accounts_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    state = state_as_of(updates(spark, data_dir), _ts_literal(as_of), ["limit_bal", "pay_0", S.RAW_LABEL])
    return state.select(
        "account_id", "change_id", "event_time", "limit_bal", "pay_0", F.col(S.RAW_LABEL).alias("def_pay")
    )


def late_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date: distinct events, events over an hour late, and the worst delay in seconds.

    Copies of an event are identical, so deduplicating the three columns it
    needs gives the same events as whole rows, with a far narrower shuffle.
    """
    events = distinct_events(updates(spark, data_dir).select("change_id", "event_time", "ingest_time"))
    lag_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(lag_us > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        F.max(seconds_between("event_time", "ingest_time")).alias("max_lag_seconds"),
    )


def busiest_accounts_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts with the most distinct change events, with their share of all events."""
    events = distinct_events(updates(spark, data_dir).select("change_id", "account_id"))
    per_account = events.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_changes"))
    total = per_account.agg(F.sum("n_changes")).scalar()
    order = [F.desc("n_changes"), F.asc("account_id")]
    top = top_k(per_account, order, BUSIEST_K)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "account_id", "n_changes", (F.col("n_changes") / total).alias("share")
    )


def approx_distinct_updated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: exact rows and a HyperLogLog++ estimate (1% relative error) of distinct accounts."""
    feed = updates(spark, data_dir).select("account_id", "event_time")
    est = approx_distinct_by_group(feed.withColumn("month", utc_month("event_time")), "month", "account_id", 0.01)
    return est.withColumnRenamed("estimated_distinct", "estimated_accounts")


def current_default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per age band of the current accounts after the feed, the NULL band included.

    The same report as over the export, run on live data: the feed is merged
    into the export, the result is cleaned and banded, and rates are counted
    in one aggregate.
    """
    return group_rate(current_prepared(spark, data_dir), "age_group", S.LABEL)


def account_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the current accounts have moved from the export: means and Kolmogorov-Smirnov distance.

    Rows of both sides are counted per distinct value first, then totalled in
    ordered ranges, so no feature is sorted in one task. A side without rows has
    a count of 0 and no mean; the distance is NULL then.
    """
    columns = [F.col(c).cast("double").alias(c) for c in DRIFT_FEATURES]
    before = prepared(spark, data_dir).select(F.lit(0).alias("now"), *columns)
    now = current_prepared(spark, data_dir).select(F.lit(1).alias("now"), *columns)
    values = melt(before.union(now), ["now"], DRIFT_FEATURES, "feature", "value")
    counts, _ = running_counts(values, "now", "value", ["feature"])
    gap = F.abs(F.try_divide("tp", "n_pos") - F.try_divide("fp", "n_neg"))
    drift = counts.groupBy("feature").agg(
        F.sum("neg").alias("n_before"),
        F.sum("pos").alias("n_now"),
        F.try_divide(F.sum(F.col("threshold") * F.col("neg")), F.sum("neg")).alias("mean_before"),
        F.try_divide(F.sum(F.col("threshold") * F.col("pos")), F.sum("pos")).alias("mean_now"),
        F.max(gap).alias("ks"),
    )
    features = spark.createDataFrame([(c,) for c in DRIFT_FEATURES], "feature string")
    return features.join(drift, "feature", "left").fillna(0, ["n_before", "n_now"])
