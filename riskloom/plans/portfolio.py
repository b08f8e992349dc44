"""Reports on how the account portfolio develops, from the change feed.

Events are ordered by ``(event_time, change_id)`` per account. One account may
own a large share of the feed: its events are walked in time buckets, or
reduced to one row per account and month before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import utc_date, utc_month
from riskloom.operators.changes import count_before, distinct_events, previous_in_order, time_bucketed
from riskloom.plans.accounts import raw_accounts
from riskloom.plans.feed import updates


def _order() -> Column:
    return F.struct("event_time", "change_id")


def late_payment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of late events of an account, with its start, end and worst status.

    The events that are not late number the runs: a run and the event that ends
    it have equally many of them before. Events of unknown status are left out.
    """
    events = distinct_events(updates(spark, data_dir).select("change_id", "account_id", "op", "event_time", "pay_0"))
    events = events.where("op = 'D' or pay_0 is not null").withColumn("on_time", (F.col("op") == "D") | (F.col("pay_0") <= 0))
    numbered = count_before(events, "account_id", "event_time", "change_id", "on_time", "run")
    late = lambda value: F.when(~F.col("on_time"), value)
    runs = numbered.groupBy("account_id", "run").agg(
        F.min(late(_order())).alias("first"),
        F.min(F.when(F.col("on_time"), F.col("event_time"))).alias("ended_at"),
        F.count(late(F.lit(1))).alias("n_events"),
        F.max(late(F.col("pay_0"))).alias("worst_status"),
    )
    return runs.where("n_events > 0").select(
        "account_id", F.col("first.change_id").alias("first_change_id"), F.col("first.event_time").alias("started_at"), "ended_at", "n_events", "worst_status"
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that contradict the account's state before them, or that only their id puts in order.

    Accounts of the export enter the walk as opened before all events, so no
    join is needed to know what an account's first event meets.
    """
    events = distinct_events(updates(spark, data_dir).select("change_id", "account_id", "op", "event_time"))
    exported = raw_accounts(spark, data_dir).select("id").distinct()
    opened = exported.select(F.lit(None).cast("bigint"), "id", F.lit("I"), F.timestamp_seconds(F.lit(-10_000_000_000)))
    rows = time_bucketed(events.union(opened), "account_id", "event_time")
    rows = rows.withColumn("n_same", F.count(F.lit(1)).over(Window.partitionBy("account_id", "_tb", "event_time")))
    walked = previous_in_order(rows, "account_id", "event_time", "change_id", "op").where("change_id is not null")
    is_open = F.coalesce(F.col("previous") != "D", F.lit(False))
    problems = F.array(
        F.when((F.col("op") == "I") & is_open, "insert_existing"),
        F.when((F.col("op") == "U") & ~is_open, "update_missing"),
        F.when((F.col("op") == "D") & ~is_open, "delete_missing"),
        F.when(F.col("n_same") > 1, "same_time"),
    )
    return walked.select("change_id", "account_id", "op", "event_time", F.explode(F.array_compact(problems)).alias("problem"))


def monthly_portfolio_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open accounts and their limits at the start and end of every month, and what changed them in between.

    Each account's last event of a month is its state at the month's end; the
    state before comes from its previous month with events, or from the export.
    """
    limit = lambda c: F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    feed = updates(spark, data_dir).select("change_id", "account_id", "op", "event_time", "limit_bal")
    state = F.struct((F.col("op") != "D").alias("open"), limit("limit_bal").alias("limit"))
    ends = feed.groupBy("account_id", utc_month("event_time").alias("month")).agg(F.max_by(state, _order()).alias("now"))
    exported = raw_accounts(spark, data_dir).groupBy("id").agg(F.max(limit("limit_bal")).alias("limit"))
    start = exported.select("id", F.lit("").alias("month"), F.struct(F.lit(True).alias("open"), "limit").alias("now"))  # before all months
    states = ends.union(start).withColumn("was", F.lag("now").over(Window.partitionBy("account_id").orderBy("month")))
    is_open, was_open = F.col("now.open"), F.coalesce("was.open", F.lit(False))
    moved = states.groupBy("month").agg(
        F.count_if(is_open & ~was_open).alias("accounts_opened"),
        F.count_if(~is_open & was_open).alias("accounts_closed"),
        F.sum(F.when(is_open & ~was_open, F.col("now.limit"))).alias("limit_opened"),
        F.sum(F.when(~is_open & was_open, F.col("was.limit"))).alias("limit_closed"),
        F.sum(F.when(is_open & was_open, F.col("now.limit") - F.col("was.limit"))).alias("limit_changed"),
    )
    span = feed.agg(F.min(utc_date("event_time")).alias("a"), F.max(utc_date("event_time")).alias("b"))
    months = span.select(F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month"))).alias("day"))
    months = months.select(F.date_format("day", "yyyy-MM").alias("month")).union(spark.range(1).select(F.lit("")))
    filled = months.join(moved, "month", "left").fillna(0)
    so_far = Window.orderBy("month")  # one row per month
    total = lambda gain: F.sum(gain).over(so_far)
    accounts, limits = F.col("accounts_opened") - F.col("accounts_closed"), F.col("limit_opened") - F.col("limit_closed") + F.col("limit_changed")
    summed = filled.withColumns({"accounts_end": total(accounts), "limit_end": total(limits)})
    summed = summed.withColumns({"accounts_start": F.col("accounts_end") - accounts, "limit_start": F.col("limit_end") - limits})
    return summed.where("month <> ''").select(
        "month", "accounts_start", "accounts_opened", "accounts_closed", "accounts_end", "limit_start", "limit_opened", "limit_closed", "limit_changed", "limit_end"
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the accounts opened in each month, the share that had defaulted by each later month.

    An account defaults in the first month that has a default flag at or after
    its opening; per month, the latest such event is enough to tell.
    """
    feed = updates(spark, data_dir).select("change_id", "account_id", "op", "event_time", F.col(S.RAW_LABEL).alias("flag"))
    by_month = feed.groupBy("account_id", _month_number(utc_date("event_time")).alias("month")).agg(
        F.min(F.when(F.col("op") == "I", _order())).alias("opened"), F.max(F.when(F.col("flag") == 1, _order())).alias("flagged")
    )
    accounts = by_month.groupBy("account_id").agg(F.min("opened").alias("opened"), F.collect_list(F.struct("month", "flagged")).alias("months")).where("opened is not null")
    after = F.filter("months", lambda m: m.flagged >= F.col("opened"))
    cohort = _month_number(utc_date("opened.event_time"))
    accounts = accounts.select(cohort.alias("cohort"), (F.array_min(after).month - cohort).alias("since"))
    counts = accounts.groupBy("cohort", "since").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort").agg(F.sum("n").alias("n_accounts"), F.collect_list(F.struct("since", "n")).alias("defaults"))
    latest = feed.agg(F.max(_month_number(utc_date("event_time")))).scalar()
    curves = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), latest - F.col("cohort"))))
    defaulted = F.aggregate(F.filter("defaults", lambda d: d.since <= F.col("months_since")), F.lit(0).cast("bigint"), lambda total, d: total + d.n)
    return curves.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        "months_since",
        "n_accounts",
        defaulted.alias("n_defaulted"),
        (defaulted / F.col("n_accounts")).alias("default_rate"),
    )
