"""Descriptive reports over prepared accounts: shares, distributions, rates, monthly history.

Each query takes ``(spark, data_dir)``; the ``*_of`` functions take a prepared
accounts DataFrame so the batch job can run them on its own loaded rows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import decode_labels
from riskloom.operators.aggregates import (
    approx_quantiles,
    approx_quantiles_by_group,
    box_outliers,
    box_summary,
    group_count,
    group_rate,
    group_share,
    group_sum,
)
from riskloom.operators.correlation import correlations
from riskloom.operators.reshape import melt, order_categories, unpivot_groups
from riskloom.operators.stats import chi_square_independence
from riskloom.plans.accounts import prepared
from riskloom.workspace import run_dir

#: Columns whose correlations are reported: every account field and total, and the default flag.
CORRELATED = [*S.COLUMNS[1:-1], "total_bill", "total_pay", S.LABEL]


def _banded(df: DataFrame) -> DataFrame:
    return df.where(F.col("age_group").isNotNull())


# --- share reports ---------------------------------------------------------------


def sex_ratio_of(acc: DataFrame) -> DataFrame:
    """Share per sex code, then labelled: 1 is 'male', every other code 'female'.

    Labelling follows grouping, so each stray code keeps its own 'female' row.
    """
    shares = group_share(acc, "sex")
    label = decode_labels("sex", S.SEX_LABELS, S.SEX_DEFAULT_LABEL)
    return shares.select(label.alias("sex"), "count", "ratio")


def default_ratio_of(acc: DataFrame) -> DataFrame:
    """Share of defaulting and non-defaulting rows."""
    return group_share(acc, S.LABEL).select(S.LABEL, "count", "ratio")


def marriage_ratio_of(acc: DataFrame) -> DataFrame:
    """Share per marital-status code, not decoded."""
    return group_share(acc, "marriage").select("marriage", "count", "ratio")


def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sex_ratio_of(prepared(spark, data_dir))


def default_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_ratio_of(prepared(spark, data_dir))


def marriage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return marriage_ratio_of(prepared(spark, data_dir))


def accounts_per_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows per education code."""
    return group_count(prepared(spark, data_dir), "education")


# --- age-band distributions ----------------------------------------------------------


def credit_limit_by_age_of(acc: DataFrame) -> DataFrame:
    """Box-plot statistics of the credit limit per age band."""
    return box_summary(_banded(acc), "age_group", "limit_bal")


def credit_limit_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_limit_by_age_of(prepared(spark, data_dir))


def limit_outliers_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose credit limit lies strictly outside their band's fences."""
    acc = _banded(prepared(spark, data_dir))
    return box_outliers(acc, "age_group", "limit_bal", cols=["id", "age_group", "limit_bal"])


def bill_vs_payment_by_age_of(acc: DataFrame) -> DataFrame:
    """Summed bills and payments per band, long form, with the band's place in band order.

    Both sums come from one aggregate (one scan, one shuffle); the band list
    that creates the labels also orders them, so the top band keeps its place.
    """
    sums = group_sum(_banded(acc), "age_group", ["total_bill", "total_pay"])
    long = melt(sums, ["age_group"], ["total_bill", "total_pay"], "type", "amount")
    return order_categories(long, "age_group", S.AGE_LABELS).select("age_group", "position", "type", "amount")


def bill_vs_payment_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_vs_payment_by_age_of(prepared(spark, data_dir))


def bill_pay_by_age_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and paid sums per band side by side, from one aggregate over the banded rows."""
    return group_sum(_banded(prepared(spark, data_dir)), "age_group", ["total_bill", "total_pay"])


def approx_limit_quartiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate credit-limit quartiles per band, rank error at most n / 10,000."""
    acc = _banded(prepared(spark, data_dir))
    return approx_quantiles_by_group(acc, "age_group", "limit_bal", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def approx_limit_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points of the credit limit over all prepared rows."""
    q = approx_quantiles(prepared(spark, data_dir), "limit_bal", [d / 10 for d in range(1, 10)])
    return q.select(F.col("i").alias("decile"), "cut")


# --- default rates ---------------------------------------------------------------


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per band, the NULL band included."""
    return group_rate(prepared(spark, data_dir), "age_group", S.LABEL)


def default_rate_by_repayment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per September repayment status."""
    return group_rate(prepared(spark, data_dir), "pay_sep", S.LABEL)


def default_rate_by_education_marriage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per (education, marriage) pair, codes not decoded."""
    return group_rate(prepared(spark, data_dir), ["education", "marriage"], S.LABEL)


def chi_square_feature_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of sex, education, marriage, September status and age band from default."""
    acc = prepared(spark, data_dir)
    return chi_square_independence(acc, ["sex", "education", "marriage", "pay_sep", "age_group"], S.LABEL)


# --- monthly history ---------------------------------------------------------------

_MONTH_GROUPS = {
    m: {"pay_status": f"pay_{m}", "bill_amt": f"bill_amt_{m}", "pay_amt": f"pay_amt_{m}"} for m in S.MONTHS
}


def monthly_history_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prepared row and month: status, bill and payment of that month."""
    acc = prepared(spark, data_dir)
    return unpivot_groups(acc, ["id"], _MONTH_GROUPS, "month", "month_index")


def bill_pay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement month: rows, summed bills and payments, and the share of rows late.

    One aggregate over the wide rows gives all six months; the one-row result
    is then turned into six rows.
    """
    acc = prepared(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in S.MONTHS:
        aggs += [
            F.sum(f"bill_amt_{m}").alias(f"b_{m}"),
            F.sum(f"pay_amt_{m}").alias(f"p_{m}"),
            F.count_if(F.col(f"pay_{m}") > 0).alias(f"l_{m}"),
        ]
    months = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                F.lit(i).alias("month_index"),
                F.col(f"b_{m}").alias("total_bill"),
                F.col(f"p_{m}").alias("total_pay"),
                F.col(f"l_{m}").alias("n_late"),
            )
            for i, m in enumerate(S.MONTHS, start=1)
        ]
    )
    return (
        acc.agg(*aggs)
        .where(F.col("n_rows") > 0)
        .select("n_rows", F.inline(months))
        .select(
            "month",
            "month_index",
            "n_rows",
            "total_bill",
            "total_pay",
            "n_late",
            (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        )
    )


def default_rate_by_limit_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per credit-limit decile group of prepared rows.

    The nine approximate decile cuts of ``limit_bal`` are one aggregate; a
    row's group is 1 plus the number of cuts strictly below its limit, so tied
    limits always share a group and some groups may be empty.
    """
    acc = prepared(spark, data_dir)
    cuts = acc.agg(F.percentile_approx("limit_bal", [d / 10 for d in range(1, 10)], 10000)).scalar()
    group = (F.size(F.filter("_cuts", lambda c: c < F.col("limit_bal"))) + 1).cast("int")
    return (
        acc.withColumn("_cuts", cuts)
        .withColumn("decile", group)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(S.LABEL) == 1).alias("defaults"),
            F.min("limit_bal").alias("min_limit_bal"),
            F.max("limit_bal").alias("max_limit_bal"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("n"))
    )


def repayment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prepared rows move between repayment statuses from each month to the next.

    The five moves of a row are counted in one aggregate; shares are taken over
    the grouped table, which has one row per month and pair of status codes.
    """
    moves = F.array(
        *[
            F.struct(
                F.lit(month).alias("from_month"),
                F.col(f"pay_{month}").alias("from_status"),
                F.col(f"pay_{after}").alias("to_status"),
            )
            for month, after in pairwise(reversed(S.MONTHS))
        ]
    )
    stacked = prepared(spark, data_dir).select(F.inline(moves))
    counts = stacked.groupBy("from_month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    started = F.sum("n").over(Window.partitionBy("from_month", "from_status"))
    return counts.withColumn("share", F.col("n") / started)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and rank correlation of every pair of account features and the default flag."""
    return correlations(prepared(spark, data_dir), CORRELATED, run_dir(spark, "feature_correlation"))
