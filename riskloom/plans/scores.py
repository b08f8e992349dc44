"""Evaluation of external model scores against observed defaults.

The current score per (account, model) is the latest scoring run; an account's
label is its default flag, if all of its export rows that carry one agree.
Every curve and metric is computed per model on those labelled scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import curves
from riskloom.operators.aggregates import box_summary
from riskloom.operators.comparison import compare_rankings
from riskloom.operators.ranking import latest_per_key, top_k_per_group
from riskloom.operators.reshape import melt
from riskloom.plans.accounts import with_age_group
from riskloom.sources.tables import read_table
from riskloom.workspace import run_dir

GROUP = ["model_name"]
# Top rows per model kept for review.
TOP_K = 100
# Attributes whose client groups the fairness report compares, and the score above which a client is flagged.
GROUPED_BY = ["sex", "marriage", "age_group"]
FLAGGED_ABOVE = 0.5


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest run per (account, model), ties by larger score id; failed (NULL/NaN) latest runs dropped."""
    latest = latest_per_key(
        scores,
        ["account_id", "model_name"],
        ["scored_at", "score_id"],
        ["model_version", "score", "scored_at"],
    )
    return latest.where(F.col("score").isNotNull() & ~F.isnan("score"))


def account_labels(accounts: DataFrame, key: str = "id", flag: str = S.RAW_LABEL) -> DataFrame:
    """``(account_id, label)`` for accounts whose non-null flags all agree."""
    return (
        accounts.groupBy(key)
        .agg(F.min(flag).alias("_lo"), F.max(flag).alias("_hi"))
        .where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
        .select(F.col(key).alias("account_id"), F.col("_lo").alias("label"))
    )


def label_scores(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Current scores of labelled accounts: ``model_name, account_id, score, label``."""
    return current.join(labels, "account_id").select("model_name", "account_id", "score", "label")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_scores(current_scores(_scores(spark, data_dir)), account_labels(read_table(spark, data_dir, "card_accounts")))


# --- queries -------------------------------------------------------------------


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_scores(_scores(spark, data_dir)).select(
        "account_id", "model_name", "model_version", "score", "scored_at"
    )


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir)


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(labelled(spark, data_dir), "label", "score", GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_curve(labelled(spark, data_dir), "label", "score", GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_curve(labelled(spark, data_dir), "label", "score", GROUP, drop_intermediate=True)


def roc_curve_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_curve(labelled(spark, data_dir), "label", "score", GROUP, drop_intermediate=False)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_auc(labelled(spark, data_dir), "label", "score", GROUP)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_auc_binned(labelled(spark, data_dir), "label", "score", GROUP, bins=1000)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.confusion_matrix(labelled(spark, data_dir), "label", "score", GROUP)


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.accuracy(labelled(spark, data_dir), "label", "score", GROUP)


def model_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, class balance, exact AUC, accuracy and confusion counts per model, one row each."""
    rows = labelled(spark, data_dir)
    auc = curves.roc_auc(rows, "label", "score", GROUP)
    cm = curves.confusion_summary(rows, "label", "score", GROUP)
    return auc.join(cm, GROUP).select(
        "model_name", "n", "n_pos", "n_neg", "auc", "accuracy", "tn", "fp", "fn", "tp"
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of two models ranks the accounts that both have scored better, and whether the difference is more than chance."""
    return compare_rankings(labelled(spark, data_dir), run_dir(spark, "paired_model_comparison"))


def score_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(labelled(spark, data_dir), ["model_name", "label"], "score")


def top_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest current scores per model, ties by account id, ranked 1 to 100."""
    current = current_scores(_scores(spark, data_dir))
    top = top_k_per_group(current, GROUP, [F.desc("score"), F.asc("account_id")], TOP_K)
    return top.select("model_name", F.col("rank").cast("int").alias("rank"), "account_id", "score")


def score_calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and score decile: rows, mean score and observed default rate.

    Decile cuts come from one ``percentile_approx`` per model (a table with one
    row per model, broadcast to the scores); a score's decile is 1 plus the number of cuts below it.
    A calibrated model has mean scores close to the observed rates.
    """
    rows = labelled(spark, data_dir)
    cuts = rows.groupBy("model_name").agg(
        F.percentile_approx("score", [d / 10 for d in range(1, 10)], 10000).alias("_cuts")
    )
    decile = (F.size(F.filter("_cuts", lambda c: c < F.col("score"))) + 1).cast("int")
    return (
        rows.join(F.broadcast(cuts), "model_name")
        .withColumn("decile", decile)
        .groupBy("model_name", "decile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("label").cast("double")).alias("observed_rate"),
        )
    )


def client_groups(accounts: DataFrame) -> DataFrame:
    """``account_id`` and, as text, the value of each attribute that the account's rows agree on (NULL if they do not)."""
    rows = with_age_group(accounts.select("id", "sex", "marriage", "age"))
    ends = [f(F.col(c).cast("string")).alias(f"_{f.__name__}_{c}") for c in GROUPED_BY for f in (F.min, F.max)]
    agreed = [F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.col(f"_min_{c}")).alias(c) for c in GROUPED_BY]
    return rows.groupBy(F.col("id").alias("account_id")).agg(*ends).select("account_id", *agreed)


def fair_lending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and client group, how often clients are flagged, how often wrongly, and how well they are ranked.

    Large gaps between the groups of one attribute show that a model treats
    them unequally. Rates over a label that a group lacks are NULL.
    """
    groups = client_groups(read_table(spark, data_dir, "card_accounts"))
    rows = melt(labelled(spark, data_dir).join(groups, "account_id"), ["model_name", "score", "label"], GROUPED_BY, "attribute", "client_group")
    rows = rows.where("client_group is not null")
    keys = [*GROUP, "attribute", "client_group"]
    flagged = (F.col("score") > FLAGGED_ABOVE).cast("double")
    rates = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("label").cast("double")).alias("default_rate"),
        F.avg("score").alias("mean_score"),
        F.avg(flagged).alias("flagged_rate"),
        F.avg(F.when(F.col("label") == 0, flagged)).alias("false_positive_rate"),
        F.avg(F.when(F.col("label") == 1, 1 - flagged)).alias("false_negative_rate"),
    )
    return rates.join(curves.roc_auc(rows, "label", "score", keys).select(*keys, "auc"), keys)
