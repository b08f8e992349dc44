"""Pairwise comparison of rankings of the same units, with the significance of the difference in AUC.

A unit's placement is the share of the opposite class that it is ranked
rightly against, ties half. The AUC is the mean placement of either class, and
the spread of the placements' differences gives the standard error of a
difference between two AUCs on the same units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.curves import running_counts
from riskloom.operators.lookup import is_frequent, lookup
from riskloom.workspace import write_table


def ranking_pairs(scores: DataFrame, ranking: str, unit: str, label: str, score: str) -> DataFrame:
    """``model_a, model_b, label, score_a, score_b``: one row per pair of rankings and unit that both have scored."""
    entry = F.struct(F.col(ranking).alias("name"), F.col(score).cast("double").alias("score"))
    units = scores.where(F.col(label).isin(0, 1)).groupBy(unit, F.col(label).alias("label")).agg(F.array_sort(F.collect_list(entry)).alias("e"))

    def with_later(a: Column, i: Column) -> Column:
        pair = lambda b: F.struct(a["name"].alias("model_a"), b["name"].alias("model_b"), a["score"].alias("score_a"), b["score"].alias("score_b"))
        return F.transform(F.slice("e", i + 2, F.size("e")), pair)

    return units.select("label", F.inline(F.flatten(F.transform("e", with_later)))).select("model_a", "model_b", "label", "score_a", "score_b")


def compare_rankings(scores: DataFrame, folder: str, ranking: str = "model_name", unit: str = "account_id", label: str = "label", score: str = "score") -> DataFrame:
    """Per pair of rankings: ``n, n_pos, n_neg, auc_a, auc_b, std_error, z`` over the units that both have scored.

    Placements are kept as whole numbers (twice the units ranked rightly
    against), so a constant difference has no spread at all. They are worked out
    per distinct score in ordered ranges and looked up by the rows; scores that
    many units share are broadcast. Tables used more than once go to ``folder``.
    """
    pair = ["model_a", "model_b"]
    rows = write_table(ranking_pairs(scores, ranking, unit, label, score), f"{folder}/pairs")
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])
    counts, _ = running_counts(rows.select(*pair, "label", F.inline(sides)), "label", "score", [*pair, "side"])
    places = counts.select(
        *pair,
        "side",
        "threshold",
        (2 * (F.col("n_neg") - F.col("fp")) + F.col("neg")).alias("neg_below"),
        (2 * F.col("tp") - F.col("pos")).alias("pos_above"),
        is_frequent(F.col("pos") + F.col("neg"), F.col("n_pos") + F.col("n_neg")).alias("frequent"),
    )
    places = write_table(places, f"{folder}/placements")
    for side in "ab":
        of_side = places.where(F.col("side") == side).withColumnRenamed("threshold", f"score_{side}").drop("side")
        found = lookup(rows, of_side, [*pair, f"score_{side}"], "frequent")
        rows = found.withColumn(f"place_{side}", F.when(F.col("label") == 1, F.col("neg_below")).otherwise(F.col("pos_above"))).drop("neg_below", "pos_above")

    positive = F.col("label") == 1
    gap = (F.col("place_a") - F.col("place_b")).cast("double")
    agg = rows.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(positive).alias("n_pos"),
        F.count_if(~positive).alias("n_neg"),
        *[F.sum(F.when(positive, F.col(f"place_{s}").cast("decimal(38,0)"))).alias(f"sum_{s}") for s in "ab"],
        F.var_samp(F.when(positive, gap)).alias("spread_pos"),
        F.var_samp(F.when(~positive, gap)).alias("spread_neg"),
    )
    n_pos, n_neg = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    auc = {f"auc_{s}": F.try_divide(F.col(f"sum_{s}").cast("double"), 2 * n_pos * n_neg) for s in "ab"}
    error = F.sqrt(F.try_divide("spread_pos", 4 * n_neg * n_neg * n_pos) + F.try_divide("spread_neg", 4 * n_pos * n_pos * n_neg))
    out = agg.withColumns({**auc, "std_error": error}).withColumn("z", F.try_divide(F.col("auc_a") - F.col("auc_b"), F.col("std_error")))
    return out.select(*pair, "n", "n_pos", "n_neg", "auc_a", "auc_b", "std_error", "z")
