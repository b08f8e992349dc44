"""Exact threshold curves, AUC and class metrics over scored rows.

All curves rest on one table: per group (for example a model) and distinct
score ``t``, the positives and negatives scoring exactly ``t`` and the running
totals ``tp`` and ``fp`` over scores ``>= t``.

A running total over all distinct scores of a group is a window without a
useful partition key: one task would sort every score. Here the distinct
scores are first cut into ``buckets`` ordered ranges per group (cut points
from ``percentile_approx``), running totals are taken within each range, and
each range's offset (the totals of all higher ranges) comes from a small
table with one row per group and range. That table also carries each range's
first row, so a lookahead can cross range borders. The result is exact and
does not depend on partitioning; only the work split depends on the cut points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_counts(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., threshold, pos, neg)`` per distinct score.

    Rows with a NULL or NaN score, or a label other than 0 and 1, are skipped.
    Map-side partial aggregation makes this cheap even for a group holding
    most rows.
    """
    y = F.col(label)
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & ~F.isnan(s) & y.isin(0, 1))
    return rows.groupBy(*group, s.alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def cuts_below(cuts: str, value: Column, n_cuts: int) -> Column:
    """Number of entries of the sorted array column ``cuts`` (length ``n_cuts``) below ``value``.

    The array is searched in two levels: the last cut of every block of about
    sqrt(n) cuts finds the block, then that block is scanned, so a row costs
    about 2*sqrt(n) comparisons instead of n.
    """
    step = math.isqrt(n_cuts - 1) + 1
    full = n_cuts // step
    block_ends = F.transform(F.sequence(F.lit(1), F.lit(full)), lambda i: F.element_at(cuts, i * step))
    k = F.size(F.filter(block_ends, lambda c: c < value))
    block = F.slice(cuts, k * step + 1, step)
    return k * step + F.size(F.filter(block, lambda c: c < value))


def _with_bucket(sc: DataFrame, group: list[str], buckets: int, accuracy: int) -> DataFrame:
    """Tag each distinct score with an ordered range id ``_k`` (higher id = higher scores).

    Groups are categories such as models, so the cuts (one row per group) are
    broadcast; a join on the group would send all scores of a model to one task.
    """
    if buckets <= 1:
        return sc.withColumn("_k", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = F.percentile_approx("threshold", probs, accuracy).alias("_b")
    if group:
        bounds = sc.groupBy(*group).agg(cuts)
        tagged = sc.join(F.broadcast(bounds), group)
    else:
        tagged = sc.withColumn("_b", sc.agg(cuts).scalar())
    k = cuts_below("_b", F.col("threshold"), len(probs))
    return tagged.withColumn("_k", k).drop("_b")


def running_counts(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    buckets: int = 64,
    accuracy: int = 10000,
) -> tuple[DataFrame, DataFrame]:
    """Per-score running totals and the per-range table they were built from.

    The first frame has ``group..., threshold, pos, neg, tp, fp, next_pos,
    next_neg, n_pos, n_neg, is_highest, is_lowest``, where ``next_*`` are the
    counts at the next lower score. The second has one row per group and range,
    with ``is_top`` marking the group's highest range.
    """
    group = list(group)
    tagged = _with_bucket(score_counts(df, label, score, group), group, buckets, accuracy)

    part = group + ["_k"]
    w = Window.partitionBy(*part).orderBy(F.desc("threshold"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = tagged.withColumns(
        {
            "_tp": F.sum("pos").over(run),
            "_fp": F.sum("neg").over(run),
            "_next_pos": F.lead("pos").over(w),
            "_next_neg": F.lead("neg").over(w),
        }
    )

    ranges = within.groupBy(*part).agg(
        F.sum("pos").alias("_bp"),
        F.sum("neg").alias("_bn"),
        F.max_by(F.struct("pos", "neg"), "threshold").alias("_first"),
        F.max("threshold").alias("_hi"),
        F.min("threshold").alias("_lo"),
    )
    wg = Window.partitionBy(*group).orderBy(F.desc("_k"))
    higher = wg.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    ranges = ranges.withColumns(
        {
            "_tp_off": F.coalesce(F.sum("_bp").over(higher), F.lit(0)),
            "_fp_off": F.coalesce(F.sum("_bn").over(higher), F.lit(0)),
            "_nb_pos": F.lead(F.col("_first")["pos"]).over(wg),
            "_nb_neg": F.lead(F.col("_first")["neg"]).over(wg),
            "n_pos": F.sum("_bp").over(whole),
            "n_neg": F.sum("_bn").over(whole),
            "_max": F.max("_hi").over(whole),
            "_min": F.min("_lo").over(whole),
            "is_top": F.row_number().over(wg) == 1,
        }
    )

    offsets = ranges.select(
        *part, "_tp_off", "_fp_off", "_nb_pos", "_nb_neg", "n_pos", "n_neg", "_max", "_min"
    )
    counts = within.join(offsets, part).select(
        *group,
        "threshold",
        "pos",
        "neg",
        (F.col("_tp") + F.col("_tp_off")).alias("tp"),
        (F.col("_fp") + F.col("_fp_off")).alias("fp"),
        F.coalesce("_next_pos", "_nb_pos").alias("next_pos"),
        F.coalesce("_next_neg", "_nb_neg").alias("next_neg"),
        "n_pos",
        "n_neg",
        (F.col("threshold") == F.col("_max")).alias("is_highest"),
        (F.col("threshold") == F.col("_min")).alias("is_lowest"),
    )
    return counts, ranges


def threshold_counts(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """``(group..., threshold, pos, neg, tp, fp)`` per distinct score; ``tp``/``fp`` count scores ``>= t``."""
    counts, _ = running_counts(df, label, score, group, buckets)
    return counts.select(*group, "threshold", "pos", "neg", "tp", "fp")


def _endpoint_rows(ranges: DataFrame, group: list[str], values: dict) -> DataFrame:
    return ranges.where("is_top").select(
        *group,
        F.lit(None).cast("double").alias("threshold"),
        *[F.lit(v).cast("double").alias(k) for k, v in values.items()],
    )


def pr_curve(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Exact precision-recall curve, every threshold kept, plus the endpoint (NULL, 1.0, 0.0)."""
    group = list(group)
    counts, ranges = running_counts(df, label, score, group, buckets)
    points = counts.select(
        *group,
        "threshold",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("n_pos")).alias("recall"),
    )
    return points.unionByName(_endpoint_rows(ranges, group, {"precision": 1.0, "recall": 0.0}))


def roc_curve(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    drop_intermediate: bool = True,
    buckets: int = 64,
) -> DataFrame:
    """Exact ROC curve plus the origin (NULL, 0.0, 0.0).

    With ``drop_intermediate``, a threshold is kept only if it is the group's
    highest or lowest, or if its ``(pos, neg)`` differs from that of the next
    lower threshold; the dropped points lie on straight segments.
    """
    group = list(group)
    counts, ranges = running_counts(df, label, score, group, buckets)
    if drop_intermediate:
        differs = (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg"))
        counts = counts.where(F.col("is_highest") | F.col("is_lowest") | differs)
    points = counts.select(
        *group,
        "threshold",
        F.try_divide(F.col("fp"), F.col("n_neg")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )
    return points.unionByName(_endpoint_rows(ranges, group, {"fpr": 0.0, "tpr": 0.0}))


def _auc_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    # sum over thresholds of neg * (positives above + pos / 2), in exact decimals
    dec = "decimal(38,0)"
    term = F.col("neg").cast(dec) * (F.lit(2) * F.col("tp") - F.col("pos")).cast(dec)
    agg = counts.groupBy(*group).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"), F.sum(term).alias("_s")
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    denom = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        *group, "n_pos", "n_neg", F.when(both, F.col("_s").cast("double") / denom).alias("auc")
    )


def roc_auc(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Exact trapezoidal ROC AUC per group, ties counting one half; NULL when a class is absent."""
    group = list(group)
    counts, _ = running_counts(df, label, score, group, buckets)
    return _auc_from_counts(counts, group)


def roc_auc_binned(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    bins: int = 1000,
    accuracy: int = 10000,
) -> DataFrame:
    """ROC AUC from at most ``bins`` score ranges per group.

    The cuts are quantiles of the rows, not of the distinct scores. A score that
    is a cut has a range of its own, and so has every stretch between two cuts;
    each range counts as one tied threshold. Scores shared by many rows are
    always cuts, so no range mixes more than about 2 rows in ``bins``, and the
    result is off by about 2 / ``bins`` at most. A group then has at most
    ``bins`` rows, and the running totals run on a tiny table whatever the
    input size.
    """
    group = list(group)
    n_cuts = (bins - 1) // 2
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))
    cuts = F.percentile_approx(s, [i / (n_cuts + 1) for i in range(1, n_cuts + 1)], accuracy).alias("_b")
    counts = score_counts(df, label, score, group)
    tagged = counts.join(F.broadcast(rows.groupBy(*group).agg(cuts)), group) if group else counts.withColumn("_b", rows.agg(cuts).scalar())
    k = cuts_below("_b", F.col("threshold"), n_cuts)
    at_cut = F.coalesce(F.get("_b", k) == F.col("threshold"), F.lit(False))
    binned = tagged.withColumn("_k", 2 * k + at_cut.cast("int")).groupBy(*group, "_k").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(*group).orderBy(F.desc("_k"))
    whole = Window.partitionBy(*group)
    counts = binned.withColumns(
        {
            "tp": F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "n_pos": F.sum("pos").over(whole),
            "n_neg": F.sum("neg").over(whole),
        }
    )
    return _auc_from_counts(counts, group).withColumnRenamed("auc", "auc_approx")


def confusion_summary(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    cut: float = 0.5,
    prediction: str | None = None,
) -> DataFrame:
    """Per group: ``n, tn, fp, fn, tp, correct, accuracy``.

    The predicted class is 1 when ``score > cut`` (exactly ``cut`` predicts 0),
    or the ``prediction`` column when given.
    """
    y = F.col(label)
    pred = (F.col(prediction) == 1) if prediction else (F.col(score) > F.lit(cut))
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & ~pred).alias("tn"),
        F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y == 1) & pred).alias("tp"),
    )
    correct = F.col("tn") + F.col("tp")
    return agg.withColumns({"correct": correct, "accuracy": F.try_divide(correct, F.col("n"))})


def confusion_matrix(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    cut: float = 0.5,
    prediction: str | None = None,
) -> DataFrame:
    """``(group..., label, prediction, n)`` with all four cells always present, zeros included."""
    group = list(group)
    s = confusion_summary(df, label, score, group, cut, prediction)
    cells = F.array(
        *[
            F.struct(F.lit(a).cast("bigint").alias(label), F.lit(p).cast("bigint").alias("prediction"), F.col(c).alias("n"))
            for a, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return s.select(*group, F.inline(cells))


def accuracy(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    group: Sequence[str] = (),
    cut: float = 0.5,
    prediction: str | None = None,
) -> DataFrame:
    """Per group: ``n``, ``correct`` and ``accuracy = correct / n``."""
    s = confusion_summary(df, label, score, group, cut, prediction)
    return s.select(*group, "n", "correct", "accuracy")
