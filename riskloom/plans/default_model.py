"""The default model: a logistic regression of next-month default on 26 account features.

Model input is the prepared rows with a known age band; the band enters as its
frequency rank. Rows are split by a hash of the account id, so the split is
repeatable and rows of one account never straddle it; validation folds are
``id mod 3`` of the training rows. Everything that trains reads a written copy
of the model input, so fits and folds restart from a table, not from the
whole cleaning plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators import curves
from riskloom.operators.modeling import (
    apply_index,
    assembler,
    binary_logistic_fit,
    cross_validate,
    feature_table,
    frequency_index,
    keyed_split,
    logistic_pipeline,
    random_split,
    score,
)
from riskloom.operators.projection import cast_columns, select_columns
from riskloom.operators.reshape import join_summaries
from riskloom.plans.accounts import prepared
from riskloom.plans.feed import current_prepared, updates
from riskloom.workspace import mark_complete, output_dir, write_table

FOLDS = 3
SEED = S.SPLIT_SEED
# Weights of the seeded random split into training and test rows.
RANDOM_WEIGHTS = (0.8, 0.2)


def _banded(acc: DataFrame) -> DataFrame:
    return acc.where(F.col("age_group").isNotNull())


def with_split(acc: DataFrame) -> DataFrame:
    """Add ``split`` ('train'/'test') from the keyed hash of ``id`` and ``fold = id mod 3``."""
    rows = keyed_split(acc, "id", S.SPLIT_SEED, S.SPLIT_TRAIN_BUCKETS)
    return rows.withColumn("fold", F.pmod(F.col("id"), F.lit(FOLDS)).cast("int"))


def model_rows(acc: DataFrame) -> DataFrame:
    """Model input: banded rows with ``age_group_index``, ``def_pay`` as double, ``split`` and ``fold``."""
    banded = _banded(acc)
    index = frequency_index(banded, "age_group", "age_group_index")
    rows = cast_columns(apply_index(banded, "age_group", index, "age_group_index"), {S.LABEL: "double"})
    return select_columns(with_split(rows), ["id", *S.FEATURES, S.LABEL, "split", "fold"])


def written_model_rows(spark: SparkSession, acc: DataFrame, out: str) -> DataFrame:
    """Write the model input once and return the written table, which every fit and fold scans."""
    return write_table(model_rows(acc), f"{out}/model_input")


def _train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = rows.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("split") == "test")
    return train, test


def _scored_test(model, test: DataFrame) -> DataFrame:
    return score(model, test).select("id", S.LABEL, "score", "prediction")


def fit_default_model(train: DataFrame):
    """The 26-feature logistic model fitted to all training rows."""
    pipeline, _ = logistic_pipeline(S.FEATURES, S.LABEL)
    return pipeline.fit(train)


def default_model_report_of(spark: SparkSession, acc: DataFrame, out: str) -> DataFrame:
    """Fit and validate the default model on prepared rows and write its artefacts under ``out``.

    Writes ``model`` (the fitted pipeline), ``test_scores``, ``roc_curve`` and
    ``pr_curve``; returns one row ``n_train, n_test, cv_auc, accuracy, auc,
    tn, fp, fn, tp``.
    """
    rows = written_model_rows(spark, acc, out)
    train, test = _train_test(rows)
    try:
        pipeline, _ = logistic_pipeline(S.FEATURES, S.LABEL)
        cv = cross_validate(pipeline, train, S.LABEL, "fold", FOLDS, seed=SEED)
        cv.bestModel.write().save(f"{out}/model")
        scored = write_table(_scored_test(cv.bestModel, test), f"{out}/test_scores")
        write_table(curves.roc_curve(scored, S.LABEL, "score"), f"{out}/roc_curve")
        write_table(curves.pr_curve(scored, S.LABEL, "score"), f"{out}/pr_curve")
        n_train = train.count()
    finally:
        train.unpersist()
    auc = curves.roc_auc(scored, S.LABEL, "score").select("auc").scalar()
    cm = curves.confusion_summary(scored, S.LABEL, prediction="prediction")
    return cm.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        F.lit(float(cv.avgMetrics[0])).alias("cv_auc"),
        "accuracy",
        auc.alias("auc"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


# --- queries -------------------------------------------------------------------


def default_model_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit, validate and evaluate the default model; artefacts go to a new run under ``out``."""
    run = output_dir(spark, out, "default_model_report")
    report = write_table(default_model_report_of(spark, prepared(spark, data_dir), run), f"{run}/report")
    mark_complete(spark, run)
    return report


def default_model_test_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Holdout rows scored by the default model fitted on all training rows (no validation pass)."""
    out = output_dir(spark, out, "default_model_test_scores")
    rows = written_model_rows(spark, prepared(spark, data_dir), out)
    train, test = _train_test(rows)
    try:
        scored = write_table(_scored_test(fit_default_model(train), test), f"{out}/test_scores")
    finally:
        train.unpersist()
    mark_complete(spark, out)
    return scored


def save_default_model(spark: SparkSession, acc: DataFrame, out: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit the default model on the training rows of ``acc`` and save it with its age-band index under ``out``.

    Returns the model and the index as read back, and the model's input rows.
    """
    index = write_table(frequency_index(_banded(acc), "age_group", "age_group_index"), f"{out}/age_group_index")
    rows = written_model_rows(spark, acc, out)
    train, _ = _train_test(rows)
    try:
        fit_default_model(train).write().save(f"{out}/model")
    finally:
        train.unpersist()
    return PipelineModel.load(f"{out}/model"), index, rows


def score_labelled(acc: DataFrame, model: PipelineModel, index: DataFrame) -> DataFrame:
    """``def_pay, score`` of the prepared rows whose age band the index lists."""
    rows = apply_index(acc, "age_group", index, "age_group_index").where(F.col("age_group_index").isNotNull())
    return score(model, rows).select(S.LABEL, "score")


def metrics_of(scored: DataFrame, group: str, groups: list[str]) -> DataFrame:
    """Per entry of ``groups``: ``n, default_rate, mean_score, auc, accuracy`` of its scored rows; 0 and NULL without rows."""
    rates = scored.groupBy(group).agg(F.avg(F.col(S.LABEL).cast("double")).alias("default_rate"), F.avg("score").alias("mean_score"))
    auc = curves.roc_auc(scored, S.LABEL, "score", [group]).select(group, "auc")
    found = join_summaries(join_summaries(curves.accuracy(scored, S.LABEL, "score", [group]), rates, group), auc, group)
    named = scored.sparkSession.createDataFrame([(g,) for g in groups], f"{group} string")
    return named.join(F.broadcast(found), group, "left").select(group, F.coalesce("n", F.lit(0)).alias("n"), "default_rate", "mean_score", "auc", "accuracy")


def default_model_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Does the default model still rank and calibrate well on accounts that have changed since?

    Compares its holdout rows with the current state of every account that the
    change feed touched. The scored rows are written to a new run under ``out``.
    """
    out = output_dir(spark, out, "default_model_backtest")
    acc = prepared(spark, data_dir)
    model, index, _ = save_default_model(spark, acc, out)
    touched = updates(spark, data_dir).select(F.col("account_id").alias("id")).distinct()
    populations = {
        "holdout": with_split(acc).where(F.col("split") == "test"),
        "changed": current_prepared(spark, data_dir).join(touched, "id", "left_semi"),
    }
    parts = [score_labelled(rows, model, index).withColumn("population", F.lit(name)) for name, rows in populations.items()]
    scored = write_table(parts[0].unionByName(parts[1]), f"{out}/scores")
    mark_complete(spark, out)
    return metrics_of(scored, "population", list(populations))


def default_model_retrain(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Would the default model be better if it were fitted on the current accounts?

    The saved model and one fitted on the current accounts score the same
    current test rows; an account is on the same side of both splits. The better
    one is saved as ``chosen_model`` with its age-band index, the saved one if
    they are equal.
    """
    out = output_dir(spark, out, "default_model_retrain")
    now = write_table(current_prepared(spark, data_dir), f"{out}/current_accounts")
    models = {
        "saved": save_default_model(spark, prepared(spark, data_dir), f"{out}/saved"),
        "retrained": save_default_model(spark, now, f"{out}/retrained"),
    }
    test = with_split(now).where(F.col("split") == "test")
    for _, index, _ in models.values():  # bands that both models know
        test = test.join(F.broadcast(index.select("age_group")), "age_group", "left_semi")
    parts = [score_labelled(test, model, index).withColumn("model", F.lit(name)) for name, (model, index, _) in models.items()]
    metrics = {r.model: r for r in metrics_of(write_table(parts[0].unionByName(parts[1]), f"{out}/scores"), "model", list(models)).collect()}
    better = (metrics["retrained"].auc or 0.0) > (metrics["saved"].auc or 0.0)
    chosen = "retrained" if better else "saved"
    models[chosen][0].write().save(f"{out}/chosen_model")
    write_table(models[chosen][1], f"{out}/chosen_age_group_index")
    mark_complete(spark, out)
    rows = [(m, models[m][2].where("split = 'train'").count(), metrics[m].n, metrics[m].auc, metrics[m].accuracy, m == chosen) for m in models]
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, auc double, accuracy double, chosen boolean")


def score_accounts(acc: DataFrame, model: PipelineModel, index: DataFrame) -> DataFrame:
    """``id, score`` per prepared row: the model's probability of default.

    ``index`` holds the age bands as the model learned them. Rows without a
    band, or with one it does not list, stay and have a NULL score.
    """
    rows = apply_index(acc, "age_group", index, "age_group_index")
    rows = rows.withColumn("_listed", F.col("age_group_index").isNotNull()).fillna(0.0, ["age_group_index"])
    return score(model, rows).select("id", F.when(F.col("_listed"), F.col("score")).alias("score"))


def score_current_accounts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Chance of default of every current account after the change feed.

    The model is fitted once on the export's training rows and saved with its
    age-band index; scoring reads both back, so later runs can score without
    fitting. The scored table goes to a new run under ``out``.
    """
    out = output_dir(spark, out, "score_current_accounts")
    model, index, _ = save_default_model(spark, prepared(spark, data_dir), out)
    scored = write_table(score_accounts(current_prepared(spark, data_dir), model, index), f"{out}/scores")
    mark_complete(spark, out)
    return scored


def default_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC (thinned) and precision-recall curves of the default model on its holdout rows.

    Long form: ``curve`` ('roc' or 'pr'), ``threshold``, and ``x``/``y`` as
    plotted (fpr/tpr for ROC, recall/precision for PR).
    """
    scored = default_model_test_scores(spark, data_dir)
    roc = curves.roc_curve(scored, S.LABEL, "score").select(
        F.lit("roc").alias("curve"), "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y")
    )
    pr = curves.pr_curve(scored, S.LABEL, "score").select(
        F.lit("pr").alias("curve"), "threshold", F.col("recall").alias("x"), F.col("precision").alias("y")
    )
    return roc.unionByName(pr)


def age_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_index(_banded(prepared(spark, data_dir)), "age_group", "age_group_index")


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct id: its side of the keyed split and its number of prepared rows."""
    per_id = prepared(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return keyed_split(per_id, "id", S.SPLIT_SEED, S.SPLIT_TRAIN_BUCKETS).select("id", "split", "n_rows")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of prepared rows; which rows go where depends on the layout."""
    return random_split(prepared(spark, data_dir).select("id"), RANDOM_WEIGHTS, SEED)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 model inputs of each banded prepared row, in order, as a long table."""
    rows = model_rows(prepared(spark, data_dir))
    return feature_table(rows, "id", S.FEATURES)


def _late_in_september(acc: DataFrame) -> DataFrame:
    return with_split(acc).withColumn("x", (F.col("pay_sep") > 0).cast("int"))


def logistic_fit_pay_sep_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact maximum-likelihood fit of default on ``pay_sep > 0`` over the training rows."""
    rows = _late_in_september(prepared(spark, data_dir)).where(F.col("split") == "train")
    return binary_logistic_fit(rows, "x", S.LABEL)


def score_accounts_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the one-feature fit: the probability is the training rate of the row's group."""
    rows = _late_in_september(prepared(spark, data_dir))
    fit = binary_logistic_fit(rows.where(F.col("split") == "train"), "x", S.LABEL)
    rates = fit.select(F.struct("rate_x0", "rate_x1").alias("r")).scalar()
    test = rows.where(F.col("split") == "test")
    p = F.when(F.col("x") == 1, rates["rate_x1"]).otherwise(rates["rate_x0"])
    return test.select(
        "id",
        S.LABEL,
        "x",
        p.alias("probability"),
        (p > F.lit(0.5)).cast("int").alias("prediction"),
    )


def cross_validate_auc(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three-fold validation of a logistic model on ``pay_sep``: exact AUC per held-out fold and their mean.

    Each fold's model is fitted on the other two folds of the training rows and
    scores its own fold; the AUCs of all folds come from one grouped evaluation.
    """
    out = output_dir(spark, out, "cross_validate_auc")
    rows = with_split(prepared(spark, data_dir)).where(F.col("split") == "train")
    rows = rows.select("id", "pay_sep", F.col(S.LABEL).cast("double").alias(S.LABEL), "fold")
    rows = write_table(rows, f"{out}/train")
    pipeline, _ = logistic_pipeline(["pay_sep"], S.LABEL, max_iter=100, tol=1e-6)
    held_out = None
    for k in range(FOLDS):
        model = pipeline.fit(rows.where(F.col("fold") != k))
        part = score(model, rows.where(F.col("fold") == k)).select("fold", S.LABEL, "score")
        held_out = part if held_out is None else held_out.unionByName(part)
    auc = curves.roc_auc(held_out, S.LABEL, "score", ["fold"])
    return auc.select(
        "fold",
        (F.col("n_pos") + F.col("n_neg")).alias("n_holdout"),
        "auc",
        F.avg("auc").over(Window.partitionBy()).alias("mean_auc"),
    )


def default_model_cv_grid(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cross-validated search over ridge and lasso penalties of the default model.

    One row per setting: ``reg_param, elastic_net_param, mean_auc, std_auc,
    is_best``; the unpenalized fit is the first setting.
    """
    out = output_dir(spark, out, "default_model_cv_grid")
    rows = written_model_rows(spark, prepared(spark, data_dir), out)
    train, _ = _train_test(rows)
    pipeline, lr = logistic_pipeline(S.FEATURES, S.LABEL, max_iter=100, tol=1e-6)
    grid = [{lr.regParam: 0.0, lr.elasticNetParam: 0.0}] + (
        ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 1.0]).build()
    )
    try:
        cv = cross_validate(pipeline, train, S.LABEL, "fold", FOLDS, grid=grid, seed=SEED, parallelism=4)
    finally:
        train.unpersist()
    best = max(range(len(grid)), key=lambda i: cv.avgMetrics[i])
    result = [
        (float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(m), float(s), i == best)
        for i, (p, m, s) in enumerate(zip(grid, cv.avgMetrics, cv.stdMetrics))
    ]
    return spark.createDataFrame(
        result, "reg_param double, elastic_net_param double, mean_auc double, std_auc double, is_best boolean"
    )


def _classifiers():
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return {
        "logistic_regression": [LogisticRegression(labelCol=S.LABEL, maxIter=200, tol=1e-8)],
        "decision_tree": [DecisionTreeClassifier(labelCol=S.LABEL, maxDepth=5, seed=SEED)],
        "random_forest": [RandomForestClassifier(labelCol=S.LABEL, numTrees=50, maxDepth=6, seed=SEED)],
        "gradient_boosted_trees": [GBTClassifier(labelCol=S.LABEL, maxIter=30, maxDepth=4, seed=SEED)],
        "multilayer_perceptron": [
            scaled,
            MultilayerPerceptronClassifier(
                featuresCol="scaled", labelCol=S.LABEL, layers=[len(S.FEATURES), 16, 2], maxIter=200, seed=SEED
            ),
        ],
    }


def classifier_comparison(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Holdout metrics of five classifiers trained on the same rows and features.

    One row per model: ``model, n_test, auc`` (exact), ``accuracy`` and the
    confusion counts at a 0.5 cut-off.
    """
    out = output_dir(spark, out, "classifier_comparison")
    rows = written_model_rows(spark, prepared(spark, data_dir), out)
    train, test = _train_test(rows)
    scored = None
    try:
        for name, stages in _classifiers().items():
            model = Pipeline(stages=[assembler(S.FEATURES), *stages]).fit(train)
            part = write_table(
                _scored_test(model, test).withColumn("model", F.lit(name)), f"{out}/scores/model={name}"
            )
            scored = part if scored is None else scored.unionByName(part)
    finally:
        train.unpersist()
    auc = curves.roc_auc(scored, S.LABEL, "score", ["model"])
    cm = curves.confusion_summary(scored, S.LABEL, group=["model"], prediction="prediction")
    return auc.join(cm, "model").select(
        "model", F.col("n").alias("n_test"), "auc", "accuracy", "tn", "fp", "fn", "tp"
    )


# Numeric account measures used to segment clients (codes and the label are left out).
SEGMENT_FEATURES = ["limit_bal", "age", *S.PAY_STATUS, *S.BILLS, *S.PAYMENTS, "total_bill", "total_pay"]
SEGMENTS = 5


def kmeans_client_segments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """k-means segments of prepared accounts on standardized numeric measures.

    One row per segment: size, defaults and default rate, mean limit, age and
    six-month totals, and the silhouette of the whole segmentation.
    """
    out = output_dir(spark, out, "kmeans_client_segments")
    rows = write_table(prepared(spark, data_dir).select("id", *SEGMENT_FEATURES, S.LABEL), f"{out}/input")
    pipeline = Pipeline(
        stages=[
            assembler(SEGMENT_FEATURES),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="segment", k=SEGMENTS, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(rows)
    model.write().save(f"{out}/model")
    mark_complete(spark, out)
    segmented = model.transform(rows)
    silhouette = ClusteringEvaluator(featuresCol="scaled", predictionCol="segment").evaluate(segmented)
    return (
        segmented.groupBy(F.col("segment").cast("int").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(S.LABEL) == 1).alias("defaults"),
            F.avg("limit_bal").alias("mean_limit_bal"),
            F.avg("age").alias("mean_age"),
            F.avg("total_bill").alias("mean_total_bill"),
            F.avg("total_pay").alias("mean_total_pay"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("n"))
        .withColumn("silhouette", F.lit(silhouette))
    )
