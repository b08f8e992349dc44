"""Feature encoding, splitting, fitting, validation and scoring with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import keyed_bucket, positive_probability


def frequency_index(df: DataFrame, c: str, out: str) -> DataFrame:
    """``(c, n, out)``: 0-based rank of each non-null label by row count descending, ties by label.

    The window runs over the grouped table, one row per distinct label.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(c))
    return counts.withColumn(out, (F.row_number().over(w) - 1).cast("double"))


def string_index(df: DataFrame, c: str, out: str) -> DataFrame:
    """Spark ML's ``StringIndexer`` by descending frequency (ties alphabetical); NULL labels are kept as NULL."""
    indexer = StringIndexer(inputCol=c, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep")
    model = indexer.fit(df.where(F.col(c).isNotNull()))
    indexed = model.transform(df)
    return indexed.withColumn(out, F.when(F.col(c).isNotNull(), F.col(out)))


def apply_index(df: DataFrame, c: str, index: DataFrame, out: str) -> DataFrame:
    """Add ``out`` by looking labels up in an index table; unlisted labels get NULL.

    The index has one row per category and is broadcast, so the rows are never shuffled.
    """
    return df.join(F.broadcast(index.select(c, out)), c, "left").select(*df.columns, out)


def keyed_split(
    df: DataFrame, key: str, seed: int, train_buckets: int, buckets: int = 10000, out: str = "split"
) -> DataFrame:
    """Label rows 'train' or 'test' from a hash of ``key`` alone: repeatable on any layout."""
    train = keyed_bucket(key, seed, buckets) < F.lit(train_buckets)
    return df.withColumn(out, F.when(train, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float], seed: int, out: str = "split") -> DataFrame:
    """Seeded random split into 'train' and 'test' by weight, in one pass; which rows go where depends on layout."""
    train, test = weights
    return df.withColumn(out, F.when(F.rand(seed) < train / (train + test), F.lit("train")).otherwise(F.lit("test")))


def assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    """Vector of the given numeric columns, in order; NULL or NaN inputs raise."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def feature_table(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """The assembled feature vector of each row as ``(key, position, feature, value)`` rows."""
    names = F.array(*[F.lit(f) for f in features])
    vec = assembler(features).transform(df.select(key, *features))
    return vec.select(key, F.posexplode(vector_to_array("features")).alias("position", "value")).select(
        key,
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature"),
        "value",
    )


def logistic_pipeline(
    features: Sequence[str],
    label: str,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 200,
    tol: float = 1e-8,
) -> tuple[Pipeline, LogisticRegression]:
    """Assembler plus binary logistic regression with intercept and standardization."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )
    return Pipeline(stages=[assembler(features), lr]), lr


def auc_evaluator(label: str) -> BinaryClassificationEvaluator:
    """Unbinned ROC AUC (every distinct score is a threshold)."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0)


def cross_validate(
    estimator,
    train: DataFrame,
    label: str,
    fold_col: str,
    folds: int = 3,
    grid: list | None = None,
    seed: int = 123,
    parallelism: int = 3,
    collect_sub_models: bool = False,
) -> CrossValidatorModel:
    """Cross-validated ROC AUC over explicit folds, then a refit of the best setting on all rows."""
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid if grid is not None else ParamGridBuilder().build(),
        evaluator=auc_evaluator(label),
        numFolds=folds,
        foldCol=fold_col,
        seed=seed,
        parallelism=parallelism,
        collectSubModels=collect_sub_models,
    )
    return cv.fit(train)


def score(model: PipelineModel, df: DataFrame, cut: float = 0.5, out: str = "score") -> DataFrame:
    """Append margins, probabilities, ``score`` (probability of class 1) and ``prediction = score > cut``."""
    scored = model.transform(df).withColumn(out, positive_probability("probability"))
    return scored.withColumn("prediction", (F.col(out) > F.lit(cut)).cast("double"))


def binary_logistic_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Maximum-likelihood logistic fit of ``y`` on one 0/1 regressor ``x``, in closed form.

    The model is saturated, so its fitted probabilities are the default rates of
    the two groups, the intercept is the log-odds at ``x = 0`` and the
    coefficient the difference of log-odds. When a group is empty or its rate
    is 0 or 1 no maximum exists and the affected values are NULL.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.try_divide(F.count_if((F.col(x) == 0) & (F.col(y) == 1)), F.count_if(F.col(x) == 0)).alias("rate_x0"),
        F.try_divide(F.count_if((F.col(x) == 1) & (F.col(y) == 1)), F.count_if(F.col(x) == 1)).alias("rate_x1"),
    )

    def logit(r):
        return F.when((r > 0) & (r < 1), F.ln(r / (F.lit(1.0) - r)))

    return agg.select(
        "n_train",
        "rate_x0",
        "rate_x1",
        logit(F.col("rate_x0")).alias("intercept"),
        (logit(F.col("rate_x1")) - logit(F.col("rate_x0"))).alias("coefficient"),
    )
