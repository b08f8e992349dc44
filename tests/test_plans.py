"""Executed plans keep the rows of a category where they are: no shuffle on a key with a handful of values."""

import re

import pytest

from riskloom.plans import reports, scores


@pytest.mark.parametrize(
    "query, key", [(scores.roc_auc, "model_name"), (scores.score_calibration_by_decile, "model_name"), (reports.limit_outliers_by_age, "age_group")]
)
def test_rows_are_not_joined_by_category(spark, sf01, query, key):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        result = query(spark, sf01)
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(rf"SortMergeJoin \[{key}#\d+\]", plan)
