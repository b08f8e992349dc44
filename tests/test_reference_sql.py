"""Each query against its reference SQL in DuckDB, on the sf0.01 tables and on the odd-rows copy."""

import os

import pytest

from riskloom.plans import (
    accounts,
    accounts_sql,
    feed,
    feed_sql,
    landing,
    landing_sql,
    default_model,
    model_sql,
    portfolio,
    portfolio_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
)
from tests.support import assert_same

CASES = [
    (accounts.account_profile, accounts_sql.ACCOUNT_PROFILE_SQL),
    (accounts.drop_index_column, accounts_sql.DROP_INDEX_COLUMN_SQL),
    (accounts.rename_account_columns, accounts_sql.RENAME_ACCOUNT_COLUMNS_SQL),
    (accounts.filter_unknown_codes, accounts_sql.FILTER_UNKNOWN_CODES_SQL),
    (accounts.drop_missing_rows, accounts_sql.DROP_MISSING_ROWS_SQL),
    (accounts.age_band, accounts_sql.AGE_BAND_SQL),
    (accounts.bill_pay_totals, accounts_sql.BILL_PAY_TOTALS_SQL),
    (accounts.prepared_accounts, accounts_sql.PREPARED_ACCOUNTS_SQL),
    (accounts.decode_account_codes, accounts_sql.DECODE_ACCOUNT_CODES_SQL),
    (accounts.code_validity_report, accounts_sql.CODE_VALIDITY_REPORT_SQL),
    (accounts.missing_values_per_column, accounts_sql.MISSING_VALUES_PER_COLUMN_SQL),
    (accounts.account_duplicates_report, accounts_sql.ACCOUNT_DUPLICATES_REPORT_SQL),
    (reports.sex_ratio, reports_sql.SEX_RATIO_SQL),
    (reports.default_ratio, reports_sql.DEFAULT_RATIO_SQL),
    (reports.marriage_ratio, reports_sql.MARRIAGE_RATIO_SQL),
    (reports.accounts_per_education, reports_sql.ACCOUNTS_PER_EDUCATION_SQL),
    (reports.credit_limit_by_age, reports_sql.CREDIT_LIMIT_BY_AGE_SQL),
    (reports.limit_outliers_by_age, reports_sql.LIMIT_OUTLIERS_BY_AGE_SQL),
    (reports.bill_vs_payment_by_age, reports_sql.BILL_VS_PAYMENT_BY_AGE_SQL),
    (reports.bill_pay_by_age_wide, reports_sql.BILL_PAY_BY_AGE_WIDE_SQL),
    (reports.default_rate_by_age_band, reports_sql.DEFAULT_RATE_BY_AGE_BAND_SQL),
    (reports.default_rate_by_repayment_status, reports_sql.DEFAULT_RATE_BY_REPAYMENT_STATUS_SQL),
    (reports.default_rate_by_education_marriage, reports_sql.DEFAULT_RATE_BY_EDUCATION_MARRIAGE_SQL),
    (reports.monthly_history_long, reports_sql.MONTHLY_HISTORY_LONG_SQL),
    (reports.bill_pay_by_month, reports_sql.BILL_PAY_BY_MONTH_SQL),
    (reports.repayment_roll_rates, reports_sql.REPAYMENT_ROLL_RATES_SQL),
    (scores.latest_model_scores, scores_sql.LATEST_MODEL_SCORES_SQL),
    (scores.labelled_scores, scores_sql.LABELLED_SCORES_SQL),
    (scores.threshold_counts, scores_sql.THRESHOLD_COUNTS_SQL),
    (scores.pr_curve, scores_sql.PR_CURVE_SQL),
    (scores.roc_curve, scores_sql.ROC_CURVE_SQL),
    (scores.roc_curve_full, scores_sql.ROC_CURVE_FULL_SQL),
    (scores.roc_auc, scores_sql.ROC_AUC_SQL),
    (scores.confusion_matrix, scores_sql.CONFUSION_MATRIX_SQL),
    (scores.accuracy_by_model, scores_sql.ACCURACY_BY_MODEL_SQL),
    (scores.model_metrics_summary, scores_sql.MODEL_METRICS_SUMMARY_SQL),
    (scores.score_box_by_label, scores_sql.SCORE_BOX_BY_LABEL_SQL),
    (scores.paired_model_comparison, scores_sql.PAIRED_MODEL_COMPARISON_SQL),
    (scores.top_scored_accounts, scores_sql.TOP_SCORED_ACCOUNTS_SQL),
    (feed.dedup_account_updates, feed_sql.DEDUP_ACCOUNT_UPDATES_SQL),
    (feed.accounts_apply_updates, feed_sql.ACCOUNTS_APPLY_UPDATES_SQL),
    (feed.current_prepared_accounts, feed_sql.CURRENT_PREPARED_ACCOUNTS_SQL),
    (feed.account_change_history, feed_sql.ACCOUNT_CHANGE_HISTORY_SQL),
    (feed.accounts_as_of, feed_sql.ACCOUNTS_AS_OF_SQL),
    (feed.late_update_counts, feed_sql.LATE_UPDATE_COUNTS_SQL),
    (feed.account_feature_drift, feed_sql.ACCOUNT_FEATURE_DRIFT_SQL),
    (feed.busiest_accounts_in_feed, feed_sql.BUSIEST_ACCOUNTS_IN_FEED_SQL),
    (landing.load_account_csv, landing_sql.LOAD_ACCOUNT_CSV_SQL),
    (landing.account_csv_quarantine, landing_sql.ACCOUNT_CSV_QUARANTINE_SQL),
    (landing.csv_load_manifest, landing_sql.CSV_LOAD_MANIFEST_SQL),
    (landing.reconcile_landed_accounts, landing_sql.RECONCILE_LANDED_ACCOUNTS_SQL),
    (default_model.keyed_train_test_split, model_sql.KEYED_TRAIN_TEST_SPLIT_SQL),
    (default_model.age_group_index, model_sql.AGE_GROUP_INDEX_SQL),
    (default_model.assemble_features, model_sql.ASSEMBLE_FEATURES_SQL),
    (default_model.logistic_fit_pay_sep_late, model_sql.LOGISTIC_FIT_PAY_SEP_LATE_SQL),
    (default_model.score_accounts_single_feature, model_sql.SCORE_ACCOUNTS_SINGLE_FEATURE_SQL),
    (default_model.cross_validate_auc, model_sql.CROSS_VALIDATE_AUC_SQL),
    (feed.current_default_rate_by_age_band, feed_sql.CURRENT_DEFAULT_RATE_BY_AGE_BAND_SQL),
    (portfolio.late_payment_episodes, portfolio_sql.LATE_PAYMENT_EPISODES_SQL),
    (portfolio.change_feed_audit, portfolio_sql.CHANGE_FEED_AUDIT_SQL),
    (portfolio.monthly_portfolio_movement, portfolio_sql.MONTHLY_PORTFOLIO_MOVEMENT_SQL),
    (portfolio.default_vintages, portfolio_sql.DEFAULT_VINTAGES_SQL),
    (scores.fair_lending_report, scores_sql.FAIR_LENDING_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(fn(spark, data_dir), sql, data_dir)
