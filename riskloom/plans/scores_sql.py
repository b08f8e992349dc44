"""Reference SQL (DuckDB dialect) for the model-score evaluation queries.

These compute running totals with plain global windows, which is fine on one
machine and is exactly the shape the Spark versions avoid.
"""

from __future__ import annotations

from riskloom.plans.accounts_sql import AGE_BAND_SQL, is_nan
from riskloom.plans.reports_sql import box_sql

_BASE = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM model_scores),
current AS (
  SELECT account_id, model_name, model_version, score, scored_at FROM ranked
  WHERE rn = 1 AND score IS NOT NULL AND NOT {is_nan('score')}),
labels AS (
  SELECT id AS account_id, min(default_payment_next_month) AS label FROM card_accounts GROUP BY id
  HAVING count(default_payment_next_month) > 0
     AND min(default_payment_next_month) = max(default_payment_next_month)),
labelled AS (
  SELECT c.model_name, c.account_id, c.score, l.label FROM current c JOIN labels l USING (account_id)),
tc AS (
  SELECT model_name, score AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM labelled GROUP BY model_name, score),
run AS (
  SELECT *,
    CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
    CAST(sum(pos) OVER (PARTITION BY model_name) AS BIGINT) AS n_pos,
    CAST(sum(neg) OVER (PARTITION BY model_name) AS BIGINT) AS n_neg,
    lead(pos) OVER o AS next_pos, lead(neg) OVER o AS next_neg,
    max(threshold) OVER (PARTITION BY model_name) AS t_max,
    min(threshold) OVER (PARTITION BY model_name) AS t_min
  FROM tc
  WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         o AS (PARTITION BY model_name ORDER BY threshold DESC)),
models AS (SELECT DISTINCT model_name FROM labelled)"""

LATEST_MODEL_SCORES_SQL = f"{_BASE}\nSELECT account_id, model_name, model_version, score, scored_at FROM current"

LABELLED_SCORES_SQL = f"{_BASE}\nSELECT model_name, account_id, score, label FROM labelled"

THRESHOLD_COUNTS_SQL = f"{_BASE}\nSELECT model_name, threshold, pos, neg, tp, fp FROM run"

PR_CURVE_SQL = f"""{_BASE}
SELECT model_name, threshold, tp / (tp + fp) AS precision,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall FROM run
UNION ALL SELECT model_name, NULL, 1.0, 0.0 FROM models"""

_ROC_POINTS = """SELECT model_name, threshold, CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr FROM run"""

ROC_CURVE_SQL = f"""{_BASE}
{_ROC_POINTS}
WHERE threshold = t_max OR threshold = t_min OR pos <> next_pos OR neg <> next_neg
UNION ALL SELECT model_name, NULL, 0.0, 0.0 FROM models"""

ROC_CURVE_FULL_SQL = f"""{_BASE}
{_ROC_POINTS}
UNION ALL SELECT model_name, NULL, 0.0, 0.0 FROM models"""

_AUC = """SELECT model_name, any_value(n_pos) AS n_pos, any_value(n_neg) AS n_neg,
       CASE WHEN any_value(n_pos) > 0 AND any_value(n_neg) > 0
            THEN CAST(sum(CAST(neg AS HUGEINT) * (2 * tp - pos)) AS DOUBLE)
                 / (2.0 * any_value(n_pos) * any_value(n_neg)) END AS auc
FROM run GROUP BY model_name"""

ROC_AUC_SQL = f"{_BASE}\n{_AUC}"

_CONFUSION = """SELECT model_name, count(*) AS n,
  count(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS tn,
  count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS fn,
  count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp
FROM labelled GROUP BY model_name"""

CONFUSION_MATRIX_SQL = f"""{_BASE},
cm AS ({_CONFUSION})
SELECT model_name, CAST(0 AS BIGINT) AS label, CAST(0 AS BIGINT) AS prediction, tn AS n FROM cm
UNION ALL SELECT model_name, 0, 1, fp FROM cm
UNION ALL SELECT model_name, 1, 0, fn FROM cm
UNION ALL SELECT model_name, 1, 1, tp FROM cm"""

ACCURACY_BY_MODEL_SQL = f"""{_BASE},
cm AS ({_CONFUSION})
SELECT model_name, n, tn + tp AS correct, (tn + tp) / n AS accuracy FROM cm"""

MODEL_METRICS_SUMMARY_SQL = f"""{_BASE},
cm AS ({_CONFUSION}),
auc AS ({_AUC})
SELECT cm.model_name, n, n_pos, n_neg, auc, (tn + tp) / n AS accuracy, tn, fp, fn, tp
FROM cm JOIN auc USING (model_name)"""

PAIRED_MODEL_COMPARISON_SQL = f"""{_BASE},
pairs AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.label, a.score AS score_a, b.score AS score_b
  FROM labelled a JOIN labelled b ON a.account_id = b.account_id AND a.model_name < b.model_name),
counted AS (
  SELECT *,
    count(*) FILTER (WHERE label = 0) OVER below_a + count(*) FILTER (WHERE label = 0) OVER upto_a AS neg_a,
    count(*) FILTER (WHERE label = 0) OVER below_b + count(*) FILTER (WHERE label = 0) OVER upto_b AS neg_b,
    count(*) FILTER (WHERE label = 1) OVER below_a + count(*) FILTER (WHERE label = 1) OVER upto_a AS pos_a,
    count(*) FILTER (WHERE label = 1) OVER below_b + count(*) FILTER (WHERE label = 1) OVER upto_b AS pos_b,
    count(*) FILTER (WHERE label = 1) OVER whole AS n_pos, count(*) FILTER (WHERE label = 0) OVER whole AS n_neg
  FROM pairs
  WINDOW whole AS (PARTITION BY model_a, model_b),
    upto_a AS (PARTITION BY model_a, model_b ORDER BY score_a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    below_a AS (PARTITION BY model_a, model_b ORDER BY score_a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    upto_b AS (PARTITION BY model_a, model_b ORDER BY score_b RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    below_b AS (PARTITION BY model_a, model_b ORDER BY score_b RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
placed AS (
  SELECT model_a, model_b, label, n_pos, n_neg,
    CASE WHEN label = 1 THEN neg_a ELSE 2 * n_pos - pos_a END AS place_a,
    CASE WHEN label = 1 THEN neg_b ELSE 2 * n_pos - pos_b END AS place_b
  FROM counted),
summed AS (
  SELECT model_a, model_b, count(*) AS n, any_value(n_pos) AS n_pos, any_value(n_neg) AS n_neg,
    sum(place_a) FILTER (WHERE label = 1) / nullif(2.0 * any_value(n_pos) * any_value(n_neg), 0) AS auc_a,
    sum(place_b) FILTER (WHERE label = 1) / nullif(2.0 * any_value(n_pos) * any_value(n_neg), 0) AS auc_b,
    var_samp(place_a - place_b) FILTER (WHERE label = 1) / (4.0 * any_value(n_neg) ** 2 * any_value(n_pos)) AS var_pos,
    var_samp(place_a - place_b) FILTER (WHERE label = 0) / (4.0 * any_value(n_pos) ** 2 * any_value(n_neg)) AS var_neg
  FROM placed GROUP BY model_a, model_b)
SELECT model_a, model_b, n, n_pos, n_neg, auc_a, auc_b, sqrt(var_pos + var_neg) AS std_error,
       (auc_a - auc_b) / nullif(sqrt(var_pos + var_neg), 0) AS z
FROM summed"""

SCORE_BOX_BY_LABEL_SQL = f"""{_BASE},
{box_sql("labelled", ["model_name", "label"], "score")}"""

TOP_SCORED_ACCOUNTS_SQL = f"""{_BASE},
top AS (
  SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC, account_id) AS INTEGER) AS rank,
         account_id, score FROM current)
SELECT * FROM top WHERE rank <= 100"""

FAIR_LENDING_REPORT_SQL = f"""{_BASE},
valued AS (
  SELECT id, 'sex' AS attribute, CAST(sex AS VARCHAR) AS client_group FROM card_accounts
  UNION SELECT id, 'marriage', CAST(marriage AS VARCHAR) FROM card_accounts
  UNION SELECT id, 'age_group', age_group FROM ({AGE_BAND_SQL})),
agreed AS (
  SELECT id AS account_id, attribute, max(client_group) AS client_group FROM valued
  WHERE client_group IS NOT NULL GROUP BY id, attribute HAVING count(*) = 1),
r AS (SELECT * FROM labelled JOIN agreed USING (account_id)),
pairs AS (
  SELECT a.model_name, a.attribute, a.client_group,
         avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM r a JOIN r b USING (model_name, attribute, client_group) WHERE a.label = 1 AND b.label = 0 GROUP BY ALL)
SELECT model_name, attribute, client_group, count(*) AS n, avg(label) AS default_rate, avg(score) AS mean_score,
       avg(CAST(score > 0.5 AS INT)) AS flagged_rate,
       avg(CAST(score > 0.5 AS INT)) FILTER (WHERE label = 0) AS false_positive_rate,
       avg(CAST(score <= 0.5 AS INT)) FILTER (WHERE label = 1) AS false_negative_rate, any_value(auc) AS auc
FROM r LEFT JOIN pairs USING (model_name, attribute, client_group) GROUP BY model_name, attribute, client_group"""
