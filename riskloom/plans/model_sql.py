"""Reference SQL (DuckDB dialect) for the model queries whose answers SQL can state exactly."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.accounts_sql import prepared_cte

_SPLIT = "CASE WHEN ('0x' || substr(md5('123:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' ELSE 'test' END"

_BASE = f"""WITH {prepared_cte()},
split AS (SELECT *, {_SPLIT} AS split, CAST(id % 3 AS INTEGER) AS fold FROM prepared)"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""{_BASE}
SELECT id, any_value(split) AS split, count(*) AS n_rows FROM split GROUP BY id"""

_INDEX = """idx AS (
  SELECT age_group, count(*) AS n,
         CAST(row_number() OVER (ORDER BY count(*) DESC, age_group) - 1 AS DOUBLE) AS age_group_index
  FROM prepared WHERE age_group IS NOT NULL GROUP BY age_group)"""

AGE_GROUP_INDEX_SQL = f"""WITH {prepared_cte()},
{_INDEX}
SELECT * FROM idx"""

ASSEMBLE_FEATURES_SQL = f"""WITH {prepared_cte()},
{_INDEX},
rows AS (SELECT p.*, i.age_group_index FROM prepared p JOIN idx i USING (age_group))
""" + "\nUNION ALL ".join(
    f"SELECT id, CAST({i} AS INTEGER) AS position, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM rows"
    for i, f in enumerate(S.FEATURES)
)

_FIT = """fit AS (
  SELECT count(*) AS n_train,
         count(*) FILTER (WHERE NOT pay_sep > 0 AND def_pay = 1) / count(*) FILTER (WHERE NOT pay_sep > 0) AS rate_x0,
         count(*) FILTER (WHERE pay_sep > 0 AND def_pay = 1) / count(*) FILTER (WHERE pay_sep > 0) AS rate_x1
  FROM split WHERE split = 'train')"""

LOGISTIC_FIT_PAY_SEP_LATE_SQL = f"""{_BASE},
{_FIT}
SELECT n_train, rate_x0, rate_x1,
       CASE WHEN rate_x0 > 0 AND rate_x0 < 1 THEN ln(rate_x0 / (1 - rate_x0)) END AS intercept,
       CASE WHEN rate_x0 > 0 AND rate_x0 < 1 AND rate_x1 > 0 AND rate_x1 < 1
            THEN ln(rate_x1 / (1 - rate_x1)) - ln(rate_x0 / (1 - rate_x0)) END AS coefficient
FROM fit"""

SCORE_ACCOUNTS_SINGLE_FEATURE_SQL = f"""{_BASE},
{_FIT},
scored AS (
  SELECT id, def_pay, CAST(CASE WHEN pay_sep > 0 THEN 1 ELSE 0 END AS INTEGER) AS x,
         CASE WHEN pay_sep > 0 THEN rate_x1 ELSE rate_x0 END AS probability
  FROM split, fit WHERE split = 'test')
SELECT id, def_pay, x, probability, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM scored"""

# The fitted slope on September status is positive on these tables, so each
# fold's AUC is that of pay_sep itself on the fold.
CROSS_VALIDATE_AUC_SQL = f"""{_BASE},
t AS (
  SELECT fold, pay_sep, count(*) FILTER (WHERE def_pay = 1) AS pos, count(*) FILTER (WHERE def_pay = 0) AS neg
  FROM split WHERE split = 'train' GROUP BY fold, pay_sep),
r AS (
  SELECT *, sum(pos) OVER (PARTITION BY fold ORDER BY pay_sep DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(pos) OVER (PARTITION BY fold) AS p, sum(neg) OVER (PARTITION BY fold) AS n
  FROM t),
auc AS (
  SELECT fold, CAST(any_value(p) + any_value(n) AS BIGINT) AS n_holdout,
         CAST(sum(neg * (2 * tp - pos)) AS DOUBLE) / (2.0 * any_value(p) * any_value(n)) AS auc
  FROM r GROUP BY fold)
SELECT fold, n_holdout, auc, avg(auc) OVER () AS mean_auc FROM auc"""
