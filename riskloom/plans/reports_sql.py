"""Reference SQL (DuckDB dialect) for the descriptive reports over prepared accounts."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.accounts_sql import prepared_cte

_P = f"WITH {prepared_cte()}"

# round(x, 2) halves away from zero, judged on the double's shortest decimal form.
RATIO_SQL = "CAST(round(CAST(CAST(count(*) / sum(count(*)) OVER () * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"

SEX_RATIO_SQL = f"""{_P}
SELECT CASE WHEN sex = 1 THEN 'male' ELSE 'female' END AS sex, count(*) AS count, {RATIO_SQL} AS ratio
FROM prepared GROUP BY prepared.sex"""

DEFAULT_RATIO_SQL = f"""{_P}
SELECT def_pay, count(*) AS count, {RATIO_SQL} AS ratio FROM prepared GROUP BY def_pay"""

MARRIAGE_RATIO_SQL = f"""{_P}
SELECT marriage, count(*) AS count, {RATIO_SQL} AS ratio FROM prepared GROUP BY marriage"""

ACCOUNTS_PER_EDUCATION_SQL = f"""{_P}
SELECT education, count(*) AS count FROM prepared GROUP BY education"""


def box_sql(source: str, keys: list[str], value: str) -> str:
    """Box statistics per group, from a table or CTE named ``source``."""
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} = q.{c}" for c in keys)
    qk = ", ".join(f"q.{c}" for c in keys)
    return f"""q AS (
  SELECT {k}, count(*) AS n,
         quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3
  FROM {source} GROUP BY {k}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {qk}, q.n, q.q1, q.median, q.q3,
       least(q.q1, min(v.{value}) FILTER (WHERE v.{value} >= q.lo)) AS whisker_low,
       greatest(q.q3, max(v.{value}) FILTER (WHERE v.{value} <= q.hi)) AS whisker_high,
       count(*) FILTER (WHERE v.{value} < q.lo OR v.{value} > q.hi) AS n_outliers
FROM {source} v JOIN f q ON {on}
GROUP BY {qk}, q.n, q.q1, q.median, q.q3"""


CREDIT_LIMIT_BY_AGE_SQL = f"""{_P},
banded AS (SELECT * FROM prepared WHERE age_group IS NOT NULL),
{box_sql("banded", ["age_group"], "limit_bal")}"""

LIMIT_OUTLIERS_BY_AGE_SQL = f"""{_P},
banded AS (SELECT * FROM prepared WHERE age_group IS NOT NULL),
f AS (
  SELECT age_group, quantile_cont(limit_bal, 0.25) AS q1, quantile_cont(limit_bal, 0.75) AS q3
  FROM banded GROUP BY age_group)
SELECT b.id, b.age_group, b.limit_bal,
       f.q1 - 1.5 * (f.q3 - f.q1) AS low_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS high_fence
FROM banded b JOIN f USING (age_group)
WHERE b.limit_bal < f.q1 - 1.5 * (f.q3 - f.q1) OR b.limit_bal > f.q3 + 1.5 * (f.q3 - f.q1)"""

_BANDS = "[" + ", ".join(f"'{b}'" for b in S.AGE_LABELS) + "]"

BILL_VS_PAYMENT_BY_AGE_SQL = f"""{_P},
sums AS (
  SELECT age_group, sum(total_bill) AS total_bill, sum(total_pay) AS total_pay
  FROM prepared WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT age_group, CAST(list_position({_BANDS}, age_group) AS INTEGER) AS position, 'total_bill' AS type,
       total_bill AS amount FROM sums
UNION ALL
SELECT age_group, CAST(list_position({_BANDS}, age_group) AS INTEGER), 'total_pay', total_pay FROM sums"""

BILL_PAY_BY_AGE_WIDE_SQL = f"""{_P}
SELECT age_group, sum(total_bill) AS total_bill, sum(total_pay) AS total_pay
FROM prepared WHERE age_group IS NOT NULL GROUP BY age_group"""

RATE_SQL = "count(*) AS n, count(*) FILTER (WHERE def_pay = 1) AS defaults, count(*) FILTER (WHERE def_pay = 1) / count(*) AS default_rate"

DEFAULT_RATE_BY_AGE_BAND_SQL = f"{_P}\nSELECT age_group, {RATE_SQL} FROM prepared GROUP BY age_group"

DEFAULT_RATE_BY_REPAYMENT_STATUS_SQL = f"{_P}\nSELECT pay_sep, {RATE_SQL} FROM prepared GROUP BY pay_sep"

DEFAULT_RATE_BY_EDUCATION_MARRIAGE_SQL = (
    f"{_P}\nSELECT education, marriage, {RATE_SQL} FROM prepared GROUP BY education, marriage"
)

MONTHLY_HISTORY_LONG_SQL = f"{_P}\n" + "\nUNION ALL ".join(
    f"SELECT id, '{m}' AS month, CAST({i} AS INTEGER) AS month_index, pay_{m} AS pay_status, "
    f"bill_amt_{m} AS bill_amt, pay_amt_{m} AS pay_amt FROM prepared"
    for i, m in enumerate(S.MONTHS, start=1)
)

BILL_PAY_BY_MONTH_SQL = f"{_P}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS month, CAST({i} AS INTEGER) AS month_index, count(*) AS n_rows, "
    f"sum(bill_amt_{m}) AS total_bill, sum(pay_amt_{m}) AS total_pay, "
    f"count(*) FILTER (WHERE pay_{m} > 0) AS n_late, count(*) FILTER (WHERE pay_{m} > 0) / count(*) AS late_share "
    f"FROM prepared HAVING count(*) > 0"
    for i, m in enumerate(S.MONTHS, start=1)
)

_MOVES = " UNION ALL ".join(
    f"SELECT '{month}' AS from_month, pay_{month} AS from_status, pay_{after} AS to_status FROM prepared"
    for month, after in zip(S.MONTHS[1:], S.MONTHS)
)

REPAYMENT_ROLL_RATES_SQL = f"""{_P},
moves AS ({_MOVES})
SELECT from_month, from_status, to_status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY from_month, from_status) AS share
FROM moves GROUP BY from_month, from_status, to_status"""
