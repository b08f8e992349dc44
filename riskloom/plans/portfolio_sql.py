"""Reference SQL (DuckDB dialect) for the portfolio reports."""

from __future__ import annotations

from riskloom.plans.accounts_sql import is_nan

_EVENTS = """WITH ev AS (SELECT DISTINCT ON (change_id) * FROM account_updates)"""

LATE_PAYMENT_EPISODES_SQL = f"""{_EVENTS},
known AS (SELECT *, op <> 'D' AND pay_0 > 0 AS late FROM ev WHERE op = 'D' OR pay_0 IS NOT NULL),
walked AS (
  SELECT *, lag(late, 1, false) OVER w AS was_late FROM known
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, change_id)),
numbered AS (
  SELECT *, sum(CAST(late AND NOT was_late AS INT)) OVER (PARTITION BY account_id ORDER BY event_time, change_id) AS run,
         lead(event_time) OVER (PARTITION BY account_id ORDER BY event_time, change_id) AS next_time
  FROM walked)
SELECT account_id, arg_min(change_id, (event_time, change_id)) AS first_change_id, min(event_time) AS started_at,
       (array_agg(next_time ORDER BY event_time DESC, change_id DESC))[1] AS ended_at,
       count(*) AS n_events, max(pay_0) AS worst_status
FROM numbered WHERE late GROUP BY account_id, run"""

CHANGE_FEED_AUDIT_SQL = f"""{_EVENTS},
walked AS (
  SELECT *, lag(op) OVER (PARTITION BY account_id ORDER BY event_time, change_id) AS previous,
         count(*) OVER (PARTITION BY account_id, event_time) AS n_same
  FROM ev),
state AS (
  SELECT *, CASE WHEN previous IS NULL THEN account_id IN (SELECT id FROM card_accounts) ELSE previous <> 'D' END AS is_open
  FROM walked)
SELECT change_id, account_id, op, event_time, 'insert_existing' AS problem FROM state WHERE op = 'I' AND is_open
UNION ALL SELECT change_id, account_id, op, event_time, 'update_missing' FROM state WHERE op = 'U' AND NOT is_open
UNION ALL SELECT change_id, account_id, op, event_time, 'delete_missing' FROM state WHERE op = 'D' AND NOT is_open
UNION ALL SELECT change_id, account_id, op, event_time, 'same_time' FROM state WHERE n_same > 1"""

_LIMIT = f"CASE WHEN limit_bal IS NULL OR {is_nan('limit_bal')} THEN 0 ELSE limit_bal END"

MONTHLY_PORTFOLIO_MOVEMENT_SQL = f"""{_EVENTS},
utc AS (SELECT *, timezone('UTC', event_time) AS t, {_LIMIT} AS credit FROM ev),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(t)) FROM utc), (SELECT max(t) FROM utc), INTERVAL 1 MONTH)) AS m),
base AS (SELECT id AS account_id, max({_LIMIT}) AS credit FROM card_accounts GROUP BY id),
everyone AS (SELECT account_id FROM base UNION SELECT account_id FROM utc),
edges AS (SELECT m AS edge FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months),
last_event AS (
  SELECT edge, account_id, arg_max(op, (t, change_id)) AS op, arg_max(credit, (t, change_id)) AS credit
  FROM edges JOIN utc ON t < edge GROUP BY edge, account_id),
state AS (
  SELECT e.edge, a.account_id,
         CASE WHEN l.op IS NULL THEN b.account_id IS NOT NULL ELSE l.op <> 'D' END AS is_open,
         CASE WHEN l.op IS NULL THEN b.credit ELSE l.credit END AS credit
  FROM edges e CROSS JOIN everyone a
  LEFT JOIN last_event l ON l.edge = e.edge AND l.account_id = a.account_id
  LEFT JOIN base b ON b.account_id = a.account_id)
SELECT strftime(m, '%Y-%m') AS month,
       count(*) FILTER (WHERE s.is_open) AS accounts_start,
       count(*) FILTER (WHERE e.is_open AND NOT s.is_open) AS accounts_opened,
       count(*) FILTER (WHERE s.is_open AND NOT e.is_open) AS accounts_closed,
       count(*) FILTER (WHERE e.is_open) AS accounts_end,
       coalesce(sum(s.credit) FILTER (WHERE s.is_open), 0) AS limit_start,
       coalesce(sum(e.credit) FILTER (WHERE e.is_open AND NOT s.is_open), 0) AS limit_opened,
       coalesce(sum(s.credit) FILTER (WHERE s.is_open AND NOT e.is_open), 0) AS limit_closed,
       coalesce(sum(e.credit - s.credit) FILTER (WHERE s.is_open AND e.is_open), 0) AS limit_changed,
       coalesce(sum(e.credit) FILTER (WHERE e.is_open), 0) AS limit_end
FROM months JOIN state s ON s.edge = m JOIN state e ON e.edge = m + INTERVAL 1 MONTH AND e.account_id = s.account_id
GROUP BY m"""

DEFAULT_VINTAGES_SQL = f"""{_EVENTS},
utc AS (SELECT *, datediff('month', DATE '2000-01-01', timezone('UTC', event_time)) AS m FROM ev),
opened AS (
  SELECT account_id, min((event_time, change_id)) AS opening, arg_min(m, (event_time, change_id)) AS cohort
  FROM utc WHERE op = 'I' GROUP BY account_id),
fallen AS (
  SELECT account_id, min(m) AS m FROM utc JOIN opened USING (account_id)
  WHERE default_payment_next_month = 1 AND (event_time, change_id) >= opening GROUP BY account_id),
accounts AS (SELECT o.cohort, f.m - o.cohort AS since FROM opened o LEFT JOIN fallen f USING (account_id)),
steps AS (
  SELECT cohort, unnest(generate_series(0, (SELECT max(m) FROM utc) - cohort)) AS months_since
  FROM (SELECT DISTINCT cohort FROM accounts))
SELECT strftime(DATE '2000-01-01' + to_months(CAST(cohort AS INT)), '%Y-%m') AS cohort, CAST(months_since AS INT) AS months_since,
       count(*) AS n_accounts, count(*) FILTER (WHERE since <= months_since) AS n_defaulted,
       count(*) FILTER (WHERE since <= months_since) / count(*) AS default_rate
FROM steps JOIN accounts USING (cohort) GROUP BY cohort, months_since"""
