"""Reference SQL (DuckDB dialect) for the change-feed queries."""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.accounts_sql import prepared_cte
from riskloom.plans.reports_sql import RATE_SQL

_SNAP = ", ".join(S.SNAPSHOT_COLUMNS)

_EVENTS = """ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) AS rn FROM account_updates)
  WHERE rn = 1)"""

_LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, change_id DESC) AS rn FROM ev)
  WHERE rn = 1)"""

_APPLIED = f"""applied AS (
  SELECT id AS account_id, {_SNAP}, CAST(NULL AS BIGINT) AS last_change_id,
         CAST(NULL AS TIMESTAMPTZ) AS last_event_time
  FROM card_accounts WHERE id NOT IN (SELECT account_id FROM latest)
  UNION ALL
  SELECT account_id, {_SNAP}, change_id, event_time FROM latest WHERE op <> 'D')"""

# Common table expressions ending in ``applied``, the current account table after the feed.
APPLIED_CTES = f"{_EVENTS},\n{_LATEST},\n{_APPLIED}"

DEDUP_ACCOUNT_UPDATES_SQL = f"WITH {_EVENTS}\nSELECT * FROM ev"

ACCOUNTS_APPLY_UPDATES_SQL = f"WITH {_EVENTS},\n{_LATEST},\n{_APPLIED}\nSELECT * FROM applied"

CURRENT_PREPARED_ACCOUNTS_SQL = f"""WITH {_EVENTS},
{_LATEST},
{_APPLIED},
cur AS (SELECT account_id AS id, {_SNAP} FROM applied),
{prepared_cte("cur")}
SELECT * FROM prepared"""

ACCOUNT_CHANGE_HISTORY_SQL = f"""WITH {_EVENTS},
h AS (SELECT *, lead(event_time) OVER (PARTITION BY account_id ORDER BY event_time, change_id) AS valid_to FROM ev)
SELECT account_id, change_id, op, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current,
       limit_bal, default_payment_next_month AS def_pay
FROM h WHERE op <> 'D'"""

ACCOUNTS_AS_OF_SQL = f"""WITH {_EVENTS},
before AS (SELECT * FROM ev WHERE event_time < TIMESTAMPTZ '2005-07-01 00:00:00+00'),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, change_id DESC) AS rn FROM before)
  WHERE rn = 1)
SELECT account_id, change_id, event_time, limit_bal, pay_0, default_payment_next_month AS def_pay
FROM latest WHERE op <> 'D'"""

LATE_UPDATE_COUNTS_SQL = f"""WITH {_EVENTS}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS n_late,
       max((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0) AS max_lag_seconds
FROM ev GROUP BY 1"""

BUSIEST_ACCOUNTS_IN_FEED_SQL = """WITH ev AS (SELECT DISTINCT change_id, account_id FROM account_updates),
c AS (SELECT account_id, count(*) AS n_changes FROM ev GROUP BY account_id),
t AS (SELECT count(*) AS total FROM ev),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, account_id) AS INTEGER) AS rank,
             account_id, n_changes, n_changes / total AS share FROM c, t)
SELECT * FROM r WHERE rank <= 20"""

CURRENT_DEFAULT_RATE_BY_AGE_BAND_SQL = f"""WITH {_EVENTS},
{_LATEST},
{_APPLIED},
cur AS (SELECT account_id AS id, {_SNAP} FROM applied),
{prepared_cte("cur")}
SELECT age_group, {RATE_SQL} FROM prepared GROUP BY age_group"""

_DRIFT = [*S.COLUMNS[1:-1], "total_bill", "total_pay", S.LABEL]
_DRIFT_VALUES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _DRIFT)

ACCOUNT_FEATURE_DRIFT_SQL = f"""WITH {_EVENTS},
{_LATEST},
{_APPLIED},
cur AS (SELECT account_id AS id, {_SNAP} FROM applied),
sides AS (
  SELECT 0 AS side, * FROM (WITH {prepared_cte()} SELECT {_DRIFT_VALUES} FROM prepared)
  UNION ALL
  SELECT 1 AS side, * FROM (WITH {prepared_cte("cur")} SELECT {_DRIFT_VALUES} FROM prepared)),
long AS (UNPIVOT sides ON {", ".join(_DRIFT)} INTO NAME feature VALUE v),
c AS (SELECT feature, v, count(*) FILTER (side = 0) AS b, count(*) FILTER (side = 1) AS n FROM long GROUP BY feature, v),
r AS (SELECT *, sum(b) OVER upto AS cb, sum(n) OVER upto AS cn, sum(b) OVER f AS tb, sum(n) OVER f AS tn
      FROM c WINDOW upto AS (PARTITION BY feature ORDER BY v), f AS (PARTITION BY feature))
SELECT feature, CAST(max(tb) AS BIGINT) AS n_before, CAST(max(tn) AS BIGINT) AS n_now,
       sum(b * v) / max(tb) AS mean_before, sum(n * v) / max(tn) AS mean_now,
       max(abs(cb / tb - cn / tn)) AS ks
FROM r GROUP BY feature"""
