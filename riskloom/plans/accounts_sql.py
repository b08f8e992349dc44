"""Reference SQL (DuckDB dialect) for the account queries, over tables registered under their names.

Tests run these in DuckDB and compare the answers with the Spark queries.
"""

from __future__ import annotations

from riskloom import schema as S


def is_nan(c: str) -> str:
    """NaN test for DuckDB that holds even where Parquet statistics would let ``isnan`` be folded away."""
    return f"(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


_RENAMES = ",\n    ".join(f"{raw} AS {new}" for raw, new in zip(S.RAW_COLUMNS, S.COLUMNS))
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in S.COLUMNS)
_NOT_NAN = " AND ".join(f"NOT {is_nan(c)}" for c in S.COLUMNS if c in S.DOUBLE_COLUMNS)
_AGE_BAND = (
    "CASE "
    + " ".join(
        f"WHEN age > {lo} AND age <= {hi} THEN '{lab}'"
        for lo, hi, lab in zip(S.AGE_EDGES[:-1], S.AGE_EDGES[1:-1], S.AGE_LABELS[:-1])
    )
    + f" WHEN age > {S.AGE_EDGES[-2]} THEN '{S.AGE_LABELS[-1]}' END"
)
_TOTAL_BILL = " + ".join(S.BILLS)
_TOTAL_PAY = " + ".join(S.PAYMENTS)


def prepared_cte(source: str = "card_accounts") -> str:
    """``named`` and ``prepared`` common table expressions over an export-shaped table."""
    return f"""named AS (
  SELECT
    {_RENAMES}
  FROM {source}),
prepared AS (
  SELECT *, {_AGE_BAND} AS age_group,
         {_TOTAL_BILL} AS total_bill,
         {_TOTAL_PAY} AS total_pay
  FROM named
  WHERE education <> 0 AND marriage <> 0 AND {_NOT_NULL} AND {_NOT_NAN})"""


PREPARED_ACCOUNTS_SQL = f"WITH {prepared_cte()}\nSELECT * FROM prepared"

ACCOUNT_PROFILE_SQL = """
WITH cols AS (
  SELECT column_name, data_type, row_number() OVER () - 1 AS position
  FROM (SELECT column_name, CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                                 ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE SELECT * FROM card_accounts)))
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT count(*) FROM card_accounts) AS n_rows,
       CAST((SELECT count(*) FROM cols) AS INTEGER) AS n_columns
FROM cols"""

DROP_INDEX_COLUMN_SQL = "SELECT * EXCLUDE (id) FROM card_accounts"

RENAME_ACCOUNT_COLUMNS_SQL = f"SELECT {_RENAMES} FROM card_accounts"

FILTER_UNKNOWN_CODES_SQL = "SELECT * FROM card_accounts WHERE education <> 0 AND marriage <> 0"

DROP_MISSING_ROWS_SQL = (
    "SELECT * FROM card_accounts WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in S.RAW_COLUMNS)
    + " AND "
    + " AND ".join(f"NOT {is_nan(c)}" for c in S.RAW_COLUMNS if c in S.RAW_DOUBLE_COLUMNS)
)

AGE_BAND_SQL = f"SELECT id, age, {_AGE_BAND} AS age_group FROM card_accounts"

BILL_PAY_TOTALS_SQL = (
    f"SELECT id, {' + '.join(S.RAW_BILLS)} AS total_bill, {' + '.join(S.RAW_PAYMENTS)} AS total_pay "
    "FROM card_accounts"
)

DECODE_ACCOUNT_CODES_SQL = """
WITH codes AS (SELECT DISTINCT code_set, code, label FROM code_labels)
SELECT a.id,
  (SELECT label FROM codes WHERE code_set = 'sex' AND code = a.sex) AS sex_label,
  (SELECT label FROM codes WHERE code_set = 'education' AND code = a.education) AS education_label,
  (SELECT label FROM codes WHERE code_set = 'marriage' AND code = a.marriage) AS marriage_label,
  (SELECT label FROM codes WHERE code_set = 'pay_status' AND code = a.pay_0) AS pay_sep_label
FROM card_accounts a"""

_CODED_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{s}' AS code_set, {c} AS code FROM card_accounts"
    for c, s in S.CODED_COLUMNS.items()
)

CODE_VALIDITY_REPORT_SQL = f"""
WITH stacked AS (
  {_CODED_UNION}),
codes AS (SELECT code_set, code, bool_and(known) AS known FROM code_labels GROUP BY code_set, code),
classified AS (
  SELECT s.column_name, s.code,
         CASE WHEN s.code IS NULL THEN 'null'
              WHEN c.code IS NULL THEN 'unlisted'
              WHEN NOT c.known THEN 'unknown' END AS problem
  FROM stacked s LEFT JOIN codes c ON s.code_set = c.code_set AND s.code = c.code)
SELECT column_name, code, problem, count(*) AS n_rows
FROM classified WHERE problem IS NOT NULL
GROUP BY column_name, code, problem"""

MISSING_VALUES_PER_COLUMN_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null, "
    + (f"CAST(count(*) FILTER (WHERE {is_nan(c)}) AS BIGINT)" if c in S.RAW_DOUBLE_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS n_nan FROM card_accounts"
    for i, c in enumerate(S.RAW_COLUMNS)
)

ACCOUNT_DUPLICATES_REPORT_SQL = f"""
WITH versions AS (
  SELECT id, count(*) AS n FROM card_accounts GROUP BY {", ".join(S.RAW_COLUMNS)})
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions GROUP BY id HAVING sum(n) > 1"""

ACCOUNT_EXPORT_CSV_ROUND_TRIP_SQL = "SELECT * FROM card_accounts"
