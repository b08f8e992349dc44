"""Reference SQL (DuckDB dialect) for loading landed CSV lines.

It splits differently from the Spark parser: every comma cuts a piece, and a
piece starts a new field only when an even number of double quotes precedes
it; pieces of one field are joined back with commas.
"""

from __future__ import annotations

from riskloom import schema as S
from riskloom.plans.feed_sql import ACCOUNTS_APPLY_UPDATES_SQL


def _is_null(c: str) -> str:
    return f"lower({c}) IN ('', 'na', 'nan', 'null')"


def _int_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"


def _dec_ok(c: str) -> str:
    return f"regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')"


_DOUBLE_POSITIONS = ", ".join(str(i + 1) for i, c in enumerate(S.COLUMNS) if c in S.DOUBLE_COLUMNS)

_TYPED = ",\n    ".join(
    f"max(CASE WHEN field_no = {i + 1} AND NOT is_null THEN TRY_CAST(v AS {'DOUBLE' if c in S.DOUBLE_COLUMNS else 'BIGINT'}) END) AS {c}"
    for i, c in enumerate(S.COLUMNS)
)

_PARSE = f"""WITH lines AS (SELECT DISTINCT file_name, line_no, line, landed_at FROM account_csv_lines),
firsts AS (SELECT file_name, min(landed_at) AS first_landed FROM lines GROUP BY file_name),
marked AS (
  SELECT l.*, l.landed_at = f.first_landed AS is_read,
         l.line_no = 1 OR replace(replace(l.line, ' ', ''), chr(13), '') = '' AS skipped
  FROM lines l JOIN firsts f USING (file_name)),
data AS (
  SELECT file_name, landed_at, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts
  FROM marked WHERE is_read AND NOT skipped),
pieces AS (
  SELECT file_name, landed_at, line_no, unnest(parts) AS piece, unnest(range(1, len(parts) + 1)) AS i FROM data),
counted AS (
  SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
              PARTITION BY file_name, landed_at, line_no ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
  FROM pieces),
numbered AS (
  SELECT *, sum(CASE WHEN quotes_before % 2 = 0 THEN 1 ELSE 0 END) OVER (
              PARTITION BY file_name, landed_at, line_no ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS field_no
  FROM counted),
joined AS (
  SELECT file_name, landed_at, line_no, field_no, trim(string_agg(piece, ',' ORDER BY i), ' ') AS t
  FROM numbered GROUP BY file_name, landed_at, line_no, field_no),
fields AS (
  SELECT *, {_is_null('u')} AS is_null
  FROM (SELECT *, CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                       THEN substr(t, 2, length(t) - 2) ELSE t END AS u FROM joined)),
checked AS (
  SELECT *, u AS v,
         CASE WHEN field_no = 1 THEN {_int_ok('u')}
              WHEN is_null THEN true
              WHEN field_no IN ({_DOUBLE_POSITIONS}) THEN {_dec_ok('u')}
              ELSE {_int_ok('u')} END AS ok
  FROM fields),
per_line AS (
  SELECT file_name, landed_at, line_no, max(field_no) AS n_fields, bool_and(ok) AS all_ok,
         bool_or(field_no = 1 AND is_null) AS id_missing,
    {_TYPED}
  FROM checked GROUP BY file_name, landed_at, line_no),
status AS (
  SELECT *, CASE WHEN n_fields <> {len(S.COLUMNS)} THEN 'field_count'
                 WHEN id_missing THEN 'missing_id'
                 WHEN NOT all_ok THEN 'bad_value' END AS reason
  FROM per_line)"""

LOAD_ACCOUNT_CSV_SQL = f"""{_PARSE}
SELECT file_name, line_no, {", ".join(S.COLUMNS)} FROM status WHERE reason IS NULL"""

ACCOUNT_CSV_QUARANTINE_SQL = f"""{_PARSE}
SELECT s.file_name, s.line_no, m.line, s.reason
FROM status s JOIN marked m USING (file_name, landed_at, line_no) WHERE s.reason IS NOT NULL"""

CSV_LOAD_MANIFEST_SQL = f"""{_PARSE}
SELECT m.file_name, m.landed_at, count(*) AS n_lines, bool_or(m.is_read) AS is_read,
       count(*) FILTER (WHERE m.is_read AND NOT m.skipped AND s.reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE m.is_read AND NOT m.skipped AND s.reason IS NOT NULL) AS n_quarantined,
       count(*) FILTER (WHERE m.is_read AND m.skipped) AS n_skipped
FROM marked m LEFT JOIN status s USING (file_name, landed_at, line_no)
GROUP BY m.file_name, m.landed_at"""

# a value as text, with NaN as NULL, so that NULL, NaN and numbers of one value compare alike
_TEXT = "coalesce(nullif(CAST(CAST({} AS DOUBLE) AS VARCHAR), 'nan'), '')"

RECONCILE_LANDED_ACCOUNTS_SQL = f"""{_PARSE},
newest AS (
  SELECT {", ".join(S.COLUMNS)},
    row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
  FROM status WHERE reason IS NULL),
current AS ({ACCOUNTS_APPLY_UPDATES_SQL}),
agreed AS (
  SELECT coalesce(f.id, c.account_id) AS id, bool_or(f.id IS NULL) AS no_file, bool_or(c.account_id IS NULL) AS no_table,
    list_filter([{", ".join(f"CASE WHEN NOT bool_or({_TEXT.format('f.' + a)} = {_TEXT.format('c.' + b)}) THEN '{a}' END" for a, b in zip(S.COLUMNS[1:], S.SNAPSHOT_COLUMNS))}],
                lambda x: x IS NOT NULL) AS differing
  FROM (SELECT * FROM newest WHERE rn = 1) f FULL OUTER JOIN current c ON f.id = c.account_id GROUP BY 1)
SELECT id, CASE WHEN no_file THEN 'only_in_table' WHEN no_table THEN 'only_in_files'
                WHEN len(differing) = 0 THEN 'equal' ELSE 'different' END AS status,
       CASE WHEN NOT no_file AND NOT no_table THEN differing END AS differing
FROM agreed"""
