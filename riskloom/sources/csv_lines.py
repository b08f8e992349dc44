"""Parsing landed account CSV files kept as one row per physical line.

Landed files arrive as rows ``(file_name, line_no, line, landed_at)``. A file
may land more than once; only the copy with the earliest ``landed_at`` is
read. Line 1 is the header and blank lines carry nothing; every other line
is either loaded as a typed account row or quarantined with a reason, so no
line is lost silently.

Parsing is a single projection of built-in string functions (split, trim,
regular expressions, ``try_cast``), so it runs in the executors' JVM with no
Python worker and scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schema as S

# Field texts meaning "no value", compared in lower case after trimming and unquoting.
NULL_TOKENS = ["", "na", "nan", "null"]
# Integer fields: optional minus and digits; the 64-bit range is checked by try_cast.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Decimal fields: optional minus, digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

def mark_first_copy(lines: DataFrame) -> DataFrame:
    """Flag ``is_read`` on each file's earliest landed copy.

    The earliest landing per file name is one aggregate with one row per
    file; it is joined back on the file name.
    """
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("_first_landed"))
    return (
        lines.join(first, "file_name")
        .withColumn("is_read", F.col("landed_at") == F.col("_first_landed"))
        .drop("_first_landed")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_f``, the line's fields after splitting, trimming and unquoting.

    Splitting happens once per line, before any join: the line status tests
    read the join's output, so the optimizer keeps them above the join and
    the split stays one computed column instead of being repeated inside them.
    """
    return lines.withColumn("_f", _split_fields(F.col("line")))


def _split_fields(line: Column) -> Column:
    """Fields of a line: a comma separates where an even number of double quotes precedes it.

    Between quotes, every second stretch of text lies outside them. Commas there
    become newlines, which a line cannot hold, and the line is split at those.
    The work grows with the length of the line only.
    """
    body = F.regexp_replace(line, "\r\\z", "")
    stretches = F.transform(F.split(body, '"', -1), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit("\n"))).otherwise(s))
    fields = F.split(F.array_join(stretches, '"'), "\n", -1)
    return F.transform(fields, lambda x: _unquote(F.trim(x)))


def _unquote(t: Column) -> Column:
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - F.lit(2))).otherwise(t)


def _is_null_token(v: Column) -> Column:
    return F.lower(v).isin(NULL_TOKENS)


def _parses(v: Column, is_double: bool) -> Column:
    if is_double:
        return v.rlike(DECIMAL_PATTERN)
    return v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()


def classify_lines(
    lines: DataFrame,
    names: Sequence[str] = S.COLUMNS,
    doubles: set[str] = S.DOUBLE_COLUMNS,
) -> DataFrame:
    """Classify and type each line of a table that already has ``is_read`` (and maybe ``_f``).

    Adds ``status`` ('loaded', 'quarantined', 'skipped', or NULL for copies not
    read), ``reason`` for quarantined lines, and one typed column per name.
    """
    names = list(names)
    parsed = lines if "_f" in lines.columns else with_fields(lines)
    header = F.col("line_no") == 1
    blank = F.regexp_replace(F.col("line"), "[ \r]", "") == ""

    vals = [F.get(F.col("_f"), i) for i in range(len(names))]
    right_count = F.size("_f") == len(names)
    id_missing = _is_null_token(vals[0])
    all_valid = None
    for i, (n, v) in enumerate(zip(names, vals)):
        ok = _parses(v, n in doubles) if i == 0 else (_is_null_token(v) | _parses(v, n in doubles))
        all_valid = ok if all_valid is None else all_valid & ok
    good = right_count & all_valid

    reason = (
        F.when(~right_count, F.lit("field_count"))
        .when(id_missing, F.lit("missing_id"))
        .when(~all_valid, F.lit("bad_value"))
    )
    status = (
        F.when(~F.col("is_read"), F.lit(None).cast("string"))
        .when(header | blank, F.lit("skipped"))
        .when(good, F.lit("loaded"))
        .otherwise(F.lit("quarantined"))
    )
    typed = {
        n: F.when(F.col("status") == "loaded", F.when(~_is_null_token(v), v.try_cast("double" if n in doubles else "bigint")))
        for n, v in zip(names, vals)
    }
    return (
        parsed.withColumn("status", status)
        .withColumn("reason", F.when(F.col("status") == "quarantined", reason))
        .withColumns(typed)
        .drop("_f")
    )


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line, classified and typed (see :func:`classify_lines`).

    Every line of a landed copy must be one row; line texts are not compared or
    shuffled to remove repeats.
    """
    return classify_lines(mark_first_copy(with_fields(lines)))


def loaded_rows(parsed: DataFrame, names: Sequence[str] = S.COLUMNS) -> DataFrame:
    """Typed account rows of the good lines: ``file_name, line_no`` and the account columns."""
    return parsed.where(F.col("status") == "loaded").select("file_name", "line_no", *names)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Bad data lines with the stored text and the reason they were rejected."""
    return parsed.where(F.col("status") == "quarantined").select("file_name", "line_no", "line", "reason")


def load_manifest(parsed: DataFrame) -> DataFrame:
    """Per landed copy: lines, whether it was read, and how many lines were loaded, quarantined or skipped."""
    st = F.col("status")
    return parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_or("is_read").alias("is_read"),
        F.count_if(st == "loaded").alias("n_loaded"),
        F.count_if(st == "quarantined").alias("n_quarantined"),
        F.count_if(st == "skipped").alias("n_skipped"),
    )
