"""Account table queries: layout, cleaning, banding, totals, decoding and data-quality reports.

Every function named after a query takes ``(spark, data_dir)`` and returns a
DataFrame; ``data_dir`` holds one Parquet table per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.functions import bin_right_closed, row_total
from riskloom.operators.projection import (
    drop_by_position,
    drop_missing,
    filter_unknown_codes as filter_codes,
    rename_by_position,
)
from riskloom.sources.tables import csv_scan, missing_values, read_table, table_profile
from riskloom.workspace import mark_complete, output_dir, write_output


def raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account export as stored."""
    return read_table(spark, data_dir, "card_accounts")


def code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code list, one row per (code_set, code); repeated copies are dropped."""
    return read_table(spark, data_dir, "code_labels").dropDuplicates(["code_set", "code"])


def with_age_group(df: DataFrame, age: str = "age", out: str = "age_group") -> DataFrame:
    """Add the right-closed ten-year band of ``age``; NULL for 0, negative or missing ages."""
    return df.withColumn(out, bin_right_closed(age, S.AGE_EDGES, S.AGE_LABELS))


def with_totals(df: DataFrame, bills=S.BILLS, payments=S.PAYMENTS) -> DataFrame:
    """Add the six-month ``total_bill`` and ``total_pay``."""
    return df.withColumns({"total_bill": row_total(bills), "total_pay": row_total(payments)})


def prepare_accounts(raw: DataFrame) -> DataFrame:
    """Clean an account export bound by position.

    Renames the 25 columns to month-based names, keeps rows whose education and
    marriage are known and that have no NULL or NaN anywhere, then adds
    ``age_group``, ``total_bill`` and ``total_pay``. Repeated rows are kept.
    """
    named = rename_by_position(raw, S.COLUMNS)
    clean = drop_missing(filter_codes(named, S.UNKNOWN_CODES))
    return with_totals(with_age_group(clean))


# --- queries -----------------------------------------------------------------


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, and each column's position, name and type."""
    return table_profile(raw_accounts(spark, data_dir))


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without its leading column, whatever that column is called."""
    return drop_by_position(raw_accounts(spark, data_dir), 0)


def rename_account_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with readable month-based names, bound by position."""
    return rename_by_position(raw_accounts(spark, data_dir), S.COLUMNS)


def filter_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose education and marriage are both present and not 0."""
    return filter_codes(raw_accounts(spark, data_dir), S.UNKNOWN_CODES)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    return drop_missing(raw_accounts(spark, data_dir))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, age, age_group`` per row."""
    return with_age_group(raw_accounts(spark, data_dir).select("id", "age"))


def bill_pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, total_bill, total_pay`` per row."""
    raw = raw_accounts(spark, data_dir)
    return with_totals(raw.select("id", *S.RAW_BILLS, *S.RAW_PAYMENTS), S.RAW_BILLS, S.RAW_PAYMENTS).select(
        "id", "total_bill", "total_pay"
    )


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared accounts as a lazy plan over the stored export."""
    return prepare_accounts(raw_accounts(spark, data_dir))


def prepared_accounts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared accounts table the reports read (a new run under ``out``), and return it."""
    return write_output(spark, prepared(spark, data_dir), out, "prepared_accounts", "prepared_accounts")


def decode_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels of sex, education, marriage and September status from the code list.

    The code list is a fixed table of a few dozen rows; it is folded into one
    map per code set and looked up in the projection, so the account table is
    never shuffled.
    """
    raw = raw_accounts(spark, data_dir)
    codes = code_list(spark, data_dir)
    maps = codes.groupBy().agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when(F.col("code_set") == s, F.struct("code", "label")))
            ).alias(s)
            for s in ["sex", "education", "marriage", "pay_status"]
        ]
    )
    m = maps.select(F.struct("*").alias("m")).scalar()
    return raw.select(
        "id",
        F.try_element_at(m["sex"], F.col("sex")).alias("sex_label"),
        F.try_element_at(m["education"], F.col("education")).alias("education_label"),
        F.try_element_at(m["marriage"], F.col("marriage")).alias("marriage_label"),
        F.try_element_at(m["pay_status"], F.col("pay_0")).alias("pay_sep_label"),
    )


def code_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of NULL, unlisted and unknown codes per coded column.

    The nine coded columns are stacked and counted per (column, code) first, so
    the join with the code list sees only distinct codes.
    """
    raw = raw_accounts(spark, data_dir)
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("code_set"), F.col(c).alias("code"))
            for c, s in S.CODED_COLUMNS.items()
        ]
    )
    counts = (
        raw.select(F.inline(stacked))
        .groupBy("column_name", "code_set", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    codes = code_list(spark, data_dir).select("code_set", F.col("code").alias("_code"), "known")
    joined = counts.join(
        codes, (counts["code_set"] == codes["code_set"]) & (counts["code"] == codes["_code"]), "left"
    )
    problem = (
        F.when(F.col("code").isNull(), F.lit("null"))
        .when(F.col("_code").isNull(), F.lit("unlisted"))
        .when(~F.col("known"), F.lit("unknown"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("column_name", "code", "problem", "n_rows")
    )


def missing_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts per column of the export, from one pass."""
    return missing_values(raw_accounts(spark, data_dir))


def account_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row, with the number of distinct versions among them.

    Rows are first counted per distinct full row (grouping treats NULL as equal
    to NULL and NaN as equal to NaN), then per id.
    """
    raw = raw_accounts(spark, data_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def account_export_csv_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the export as header CSV files and load them back with the declared schema.

    This is the plain CSV path of the library: ``csv_scan`` binds the columns
    by position to the declared types, with no inference. NULL is written as an
    empty field and NaN as ``NaN``, so the loaded rows equal the export.
    """
    run = output_dir(spark, out, "account_export_csv")
    path = f"{run}/accounts_csv"
    raw_accounts(spark, data_dir).write.mode("errorifexists").option("header", True).csv(path)
    mark_complete(spark, run)
    return csv_scan(spark, path, schema=S.RAW_SCHEMA)
