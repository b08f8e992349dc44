"""Loading landed account CSV files into typed tables, with quarantine and an audit manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schema as S
from riskloom.operators.changes import latest_events
from riskloom.operators.reconcile import reconcile
from riskloom.plans.accounts import raw_accounts
from riskloom.plans.feed import current_accounts_of, updates
from riskloom.sources.csv_lines import load_manifest, loaded_rows, parse_landed_lines, quarantined_lines
from riskloom.sources.tables import read_table
from riskloom.workspace import mark_complete, output_dir, run_dir, write_table


@dataclass
class LoadedFiles:
    """The three tables a load writes: typed accounts, quarantined lines and the manifest."""

    accounts: DataFrame
    quarantine: DataFrame
    manifest: DataFrame


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_csv_lines")


def load_lines(
    lines: DataFrame, out_dir: str, names: tuple[str, str, str] = ("accounts", "quarantine", "manifest")
) -> LoadedFiles:
    """Parse landed lines once and write the accounts, quarantine and manifest tables under ``out_dir``.

    ``out_dir`` must be a new folder. The parsed lines are written once to the
    shared folder and the three tables are made from them, so the text is split
    and typed once and a lost executor costs no second parse.
    """
    parsed = write_table(parse_landed_lines(lines), f"{run_dir(lines.sparkSession, 'parsed_lines')}/parsed")
    accounts = write_table(loaded_rows(parsed), f"{out_dir}/{names[0]}")
    quarantine = write_table(quarantined_lines(parsed), f"{out_dir}/{names[1]}")
    manifest = write_table(load_manifest(parsed), f"{out_dir}/{names[2]}")
    return LoadedFiles(accounts, quarantine, manifest)


# --- queries -------------------------------------------------------------------


def load_account_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed account rows of the good lines; the quarantine and manifest are written beside them.

    Each load is a new run under ``out`` (marked complete when all three
    tables are written), so a rerun replaces the current load without
    deleting the previous one.
    """
    run = output_dir(spark, out, "load_account_csv")
    loaded = load_lines(landed_lines(spark, data_dir), run)
    mark_complete(spark, run)
    return loaded.accounts


def account_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_lines(parse_landed_lines(landed_lines(spark, data_dir)))


def csv_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_manifest(parse_landed_lines(landed_lines(spark, data_dir)))


def newest_file_rows(parsed: DataFrame) -> DataFrame:
    """One loaded row per account id: that of the file that landed last, then of the greater file name and line."""
    return latest_events(parsed.where(F.col("status") == "loaded"), "id", ["landed_at", "file_name", "line_no"], S.COLUMNS[1:])


def reconcile_landed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that only the landed files or only the current account table have, and the fields in which both differ.

    Both sides are written once, as the comparison reads them more than once.
    """
    folder = run_dir(spark, "reconcile_landed_accounts")
    files = write_table(newest_file_rows(parse_landed_lines(landed_lines(spark, data_dir))), f"{folder}/files")
    table = current_accounts_of(raw_accounts(spark, data_dir), updates(spark, data_dir)).withColumnRenamed("account_id", "id")
    fields = dict(zip(S.COLUMNS[1:], S.SNAPSHOT_COLUMNS))
    return reconcile(files, write_table(table, f"{folder}/table"), "id", fields, "only_in_files", "only_in_table")
