"""The credit-default batch job: landed CSV lines in, every report and the model report out.

    python -m riskloom.plans.report_job --lines <landed-lines table> --out <folder>

Steps: parse the landed lines (typed accounts, quarantine, manifest), clean the
loaded rows into prepared accounts, write the share, distribution and
bill-versus-payment reports, fit and evaluate the default model, and return a
manifest with one row per written output.

Each run writes every output as its own table in a new ``run=...`` folder of
the output folder and marks the run complete last. The newest complete run is
the current output (:func:`current_output`), so a rerun on the same input
replaces every output for readers and returns the same manifest; nothing is
appended to an earlier run and nothing is deleted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import reports
from riskloom.plans.accounts import prepare_accounts
from riskloom.plans.default_model import default_model_report_of
from riskloom.plans.landing import landed_lines, load_lines
from riskloom.workspace import latest_run, mark_complete, new_run, run_dir, write_table

REPORTS = {
    "sex_ratio": reports.sex_ratio_of,
    "default_ratio": reports.default_ratio_of,
    "marriage_ratio": reports.marriage_ratio_of,
    "credit_limit_by_age": reports.credit_limit_by_age_of,
    "bill_vs_payment_by_age": reports.bill_vs_payment_by_age_of,
}


def run_report_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Run the whole job on landed lines; every output is a table ``<run>/<name>`` of a new run under ``out``.

    Returns ``(report, n_rows)`` per written output.
    """
    run = new_run(spark, out)
    loaded = load_lines(lines, run, ("load_account_csv", "account_csv_quarantine", "csv_load_manifest"))
    written = {"load_account_csv": loaded.accounts, "account_csv_quarantine": loaded.quarantine}
    accounts = loaded.accounts.drop("file_name", "line_no")
    prepared = write_table(prepare_accounts(accounts), f"{run}/prepared_accounts")
    written["prepared_accounts"] = prepared
    for name, build in REPORTS.items():
        written[name] = write_table(build(prepared), f"{run}/{name}")
    written["default_model_report"] = write_table(
        default_model_report_of(spark, prepared, f"{run}/default_model"), f"{run}/default_model_report"
    )
    counts = [(name, df.count()) for name, df in written.items()]
    manifest = spark.createDataFrame(counts, "report string, n_rows bigint")
    manifest = write_table(manifest.coalesce(1), f"{run}/manifest")
    mark_complete(spark, run)
    return manifest


def current_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete run under ``out``."""
    run = latest_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no complete run under {out}")
    return spark.read.parquet(f"{run}/{name}")


def credit_default_report_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return run_report_job(spark, landed_lines(spark, data_dir), out or run_dir(spark, "credit_default_report_run"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lines", required=True, help="Parquet table of landed CSV lines")
    parser.add_argument("--out", required=True, help="output folder; each run adds a run folder that becomes current")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("credit-default-report").getOrCreate()
    manifest = run_report_job(spark, spark.read.parquet(args.lines), args.out)
    for row in manifest.orderBy(F.col("report")).collect():
        print(f"{row.report}\t{row.n_rows}")


if __name__ == "__main__":
    main()
