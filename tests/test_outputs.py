"""Reruns and replays: outputs are replaced for readers, never appended twice, never deleted."""

import os
import tempfile

from riskloom.plans import landing, report_job
from riskloom.streaming.common import read_batches, write_batch
from riskloom.workspace import latest_run, list_folders


def test_report_job_rerun_replaces_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-job-")
    lines = landing.landed_lines(spark, sf001)
    first = {r.report: r.n_rows for r in report_job.run_report_job(spark, lines, out).collect()}
    second = {r.report: r.n_rows for r in report_job.run_report_job(spark, lines, out).collect()}
    assert first == second
    assert set(first) == {
        "load_account_csv", "account_csv_quarantine", "prepared_accounts", "sex_ratio", "default_ratio",
        "marriage_ratio", "credit_limit_by_age", "bill_vs_payment_by_age", "default_model_report",
    }
    runs = list_folders(spark, out, "run=")
    assert len(runs) == 2 and latest_run(spark, out).endswith(runs[-1])
    current = report_job.current_output(spark, out, "default_ratio")
    assert current.count() == first["default_ratio"]
    assert report_job.current_output(spark, out, "default_model_report").count() == 1


def test_replayed_batch_is_written_once(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="batches-"), "out")
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    write_batch(df, out, 0)
    write_batch(df, out, 0)
    write_batch(df.where("x = 1"), out, 1)
    assert sorted(r.x for r in read_batches(spark, out, "x bigint").collect()) == [1, 1, 2]
    assert read_batches(spark, os.path.join(out, "missing"), "x bigint").count() == 0
