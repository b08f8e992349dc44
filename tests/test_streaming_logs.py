"""The streaming load looks up the file names of earlier batches in a bounded number of tables and forgets none."""

import datetime as dt

from riskloom import schema as S
from riskloom.streaming import common, ingest

MANY = common.MERGE_EVERY + 2


def test_file_names_read_long_ago_are_skipped(spark, tmp_path):
    """Made-up files of one account each; the first file lands again after many batches."""
    out = f"{tmp_path}/out"
    line = ",".join(["7", *["1"] * 24])

    def land(name: str, batch_id: int) -> None:
        rows = [(name, 2, line, dt.datetime(2005, 10, 1) + dt.timedelta(hours=batch_id))]
        ingest.load_batch(spark, spark.createDataFrame(rows, S.LINES_SCHEMA), out, batch_id)

    for b in range(MANY):
        land(f"file_{b}.csv", b)
    land("file_0.csv", MANY)
    names = common.read_log_before(spark, f"{out}/files", MANY, "file_name string")
    assert names.count() == MANY
    assert len({f.split("/attempt=")[0] for f in names.inputFiles()}) <= 3
    loaded = [r.file_name for r in ingest.read_ingested(spark, out).collect()]
    assert sorted(loaded) == sorted(f"file_{b}.csv" for b in range(MANY))
