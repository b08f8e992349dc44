"""Where jobs write the tables they own, and how reruns replace outputs without deleting anything.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh folder per run, so written tables survive
the loss of any executor and every node sees the same files. A local session
without that setting gets a fresh temporary folder; a cluster session without
it is an error.

Nothing here removes files. Tables are written only to paths that do not
exist yet. An output folder chosen by the caller holds one sortable
``run=<time>-<id>`` folder per run, completed by a ``_COMPLETE`` marker written
last; the newest complete run is the current output, so a rerun replaces the
previous output for every reader while the earlier run stays on disk.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="riskloom-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/riskloom/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted; empty if ``path`` is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    The path must not exist: nothing is ever overwritten. Reading back the
    written files cuts the lineage, so later stages restart from the table,
    not from the whole plan that produced it.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run(spark: SparkSession, root: str) -> str:
    """A new run folder under ``root``; names sort by start time."""
    return f"{root.rstrip('/')}/run={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, run: str) -> None:
    """Mark a run folder complete; written last, after every output of the run."""
    fs, p = _fs(spark, f"{run}/{COMPLETE_MARKER}")
    fs.create(p, False).close()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest complete run folder under ``root``, or None."""
    for name in reversed(list_folders(spark, root, "run=")):
        run = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{run}/{COMPLETE_MARKER}"):
            return run
    return None


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """Where one run of ``job`` writes: a new run under the caller's ``out``, else a fresh shared folder."""
    return new_run(spark, out) if out else run_dir(spark, job)


def write_output(spark: SparkSession, df: DataFrame, out: str | None, job: str, name: str) -> DataFrame:
    """Write one output table of ``job`` in a new run folder (marked complete) and return it."""
    run = output_dir(spark, out, job)
    table = write_table(df, f"{run}/{name}")
    mark_complete(spark, run)
    return table
