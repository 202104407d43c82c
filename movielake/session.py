"""Session-level helpers: where shared intermediate output goes.

Jobs that must write a table (a new snapshot version, a published result, a streaming sink)
write it under a folder every executor can reach.  That folder comes from the session's
``spark.checkpoint.dir`` setting, the same shared folder Spark uses for reliable checkpoints.
On a cluster a job never falls back to a machine-local folder; only a local-mode session
without the setting gets a local one.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    On a cluster the folder must be a shared file system path (HDFS, S3, ...) and cannot be
    guessed, so ``RuntimeError`` is raised when the session names none.  A local-mode session
    (one machine) without the setting gets a fresh local folder instead.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="movielake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job output"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable ``DataFrame.checkpoint()`` writes into the shared folder."""
    sc = spark.sparkContext
    base = shared_dir(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Each run gets its own folder, so a rerun never reads the output it is replacing.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/movielake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` named in this session, once nothing reads it any more."""
    if not path.startswith(f"{shared_dir(spark)}/movielake/"):
        raise ValueError(f"not a folder of this session's runs: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used by iterative jobs so that plans do not grow with the number of iterations and a lost
    executor does not force recomputation from the first iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """While it is open, the shuffle files of each query are removed as soon as the query ends.

    Otherwise they stay until the driver collects its garbage, and a job of many steps holds those
    of all its steps on disk.  Meant for queries whose result is written: a ``DataFrame`` that is
    run again makes its shuffle files again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
