"""Writers for published tables, id lists and versioned snapshots.

A published table is replaced by writing a complete new copy next to the old one; readers only
ever see complete copies (those holding Spark's ``_SUCCESS`` marker).  Overwriting a path that
the writing plan still reads would delete the input before the plan finished reading it.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.sources.tables import list_dir, path_exists

_VERSION = re.compile(r"^v=(\d+)$")


def write_parquet(df: DataFrame, path: str) -> str:
    """Write (replace) a Parquet table."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: str | list[str]) -> str:
    """Write (replace) a Parquet table with one folder per value of ``by``.

    Rows are rebalanced on the partition columns first, so each folder is written by few tasks
    and holds few files, while adaptive execution still splits a large folder across tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    balanced = df.hint("rebalance", *cols)
    balanced.write.mode("overwrite").partitionBy(*cols).parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write (replace) a table as CSV files with a header line.

    Values holding commas, double quotes or line breaks are quoted and inner quotes doubled;
    white space around values is kept.  An empty string is written as ``""`` and a NULL as an
    empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def write_id_list(ids: DataFrame, path: str, column: str = "id") -> str:
    """Write ids one per line, no header, no index."""
    ids.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
    return path


def write_day_lines(rows: DataFrame, root: str, start: _dt.date, end: _dt.date) -> None:
    """Write ``content`` of ``rows(day, content)`` as text, one folder ``day=YYYY-MM-DD`` per day
    of ``[start, end)``.

    Each row gives one line: line breaks inside it become spaces, and NULL is written as the JSON
    value ``null``.  The days of the window are replaced and no others.  A day without rows gets
    an empty folder, also where an earlier export left lines there.
    """
    spark = rows.sparkSession
    line = F.coalesce(F.translate("content", "\n\r", "  "), F.lit("null"))
    lines = rows.select(line.alias("content"), F.date_format("day", "yyyy-MM-dd").alias("day"))
    (
        lines.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .text(root)
    )
    written = {r["day"] for r in lines.select("day").distinct().collect()}
    for n in range((end - start).days):
        day = (start + _dt.timedelta(days=n)).isoformat()
        folder = f"{root.rstrip('/')}/day={day}"
        if day in written:
            continue
        if list_dir(spark, folder):
            spark.createDataFrame([], "content string").write.mode("overwrite").text(folder)
        else:
            make_dirs(spark, folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written table holds Spark's ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of a versioned table, oldest first."""
    found = []
    for name in list_dir(spark, root):
        m = _VERSION.match(name)
        if m and is_complete(spark, f"{root.rstrip('/')}/{name}"):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or ``None`` when there is none."""
    versions = snapshot_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def write_new_version(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of a versioned table and return its folder.

    The previous version stays readable until the new one is complete: readers pick the newest
    folder with a ``_SUCCESS`` marker, which Spark writes only after every task committed.  A
    partial folder left by a failed attempt has no marker; the next attempt takes a higher
    number.  One writer per table is assumed.
    """
    spark = df.sparkSession
    taken = [
        int(m.group(1)) for m in (_VERSION.match(n) for n in list_dir(spark, root)) if m
    ]
    path = version_path(root, (max(taken) if taken else 0) + 1)
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
