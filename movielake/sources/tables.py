"""Readers for the raw and published tables.

All readers are lazy DataFrame reads: filters and column selections applied afterwards reach
the file scan (Parquet and JSON), so a job reading two columns of a wide document table reads
only those two columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from movielake.schemas import DOCUMENT

# Named tables of a source folder, one Parquet file or folder each.
SOURCE_TABLES = (
    "films",
    "film_links",
    "ratings",
    "tags",
    "movie_docs",
    "doc_changes",
    "fetch_log",
    "change_feed",
    "id_export",
    "api_responses",
    "change_lines",
)


# A character that does not occur in text data; see ``read_csv``.
NULL_MARKER = "\u0000"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One named table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """CSV with a header line, all values text unless a schema is given.

    Quoted fields may hold commas, doubled double quotes and line breaks; white space around
    values is kept.  An unquoted empty field reads as NULL and a quoted empty field ``""`` as the
    empty string, so text written by ``write_csv`` reads back equal.  Files are read line by
    line, which lets Spark split one large file across many tasks; ``multi_line=True`` lets quoted
    values span lines, but then each file is read by a single task, so use it only for text that
    may hold line breaks (and write such tables as many files).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        # Only unquoted empty fields are NULL: no text equals this marker, so a quoted ""
        # stays an empty string instead of being read as the NULL marker.
        .option("nullValue", NULL_MARKER)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_headerless(
    spark: SparkSession, path: str, names: list[str] | None = None
) -> DataFrame:
    """CSV without a header line: every line is data; columns are ``_c0..`` or ``names``.
    Quoted fields may hold commas and doubled double quotes."""
    df = spark.read.option("header", False).option("escape", '"').csv(path)
    return df.toDF(*names) if names else df


def read_json_prefix(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    schema: T.StructType | str | None = DOCUMENT,
) -> DataFrame | None:
    """JSON lines under ``root`` whose names start with ``prefix`` (one day, or all days).

    Partition columns such as ``day=YYYY-MM-DD`` are kept because ``basePath`` is set.  Returns
    ``None`` when nothing matches, so callers can treat a missing changeset as "no changes"; other
    read errors propagate.
    """
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.json(f"{root.rstrip('/')}/{prefix}*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_change_lines(spark: SparkSession, root: str, day: _dt.date | str | None = None) -> DataFrame | None:
    """Text lines of changeset files ``<root>/day=YYYY-MM-DD/``, of one day or all, as
    ``(line, day)``; ``None`` when there is no such file."""
    folder = f"day={day or '*'}"
    try:
        found = spark.read.option("basePath", root).text(f"{root.rstrip('/')}/{folder}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return found.select(F.col("value").alias("line"), F.col("day").cast("date").alias("day"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table."""
    return spark.read.parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A table written with ``partitionBy``; the partition column is recovered from the folder
    names and, when ``columns`` is given, put back in that order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns) if columns else df


def read_id_export(spark: SparkSession, path: str) -> DataFrame:
    """Ids from a (possibly gzipped) JSON-lines export; every other field is ignored."""
    return spark.read.schema("id long").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]
