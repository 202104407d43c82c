"""Export successful responses into per-day folders continuously as the response log grows.

The log is read as a stream of files in arrival order.  Rows stored late (after rows with a later
fetch time) still land in the folder of their own UTC day, because the day comes from each row's
``ts`` and the file sink appends to whichever ``day=`` folder a row belongs to.  The file sink
commits each micro-batch in its metadata log, and readers of the output list files through that
log, so after a stop and restart no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movielake.operators.fetchlog import export_rows
from movielake.schemas import RESPONSE_LOG

MAX_FILE_AGE = "36500d"


def log_stream(spark: SparkSession, log_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The response log as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(RESPONSE_LOG).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_dir)


def stream_export_days(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every successful row to ``<out_dir>/day=YYYY-MM-DD/`` until all arrived log files
    are read; return the exported rows ``(day, tmdb_id, content)`` as committed."""
    rows = export_rows(log_stream(spark, log_dir, files_per_batch))
    query = (
        rows.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return exported(spark, out_dir)


def exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the export stream so far."""
    return spark.read.parquet(out_dir).select("day", "tmdb_id", "content")
