"""Running hourly response counts per HTTP status from the response log read as a stream.

A streaming aggregation over one-hour event-time windows keeps, per (UTC hour, status), the row
count and the set of ids seen; both live in the state store under the checkpoint, so they survive
a stop and restart.  Each micro-batch emits the groups it changed (update mode), written to
``<out>/batch=<id>`` -- a replayed batch rewrites the same folder -- and the current counts are
the newest row of each group.  Rows stored late still count in their own hour.  ``late_limit`` (e.g. ``"7 days"``)
lets the state of hours older than that be dropped; without it nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.streaming.export import log_stream


def hourly_status_counts(log: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Streaming (or batch) aggregation: rows and distinct ids per UTC hour and status.

    Hours are one-hour tumbling event-time windows on ``ts``; they are aligned to the epoch, so a
    window starts at a UTC clock hour.  With ``late_limit`` the watermark on ``ts`` lets Spark
    drop the state of hours that can no longer change."""
    if late_limit:
        log = log.withWatermark("ts", late_limit)
    grouped = log.groupBy(F.window("ts", "1 hour").alias("w"), "http_status").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("tmdb_id").alias("id_set")
    )
    return grouped.select(F.col("w.start").alias("hour"), "http_status", "rows", "id_set")


def stream_fetch_monitor(
    spark: SparkSession,
    log_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    late_limit: str | None = None,
) -> DataFrame:
    """Run the monitor until every arrived log file is read; return the current counts."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.select("hour", "http_status", "rows", F.size("id_set").cast("long").alias("ids")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/batch={batch_id}")

    query = (
        hourly_status_counts(log_stream(spark, log_dir, files_per_batch), late_limit)
        .writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_counts(spark, out_dir)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted row of every (hour, status)."""
    updates = spark.read.parquet(out_dir)
    w = Window.partitionBy("hour", "http_status").orderBy(F.col("batch").desc())
    return (
        updates.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("hour", "http_status", "rows", "ids")
    )
