"""Shared plumbing for jobs: reading a source folder and publishing outputs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from movielake.session import new_run_dir
from movielake.sources.sinks import write_parquet, write_partitioned
from movielake.sources.tables import read_table

T = TypeVar("T")


def tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """The named tables of a source folder, in the order asked."""
    return [read_table(spark, source_dir, n) for n in names]


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The caller's output folder, or a fresh one under the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def publish(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write a table (optionally one folder per value of ``partition_by``) and return it read
    back, so later steps read the written copy instead of recomputing the plan."""
    spark = df.sparkSession
    if partition_by:
        write_partitioned(df, path, partition_by)
        return spark.read.option("basePath", path).parquet(path).select(*df.columns)
    write_parquet(df, path)
    return spark.read.parquet(path)


def run_concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark jobs from a small thread pool so the scheduler can overlap their
    stages; results keep the keys of ``tasks``.  The first failure is raised."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


class CheckFailed(AssertionError):
    """A data-quality check found rows that break its rule."""
