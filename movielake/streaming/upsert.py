"""Apply changeset files to the snapshot as they arrive.

Changesets land as one folder per day, ``<changes>/day=YYYY-MM-DD/``, holding JSON-lines
documents.  The stream reads them in arrival (modification time) order, one file per micro-batch
by default, and each micro-batch is merged into the versioned snapshot store with the
latest-version rule (``movielake.operators.snapshot.upsert_latest``).  A day that arrives after a
newer day cannot replace the newer version, because versions are days and the merge keeps the
newest.

Exactly-once effect comes from two properties: the checkpoint records which files were read, so
a restart resumes after the last committed batch; and the merge is idempotent, so a batch that
was applied but not yet committed when the job stopped can be applied again without changing the
result.  The snapshot is the only state, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.operators.snapshot import VERSION, versioned
from movielake.plans.snapshot import read_store, refresh_store
from movielake.schemas import DOCUMENT

# Changesets are applied whatever their age: a late file is still a valid change.
MAX_FILE_AGE = "36500d"


def changeset_stream(spark: SparkSession, changes_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Changeset documents as a stream, with ``day`` taken from the ``day=`` folder name."""
    return (
        spark.readStream.schema(T.StructType(DOCUMENT.fields + [T.StructField("day", T.DateType())]))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("basePath", changes_dir)
        .json(changes_dir)
    )


def stream_upsert(
    spark: SparkSession,
    changes_dir: str,
    store: str,
    checkpoint: str,
    initial: DataFrame | None = None,
    files_per_batch: int = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Run the changeset stream until every arrived file is applied; return the snapshot.

    ``initial`` is the snapshot to start from when ``store`` holds no version yet.
    ``max_batches`` stops after that many micro-batches (a bounded run; the next run resumes from
    the checkpoint).
    """
    applied = {"n": 0}

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_store(spark, store, batch.where(F.col("id").isNotNull()), initial)
        applied["n"] += 1

    query = (
        changeset_stream(spark, changes_dir, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and applied["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return current_snapshot(spark, store, initial)


def current_snapshot(spark: SparkSession, store: str, initial: DataFrame | None = None) -> DataFrame:
    """The snapshot in ``store``, or ``initial`` (all versions older than any change)."""
    stored = read_store(spark, store)
    if stored is not None:
        return stored
    if initial is None:
        raise FileNotFoundError(f"no snapshot in {store}")
    return versioned(initial, None).select(*DOCUMENT.fieldNames(), VERSION)
