"""Snapshot jobs: merging changesets into the document snapshot and auditing changes.

The snapshot store is a folder of immutable versions: a refresh writes ``<store>/v=<n>/`` and
readers only use versions whose write completed, so the previous snapshot stays readable until
the new one is done and a merge never overwrites the files it is reading.  Most refreshes write
only their changes (a delta); readers merge the newest full base with the deltas after it by the
same latest-version rule, and every few refreshes a full base is written again.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.functions.json_text import has_integer, is_json_object, object_fields, read_object
from movielake.operators import snapshot as sn
from movielake.operators.relational import join_skew_safe
from movielake.plans.common import output_dir, publish, tables
from movielake.schemas import ADDED_FIELDS, DOCUMENT
from movielake.sources.sinks import is_complete, version_path
from movielake.sources.tables import list_dir, path_exists, read_change_lines, read_json_prefix, read_table, table_path


def _days(changes: DataFrame, days: Iterable[_dt.date | str] | None) -> DataFrame:
    if days is None:
        return changes
    wanted = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d) for d in days]
    return changes.where(F.col("day").isin(*wanted))


def upsert_snapshot(
    spark: SparkSession, source_dir: str, days: Iterable[_dt.date | str] | None = None
) -> DataFrame:
    """Union merge of the changesets (all days, or the given days) into the snapshot.

    The snapshot table holds no row twice, so only the change rows need deduplicating; the kept
    snapshot rows are disjoint from them by id."""
    docs, changes = tables(spark, source_dir, "movie_docs", "doc_changes")
    return sn.upsert_snapshot(docs, _days(changes, days), dedupe_current=False)


def upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every document id across the snapshot and all changesets."""
    docs, changes = tables(spark, source_dir, "movie_docs", "doc_changes")
    return sn.upsert_latest(docs, changes)


def change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per changeset day and id: insert or update, and the fields that changed."""
    docs, changes = tables(spark, source_dir, "movie_docs", "doc_changes")
    return sn.change_audit(docs, changes)


def document_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """All versions of every document with their validity periods, written to ``<out>/history``."""
    docs, changes = tables(spark, source_dir, "movie_docs", "doc_changes")
    return publish(sn.document_history(docs, changes), f"{output_dir(spark, 'document_history', out_dir)}/history")


def search_index_feed(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily changes that keep an outside search index equal to the search table, written to
    ``<out>/feed/day=YYYY-MM-DD``."""
    out = output_dir(spark, "search_index_feed", out_dir)
    feed = sn.search_index_feed(document_history(spark, source_dir, out))
    return publish(feed, f"{out}/feed", "day")


def changeset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per changeset day: size, corrupt lines, distinct ids and fields missing all day."""
    (changes,) = tables(spark, source_dir, "doc_changes")
    return sn.changeset_profile(changes)


# Store layout: ``<store>/v=<n>/base/`` holds a whole snapshot, ``<store>/v=<n>/delta/`` the
# changes of one refresh, each complete once Spark's ``_SUCCESS`` marker is written.
BASE, DELTA = "base", "delta"
# A refresh writes a new base instead of a delta once this many deltas follow the last base.
COMPACT_EVERY = 8
_VERSION = re.compile(r"^v=(\d+)$")


def store_versions(spark: SparkSession, store: str) -> list[tuple[int, str, str]]:
    """Complete versions of a snapshot store as ``(number, kind, path)``, oldest first."""
    found = []
    for name in list_dir(spark, store):
        m = _VERSION.match(name)
        if not m:
            continue
        for kind in (BASE, DELTA):
            path = f"{store.rstrip('/')}/{name}/{kind}"
            if is_complete(spark, path):
                found.append((int(m.group(1)), kind, path))
    return sorted(found)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The current snapshot: the newest base merged with the deltas written after it.

    The merge is the latest-version rule, so a base plus its deltas equals the snapshot a full
    rewrite would have produced.  A base holds one row per id, so only ids named by a delta are
    merged; the other base rows pass through an anti-join on the delta ids (broadcast when their
    count fits), without a shuffle of the whole base.  ``None`` when the store holds no complete
    base."""
    versions = store_versions(spark, store)
    bases = [v for v in versions if v[1] == BASE]
    if not bases:
        return None
    base_no, _, base_path = bases[-1]
    deltas = [path for no, kind, path in versions if kind == DELTA and no > base_no]
    base = spark.read.parquet(base_path)
    if not deltas:
        return base
    delta = spark.read.option("mergeSchema", True).parquet(*deltas)
    ids = delta.select("id").distinct()
    untouched = join_skew_safe(base, ids, "id", "left_anti")
    touched = join_skew_safe(base, ids, "id", "left_semi")
    merged = sn.pick_latest(touched.unionByName(delta, allowMissingColumns=True))
    return merged.select(*sn.snapshot_columns(base, delta)).unionByName(untouched, allowMissingColumns=True)


def _next_version_path(spark: SparkSession, store: str, kind: str) -> str:
    taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_dir(spark, store)) if m]
    return f"{version_path(store, (max(taken) if taken else 0) + 1)}/{kind}"


def refresh_store(
    spark: SparkSession,
    store: str,
    changes: DataFrame | None,
    initial: DataFrame | None = None,
    compact_every: int = COMPACT_EVERY,
    added: Iterable[str] = (),
) -> DataFrame:
    """Apply ``changes`` to the snapshot store and return the current snapshot.

    ``added`` names fields of ``changes`` to keep beyond the declared document columns; the
    snapshot has them from then on.

    The current snapshot is read from ``store`` (newest base and later deltas), else ``initial``.
    - snapshot and changes: the changes, reduced to one row per id, are written as a new delta
      version -- work in proportion to the changes, not the snapshot; every ``compact_every``-th
      refresh writes the merged snapshot as a new base instead;
    - changes only: the changes reduced by the same rule become the first base;
    - snapshot only (or no change rows): the snapshot is returned unchanged, nothing written;
    - neither: ``FileNotFoundError``.
    Versions are never modified once complete, so readers always see a complete snapshot.
    """
    versions = store_versions(spark, store)
    stored = read_store(spark, store) if versions else None
    current = stored if stored is not None else initial
    has_changes = changes is not None and changes.where(F.col("id").isNotNull()).limit(1).count() > 0
    if current is None and not has_changes:
        raise FileNotFoundError(f"no snapshot in {store} and no changes to apply")
    if not has_changes:
        if sn.VERSION in current.columns:
            return current
        return sn.versioned(current, None)
    last_base = max((no for no, kind, _ in versions if kind == BASE), default=None)
    deltas_since = sum(1 for no, kind, _ in versions if kind == DELTA and last_base is not None and no > last_base)
    if stored is None or deltas_since + 1 >= compact_every:
        merged = sn.upsert_latest(current, changes, added=added)
        merged.write.mode("errorifexists").parquet(_next_version_path(spark, store, BASE))
    else:
        latest = sn.pick_latest(sn.versioned(changes, F.col("day"), added))
        delta = latest.select(*sn.snapshot_columns(latest))
        delta.write.mode("errorifexists").parquet(_next_version_path(spark, store, DELTA))
    return read_store(spark, store)


def _optional_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The table, or ``None`` only if it doesn't exist; one that can't be read is an error."""
    return read_table(spark, source_dir, name) if path_exists(spark, table_path(source_dir, name)) else None


def refresh_snapshot(
    spark: SparkSession,
    source_dir: str,
    day: _dt.date | str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Refresh the snapshot store from the changesets of ``day`` (all days when ``None``).

    The store starts from the source folder's ``movie_docs`` when it holds no version yet; a
    missing ``movie_docs`` or ``doc_changes`` table is treated as absent input.  Running the same
    day twice gives the same snapshot, and days applied one at a time in any order give the
    all-days result.
    """
    store = output_dir(spark, "snapshot", store)
    initial = _optional_table(spark, source_dir, "movie_docs")
    changes = _optional_table(spark, source_dir, "doc_changes")
    if changes is not None and day is not None:
        changes = _days(changes, [day])
    return refresh_store(spark, store, changes, initial)


def refresh_from_files(
    spark: SparkSession,
    store: str,
    changes_root: str,
    day: _dt.date | str | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Refresh the snapshot store from changeset files ``<changes_root>/day=YYYY-MM-DD/`` (JSON
    lines), one day or all days.  A missing or empty changeset counts as no changes; the rest is
    ``refresh_store``: merge, keep, bootstrap, or ``FileNotFoundError`` when neither exists."""
    prefix = "day=" if day is None else f"day={day if isinstance(day, str) else day.isoformat()}"
    schema = T.StructType(DOCUMENT.fields + [T.StructField("day", T.DateType())])
    changes = read_json_prefix(spark, changes_root, prefix, schema) if path_exists(spark, changes_root) else None
    return refresh_store(spark, store, changes, initial)


def merge_change_files(
    spark: SparkSession,
    source_dir: str,
    changes_root: str,
    day: _dt.date | str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Merge changeset files ``<changes_root>/day=YYYY-MM-DD/`` into the snapshot, keeping every
    field that they carry.

    The files hold one JSON document a line.  A line counts when it is one valid JSON object with
    an integer ``id``.  Fields are read by name.  Those that the snapshot doesn't have become new
    columns: ``ADDED_FIELDS`` with their declared types, columns already stored with the stored
    type, all others with the type found in the files, in alphabetical order.  A document from a
    source without a field has NULL there, also where an older version had a value.

    The merge is ``refresh_store``: days can come in any order, at once or again.  The store
    starts from ``movie_docs`` in ``source_dir`` if it holds no version yet.
    """
    store = output_dir(spark, "merged_files", store)
    initial = _optional_table(spark, source_dir, "movie_docs")
    stored = read_store(spark, store)
    schema = T.StructType([*DOCUMENT.fields, *ADDED_FIELDS.fields])
    if stored is not None:
        schema = T.StructType(schema.fields + [f for f in stored.schema if f.name not in {*schema.fieldNames(), sn.VERSION}])
    lines = read_change_lines(spark, changes_root, day)
    changes = None
    if lines is not None:
        usable = lines.where(is_json_object(F.col("line")) & has_integer(F.col("line"), "id"))
        taken = {name.lower() for name in (*schema.fieldNames(), "day", sn.VERSION)}
        found = [f for f in object_fields(usable, "line") if f.name.lower() not in taken]
        schema = T.StructType(schema.fields + found)
        changes = usable.select("day", read_object(F.col("line"), schema).alias("d")).select("day", "d.*")
    added = [name for name in schema.fieldNames() if name not in DOCUMENT.fieldNames()]
    merged = refresh_store(spark, store, changes, initial, added=added)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in merged.columns}
    return merged.withColumns(missing).select(*schema.fieldNames(), sn.VERSION)
