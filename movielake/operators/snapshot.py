"""Keeping the document snapshot current from daily changesets.

Two merge rules are offered:

- ``upsert_snapshot`` is the set-union merge: snapshot rows whose id changed are replaced by the
  change rows, new ids are inserted, exact duplicates removed.  Two different versions of one id
  in the changes both survive.
- ``upsert_latest`` keeps exactly one row per id: the newest version, where a changeset row's
  version is its day and snapshot rows are older than any change.  Ties within a version go to
  the greatest ``vote_count``, then the greatest ``popularity``, then the smallest ``title``, then
  a hash of the row, so the choice is a minimum over a total order.  That makes the merge
  associative and commutative: applying days one at a time, in any order, or twice, equals
  applying all at once -- which is what the batch refresh and the stream rely on.

Both drop rows with a NULL id on either side.  Neither needs a whole-row distinct over the
snapshot: the union merge deduplicates only the change rows (snapshot rows kept are disjoint from
them by id), and the latest merge reduces only the ids that changed or repeat, passing the other
snapshot rows through unchanged.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movielake.functions.columns import join_words, strict_date
from movielake.operators.relational import fits_broadcast
from movielake.schemas import DOCUMENT_COLUMNS

VERSION = "version_day"
# Version rank given to snapshot rows: older than any changeset day.
_OLDEST = 1 << 40


def documents(df: DataFrame) -> DataFrame:
    """The document columns of rows with an id."""
    return df.where(F.col("id").isNotNull()).select(*DOCUMENT_COLUMNS)


def upsert_snapshot(current: DataFrame, changes: DataFrame, dedupe_current: bool = True) -> DataFrame:
    """Union merge: snapshot rows whose id occurs in no change row, plus every change row, exact
    duplicates once.  ``dedupe_current=False`` skips deduplicating the kept snapshot rows when
    the snapshot is known to hold no row twice."""
    cur = documents(current)
    chg = documents(changes)
    kept = cur.join(chg.select("id").distinct(), "id", "left_anti")
    if dedupe_current:
        kept = kept.distinct()
    return kept.unionByName(chg.distinct())


def snapshot_columns(*frames: DataFrame) -> list[str]:
    """Columns of a snapshot made from ``frames``: the declared document columns, the fields that
    any frame adds to them in order of appearance, and the version day."""
    known = {*DOCUMENT_COLUMNS, VERSION}
    added = dict.fromkeys(c for df in frames for c in df.columns if c not in known)
    return [*DOCUMENT_COLUMNS, *added, VERSION]


def _order_key(version: Column, columns: list[str]) -> Column:
    """Sort key whose minimum is the row to keep for an id; ``columns`` are those of a document."""
    vote, pop, title = F.col("vote_count"), F.col("popularity"), F.col("title")
    return F.struct(
        F.coalesce(-F.unix_date(version).cast("long"), F.lit(_OLDEST)).alias("v"),
        vote.isNull().alias("vote_missing"),
        (-vote).alias("vote"),
        pop.isNull().alias("pop_missing"),
        (-pop).alias("pop"),
        title.isNull().alias("title_missing"),
        title.alias("title"),
        # Null columns leave the hash as it is, so fields added later don't change a choice.
        F.xxhash64(*[F.col(c) for c in columns]).alias("h"),
    )


def versioned(df: DataFrame, version: Column | None, added: Iterable[str] = ()) -> DataFrame:
    """Document rows with an id and their version day (NULL: older than any change), with the
    ``added`` fields that ``df`` has beyond the declared ones."""
    v = version if version is not None else F.lit(None).cast("date")
    own = [c for c in added if c in df.columns]
    return df.where(F.col("id").isNotNull()).select(*DOCUMENT_COLUMNS, *own, v.cast("date").alias(VERSION))


def pick_latest(candidates: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per id (and ``group``) from versioned candidates: the minimum of the order key."""
    keys = (group or []) + ["id"]
    columns = snapshot_columns(candidates)
    value_cols = [c for c in columns if c not in keys]
    best = candidates.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), _order_key(F.col(VERSION), columns[:-1])).alias("b")
    )
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in value_cols])


def upsert_latest(
    current: DataFrame | None,
    changes: DataFrame | None,
    day_col: str = "day",
    added: Iterable[str] = (),
) -> DataFrame:
    """Newest version of every id across the snapshot and the changes.

    ``current`` may already carry ``version_day`` (a snapshot this function produced) and then
    keeps all its columns; otherwise its rows count as older than any change.  Change rows are
    versioned by ``day_col``.  Output: the document columns, the ``added`` fields and
    ``version_day``, one row per id.  A field that the kept row's source lacks is NULL.

    Only ids named by a change or repeated in the snapshot can have several candidates.  Those
    ids are found with a shuffle of ids alone; when they are few enough to broadcast, the other
    snapshot rows pass through an anti-join unchanged and only the touched ids are reduced, so
    the wide document rows of the snapshot are not shuffled.  Otherwise every candidate is
    reduced.
    """
    if current is None and changes is None:
        raise ValueError("upsert_latest needs a snapshot or changes")
    cur = None
    if current is not None:
        stored = VERSION in current.columns
        cur = versioned(current, F.col(VERSION) if stored else None, snapshot_columns(current)[len(DOCUMENT_COLUMNS) : -1] if stored else added)
    chg = versioned(changes, F.col(day_col), added) if changes is not None else None
    if cur is None:
        return pick_latest(chg).select(*snapshot_columns(chg))
    chg = cur.limit(0) if chg is None else chg
    columns = snapshot_columns(cur, chg)
    repeated = cur.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    touched = chg.select("id").unionByName(repeated).distinct()
    if not fits_broadcast(touched):
        return pick_latest(cur.unionByName(chg, allowMissingColumns=True)).select(*columns)
    ids = F.broadcast(touched)
    untouched = cur.join(ids, "id", "left_anti")
    hit = cur.join(ids, "id", "left_semi")
    merged = pick_latest(hit.unionByName(chg, allowMissingColumns=True)).select(*columns)
    return merged.unionByName(untouched, allowMissingColumns=True)


def change_audit(current: DataFrame, changes: DataFrame, day_col: str = "day") -> DataFrame:
    """Classify each day's changed ids as ``insert`` or ``update`` against the version they
    replace, naming the document columns whose value changed (NULL equals NULL, nested values
    compared in full).

    The kept row of each (day, id) is compared with the previous element of the id's version
    history: the best snapshot row, then the kept row of each earlier day.  A window over one
    id's history is as long as the number of days that id changed.
    """
    day_best = pick_latest(versioned(changes, F.col(day_col)), group=[VERSION])
    snap_best = pick_latest(versioned(current, None))
    history = snap_best.unionByName(day_best)
    w = Window.partitionBy("id").orderBy(F.col(VERSION).asc_nulls_first())
    doc = F.struct(*DOCUMENT_COLUMNS)
    with_prev = history.select(VERSION, "id", doc.alias("cur"), F.lag(doc).over(w).alias("prev"))
    changed = F.array_sort(
        F.array_compact(
            F.array(
                *[
                    F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c))
                    for c in DOCUMENT_COLUMNS
                ]
            )
        )
    )
    is_insert = F.col("prev").isNull()
    return with_prev.where(F.col(VERSION).isNotNull()).select(
        F.col(VERSION).alias("day"),
        "id",
        F.when(is_insert, F.lit("insert")).otherwise(F.lit("update")).alias("kind"),
        F.when(~is_insert, changed).alias("changed_fields"),
    )


def document_history(current: DataFrame, changes: DataFrame, day_col: str = "day") -> DataFrame:
    """All versions of every document with the days on which each was valid.

    An id's versions are its newest snapshot row, then for each changeset day the row that
    ``upsert_latest`` would keep of that day.  A version that differs from the one before in no
    document column is left out (NULL equals NULL).  ``valid_from`` is the version's day, NULL for
    snapshot rows; ``valid_to`` is the next version's day, exclusive, NULL for the last.

    Documents that never changed have one version.  When the ids of the others fit a broadcast,
    only those are brought together by id.
    """
    chg = versioned(changes, F.col(day_col))
    ids = chg.select("id").distinct()
    snap = upsert_latest(current.drop(VERSION), None).withColumn(VERSION, F.lit(None).cast("date"))
    unchanged = None
    if fits_broadcast(ids):
        unchanged = snap.join(F.broadcast(ids), "id", "left_anti")
        snap = snap.join(F.broadcast(ids), "id", "left_semi")
    # Rows with the same id are already together for both the daily choice and the window.
    days = pick_latest(snap.unionByName(chg).repartition("id"), group=[VERSION])
    w = Window.partitionBy("id").orderBy(F.col(VERSION).asc_nulls_first())
    doc = F.struct(*DOCUMENT_COLUMNS)
    distinct = days.select("id", VERSION, doc.alias("d"), F.lag(doc).over(w).alias("before"))
    distinct = distinct.where(F.col("before").isNull() | ~F.col("d").eqNullSafe(F.col("before")))
    columns = [c for c in DOCUMENT_COLUMNS if c != "id"]
    history = distinct.select(
        "id",
        F.row_number().over(w).cast("int").alias("version"),
        F.col(VERSION).alias("valid_from"),
        F.lead(VERSION).over(w).alias("valid_to"),
        *[F.col(f"d.{c}").alias(c) for c in columns],
    )
    if unchanged is None:
        return history
    never = F.lit(None).cast("date")
    return history.unionByName(unchanged.select("id", F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"), *columns))


def documents_as_of(history: DataFrame, day: _dt.date) -> DataFrame:
    """The documents of a history as they were at the end of ``day``."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select(*DOCUMENT_COLUMNS)


def search_index_feed(history: DataFrame) -> DataFrame:
    """What to change in an outside search index on each day, so that it equals the search table.

    ``history`` holds document versions as ``document_history`` gives them.  One row per day and
    document whose search row differs from the day before: action ``put`` with the new values, or
    ``delete`` where the document left the table.  Values are compared exactly, NULL equal to NULL.

    Only the columns of the search table are read from the history.
    """
    row = F.struct("title", join_words(F.col("keywords.keywords.name")).alias("keywords"), "tagline", "overview")
    listed = F.when(F.coalesce(F.size("keywords.keywords") > 0, F.lit(False)), row)
    w = Window.partitionBy("id").orderBy("version")
    rows = history.select("id", "version", "valid_from", listed.alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(w)).where(F.col("valid_from").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")))
    return rows.select(
        F.col("valid_from").alias("day"),
        F.col("id").alias("tmdb_id"),
        F.when(F.col("now").isNull(), "delete").otherwise("put").alias("action"),
        *[F.col(f"now.{c}").alias(c) for c in ("title", "keywords", "tagline", "overview")],
    )


def changeset_profile(changes: DataFrame, day_col: str = "day") -> DataFrame:
    """Per changeset day: rows, rows without id, distinct ids, latest arrival time and the
    document columns that are NULL in every row with an id (sorted)."""
    has_id = F.col("id").isNotNull()
    present = [
        F.max(F.when(has_id & F.col(c).isNotNull(), F.lit(1))).alias(f"p_{c}")
        for c in DOCUMENT_COLUMNS
        if c != "id"
    ]
    agg = changes.groupBy(F.col(day_col).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_id).alias("null_id_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.max("landed_at").alias("landed_at"),
        F.max(F.when(has_id, F.lit(1))).alias("any_id"),
        *present,
    )
    empty = F.array_sort(
        F.array_compact(
            F.array(
                *[
                    F.when(F.col("any_id").isNotNull() & F.col(f"p_{c}").isNull(), F.lit(c))
                    for c in DOCUMENT_COLUMNS
                    if c != "id"
                ]
            )
        )
    )
    return agg.select("day", "rows", "null_id_rows", "distinct_ids", "landed_at", empty.alias("empty_fields"))


def unreadable_release_date(c: Column | str) -> Column:
    """A release date that is neither NULL, ``''`` nor a real zero-padded ``yyyy-MM-dd`` date."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (col != "") & strict_date(col).isNull()
