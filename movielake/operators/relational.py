"""Generic relational operators: projection, filters, joins, aggregation, limits and unions.

Each takes DataFrames and column names and returns a DataFrame; nothing here reads or writes
files.  Two helpers carry the scale rules used throughout the package:

- ``join_skew_safe`` joins a large, possibly skewed table to a smaller one.  It broadcasts the
  smaller side only after counting it against a byte budget, and otherwise salts the hot keys
  of the large side so no single task receives all rows of one key.
- ``top_k_per_group`` ranks rows within groups with a window and a rank filter, which Spark
  turns into a per-partition group limit before the shuffle, so a large group never travels
  whole to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.functions.columns import cast_id

# Byte budget for a broadcast side whose size was checked at run time.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A key holding more than this share of the large side's rows is salted.
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 32
# Salting is only worth it for keys this large.
MIN_HOT_ROWS = 100_000
# Rows of a large table that a task groups, sorts or joins at a time.
ROWS_OF_TASK = 500_000
# At most this many hot keys are salted; with DEFAULT_HOT_SHARE there can be at most 100.
MAX_HOT_KEYS = 1000


# --- projections and filters -------------------------------------------------------------


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns and give them new names: ``{old: new}`` in output order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(dict(exprs))


def nested_field(df: DataFrame, path: str, alias: str | None = None) -> DataFrame:
    """Read a struct field by dotted path into its own column."""
    return df.withColumn(alias or path.replace(".", "_"), F.col(path))


def explode_array(
    df: DataFrame, key: str, path: str, keep_position: bool = False, alias: str = "element"
) -> DataFrame:
    """One row per array element; empty and NULL arrays give no row."""
    if keep_position:
        return df.select(key, F.posexplode(path).alias("pos", alias))
    return df.select(key, F.explode(path).alias(alias))


def filter_by_key(df: DataFrame, key: str, value: int | str) -> DataFrame:
    """Rows whose key equals ``value``; a key held as text is compared as a number when both are
    integers, and text that is not an integer matches nothing."""
    column = F.col(key)
    if isinstance(value, int) and isinstance(df.schema[key].dataType, T.StringType):
        column = cast_id(column)
    return df.filter(column == F.lit(value))


# --- joins ---------------------------------------------------------------------------------

_SIZE = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.BooleanType: 1,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough width of one row, used to turn a row count into a broadcast size."""

    def width(dt: T.DataType) -> int:
        if isinstance(dt, T.StructType):
            return sum(width(f.dataType) for f in dt.fields)
        if isinstance(dt, (T.ArrayType, T.MapType)):
            return 64
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return 32
        return _SIZE.get(type(dt), 16)

    return 16 + width(schema)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast, by counting at most the rows that fit."""
    max_rows = max(1, max_bytes // estimated_row_bytes(df.schema))
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(
    df: DataFrame,
    key: str,
    hot_share: float = DEFAULT_HOT_SHARE,
    min_rows: int = MIN_HOT_ROWS,
) -> list:
    """Keys holding more than ``hot_share`` of the rows (and at least ``min_rows``).

    One aggregation over the key column; at most ``1 / hot_share`` keys can qualify, so the list
    brought to the driver is bounded."""
    counts = df.groupBy(key).count()
    total = df.count()
    threshold = max(min_rows, int(total * hot_share))
    rows = counts.filter(F.col("count") > threshold).limit(MAX_HOT_KEYS).collect()
    return [r[key] for r in rows]


def join_skew_safe(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    small_key: str | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
    hot: list | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a smaller one on one key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the large side is the left).
    The smaller side is broadcast when a bounded count shows it fits ``max_broadcast_bytes``;
    otherwise the hot keys of the large side are spread over ``salts`` tasks and the matching
    rows of the smaller side are copied to each.  Keys that are not hot join as usual.  Result
    rows are the same in both paths; NULL keys match nothing.
    """
    small_key = small_key or on
    if small_key != on:
        small = small.withColumnRenamed(small_key, on)
    if how in ("left_semi", "left_anti"):
        small = small.select(on).distinct()
    if fits_broadcast(small, max_broadcast_bytes):
        return big.join(F.broadcast(small), on, how)
    keys = hot if hot is not None else hot_keys(big, on)
    if not keys:
        return big.join(small, on, how)
    salt = "__salt"
    is_hot = F.col(on).isin(keys)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    big_s = big.withColumn(salt, F.when(is_hot, spread).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_s = small.withColumn(salt, F.explode(copies))
    return big_s.join(small_s, [on, salt], how).drop(salt)


def spread(df: DataFrame, *keys: str, beside: DataFrame | None = None, rows_of_task: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``rows_of_task`` rows.

    Grouping, windows and joins by these keys keep to that, so a task's memory doesn't grow with the
    table.  Rows of a table ``beside``, to be joined by the same keys, count too.  There are never
    fewer tasks than the session's shuffle partitions allow for.
    """
    rows = df.count() + (beside.count() if beside is not None else 0)
    tasks = -(-rows // (rows_of_task or ROWS_OF_TASK))
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if few else df.repartition(tasks, *keys)


def join_crosswalk(
    links: DataFrame, details: DataFrame, link_key: str = "doc_id", detail_key: str = "id"
) -> DataFrame:
    """Inner equi-join of link rows to documents; NULL and dangling keys drop out."""
    return links.join(details, links[link_key] == details[detail_key], "inner")


def join_three_way(
    links: DataFrame,
    details: DataFrame,
    catalog: DataFrame,
    link_doc: str = "doc_id",
    detail_key: str = "id",
    link_movie: str = "link_movie_id",
    catalog_key: str = "movie_id",
) -> DataFrame:
    """Links to documents, then to the catalog; repeated keys multiply rows."""
    step = join_crosswalk(links, details, link_doc, detail_key)
    return step.join(catalog, step[link_movie] == catalog[catalog_key], "inner")


def join_aggregate(details: DataFrame, aggregate: DataFrame, key: str = "id") -> DataFrame:
    """Join rows to their own per-key aggregate."""
    return details.join(aggregate, key, "inner")


def anti_join(left: DataFrame, right: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Left rows whose key is not in ``right``.

    ``null_aware=False`` is ``NOT EXISTS``: a NULL key on either side matches nothing, so left rows
    with a NULL key stay.  ``null_aware=True`` is SQL ``NOT IN``: one NULL key on the right keeps
    no left row at all, and left rows with a NULL key are dropped unless the right is empty.
    """
    if not null_aware:
        return left.join(right.select(key).distinct(), key, "left_anti")
    r = right.select(F.col(key).alias("__k"))
    has_null = r.filter(F.col("__k").isNull()).limit(1).count() > 0
    if has_null:
        return left.limit(0)
    if r.limit(1).count() == 0:
        return left
    return left.filter(F.col(key).isNotNull()).join(
        r.distinct(), F.col(key) == F.col("__k"), "left_anti"
    )


# --- aggregation ---------------------------------------------------------------------------


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def collect_values(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Per key, the values ordered by ``order``; repeats kept, NULL values skipped."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.array_compact(ordered.getField("v")).alias(value))


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT`` over the given columns (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_ids(ids: DataFrame, column: str = "id") -> DataFrame:
    """Distinct non-NULL ids."""
    return ids.select(column).where(F.col(column).isNotNull()).distinct()


# --- limits, ranking and unions ---------------------------------------------------------------


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def first_match(df: DataFrame, condition: Column, order_by: list[Column] | None = None) -> DataFrame:
    """The first row meeting ``condition`` (at most one row)."""
    return preview(df.filter(condition), 1, order_by)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    ``order`` must be total within a group for the result to be deterministic.  The rank filter
    lets Spark limit each group inside every input partition before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: rows of both, by column name, whole-row duplicates removed (nested values
    compared element by element, NULL equal to NULL)."""
    return a.unionByName(b, allowMissingColumns=True).distinct()
