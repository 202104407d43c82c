"""Fingerprints of documents that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs.  Every paragraph
digest is added to three cells, each of which holds a count and the exclusive or of its digests.
Subtracting the cells of two versions removes what they share.  A cell left with one digest
gives it away; taking that digest out of its other cells frees more, until all differing digests
are recovered.  If some cells stay mixed, the tables are made again with more cells.

Long texts have one table for about eight paragraphs, so the work grows with their length.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movielake.operators.relational import fits_broadcast
from movielake.session import cut_lineage

#: Characters of a paragraph at most; longer ones count as several.
PARAGRAPH_CHARS = 160
#: Paragraphs for each table, and cells of a third of a table in the first and later attempts.
TABLE_PARAGRAPHS, THIRDS = 8, (8, 16, 32, 128, 1024)
_CHECK = (1 << 20) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _checked(digest: Column) -> Column:
    """The digest's upper 44 bits with a check sum of them below."""
    upper = F.shiftright(digest, 20)
    return F.shiftleft(upper, 20).bitwiseOR(F.xxhash64(upper).bitwiseAND(_CHECK))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs of a text, sorted; an empty text has none."""
    paragraphs = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(paragraphs, lambda p: _checked(F.xxhash64(p)))))


def _tables(most: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(most / TABLE_PARAGRAPHS)).cast("int")


def _share(digests: Column, tables: Column) -> Column:
    """The digests of each table."""
    return F.transform(
        F.sequence(F.lit(0), tables - 1),
        lambda t: F.filter(digests, lambda d: F.pmod(F.shiftrightunsigned(d, 50), tables) == t),
    )


def _place(digest: Column, part: int, third: int) -> Column:
    """The digest's cell within a third of the table."""
    return F.shiftright(digest, 20 + 10 * part).bitwiseAND(third - 1)


def _cells(digests: Column, third: int) -> Column:
    """Cells of one table: ``n``, the number of digests, and ``x``, their exclusive or."""

    def cell(own: Column) -> Column:
        return F.struct(F.size(own).alias("n"), F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)).alias("x"))

    def cells(part: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(third - 1)), lambda i: cell(F.filter(digests, lambda d: _place(d, part, third) == i))
        )

    return F.concat(*(cells(part) for part in range(3)))


def _peel(cells: Column, most: Column, third: int) -> Column:
    """Number of digests in a difference of tables, or null if cells stay mixed."""

    def pure(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (F.xxhash64(F.shiftright(c["x"], 20)).bitwiseAND(_CHECK) == c["x"].bitwiseAND(_CHECK))

    def take(state: Column, _: Column) -> Column:
        def without(found: Column) -> Column:
            x = found["x"]
            places = F.array(*(_place(x, part, third) + part * third for part in range(3)))
            rest = _let(
                places,
                lambda at: F.transform(
                    state["cells"],
                    lambda c, i: F.when(
                        (i == at[0]) | (i == at[1]) | (i == at[2]),
                        F.struct((c["n"] - found["n"]).alias("n"), c["x"].bitwiseXOR(x).alias("x")),
                    ).otherwise(c),
                ),
            )
            return F.when(found.isNull(), state).otherwise(F.struct(rest.alias("cells"), (state["found"] + 1).alias("found")))

        return _let(F.get(F.filter(state["cells"], pure), F.lit(0)), without)

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), most), start, take)
    return _let(end, lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), s["found"]))


def _difference(a: Column, b: Column) -> Column:
    """Number of digests that only one of two tables' digest lists has."""

    def attempt(third: int) -> Column:
        cells = F.zip_with(
            _cells(a, third),
            _cells(b, third),
            lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["x"].bitwiseXOR(y["x"]).alias("x")),
        )
        return _peel(cells, F.size(a) + F.size(b), third)

    return F.when(F.size(a) + F.size(b) == 0, 0).otherwise(F.coalesce(*(attempt(third) for third in THIRDS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common paragraphs among all of two texts, from their digests; 1 for two empty texts."""
    total = F.size(a) + F.size(b)
    tables = _tables(F.greatest(F.size(a), F.size(b)))
    pairs = _let(tables, lambda t: F.zip_with(_share(a, t), _share(b, t), lambda x, y: F.struct(x.alias("a"), y.alias("b"))))
    differing = F.aggregate(pairs, F.lit(0), lambda n, p: n + _difference(p["a"], p["b"]))
    return F.when(total == 0, 1.0).otherwise(_let(differing, lambda d: (total - d) / (total + d)))


def encode(digests: Column) -> Column:
    """The fingerprint as text: the number of paragraphs, then the cells of the first attempt."""
    third = THIRDS[0]
    cells = F.flatten(F.transform(_share(digests, _tables(F.size(digests))), lambda own: _cells(own, third)))
    hexed = F.transform(cells, lambda c: F.concat(F.lpad(F.hex(c["n"]), 2, "0"), F.lpad(F.hex(c["x"]), 16, "0")))
    return F.concat_ws(":", F.size(digests), F.base64(F.unhex(F.array_join(hexed, ""))))


def _successors(keys: DataFrame) -> DataFrame:
    """``key, next_key`` of distinct keys: the next smaller key, and for the smallest the largest.

    The keys are sorted in ranges.  One row for each range tells where the ranges meet.
    """
    ranges = cut_lineage(keys.repartitionByRange("key").withColumn("part", F.spark_partition_id()))
    ends = ranges.groupBy("part").agg(F.max("key").alias("top"))
    below = F.lag("top").over(Window.orderBy("part"))
    last = F.max("top").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("part", F.coalesce(below, last).alias("below"))
    inside = F.lag("key").over(Window.partitionBy("part").orderBy("key"))
    return ranges.withColumn("inside", inside).join(ends, "part").select(
        "key", "n_chars", F.coalesce("inside", "below").alias("next_key")
    )


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of an edited version of it.

    The edited version has the last half of the characters, rounded down, replaced by as many,
    or all, of the first characters of the next document in descending order of ``doc_id``; the
    last one is followed by the first.  Columns: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  A null text is empty.  A null id comes after
    all others.  Where rows repeat an id, the longest text, and of these the greatest, stands
    for it as the next document; each row has its own result.
    """
    least = -(1 << 63)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).select("doc_id", F.coalesce("doc_id", F.lit(least)).alias("key"), "text", F.length("text").alias("n_chars"))
    order = cut_lineage(_successors(rows.groupBy("key").agg(F.max("n_chars").alias("n_chars"))))
    users = order.select(F.col("next_key").alias("key"), F.col("key").alias("user"), F.floor(F.col("n_chars") / 2).cast("int").alias("head"))
    if fits_broadcast(users):
        users = F.broadcast(users)
    heads = rows.join(users, "key").select(
        F.col("user").alias("key"), F.struct("n_chars", F.substring("text", F.lit(1), F.col("head")).alias("head"), paragraph_digests(F.col("text")).alias("next")).alias("next")
    )
    heads = heads.groupBy("key").agg(F.max("next").alias("next"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    own = rows.select(
        "doc_id", "key", "n_chars", half.alias("half"), F.substring("text", F.lit(1), F.col("n_chars") - half).alias("kept"),
        paragraph_digests(F.col("text")).alias("own"),
    )
    joined = own.join(heads, "key").withColumn("edited", F.concat("kept", F.substring("next.head", F.lit(1), F.col("half"))))
    sketched = joined.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "own",
        paragraph_digests(F.col("edited")).alias("changed"), F.col("next.next").alias("next"),
    )
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", encode(F.col("own")).alias("fingerprint"), encode(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
