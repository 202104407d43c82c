"""Joining documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their sets of distinct word n-grams reaches a
threshold.  Then only so many shingles are in just one of the two sets.  If all shingles are dealt
into more parts than that, some part holds the same shingles of both.  This makes the join a
grouped join on the hashes of such parts:

1. Documents with equal sets become one unit.
2. Units of similar size meet on equal parts.  A part has several shingles, so that texts which
   merely use the same phrases hardly ever meet, however many there are.
3. Where few units meet, each two make a pair, unless bit sketches of their sets rule it out.
   Where many meet, all of them are held together by the first.
4. Units that hang together by such pairs form a cluster, which is compared as a whole: tasks
   get its texts and return only as many links as it takes to connect what is linked.

Near copies come in groups of thousands, so their pairs never become rows.  A large cluster is dealt
into blocks.  Each block is compared in itself first; that joins most near copies.  The few units
outside the cluster's largest component then meet all blocks.  No link between components is lost,
whatever their size.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movielake.llm.words import blocks, hash_words, mix, returning_memory, shingles
from movielake.operators.relational import fits_broadcast
from movielake.session import freeing_shuffles, new_run_dir, remove_run_dir

#: Words of a shingle and least similarity in percent.
WIDTH, PERCENT = 3, 90
#: Times that the shingles of a set are dealt anew while too many of its parts are empty.
DEALS = 4
#: Units that share a part are listed as pairs up to this number.
LISTED_UNITS = 12
#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 16
#: Other units that a task compares with one of a cluster, if their sets have ``USUAL_SIZE`` shingles;
#: fewer if they are larger.  Larger clusters are spread.
PAIRS_OF_TASK, USUAL_SIZE = 2000, 200


def _distinct(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their text numbers, by text and hash."""
    found, owner = shingles(*hash_words(batch.column("text")), width)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


@functools.cache
def size_class(number: int, percent: int) -> tuple[int, int, int]:
    """First size of a class of set sizes, and how many parts its sets have, of which how many may be empty.

    A set links only with larger ones of its own class and the next.  The parts are those for such
    pairs: one more than the shingles in only one of the two sets, and one for each that may be empty.
    No parts mean that only equal sets link.
    """
    first = 1 if number == 0 else size_class(number - 1, percent)[0] * 100 // percent + 1
    last = first * 100 // percent
    differ = (100 - percent) * (last + last * 100 // percent) // (100 + percent)
    if not differ:
        return first, 0, 0
    for empty in range(4 * differ + 4):
        parts = differ + 1 + empty
        expected = parts * math.exp(-first / parts)
        if expected + 2 * math.sqrt(expected) <= empty + 0.3:
            return first, parts, empty
    return first, differ + 1, 0


def _deal(found: np.ndarray, owner: np.ndarray, parts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each part of each text's set, the text's number, and whether the part is empty."""
    first = np.cumsum(parts) - parts
    used = parts[owner] > 0
    found, owner = found[used], owner[used]
    at = first[owner] + (mix(found + np.uint64(seed)) % parts[owner].astype(np.uint64)).astype(np.int64)
    held = np.zeros(parts.sum(), dtype=np.uint64)
    np.add.at(held, at, found)
    text = np.repeat(np.arange(len(parts)), parts)
    number = (np.arange(len(held)) - first[text]).astype(np.uint64)
    return mix(held + mix((number << np.uint64(20)) + np.uint64(seed))), text, np.bincount(at, minlength=len(held)) == 0


def set_parts(found: np.ndarray, owner: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Part hashes of the sets of ``n`` shingles each, and the number of the text that each is of.

    Any two different sets that link have one in common.  Each set is dealt for links with larger
    sets and with smaller ones.  Equal parts may all be empty if both sets have more empty parts than
    their class allows.  Such sets are dealt again; after the last time their empty parts count.
    """
    classes = [size_class(0, percent)]
    while classes[-1][0] <= n.max(initial=0):
        classes.append(size_class(len(classes), percent))
    firsts, parts, empties = np.array(classes).T
    own = np.searchsorted(firsts, n, side="right") - 1
    hashes, texts = [], []
    for number in (own, own - 1):
        left = np.where(number >= 0, parts[number], 0)
        for deal in range(DEALS):
            # The class is part of the seed: sets meet only where they are dealt alike.
            for c in np.unique(number[left > 0]):
                mine = np.where(number == c, left, 0)
                part, text, empty = _deal(found, owner, mine, int(c) * DEALS + deal + 1)
                bad = np.bincount(text[empty], minlength=len(n)) > empties[c]
                kept = ~empty | (bad[text] & (deal == DEALS - 1))
                hashes.append(part[kept])
                texts.append(text[kept])
                left = np.where((number == c) & ~bad, 0, left)
    text = np.concatenate([np.empty(0, np.int64), *texts])
    order = np.argsort(text, kind="stable")
    return np.concatenate([np.empty(0, np.uint64), *hashes])[order], text[order]


def _sketches(found: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A sketch of each text's set: every shingle flips one bit.

    Two sketches differ in at most as many bits as there are shingles in only one of the sets.
    """
    sketch = np.zeros(texts * SKETCH_WORDS, dtype=np.uint64)
    word = (found >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(sketch, owner * SKETCH_WORDS + word.astype(np.int64), np.uint64(1) << (found & np.uint64(63)))
    return sketch.view(np.int64)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.view(np.int64)))


def _sets(width: int, percent: int | None = None):
    """Size and hashes of each text's set, with its sketch, or with its parts for links of ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found, owner = _distinct(block, width)
                n = np.bincount(owner, minlength=len(block))
                first = np.concatenate([[0], np.cumsum(n)])
                sums = np.concatenate([[np.uint64(0)], np.cumsum(found, dtype=np.uint64)])
                squares = np.concatenate([[np.uint64(0)], np.cumsum(found * (found | np.uint64(1)), dtype=np.uint64)])
                columns = {
                    "n": pa.array(n, pa.int64()),
                    "set_a": pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    "set_b": pa.array((squares[first[1:]] - squares[first[:-1]]).view(np.int64)),
                }
                if percent is None:
                    sketch = _lists(_sketches(found, owner, len(block)), np.full(len(block), SKETCH_WORDS))
                    columns = {"doc_id": block.column("doc_id"), "text_hash": block.column("text_hash"), **columns, "sketch": sketch}
                else:
                    part, text = set_parts(found, owner, n, percent)
                    columns["parts"] = _lists(part, np.bincount(text, minlength=len(block)))
                yield pa.record_batch(columns)

    return run


def _connect(units: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all components which any links between ``units`` connect.

    A unit is its number, its component so far, its set and the set's sketch.
    """
    component = np.unique([u[1] for u in units], return_inverse=True)[1]
    n = np.array([len(u[2]) for u in units])
    sketch = np.array([u[3] for u in units])
    for i in range(1, len(units)):
        other = np.flatnonzero(component[:i] != component[i])
        other = other[100 * np.minimum(n[other], n[i]) >= percent * np.maximum(n[other], n[i])]
        differ = np.bitwise_count(sketch[other] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        close = (100 + percent) * differ <= (100 - percent) * (n[other] + n[i])
        for j in other[close][np.argsort(differ[close], kind="stable")]:
            if component[j] == component[i]:
                continue
            shared = len(np.intersect1d(units[i][2], units[j][2], assume_unique=True))
            if 100 * shared >= percent * (n[i] + n[j] - shared):
                component[component == component[j]] = component[i]
                yield units[j][0], units[i][0]


def _links(width: int, percent: int):
    """Links ``a, b`` within each cell of ``cell, unit, component, text``; rows come by cell and unit."""

    def connected(units: list[tuple]) -> pa.RecordBatch:
        links = np.array(list(_connect(units, percent)), dtype=np.int64).reshape(-1, 2)
        return pa.record_batch([links[:, 0].copy(), links[:, 1].copy()], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, units = None, []
        for batch in batches:
            for block in blocks(batch, "text"):
                found, owner = _distinct(block, width)
                first = np.searchsorted(owner, np.arange(len(block) + 1))
                sketch = _sketches(found, owner, len(block)).view(np.uint64).reshape(-1, SKETCH_WORDS)
                numbers = (block.column(c).to_pylist() for c in ("cell", "unit", "component"))
                for i, (at, unit, component) in enumerate(zip(*numbers)):
                    if at != cell:
                        if len(units) > 1:
                            yield connected(units)
                        cell, units = at, []
                    if not units or units[-1][0] != unit:  # rows may repeat id and text
                        units.append((unit, component, found[first[i] : first[i + 1]], sketch[i]))
        if len(units) > 1:
            yield connected(units)

    return run


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as a table of its own in ``folder`` and read back.

    Checkpoints also hand on what the planner knows of their order and partitioning.  Over many
    rounds of joins that grows until planning takes minutes; a table starts afresh.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_components(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``labels(unit, component)`` with the components joined that ``links(a, b)`` connect.

    In each round every component takes the label of its smallest neighbour's smallest
    neighbour, which at least halves long chains, until no link joins two labels.  The rounds only
    touch components with links; units get their labels once, at the end.  Tables of the rounds go
    to ``folder``.
    """
    few = fits_broadcast(links)  # then everything made from the links is small as well

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    edges = side(links).join(labels.toDF("a", "left"), "a")
    edges = side(edges).join(labels.toDF("b", "right"), "b").select("left", "right")
    moved = None
    while True:
        edges = _stored(edges.filter("left <> right").distinct(), folder)
        if edges.isEmpty():
            break
        both = edges.union(edges.select("right", "left"))
        least = both.groupBy("left").agg(F.min("right").alias("to")).select("left", F.least("left", "to").alias("to"))
        least = _stored(least, folder)
        jump = least.join(side(least.toDF("to", "next")), "to").select("left", F.col("next").alias("to"))
        if moved is None:  # has every component with links
            moved = _stored(jump.toDF("component", "to"), folder)
        else:
            further = moved.join(side(jump.toDF("to", "next")), "to", "left")
            moved = _stored(further.select("component", F.coalesce("next", "to").alias("to")), folder)
        edges = edges.join(side(jump), "left").select(F.col("to").alias("from"), "right")
        edges = edges.join(side(jump.toDF("right", "next")), "right").select(
            F.col("from").alias("left"), F.col("next").alias("right")
        )
    if moved is None:
        return labels
    return _stored(labels.join(side(moved), "component", "left").select("unit", F.coalesce("to", "component").alias("component")), folder)


def _sizes_fit(percent: int, a: Column, b: Column) -> Column:
    """Whether sets of these sizes can reach the threshold."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def link_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space and compared without regard to the case of A-Z.  A
    text with fewer than ``width`` words has one shingle, its whole word sequence; a null text
    or one without words has none and links with nothing.  ``component_id`` is the smallest
    ``doc_id`` reachable over links; rows without an id take part as copies only, and theirs is
    null where no row with an id has the same set.  Rows that share a ``doc_id`` are told apart by
    their texts.  An empty table gives an empty result.  Below about 70 percent the result is exact,
    too, but parts get so small that many more pairs are compared.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar")
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    described = "doc_id long, text_hash long, n long, set_a long, set_b long, sketch array<long>"
    sets = _stored(texts.mapInArrow(returning_memory(_sets(width)), described), folder)
    same = ["n", "set_a", "set_b"]
    units = sets.filter("n > 0 AND doc_id IS NOT NULL").groupBy(*same)
    units = units.agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.any_value("sketch").alias("sketch"))
    # Numbers of the rows as written; ids may repeat with other texts.
    units = _stored(units.withColumn("unit", F.monotonically_increasing_id()), folder)

    # Parts that different sets share.
    parted = texts.filter("doc_id IS NOT NULL").select("text").mapInArrow(
        returning_memory(_sets(width, percent)), "n long, set_a long, set_b long, parts array<long>"
    )
    at_part, key = Window.partitionBy("part"), F.xxhash64(*same).alias("key")
    parts = parted.select(key, F.explode("parts").alias("part")).withColumns({"low": F.min("key").over(at_part), "high": F.max("key").over(at_part)})
    parts = _stored(parts.filter("low <> high").select("key", "part"), folder)
    parts = parts.join(units.select(key, "unit", "n"), "key").select("unit", "n", "part").repartition("part").distinct()
    parts = _stored(parts.withColumns({"first": F.min("unit").over(at_part), "k": F.count("*").over(at_part)}), folder)

    listed = parts.filter(F.col("k") <= LISTED_UNITS)
    left, right = (listed.select("part", F.col("unit").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    pairs = left.join(right, "part").filter((F.col("a") < F.col("b")) & _sizes_fit(percent, F.col("n_a"), F.col("n_b")))
    pairs = pairs.select("a", "b", F.lit(False).alias("crowded"))
    crowds = parts.filter((F.col("k") > LISTED_UNITS) & (F.col("unit") > F.col("first")))
    pairs = pairs.union(crowds.select("first", "unit", F.lit(True))).distinct()
    labels = _verified(texts, units.select("unit", "first.doc_id", "first.text_hash"), units.select("unit", "n", "sketch"), _stored(pairs, folder), width, percent, folder)

    placed = units.select(*same, "unit", "first.doc_id").join(labels, "unit")
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(least, "component").select(*same, "component_id")
    result = sets.join(found, same, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    result = _stored(result, new_run_dir(spark, "components"))
    remove_run_dir(spark, folder)
    return result


def _may_link(sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave room for the threshold."""
    if fits_broadcast(sketches):
        sketches = F.broadcast(sketches)
    rows = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    differ = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS))
    return rows.filter((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _blocks(load: Column) -> Column:
    """Number of blocks for units of this load; two blocks or one make a task's cell."""
    return F.ceil(F.sum(load) / PAIRS_OF_TASK).cast("int")


def _verified(texts: DataFrame, units: DataFrame, sketches: DataFrame, pairs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """``unit, component`` of every unit, by the whole sets of all units that ``pairs(a, b, crowded)`` hold together.

    ``units(unit, doc_id, text_hash)`` says which text stands for each unit.  A crowded pair stands for
    more than itself and is kept whatever its sketches say.
    """
    alone = units.select("unit", F.col("unit").alias("component"))
    near = _may_link(sketches, pairs.filter("NOT crowded"), percent).union(pairs.filter("crowded").select("a", "b"))
    near = _stored(near, folder)
    touched = near.select(F.col("a").alias("unit")).union(near.select("b")).distinct()
    touched = _stored(touched.join(sketches.select("unit", (1 + F.col("n") / USUAL_SIZE).alias("load")), "unit"), folder)
    clusters = merge_components(touched.select("unit", F.col("unit").alias("component")), near, folder)
    members = clusters.withColumnRenamed("component", "cluster").join(touched, "unit")
    dealt = members.join(members.groupBy("cluster").agg(_blocks(F.col("load")).alias("blocks")), "cluster")
    dealt = _stored(dealt.withColumn("block", F.pmod(F.xxhash64("unit"), "blocks").cast("int")), folder)

    def compare(cells: DataFrame) -> DataFrame:
        """Links within each cell of ``cell, unit, component``."""
        wanted = cells.join(units, "unit")
        if fits_broadcast(wanted):
            wanted = F.broadcast(wanted)
        rows = texts.join(wanted, ["doc_id", "text_hash"]).select("cell", "unit", "component", "text")
        rows = rows.repartition("cell").sortWithinPartitions("cell", "unit")
        return _stored(rows.mapInArrow(returning_memory(_links(width, percent)), "a long, b long"), folder)

    def cell(*of: str | Column) -> Column:
        return F.concat_ws(" ", *of).alias("cell")

    labels = merge_components(alone, compare(dealt.select(cell("cluster", "block"), "unit", F.col("unit").alias("component"))), folder)
    spread = dealt.filter("blocks > 1")
    if spread.isEmpty():
        return labels

    # Of two units in different components, one at least is outside the largest.  These meet all blocks.
    spread = _stored(spread.join(labels, "unit"), folder)
    sizes = spread.groupBy("cluster", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    outside = spread.join(largest, "cluster").filter("component <> largest").drop("largest")
    shares = outside.groupBy("cluster").agg(_blocks(F.col("load")).alias("shares"))
    outside = outside.join(shares, "cluster").withColumn("share", F.pmod(F.xxhash64("unit", F.lit(1)), "shares").cast("int"))
    every = spread.join(shares, "cluster").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    outside = outside.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = every.unionByName(outside).select(cell("cluster", "block", "share"), "unit", "component").distinct()
    return merge_components(labels, compare(_stored(cells, folder)), folder)
