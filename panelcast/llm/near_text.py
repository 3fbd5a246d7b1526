"""Near-duplicate texts: MinHash with tensored banding, links confirmed on full shingle sets.

Two small collections of ``ROWS`` short signatures each are computed per text.
A table key combines one signature of each, so ``ROWS**2`` tables cost only
``2 * ROWS`` signatures: about a square root of the hashing that independent
tables would need.  Texts that share a key are first compared with the hub of
their bucket, the member that shares most keys with others; that links nearly
all of a large family.  Of the other pairs in a bucket, only those are compared
that are not connected yet and whose overlaps with the hub allow a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components, shuffle_files_freed
from panelcast.llm.words import hash_words, mix, shingle_sets, slices
from panelcast.session import ensure_checkpoint_dir

# With 2 x 10 signatures of two minima each, a pair at similarity 0.75 shares
# at least one of the 100 keys with probability 0.9995.
ROWS = 10
MINIMA = 2
PERCENT = 75

_SKETCH = "id bigint, digest binary, n_shingles bigint, name binary, left array<bigint>, right array<bigint>"


def _names(sets: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A 128-bit name of each set; equal sets share it, empty sets have none."""
    return [hashlib.blake2b(sets[a:b], digest_size=16).digest() if b > a else None
            for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``2 * ROWS`` signatures for each non-empty set, each made of ``MINIMA`` minima."""
    filled = np.flatnonzero(np.diff(first))
    starts = first[:-1][filled]
    seeds = mix(np.arange(1, 2 * 2 * ROWS * MINIMA + 1, dtype=np.uint64)).reshape(2, -1)
    minima = np.empty((seeds.shape[1], len(filled)), np.uint64)
    for i, (flip, factor) in enumerate(seeds.T):
        hashed = (sets ^ flip) * (factor | np.uint64(1))
        hashed ^= hashed >> np.uint64(32)
        minima[i] = np.minimum.reduceat(hashed * (flip | np.uint64(1)), starts) if len(filled) else 0
    signed = minima.reshape(2 * ROWS, MINIMA, -1)
    out = np.zeros((2 * ROWS, len(filled)), np.uint64)
    for k in range(MINIMA):
        out = mix(out + signed[:, k])
    return out.T


def _lists(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """One list per row: the rows of ``values`` in turn where ``present``, else null."""
    lengths = np.where(present, values.shape[1], 0)
    offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32), mask=np.r_[~present, False])
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.uint64).ravel().view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets, first = shingle_sets(hash_words(part.column("text")))
            signed, present = _signatures(sets, first), np.diff(first) > 0
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), pa.array(np.diff(first)), pa.array(_names(sets, first), pa.binary()),
                 _lists(signed[:, :ROWS], present), _lists(signed[:, ROWS:], present)],
                ["id", "digest", "n_shingles", "name", "left", "right"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets, first = shingle_sets(hash_words(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_names(sets, first), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))],
                ["name", "shingles"])


def _numbered(sketch: DataFrame) -> DataFrame:
    """The different sets, each with its signatures and a number that stands for it from here on."""
    return (sketch.where("name is not null").groupBy("name")
            .agg(F.first("left").alias("left"), F.first("right").alias("right"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """(key, node, hub) for the table keys that at least two different sets share.

    The last seven bits of a key tell which two signatures it combines.
    """
    # One exchange by key serves both the count and the join.
    keys = (nodes.select("node", "right", F.posexplode("left").alias("i", "a"))
            .select("node", "i", "a", F.posexplode("right").alias("j", "b"))
            .select(F.shiftleft(F.xxhash64("a", "b"), 7).bitwiseOR(F.col("i") * ROWS + F.col("j")).alias("key"),
                    "node").repartition("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keys.join(sizes, "key").checkpoint()
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = (shared.join(company, "node").groupBy("key")
            .agg(F.max(F.struct("company", "node")).alias("hub")).select("key", F.col("hub.node").alias("hub")))
    return shared.drop("n").join(hubs, "key").checkpoint()


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to each pair how many shingles ``both`` sets hold and whether that makes a ``link``."""
    one = sets.select(F.col("node").alias("low"), F.col("shingles").alias("a"))
    two = sets.select(F.col("node").alias("high"), F.col("shingles").alias("b"))
    return (pairs.join(one, "low").join(two, "high")
            .select("low", "high", F.size(F.array_intersect("a", "b")).alias("both"),
                    (F.size("a") + F.size("b")).alias("sizes"))
            .withColumn("link", 100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))))


def _short(signatures: str, count: Column) -> Column:
    """The first ``count`` signatures, cut to 31 bits."""
    return F.transform(F.slice(signatures, 1, count.cast("int")), lambda s: s.bitwiseAND(0x7FFFFFFF).cast("int"))


def _pairs_left(members: DataFrame, nodes: DataFrame, sets: DataFrame, tested: DataFrame, labels: DataFrame,
                percent: int) -> DataFrame:
    """The pairs of a bucket, its hub aside, that are not connected but may still be similar enough.

    What two sets share lies inside the hub's set or outside it.  Each part is
    at most the smaller of the two sets' own parts, not counting shingles that
    no other set has.  Pairs that this bound rules out are never formed, and a
    pair with several keys in common is formed only for the first of them.
    """
    labelled = (members.join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    open_buckets = (labelled.groupBy("key")
                    .agg(F.count("*").alias("n"), F.min("component").alias("least"),
                         F.max("component").alias("most"),
                         F.max(F.when(F.col("node") == F.col("hub"), F.col("component"))).alias("main"))
                    .where("n > 2 and least != most").select("key", "main"))
    rows = labelled.join(open_buckets, "key").checkpoint()

    owners = (rows.select("node").distinct().join(sets, "node")
              .select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    lone = (owners.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
            .where("n = 1").groupBy("node").agg(F.count("*").alias("lone")))
    sizes = (rows.select("node").distinct().join(sets.select("node", F.size("shingles").alias("size")), "node")
             .join(lone, "node", "left")
             .select("node", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("common"))
             .where(100 * F.col("common") >= percent * F.col("size")))
    inside = tested.select("low", "high", F.col("both").alias("inside"))
    rows = (rows.where("node != hub").join(sizes, "node")
            .withColumn("low", F.least("node", "hub")).withColumn("high", F.greatest("node", "hub"))
            .join(inside, ["low", "high"]).join(nodes, "node")
            .withColumn("table", F.col("key").bitwiseAND(127).cast("int"))
            .select("key", _short("left", F.floor(F.col("table") / ROWS)).alias("left"),
                    _short("right", F.col("table") % ROWS).alias("right"), "node", "component", "main", "size", "inside",
                    (F.col("common") - F.col("inside")).alias("outside")).checkpoint())

    one, two = rows.where("component != main").alias("one"), rows.alias("two")
    most = F.least("one.inside", "two.inside") + F.least("one.outside", "two.outside")
    once = (((F.col("two.component") == F.col("two.main")) | (F.col("one.node") < F.col("two.node")))
            & ~F.arrays_overlap("one.left", "two.left") & ~F.arrays_overlap("one.right", "two.right"))
    return (one.join(two, (F.col("one.key") == F.col("two.key"))
                     & (F.col("one.component") != F.col("two.component"))
                     & (100 * most >= percent * (F.col("one.size") + F.col("two.size") - most)) & once)
            .select(F.least("one.node", "two.node").alias("low"), F.greatest("one.node", "two.node").alias("high"))
            .distinct())


def _digest(text: Column) -> Column:
    """Tells texts apart where ids don't."""
    return F.unhex(F.sha2(text, 256))


def near_duplicate_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """Group texts whose sets of five-word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether the row has that id).
    A null or wordless text has no shingles and is linked with nothing.
    Repeated rows share a component; rows that repeat the smallest id are all
    ``kept``.  A row with a null id is ``kept`` only if no row of its component
    has an id.  Other columns are ignored, and an empty table gives no rows.
    """
    return (_grouped(docs, id_column, text_column, percent)
            .select(F.col("id").alias(id_column), "n_shingles", "component_id", "kept"))


def _grouped(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """The rows of ``near_duplicate_texts`` with the ``digest`` of their text and the number of their ``component``."""
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffle_files_freed(docs.sparkSession):
        return _components(docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text")),
                           percent)


def _components(texts: DataFrame, percent: int) -> DataFrame:
    sketch = texts.select("id", "text", _digest(F.col("text")).alias("digest")).mapInArrow(_sketch, _SKETCH).checkpoint()
    nodes = _numbered(sketch)
    members = _bucket_members(nodes)

    active = nodes.select("name", "node").join(members.select("node").distinct(), "node", "left_semi")
    wanted = (sketch.join(active, "name").groupBy("node").agg(F.min("id").alias("wanted"))
              .select("wanted").distinct())
    sets = (texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
            .mapInArrow(_full_sets, "name binary, shingles array<bigint>")
            .dropDuplicates(["name"]).join(active, "name").select("node", "shingles").checkpoint())

    with_hub = (members.where("node != hub")
                .select(F.least("node", "hub").alias("low"), F.greatest("node", "hub").alias("high")).distinct())
    tested = _overlaps(with_hub, sets, percent).checkpoint()
    links = tested.where("link").select("low", "high")
    labels = connected_components(links, "low", "high")
    left = _pairs_left(members, nodes, sets, tested, labels, percent)
    more = _overlaps(left, sets, percent).where("link").checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more.select("low", "high")), "low", "high")

    named = sketch.select("id", "digest", "n_shingles", "name").join(nodes.select("name", "node"), "name", "left")
    named = named.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = F.col("component").isNull()
    return (named.join(smallest.where("component is not null"), "component", "left")
            .select("id", "digest", "component", "n_shingles",
                    F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows, all columns, with one row of each group of near duplicates (see ``near_duplicate_texts``).

    The row with the smallest id stays.  Of several rows with that id in a group,
    one is chosen; rows of other groups stay whatever their ids.  Texts without
    words are in no group: of them, only rows that repeat both id and text go.
    """
    groups = _grouped(docs, id_column, text_column, PERCENT)
    alone = F.when(F.col("component").isNull(), F.struct("id", "digest"))
    stays = (groups.where("kept").groupBy("component", alone.alias("alone"), F.struct("id", "digest").alias("stays"))
             .agg(F.count("*").alias("rows")).groupBy("component", "alone")
             .agg(F.min(F.struct("stays", "rows")).alias("first")).select("first.*").checkpoint())
    rows = docs.select(F.struct("*").alias("doc"), F.struct(
        docs[id_column].cast("bigint").alias("id"), _digest(docs[text_column]).alias("digest")).alias("key"))
    once = rows.join(stays.where("rows = 1"), F.col("key").eqNullSafe(F.col("stays")), "left_semi")
    repeated = (rows.join(stays.where("rows > 1"), F.col("key").eqNullSafe(F.col("stays")), "left_semi")
                .dropDuplicates(["key"]))
    return once.union(repeated).select("doc.*")
