"""Exact duplicate texts by deterministic block naming.

A text is cut into blocks of fixed size.  Equal blocks get the same integer
name; then neighbouring names are paired and each distinct pair gets an
integer name of its own, level by level, until one name is left per text.  Two
texts end with the same name only if they are equal byte for byte.  The bytes
are shuffled once, as distinct blocks per task; every later step moves
integers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

BLOCK_BYTES = 4096
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text):
    """The text with A to Z lowered and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block: the text's columns, the block's position, its bytes and their hash."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
        F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))
    others = [c for c in texts.columns if c != "text"]
    return (texts.withColumn("bytes", F.col("text").cast("binary"))
            .select(*others, F.posexplode(cut).alias("place", "block"))
            .withColumn("hash", F.xxhash64("block")))


def _name_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Integer names of all distinct blocks, by hash; and by content where different blocks share a hash."""
    rows = blocks.select("hash", "block").withColumn("name", F.monotonically_increasing_id())
    by_hash = (rows.groupBy("hash")
               .agg(F.min("name").alias("name"), F.min("block").alias("low"), F.max("block").alias("high"))
               .select("hash", "name", (F.col("low") != F.col("high")).alias("clash")).checkpoint())
    clashing = by_hash.where("clash").select("hash")
    if clashing.isEmpty():
        return by_hash.select("hash", "name"), None
    by_content = (rows.join(clashing, "hash", "left_semi").groupBy("hash", "block")
                  .agg(F.min("name").alias("name")).checkpoint())
    return by_hash.where("not clash").select("hash", "name"), by_content


def _name_pairs(parts: DataFrame) -> DataFrame:
    """Join neighbouring parts of each text and name every distinct pair; an odd last part pairs with -1."""
    pairs = (parts.groupBy("row", F.shiftright("place", 1).alias("place"))
             .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
                  F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
             .checkpoint())
    names = (pairs.withColumn("name", F.monotonically_increasing_id())
             .groupBy("first", "second").agg(F.min("name").alias("name")).checkpoint())
    return pairs.join(names, ["first", "second"]).select("row", "place", "name").checkpoint()


def exact_duplicate_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group equal texts, ignoring the case of A to Z, and choose the row with the largest id of each group.

    Returns one row per input row: the id, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  Null counts as empty text, and empty texts are equal.  Exactly one
    row of a group is ``kept``, also when its id is repeated; a null id is
    smaller than any other.  Other columns are ignored, and an empty table
    gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(docs[id_column].alias("id"), normalised(docs[text_column]).alias("text"))
    by_hash, by_content = _name_blocks(_blocks(texts.select("text"), block_bytes))

    rows = _blocks(texts.select(F.monotonically_increasing_id().alias("row"), "id",
                                F.sha2("text", 256).alias("text_sha256"),
                                (F.octet_length("text") > block_bytes).alias("long"), "text"), block_bytes)
    columns = ["row", "id", "text_sha256", "long", "place", "name"]
    named = rows.drop("block").join(by_hash, "hash").select(columns)
    if by_content is not None:
        named = named.union(rows.join(by_content, ["hash", "block"]).select(columns))
    named = named.checkpoint()

    finished = named.where("not long").select("row", F.lit(0).alias("level"), "name")
    parts = named.where("long").select("row", "place", "name")
    level = 0
    while not parts.isEmpty():
        level += 1
        parts = _name_pairs(parts)
        unfinished = parts.where("place > 0").select("row").distinct()
        finished = finished.union(parts.join(unfinished, "row", "left_anti")
                                  .select("row", F.lit(level).alias("level"), "name"))
        parts = parts.join(unfinished, "row", "left_semi")

    texts = named.where("place = 0").select("row", "id", "text_sha256").join(finished, "row")
    groups = texts.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("group_size"))
    return (texts.join(groups, ["level", "name"])
            .select(F.col("id").alias(id_column), F.col("stays.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """The input rows, all columns, with one row of each group of equal texts (see ``exact_duplicate_texts``)."""
    kept = (exact_duplicate_texts(docs, id_column, text_column).groupBy(id_column, "text_sha256")
            .agg(F.max("kept").alias("kept"), F.count("*").alias("repeats")).where("kept").checkpoint())
    keys = kept.select(F.struct(id_column, "text_sha256").alias("stays"), "repeats")
    rows = docs.select(F.struct("*").alias("doc"), F.struct(
        docs[id_column], F.sha2(normalised(docs[text_column]), 256).alias("text_sha256")).alias("key"))
    once = rows.join(keys.where("repeats = 1"), F.col("key").eqNullSafe(F.col("stays")), "left_semi")
    repeated = (rows.join(keys.where("repeats > 1"), F.col("key").eqNullSafe(F.col("stays")), "left_semi")
                .dropDuplicates(["key"]))
    return once.union(repeated).select("doc.*")
