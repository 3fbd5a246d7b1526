"""Merkle manifest of a dataset: one digest for all rows, and a witness per row that proves it belongs to them.

Rows are leaves, in order of their ids, of one tree per group; the groups' tops
are the leaves of a last tree.  A node is the digest of up to eight nodes below
it.  Leaves are appended from left to right.  Each gets a witness at once, from
the siblings to its left, and every sibling that is completed later extends the
witnesses of the open subtrees beside it.

A task appends one aligned block of leaves.  The tops of the blocks are then
appended in the same way, block by block, until one is left.  Only digests are
shuffled, never the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.session import ensure_checkpoint_dir

FAN = 8
# A block is a whole subtree of so many levels.
BLOCK_LEVELS = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode("ascii")).hexdigest()


class Node:
    """A digest, those of its siblings on either side so far, and the node above once that is complete."""

    __slots__ = ("digest", "before", "after", "above")

    def __init__(self, digest: str, before: str):
        self.digest, self.before, self.after, self.above = digest, before, "", None

    def path(self) -> list[str]:
        """Siblings on the left and on the right, level by level, up to the top of the tree."""
        out, node = [], self
        while node.above:
            out += (node.before, node.after)
            node = node.above
        return out


class Tree:
    """An append-only tree; ``open`` holds the unfinished run of every level."""

    def __init__(self) -> None:
        self.open: list[list[Node]] = [[]]

    def append(self, digest: str, level: int = 0) -> Node:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        node = Node(digest, "".join(sibling.digest for sibling in run))
        for sibling in run:
            sibling.after += digest
        run.append(node)
        if len(run) == FAN:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = self.append(_hash("".join(node.digest for node in run)), level + 1)
        for node in run:
            node.above = above

    def finish(self, levels: int | None = None) -> str:
        """Close the runs below ``levels``, or until a single node is left, and return the top digest."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0].digest


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = _hash(before + leaf + after)
    return leaf


def _appended(nodes: pa.Table, levels: int) -> tuple[list[Node], str]:
    """The nodes of one block in order, with finished witnesses, and the digest on top of the block."""
    tree = Tree()
    made = [tree.append(digest) for digest in nodes.column("digest").to_pylist()]
    # A tree of several blocks goes on above them, so its last block grows to full height.
    whole = nodes.column("size")[0].as_py() <= FAN ** levels
    return made, tree.finish(None if whole else levels)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0, by ``key``) and ``size`` of each ``tree``, without gathering a tree in one task.

    Ties are broken by digest and then by row, so that repeated rows stand side by side.
    """
    order = ["tree", "key", "digest", "number"]
    placed = (leaves.withColumn("number", F.monotonically_increasing_id())
              .repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
              .drop("number").withColumn("part", F.spark_partition_id())
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("begin"), F.count("*").alias("n"))
    all_runs = Window.partitionBy("tree")
    earlier = all_runs.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
                       F.sum("n").over(all_runs).alias("size"))
    return (placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift"))
            .drop("part", "place", "shift"))


def _by_block(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("rank") / FAN ** levels).cast("bigint"))


def _witnessed(nodes: DataFrame, above: DataFrame, levels: int, added: str,
               values: Callable[[pa.Table, list[list[str]]], list[list]]) -> DataFrame:
    """Add ``subroot``, ``root`` and what ``values`` makes of the paths from a block's nodes to the root.

    A path runs through the node's own block and goes on from the top of the block.
    """
    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        beyond = top.column("path")[0].as_py()
        made = values(block, [node.path() + beyond for node in _appended(block, levels)[0]])
        ends = [pa.array(top.column(c).to_pylist() * block.num_rows, pa.string()) for c in ("subroot", "root")]
        kept = block.drop_columns(["block", "size"])
        return pa.table([*kept.columns, *ends, *map(pa.array, made)], names=schema.names)

    schema = StructType(nodes.drop("size").schema.fields
                        + StructType.fromDDL(f"subroot string, root string, {added}").fields)
    return (_by_block(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(extend, schema))


def _above(nodes: DataFrame, levels: int, over_groups: bool) -> DataFrame:
    """For each ``block`` of every ``tree``: ``subroot`` and ``root``, and the ``path`` from the block's top to the root."""
    def top(block: pa.Table) -> pa.Table:
        size = -(-block.column("size")[0].as_py() // FAN ** levels)
        return pa.table([block.column("tree")[:1], block.column("block")[:1], pa.array([size]),
                         pa.array([_appended(block.sort_by("rank"), levels)[1]])], names=["tree", "rank", "size", "digest"])

    tops = (_by_block(nodes, levels).select("tree", "block", "rank", "size", "digest").groupBy("tree", "block")
            .applyInArrow(top, "tree string, rank bigint, size bigint, digest string").checkpoint())
    if not tops.where("size > 1").isEmpty():
        higher = _with_paths(tops, levels, over_groups)
        return higher.select("tree", F.col("rank").alias("block"), "subroot", "root", "path")
    if over_groups:
        groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
        return _with_paths(groups, levels, False).select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("block"),
                                                 F.col("digest").alias("subroot"), "root", "path")
    return tops.select("tree", F.col("rank").alias("block"), F.col("digest").alias("subroot"),
                       F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))


def _with_paths(nodes: DataFrame, levels: int, over_groups: bool) -> DataFrame:
    return _witnessed(nodes, _above(nodes, levels, over_groups), levels, "path array<string>", lambda _, paths: [paths])


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def dataset_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, id_column: str = "doc_id",
                     group_column: str = "lang", copied: dict[str, str] | None = None,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest all rows into one root and check a copy of every row against it.

    ``copied`` names, for columns that the copy may hold differently, the
    column with the copy's value.  Without it, the rows are checked themselves.

    Returns one row per input row: the id, ``leaf`` (digest of ``columns``),
    ``subroot`` (of its group), ``root``, ``proof_sha256`` (digest of the
    row's witness), ``folded_root`` (where the copy's leaf and the witness
    lead), ``verified`` (whether that is the root) and ``path``, the witness:
    siblings on the left and on the right of each level.

    A task holds a block of ``8 ** block_levels`` rows' digests.

    Null ids come first in a group, and a null group before the others.
    Repeated rows are leaves of their own.  Other columns are ignored, and an
    empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = [docs[c] for c in columns]
    copy = [docs[(copied or {}).get(c, c)] for c in columns]
    leaves = _numbered(docs.select(
        # An empty name for null sorts before every other.
        F.coalesce(F.concat(F.lit("="), docs[group_column].cast("string")), F.lit("")).alias("tree"),
        docs[id_column].alias("key"), row_digest(own).alias("digest"), row_digest(copy).alias("copy")))

    def judge(block: pa.Table, paths: list[list[str]]) -> list[list]:
        return [[_hash("".join(path)) for path in paths],
                [fold(leaf, path) for leaf, path in zip(block.column("copy").to_pylist(), paths)], paths]

    added = "proof_sha256 string, folded_root string, path array<string>"
    return (_witnessed(leaves, _above(leaves, block_levels, True), block_levels, added, judge)
            .select(F.col("key").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256",
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "path"))
