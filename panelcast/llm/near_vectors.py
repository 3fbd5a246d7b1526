"""Near-duplicate vectors by collision counting on one-dimensional projections.

Two vectors at a small angle lie close together on almost every random line.
All vectors are projected on the same lines; around each vector a window is
laid on every line, and the pairs that share enough windows are compared
exactly.  Counting runs within cells, which several tables cut from the signs
of further projections, so the work stays far below all pairs.  Tables and
windows follow from the recall wanted at the threshold.

A pair counts in the first table that brings it together.  Its links are summed
per vector and only a spanning forest leaves a task, however large a group is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.session import ensure_checkpoint_dir

SIMILARITY = 0.9
# Chance that a pair at the threshold meets in some table, and that it then
# shares enough windows.
RECALL = 0.999
LINES = 32
WINDOW = 1.5  # half the width, in standard deviations of such a pair's distance on a line
CELL_VECTORS = 400
BLOCK_VECTORS = 1024


def _tables(vectors: int, similarity: float) -> tuple[int, int]:
    """Signs per cell and number of tables, for cells of about CELL_VECTORS and the wanted recall."""
    signs = max(0, min(32, round(math.log2(max(1, vectors) / CELL_VECTORS))))
    together = (1 - math.acos(similarity) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def fewest_collisions() -> int:
    """The largest count of shared windows that a pair at the threshold reaches with the wanted recall."""
    inside = math.erf(WINDOW / math.sqrt(2))
    missed = 0.0
    for count in range(LINES + 1):
        missed += math.comb(LINES, count) * inside**count * (1 - inside) ** (LINES - count)
        if missed > 1 - RECALL:
            return count
    return LINES


def _directions(size: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng((seed, size)).normal(size=(size, number))


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each usable vector by its content and scale it to length 1."""
    for batch in batches:
        nodes, units = [], []
        for value in batch.column("vector"):
            vector = np.array(value.as_py() if value.is_valid else [], float)
            longest = np.abs(vector).max(initial=0)
            usable = longest > 0 and np.isfinite(longest)
            if usable:
                scaled = vector / longest
                unit = (scaled / np.linalg.norm(scaled)).tobytes()
            nodes.append(hashlib.blake2b(unit, digest_size=16).digest() if usable else None)
            units.append(unit if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes, pa.binary()),
                                          pa.array(units, pa.binary())], ["id", "node", "unit"])


# Vectors of different sizes never share a cell: its number holds up to 32 signs and the size.
_SIZES = 1 << 31


def _cells(signs: int, tables: int):
    """The cell of each vector in every table."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(signs, dtype=np.int64)
        for batch in batches:
            codes = []
            for unit in batch.column("unit").to_pylist():
                vector = np.frombuffer(unit)
                side = vector @ _cached_directions(len(vector), signs * tables, 1) > 0
                codes.append(side.reshape(tables, signs) @ weights * _SIZES + len(vector))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])
    return cells


_kept_directions: dict[tuple[int, int, int], np.ndarray] = {}


def _cached_directions(size: int, number: int, seed: int) -> np.ndarray:
    key = (size, number, seed)
    if key not in _kept_directions:
        _kept_directions[key] = _directions(size, number, seed)
    return _kept_directions[key]


def _collisions(rows: np.ndarray, columns: np.ndarray, window: float) -> np.ndarray:
    """How many lines put each pair of a row and a column vector within the window."""
    counts = np.zeros((rows.shape[0], columns.shape[0]), np.uint8)
    for line in range(rows.shape[1]):
        order = np.argsort(columns[:, line], kind="stable")
        placed = columns[order, line]
        low = np.searchsorted(placed, rows[:, line] - window, side="left")
        high = np.searchsorted(placed, rows[:, line] + window, side="right")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts += (place >= low[:, None]) & (place < high[:, None])
    return counts


def _links(similarity: float):
    """Count the links between two blocks of a cell, or within one, and span them with a forest."""
    window = WINDOW * math.sqrt(2 - 2 * similarity)
    fewest = fewest_collisions()

    def links(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        table, _, one, two = (k.as_py() for k in key)
        own, sizes = group.column("block").to_numpy(), {len(u) for u in group.column("unit").to_pylist()}
        nodes, out = group.column("node").to_pylist(), []
        copies = group.column("copies").to_numpy()
        if len(sizes) == 1 and len(nodes) > 1:
            units = np.stack([np.frombuffer(u) for u in group.column("unit").to_pylist()])
            cells = np.array(group.column("cells").to_pylist(), np.int64).reshape(len(nodes), -1)
            lines = units @ _cached_directions(units.shape[1], LINES, 2)
            left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
            for start in range(0, len(left), 256):
                part = left[start:start + 256]
                i, j = np.nonzero(_collisions(lines[part], lines[right], window) >= fewest)
                i, j = part[i], right[j]
                fresh = i < j if one == two else i != j
                i, j = i[fresh], j[fresh]
                for at in range(0, len(i), 1 << 16):
                    a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
                    linked = np.einsum("ij,ij->i", units[a], units[b]) >= similarity
                    a, b = a[linked], b[linked]
                    first = ~(cells[a, :table] == cells[b, :table]).any(axis=1)
                    out.append((a[first], b[first]))
        a, b = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2
        counts = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        roots = _forest(len(nodes), a, b)
        seen = np.flatnonzero(counts)
        return pa.table({"node": pa.array([nodes[k] for k in seen], pa.binary()),
                         "links": pa.array(counts[seen].astype(np.int64)),
                         "other": pa.array([nodes[roots[k]] for k in seen], pa.binary())})
    return links


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's component, by spreading minima along the links."""
    roots = np.arange(size)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Group vectors whose cosine, in double precision, is at least ``similarity``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (whether the row has that id).  A vector that is null, empty or zero, or
    holds a null or non-finite component, is linked with nothing; so are
    vectors of different sizes.  Repeated rows are linked with each other.
    Other columns are ignored, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.select(vectors[id_column].cast("bigint").alias("id"), vectors[vector_column].alias("vector"))
            .mapInArrow(_valid, "id bigint, node binary, unit binary").checkpoint())
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.first("unit").alias("unit"), F.count("*").alias("copies")).checkpoint())
    signs, tables = _tables(nodes.count(), similarity)

    placed = (nodes.mapInArrow(_cells(signs, tables), "node binary, unit binary, copies bigint, cells array<bigint>")
              .select("*", F.posexplode("cells").alias("table", "cell")))
    # A large cell is cut into blocks, and every two blocks meet in a task.
    sizes = placed.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = placed.join(sizes, ["table", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    found = (met.withColumn("one", F.least("block", "with")).withColumn("two", F.greatest("block", "with"))
             .select("table", "cell", "one", "two", "block", "node", "unit", "copies", "cells")
             .groupBy("table", "cell", "one", "two")
             .applyInArrow(_links(similarity), "node binary, links bigint, other binary").checkpoint())

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found, "node", "other")
    named = (nodes.select("node", "copies").join(counts, "node", "left").join(labels, "node", "left")
             .select("node", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    labelled = rows.select("id", "node").join(named, "node", "left")
    smallest = (labelled.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id")))
    return (labelled.join(smallest, "component", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
