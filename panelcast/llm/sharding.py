"""Uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

How many rows each input part sends to each shard is drawn first, from the
exact distribution that a uniform shuffle of all rows has.  Then every part
permutes the numbers of its rows and deals them out by its line of the matrix,
every shard permutes what it got, and the rows follow their numbers.  The matrix has one number
per part and shard; no row passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.ordinals import with_positions
from panelcast.session import fresh_work_dir

# A part is sorted in one task; more rows make more parts.
PART_ROWS = 200_000
# NumPy draws from the hypergeometric distribution below this many rows.
_NUMPY_ROWS = 1_000_000_000


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good, of ``good + bad`` in all."""
    if good + bad < _NUMPY_ROWS:
        return int(rng.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    up = down = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    p_up = p_down = math.exp(_log_choose(good, up) + _log_choose(bad, drawn - up)
                             - _log_choose(good + bad, drawn))
    left = rng.random() - p_up
    while left > 0 and (up < high or down > low):  # outwards from the most likely number
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if max(p_up if up < high else 0, p_down if down > low else 0) < 1e-18:
            break
    return (drawn + 1) * (good + 1) // (good + bad + 2) if left > 0 else up


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows sent from each part to each shard, with the given row and column sums."""
    rng = np.random.default_rng(seed)
    free = list(shard_rows)
    matrix = np.zeros((len(part_rows), len(shard_rows)), np.int64)
    for i, rows in enumerate(part_rows):
        rest = sum(free)
        for j, room in enumerate(free):
            taken = _hypergeometric(rng, room, rest - room, rows) if rows and room else 0
            matrix[i, j] = taken
            rows, rest, free[j] = rows - taken, rest - room, room - taken
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` shards, uniformly at random, with row counts at most one apart.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, without gaps
    from 0); they replace input columns of those names.  Each shard's rows lie in
    one partition.  Repeated rows and rows of nulls are dealt like any others.
    Runs over the same files agree.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    path = fresh_work_dir(spark, "shards")
    # Numbered once and stored compressed: the numbers are read several times, the rows only when they move.
    (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("row"),
                 F.monotonically_increasing_id().alias("number"))
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // PART_ROWS))
    drawn = stored.select("number").withColumn("draw", F.xxhash64("number", F.lit(seed)))
    drawn = drawn.withColumn("part", F.pmod("draw", F.lit(parts)).cast("int"))
    counts = dict(drawn.groupBy("part").count().collect())
    total, order = sum(counts.values()), sorted(counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([counts[p] for p in order], sizes, seed)
    lines = spark.createDataFrame([(p, line.tolist()) for p, line in zip(order, matrix.cumsum(axis=1))],
                                  "of int, upto array<bigint>")

    # Places are dealt to the rows' numbers alone; whole rows then move to their shards.
    place = F.row_number().over(Window.partitionBy("part").orderBy("draw", "number"))
    dealt = (drawn.withColumn("place", place).join(lines, F.col("part") == F.col("of"))
             .select("number", F.size(F.filter("upto", lambda upto: upto < F.col("place"))).alias("shard")).checkpoint())
    placed = with_positions(dealt, "shard", -(-parts // shards), F.struct("number", F.lit(seed + 1)), "slot")
    return stored.join(placed, "number").repartition("shard").select("row.*", "shard", "slot")
