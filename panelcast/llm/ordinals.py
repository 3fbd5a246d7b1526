"""Gapless positions within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, group: str, parts: int, key: Column, name: str) -> DataFrame:
    """Number the rows of each group from 0, in the order of a hashed ``key``.

    Each group is split into ``parts`` ranges of the hash, so no task holds more
    than a range; the sizes of the earlier ranges are the offset of a range.
    ``rows`` is read twice and must be stored (checkpointed or on disk), and
    ``key`` must tell its rows apart.
    """
    drawn = rows.withColumn("_draw", F.xxhash64(key)).withColumn(
        "_part", F.pmod(F.shiftright("_draw", 20), F.lit(parts)))
    sizes = drawn.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_group", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_part").orderBy("_draw", key)
    return (drawn.withColumn("_place", F.row_number().over(inside) - 1)
            .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, (F.col("_offset") + F.col("_place")).cast("bigint"))
            .drop("_draw", "_part", "_group", "_of", "_offset", "_place"))
