"""Order-dependent operators: ordinals, lags, leads and supervised framing.

Windows are always partitioned by the entity (and split), whose series is
bounded by the calendar after de-duplication, so no task ever has to hold an
unbounded group.  The manifest ordinal avoids a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def entity_ordinal(df: DataFrame, order: str, id_col: str = "country_id",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order`` without moving all rows through one task.

    Rows are range partitioned and sorted on ``order``; each row's position
    inside its partition comes from ``monotonically_increasing_id``.  The
    per-partition counts (one row per partition, a bound set by the
    partition count, not by the data) are turned into offsets and broadcast
    back.  Equal ``order`` values get consecutive numbers.

    The sorted rows are checkpointed before they are numbered: the counts and
    the rows must see the same partitions, and a range partitioning that is
    computed twice may be cut and coalesced differently each time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, order) if partitions else df.repartitionByRange(order)
    ranged = ranged.sortWithinPartitions(order).checkpoint()
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_rid", _POSITION_BITS).alias("_part"),
        (F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1) + 1).alias("_pos"))
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("int").alias(id_col))


def dense_rank_within(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value``, greatest first, within each ``group``, however large a group is.

    The different values are range partitioned and stored, ranked inside each
    partition, and shifted by what the partitions before hold of the group.
    Equal values share a rank, nulls rank last, and a null group is a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    levels = df.select(F.col(group).alias("_group"), F.col(value).alias("_value")).distinct()
    levels = (levels.repartitionByRange(F.asc("_group"), F.desc("_value"))
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (levels.groupBy("_group", "_part").agg(F.count("*").alias("_n"))
               .select(F.col("_group").alias("_g"), F.col("_part").alias("_p"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    inside = F.row_number().over(Window.partitionBy("_group", "_part").orderBy(F.desc("_value")))
    ranks = (levels.withColumn("_inside", inside)
             .join(offsets, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
             .select("_group", "_value", (F.col("_offset") + F.col("_inside")).cast("int").alias(name)))
    return (df.join(ranks, F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value")))
            .drop("_group", "_value"))


def _window(by: Sequence[str], order: Sequence[str | Column]) -> Window:
    w = Window.orderBy(*order)
    return Window.partitionBy(*by).orderBy(*order) if by else w


def lag_features(df: DataFrame, cols: Sequence[str], n_in: int, by: Sequence[str],
                 order: Sequence[str | Column]) -> DataFrame:
    """Copies of every column from ``n_in`` rows back down to 1 row back, oldest first."""
    w = _window(by, order)
    return df.withColumns({f"{c}_lag{i}": F.lag(c, i).over(w)
                           for i in range(n_in, 0, -1) for c in cols})


def lead_targets(df: DataFrame, cols: Sequence[str], n_out: int, by: Sequence[str],
                 order: Sequence[str | Column]) -> DataFrame:
    """Copies of every column from 1 to ``n_out - 1`` rows ahead (``n_out=1`` is the row itself)."""
    w = _window(by, order)
    return df.withColumns({f"{c}_lead{i}": F.lead(c, i).over(w)
                           for i in range(1, n_out) for c in cols})


def supervised_frame(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                     order: Sequence[str | Column], n_in: int = 1, n_out: int = 1,
                     drop_nulls: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Lags and leads side by side: ``len(cols) * (n_in + n_out)`` value columns.

    Row-based: lag ``i`` is the value ``i`` rows back in the same partition,
    whatever the gap in time.  With ``drop_nulls`` only complete rows stay,
    so a complete series of ``n`` rows gives ``max(0, n - n_in - n_out + 1)``.
    An empty ``by`` frames everything as one series, which runs in a single
    task and is meant for small checks only.
    """
    w = _window(by, order)
    value_cols = ([F.lag(c, i).over(w).alias(f"{c}_lag{i}") for i in range(n_in, 0, -1) for c in cols]
                  + [F.col(c) for c in cols]
                  + [F.lead(c, i).over(w).alias(f"{c}_lead{i}") for i in range(1, n_out) for c in cols])
    framed = df.select(*keep, *value_cols)
    if drop_nulls:
        framed = framed.dropna(how="any", subset=[c for c in framed.columns if c not in keep])
    return framed
