"""Cleaning operators: exact de-duplication, newest-version selection, gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once.  A hash aggregate with map-side combine."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] | None = None, deal_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values, nulls lowest.

    Expressed as ``max(struct(order..., carry...))`` so the aggregation is
    partial on the map side: a key delivered many times is reduced before the
    shuffle, which keeps a heavily revised key from skewing one task.
    ``carry`` columns ride along and break any remaining tie.

    Where most keys have a single row, that reduction only sorts every row once
    more.  ``deal_by`` names those keys to shuffle the rows by instead;
    later steps by the same columns then need no shuffle of their own.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *carry]])).alias("_best")
    if deal_by:
        df = df.select(*keys, *order, *carry).repartition(*deal_by)
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *carry]])


def truncate_if_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Truncate each column toward zero, unless any of its values is missing.

    The "any missing" flags come from one global aggregate that is partial
    per task and returns a single row of booleans to the driver; each column
    is then either truncated or left alone as a whole.  Values stay doubles.
    """
    flags = df.agg(*[F.bool_or(F.col(c).isNull()).alias(c) for c in cols]).first()
    return df.withColumns({
        c: F.when(F.col(c) >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")
        for c in cols if not flags[c]})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any missing value (in ``subset`` when given)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def fill_group_min(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the least non-null value of the same column in the key's rows.

    A group without any value stays null, and filling twice changes nothing.
    The minima run over a window by key, which reads the input once.  The
    yearly tables it serves have at most one row per key and year, so the
    calendar bounds each group.
    """
    group = Window.partitionBy(*keys)
    return df.select(*[F.coalesce(F.col(c), F.min(c).over(group)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])
