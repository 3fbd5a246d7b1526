"""Equi-joins of the panel: indicator joins, dimension lookups, cogroups, first-match joins.

No join here forces a strategy.  Dimension tables grow with the number of
territories, so they are not hinted for broadcast: adaptive execution turns a
join into a broadcast hash join at run time when the measured side is below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and keeps a sort-merge join
otherwise.  That runtime measurement is the size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def indicator_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on (country, year); duplicate right keys multiply rows; null keys never match."""
    return left.join(right, list(keys), "left")


def dimension_join(fact: DataFrame, dims: Sequence[DataFrame], key: str = "country") -> DataFrame:
    """Left join each dimension in turn on the exact key (case, accents and spaces count)."""
    out = fact
    for dim in dims:
        out = out.join(dim, key, "left")
    return out


def annual_to_monthly_join(monthly: DataFrame, annual: DataFrame,
                           keys: Sequence[str] = ("country", "year")) -> DataFrame:
    """Repeat each territory-year's attributes on its months; exact year only."""
    return monthly.join(annual, list(keys), "left")


def cogroup_by_key(tables: Mapping[str, DataFrame], keys: Sequence[str],
                   values: Mapping[str, str]) -> DataFrame:
    """For every key on any side, one list of values per named input.

    Each side is grouped on its own (a partial aggregate), then the sides
    are full-outer joined on the key; an absent side gives an empty list.
    Null values are kept as list elements (``collect_list`` alone would drop
    them), so each element is wrapped in a struct while collecting.
    """
    keys = list(keys)
    grouped = []
    for name, df in tables.items():
        value = values[name]
        dtype = df.schema[value].dataType
        g = (df.where(F.col(keys[0]).isNotNull())
               .groupBy(*keys)
               .agg(F.collect_list(F.struct(F.col(value).alias("v"))).alias(name))
               .withColumn(name, F.transform(name, lambda s: s["v"])))
        grouped.append((name, dtype, g))
    out = grouped[0][2]
    for _, _, g in grouped[1:]:
        out = out.join(g, keys, "full")
    return out.select(*keys, *[F.coalesce(F.col(name), F.array().cast(T.ArrayType(dtype))).alias(name)
                               for name, dtype, _ in grouped])


def first_match_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                          order_by: Sequence[str], matched: str = "matched") -> DataFrame:
    """Exactly one output row per left row, enriched from the key's first right row.

    "First" is the right row with the greatest ``order_by`` values (nulls
    lowest), remaining ties broken by the other right columns.  Right fields
    that share a name with a left field replace it when the key matched,
    even with a null; unmatched rows pass through with ``matched`` false.
    The right side is reduced to one row per key by a partial aggregate
    before the join, so repeated right keys never multiply left rows.
    """
    keys = list(keys)
    others = [c for c in right.columns if c not in keys and c not in order_by]
    fields = [*order_by, *others]
    first = (right.groupBy(*keys)
                  .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_first"))
                  .select(*keys, F.lit(True).alias("_matched"),
                          *[F.col(f"_first.{c}").alias(f"_r_{c}") for c in fields]))
    joined = left.join(first, keys, "left")
    is_matched = F.coalesce(F.col("_matched"), F.lit(False))
    out_cols = []
    for c in left.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c in fields:
            out_cols.append(F.when(is_matched, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    out_cols += [F.col(f"_r_{c}").alias(c) for c in fields if c not in left.columns]
    return joined.select(*out_cols, is_matched.alias(matched))
