"""Reshaping operators: unpivot, rename, project, constants, casts, arrays, union, sort."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_years(df: DataFrame, ids: Sequence[str], year_columns: Sequence[str],
                  value_name: str, year_name: str = "year", prefix: str = "y") -> DataFrame:
    """Wide to long: one row per input row and year column, null cells kept.

    The year is the column name without its prefix, as an integer; columns
    not listed are dropped.  This is a narrow ``Expand``: no shuffle.
    """
    long = df.unpivot(list(ids), list(year_columns), "_year_column", value_name)
    year = F.regexp_replace("_year_column", f"^{prefix}", "").cast("int")
    return long.select(*ids, year.alias(year_name), value_name)


def rename_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping (old -> new) or by position (a full list of new names)."""
    if isinstance(names, Mapping):
        missing = [c for c in names if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> DataFrame:
    """Select (in the given order) or drop columns; an unknown name is an error."""
    for group in (keep or []), (drop or []):
        missing = [c for c in group if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns, such as ``day = 1``."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def cast_keys(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast join keys to a common type; under ANSI mode a bad value is an error."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def feature_label_split(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                        label: str, features_name: str = "features") -> DataFrame:
    """Keys, the features gathered in order into one array, and the label."""
    return df.select(*keys, F.array(*[F.col(c).cast("double") for c in features]).alias(features_name),
                     F.col(label).alias("label"))


def sequence_features(df: DataFrame, column: str = "features", steps: int = 1) -> DataFrame:
    """Shape a flat feature array as ``steps`` rows of equal width."""
    flat = F.col(column)
    if steps == 1:
        return df.withColumn(column, F.array(flat))
    width = F.size(flat) / steps
    rows = [F.slice(flat, (F.lit(i) * width + 1).cast("int"), width.cast("int")) for i in range(steps)]
    return df.withColumn(column, F.array(*rows))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become null."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending global sort with nulls last (Spark's default puts nulls first).

    String keys compare in binary (code point) order.  The sort is a range
    partitioned exchange followed by per-partition sorts, so no single task
    sees all rows.
    """
    return df.orderBy(*[F.asc_nulls_last(k) if isinstance(k, str) else k for k in keys])
