"""Column scaling operators on whole frames: constant divisors, sphere embedding, baselines.

Each one is a projection (or, for baselines, a join with a table holding one
row per entity), so it stays inside whole-stage code generation and never
shuffles the frame it scales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import add_baseline, sphere_xyz


def scale_by_constant(df: DataFrame, divisors: Mapping[str, float]) -> DataFrame:
    """Divide each named column by its fixed divisor; the result is always double."""
    missing = [c for c in divisors if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumns({c: F.col(c).cast("double") / F.lit(float(k)) for c, k in divisors.items()})


def sphere_embedding(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                     to_radians: bool = False, names: Sequence[str] = ("x", "y", "z")) -> DataFrame:
    """Add unit-sphere coordinates of ``(lat, lon)``, each mapped onto [0, 1].

    ``x = cos(lat) cos(lon)``, ``y = cos(lat) sin(lon)``, ``z = sin(lat)``,
    then ``(v + 1) / 2``.  With ``to_radians=False`` the angles go to sine
    and cosine as they are, as the original forecaster did with degrees.
    """
    x, y, z = sphere_xyz(lat, lon, to_radians)
    return df.withColumns(dict(zip(names, (x, y, z))))


def anomaly_to_absolute(df: DataFrame, baselines: DataFrame, key: str = "country",
                        cols: Sequence[str] | None = None, baseline: str = "baseline") -> DataFrame:
    """Add each entity's one baseline to its anomaly columns.

    An inner join on ``key``: rows of entities without a baseline row are
    dropped, and a null baseline makes every value of its entity null.
    ``baselines`` must hold one row per key (reduce repeated names first),
    so the join never multiplies rows.  The baseline table grows with the
    number of entities, not with the series, so adaptive execution
    broadcasts it whenever its measured size allows.
    """
    side = baselines.select(key, F.col(baseline).alias("_baseline"))
    return df.join(side, key).withColumns(add_baseline("_baseline", list(cols) if cols else None)).drop("_baseline")
