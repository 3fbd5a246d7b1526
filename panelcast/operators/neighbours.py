"""Exact nearest neighbours on the sphere, found through a grid of cells instead of comparing all pairs."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

# The first grid is so fine that no cell holds more places than this per neighbour wanted.
_CROWDED = 64
_FINEST = 1e-6


def _square_sine(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Squared sine of half the angle between two places: it grows with the great-circle distance."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((latitude, other_latitude), (longitude, other_longitude))]
    return half[0] * half[0] + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half[1] * half[1]


def _cell(size: float) -> list[Column]:
    """The cell of a place: its position on the unit sphere, cut into cubes of the given size."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(v / size).cast("bigint") for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_places(asking: DataFrame, places: DataFrame, count: int, key: str = "country") -> DataFrame:
    """The ``count`` nearest of ``places`` for each row of ``asking``, itself excepted.

    Both have one row per ``key`` with ``latitude`` and ``longitude`` in
    degrees, none of them null.  Returns ``key`` and ``neighbour``; with fewer
    other places, all of them.  Equal distances go by name in ascending order.

    A place's neighbours within one cell size lie in its own or an adjacent
    cell.  Places that find enough of them there are done; the others go on
    with cells twice the size, until a cell spans the globe.  Of places at
    exactly the same spot only the first few names can be anyone's nearest, so
    the others are left out as candidates.
    """
    ensure_checkpoint_dir(asking.sparkSession)
    spot = Window.partitionBy("latitude", "longitude").orderBy(key)
    candidates = (places.select(F.col(key).alias("neighbour"), "latitude", "longitude",
                                F.row_number().over(spot).alias("place")).where(F.col("place") <= count + 1)
                  .select("neighbour", F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"),
                          "latitude", "longitude").checkpoint())
    size = min(2.0, math.sqrt(8 * count / max(1, candidates.count())))
    while size > _FINEST and (candidates.groupBy(*_cell(size)).count().agg(F.max("count")).first()[0] or 0) > _CROWDED * count:
        size /= 2

    steps = F.array(*[F.struct(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)]).cast(
        "array<struct<x: bigint, y: bigint, z: bigint>>")
    nearest_first = Window.partitionBy(key).orderBy("distance", "neighbour")
    waiting, found = asking.select(key, "latitude", "longitude").checkpoint(), None
    while True:
        whole = size >= 2
        around = (waiting.select("*", *[c.alias(a) for c, a in zip(_cell(size), "xyz")])
                  .select("*", F.explode(steps).alias("step"))
                  .withColumns({a: F.col(a) + F.col(f"step.{a}") for a in "xyz"}).drop("step"))
        there = candidates.select("neighbour", "to_latitude", "to_longitude", *[c.alias(a) for c, a in zip(_cell(size), "xyz")])
        distance = _square_sine(*map(F.col, ("latitude", "longitude", "to_latitude", "to_longitude")))
        pairs = around.join(there, list("xyz")).where(F.col(key) != F.col("neighbour")).withColumn("distance", distance)
        if not whole:
            # Half a chord is the sine of half the angle; a hair less than the cell size allows for rounding.
            pairs = pairs.where(F.col("distance") <= (0.999 * size / 2) ** 2)
        nearest = (pairs.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count)
                   .select(key, "neighbour").checkpoint())
        done = nearest if whole else nearest.join(
            nearest.groupBy(key).count().where(F.col("count") == count), key, "left_semi")
        found = done if found is None else found.union(done.select(key, "neighbour"))
        if whole:
            return found
        waiting = waiting.join(done.select(key).distinct(), key, "left_anti").checkpoint()
        if waiting.isEmpty():
            return found
        size *= 2
