"""Months missing from the territories' series, estimated from the nearest territories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import month_index
from panelcast.operators.neighbours import nearest_places
from panelcast.plans.series import CURRENT_SERIES_SQL_CTE, current_series
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.tables import ClimateTables

NEIGHBOURS = 10


def missing_months(known: DataFrame) -> DataFrame:
    """The months between a territory's first and last known month that are not known themselves."""
    following = F.lead("at").over(Window.partitionBy("country").orderBy("at"))
    return (known.select("country", "at", following.alias("next")).where("next > at + 1")
            .select("country", F.explode(F.sequence(F.col("at") + 1, F.col("next") - 1)).alias("at")))


def fill_from_neighbours(current: DataFrame, coordinates: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Estimate every missing month of a current series as the mean of the nearest territories' anomalies.

    ``current`` has one row per ``country``, ``year`` and ``month`` with
    ``monthly`` and the territory's ``baseline``.  Neighbours are chosen once
    per territory, among those with a place and any value; a month uses those
    that have a value then.  Only delivered values count, never estimates.
    """
    ensure_checkpoint_dir(current.sparkSession)
    known = (current.where(F.col("monthly").isNotNull())
             .select("country", month_index().alias("at"), "monthly", "baseline").checkpoint())
    gaps = missing_months(known)
    places = (coordinates.where("country is not null and latitude is not null and longitude is not null")
              .groupBy("country").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
              .select("country", "place.*")
              .join(known.select("country").distinct(), "country", "left_semi").checkpoint())
    nearest = nearest_places(places.join(gaps.select("country").distinct(), "country", "left_semi"), places, neighbours)
    values = known.select(F.col("country").alias("neighbour"), "at", "monthly")
    estimates = (gaps.join(nearest, "country").join(values, ["neighbour", "at"])
                 .groupBy("country", "at").agg(F.count("*").alias("neighbours"), F.avg("monthly").alias("anomaly")))
    baselines = known.groupBy("country").agg(F.first("baseline").alias("baseline"))
    return (gaps.join(estimates, ["country", "at"], "left").join(baselines, "country")
            .select("country", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.pmod("at", F.lit(12)) + 1).cast("int").alias("month"),
                    F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), "anomaly",
                    (F.col("anomaly") + F.col("baseline")).alias("temperature")))


def gap_fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the months missing inside each territory's series from its ten nearest territories."""
    t = ClimateTables(spark, data_dir)
    return fill_from_neighbours(current_series(t.anomaly_series, t.territory_manifest, with_ids=False), t.coordinates)


# Reference SQL (DuckDB dialect) used by the tests; it compares all pairs of territories.
GAP_FILL_FROM_NEIGHBOURS_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
known AS (SELECT country, year * 12 + month - 1 AS t, monthly FROM current_series WHERE monthly IS NOT NULL),
gaps AS (SELECT s.country, m.t FROM (SELECT country, min(t) AS lo, max(t) AS hi FROM known GROUP BY 1) s,
                unnest(range(s.lo, s.hi)) AS m(t)
         WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.country = s.country AND k.t = m.t)),
places AS (SELECT country, latitude, longitude FROM coordinates
           WHERE country IN (SELECT country FROM known)
           QUALIFY row_number() OVER (PARTITION BY country ORDER BY latitude, longitude) = 1),
nearest AS (
    SELECT a.country, b.country AS neighbour FROM places a JOIN places b ON a.country <> b.country
    QUALIFY row_number() OVER (PARTITION BY a.country ORDER BY
        pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2), b.country) <= 10),
baselines AS (SELECT country, baseline FROM territory_manifest
              QUALIFY row_number() OVER (PARTITION BY country ORDER BY line_no) = 1)
SELECT g.country, CAST(floor(g.t / 12) AS INTEGER) AS year, CAST(g.t % 12 + 1 AS INTEGER) AS month,
       count(k.monthly) AS neighbours, avg(k.monthly) AS anomaly, avg(k.monthly) + min(b.baseline) AS temperature
FROM gaps g JOIN baselines b ON b.country = g.country LEFT JOIN nearest n ON n.country = g.country
LEFT JOIN known k ON k.country = n.neighbour AND k.t = g.t
GROUP BY g.country, g.t
"""
