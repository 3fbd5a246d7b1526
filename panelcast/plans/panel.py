"""The territory-by-month panel and the forecaster's inputs derived from it.

The panel joins the current absolute series (one row per territory-month)
with the yearly indicators on (country, year).  Both sides are keyed by
territory, so the join is a co-partitioned sort-merge join when neither side
is small, and adaptive execution makes it a broadcast join when the
indicator side measures small.  Windows downstream are partitioned by
(split, country): calendar-bounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import (EARTH_SURFACE, TERRITORY_COUNT, TRAIN_END, VALIDATION_END,
                                         WORLD_POPULATION, scale_fixed_range, time_split)
from panelcast.operators.reshape import feature_label_split, sequence_features
from panelcast.operators.scaling import scale_by_constant, sphere_embedding
from panelcast.operators.timeseries import supervised_frame
from panelcast.operators.metrics import regression_metrics
from panelcast.plans.indicators import YEARLY_INDICATORS_SQL, yearly_indicators_of
from panelcast.plans.series import CURRENT_SERIES_SQL_CTE, absolute_from_current, current_series
from panelcast.session import fresh_work_dir, join_path
from panelcast.sources.files import split_sink
from panelcast.sources.tables import ClimateTables

PANEL_COLUMNS = ["time", "year", "month", "country", "country_id", "latitude", "longitude",
                 "population", "area", "gdp", "annual_co2_emissions", "monthly", "annual",
                 "five_year", "ten_year", "split"]

PANEL_SCHEMA = T.StructType([
    T.StructField("time", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_id", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in PANEL_COLUMNS[5:15]],
    T.StructField("split", T.StringType()),
])

# The forecaster's eight inputs, in the order the model sees them.
FEATURES = ["country_id", "population", "area", "x", "y", "z", "annual", "monthly"]
# Panel columns a row must have for the model to use it.
MODEL_REQUIRED = ["population", "area", "latitude", "longitude", "annual", "monthly"]
SAMPLE_KEYS = ["split", "country", "time"]


def panel_of(current: DataFrame, indicators: DataFrame, train_end: int = TRAIN_END,
             validation_end: int = VALIDATION_END) -> DataFrame:
    """The panel of a current series (with ids and baselines) and yearly indicators."""
    panel = absolute_from_current(current).join(indicators, ["country", "year"], "left")
    return panel.withColumn("split", time_split("year", train_end, validation_end)).select(*PANEL_COLUMNS)


def monthly_panel_of(tables: ClimateTables, train_end: int = TRAIN_END,
                     validation_end: int = VALIDATION_END, indicators: DataFrame | None = None) -> DataFrame:
    """Absolute monthly temperatures with the year's indicators, territory id and split.

    ``indicators`` may be a stored copy of the yearly indicators (as written
    by the ``yearly_indicators`` job); by default they are built here.
    """
    current = current_series(tables.anomaly_series, tables.territory_manifest)
    if indicators is None:
        indicators = yearly_indicators_of(tables.gdp_wide, tables.population_wide, tables.co2_emissions,
                                          tables.coordinates, tables.land_area)
    return panel_of(current, indicators, train_end, validation_end)


def model_features_of(panel: DataFrame, to_radians: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The eight scaled model inputs of every panel row that has all the values the model uses.

    ``to_radians=False`` keeps the original forecaster's use of degrees as
    radians; pass ``True`` for geometrically meaningful coordinates.  ``keep``
    names panel columns to carry along unscaled.
    """
    usable = panel.dropna(how="any", subset=MODEL_REQUIRED)
    scaled = scale_by_constant(usable, {"country_id": TERRITORY_COUNT, "population": WORLD_POPULATION,
                                        "area": EARTH_SURFACE})
    embedded = sphere_embedding(scaled, "latitude", "longitude", to_radians)
    return embedded.select(
        "split", "country", "time", "country_id", "population", "area", "x", "y", "z",
        scale_fixed_range("annual").alias("annual"),
        scale_fixed_range("monthly").alias("monthly"), *keep)


def sequence_dataset_of(features: DataFrame, steps: int, inputs: Sequence[str] = FEATURES) -> DataFrame:
    """The inputs of the ``steps`` rows before (as a steps x inputs array, oldest first) predicting this row's monthly value.

    Framed per (split, country) in time order, ties broken by the features,
    so lags never cross territories or splits.  A group's first ``steps`` rows
    yield no sample.
    """
    order = ["time", *inputs]
    framed = supervised_frame(features, inputs, ["split", "country"], order, n_in=steps, n_out=1,
                              drop_nulls=False, keep=SAMPLE_KEYS)
    with_previous = framed.where(F.col(f"{inputs[0]}_lag{steps}").isNotNull())
    lags = [f"{c}_lag{i}" for i in range(steps, 0, -1) for c in inputs]
    return sequence_features(feature_label_split(with_previous, SAMPLE_KEYS, lags, "monthly"), "features", steps)


def one_step_dataset_of(features: DataFrame) -> DataFrame:
    """Previous row's eight features (as a 1 x 8 array) predicting this row's monthly value."""
    return sequence_dataset_of(features, steps=1)


def read_stored_panel(spark: SparkSession, path: str, splits: list[str] | None = None) -> DataFrame:
    """Read a panel stored by :func:`write_panel_splits` with its declared schema.

    Only the named split folders are read (partition pruning on ``split``).
    """
    panel = spark.read.schema(PANEL_SCHEMA).parquet(path)
    return panel.where(F.col("split").isin(splits)) if splits else panel


def write_panel_splits(panel: DataFrame, path: str) -> None:
    """Store the panel as Parquet with one folder per split, replacing any earlier copy."""
    split_sink(panel, path, "parquet", "split", order_by=["country", "time"])


def _null(c: str):
    return F.col(c).isNull()


def _outside_unit(c: str):
    return (F.col(c) < 0) | (F.col(c) > 1)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def monthly_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  indicators_path: str | None = None) -> DataFrame:
    """Build the territory-by-month panel and store it partitioned by split.

    The stored copy holds the rows under ``split=`` folders and is returned
    as read back with the declared schema.  With ``indicators_path`` the
    stored yearly indicators are reused instead of being rebuilt.
    """
    output_dir = output_dir or fresh_work_dir(spark, "monthly-panel")
    path = join_path(output_dir, "panel")
    indicators = spark.read.parquet(indicators_path) if indicators_path else None
    write_panel_splits(monthly_panel_of(ClimateTables(spark, data_dir), indicators=indicators), path)
    return read_stored_panel(spark, path).select(*PANEL_COLUMNS)


def panel_split_write(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the panel as one folder per split and report what each received."""
    output_dir = output_dir or fresh_work_dir(spark, "panel-splits")
    path = join_path(output_dir, "panel")
    write_panel_splits(monthly_panel_of(ClimateTables(spark, data_dir)), path)
    return split_report(read_stored_panel(spark, path))


def split_report(panel: DataFrame) -> DataFrame:
    return panel.groupBy("split").agg(
        F.count("*").alias("rows"), F.count_distinct("country").alias("territories"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel scaled into the eight model features, incomplete rows dropped."""
    return model_features_of(monthly_panel_of(ClimateTables(spark, data_dir)))


def model_features_radians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features with coordinates converted from degrees to radians first.

    Nearby territories then get nearby position features, which the
    unconverted form does not guarantee.
    """
    return model_features_of(monthly_panel_of(ClimateTables(spark, data_dir)), to_radians=True)


def one_step_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised samples: previous month's features predicting the current scaled temperature."""
    return one_step_dataset_of(model_features(spark, data_dir))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each split of the supervised dataset as the trainer receives it."""
    samples = one_step_dataset(spark, data_dir)
    return samples.groupBy("split").agg(
        F.count("*").alias("samples"),
        F.max(F.size("features")).cast("int").alias("steps"),
        F.max(F.size(F.col("features")[0])).cast("int").alias("width"),
        F.count_distinct("country").alias("territories"))


def lag_lead_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two past months and the next month beside each month's absolute temperature."""
    t = ClimateTables(spark, data_dir)
    absolute = absolute_from_current(current_series(t.anomaly_series, t.territory_manifest, with_ids=False))
    w = Window.partitionBy("country").orderBy("year", "month")
    framed = absolute.select(
        "country", "time",
        F.lag("monthly", 2).over(w).alias("monthly_lag2"),
        F.lag("monthly", 1).over(w).alias("monthly_lag1"),
        "monthly",
        F.lead("monthly", 1).over(w).alias("monthly_lead1"))
    return framed.dropna(how="any", subset=["monthly_lag2", "monthly_lag1", "monthly", "monthly_lead1"])


def sphere_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named coordinates row embedded as scaled unit-sphere coordinates (degrees converted)."""
    coords = ClimateTables(spark, data_dir).coordinates.where(F.col("country").isNotNull())
    return sphere_embedding(coords.select("country", "latitude", "longitude"), "latitude", "longitude",
                            to_radians=True)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory and split: panel rows, rows kept for the model, and why others are lost."""
    panel = monthly_panel_of(ClimateTables(spark, data_dir))
    kept = F.lit(True)
    for c in MODEL_REQUIRED:
        kept = kept & F.col(c).isNotNull()
    return panel.groupBy("country", "split").agg(
        F.count("*").alias("rows"),
        F.count_if(kept).alias("kept"),
        F.count_if(_null("population")).alias("no_indicators"),
        F.count_if(_null("latitude") | _null("longitude")).alias("no_location"),
        F.count_if(_null("area")).alias("no_area"),
        F.count_if(_null("annual") | _null("monthly")).alias("no_temperature"))


def feature_summary_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each scaled feature per split, to spot drift and scaling mistakes."""
    features = model_features(spark, data_dir)
    long = features.unpivot(["split"], FEATURES, "feature", "value")
    return long.groupBy("split", "feature").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasting next month as this month, per split: the floor a model must beat."""
    samples = one_step_dataset(spark, data_dir)
    scored = samples.withColumn("prediction", F.col("features")[0][7])
    return regression_metrics(scored, by=["split"])


def scaled_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs outside the fixed scaling range, per split."""
    features = model_features(spark, data_dir)
    return features.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.count_if(_outside_unit("annual")).alias("annual_out"),
        F.count_if(_outside_unit("monthly")).alias("monthly_out"),
        F.count_if(F.col("country_id") > 1).alias("country_id_over"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered as views)
# used by the tests to check the jobs above row for row.
# --------------------------------------------------------------------------

PANEL_SQL_CTE = f"""
{CURRENT_SERIES_SQL_CTE},
indicators AS ({YEARLY_INDICATORS_SQL}),
panel AS (
    SELECT a.time, a.year, a.month, a.country, a.country_id, i.latitude, i.longitude, i.population,
           i.area, i.gdp, i.annual_co2_emissions, a.monthly, a.annual, a.five_year, a.ten_year,
           CASE WHEN a.year <= 2000 THEN 'train' WHEN a.year <= 2016 THEN 'validation' ELSE 'test' END AS split
    FROM absolute_series a LEFT JOIN indicators i ON i.country = a.country AND i.year = a.year),
features AS (
    SELECT split, country, time, country_id / 234 AS country_id, population / 7900000000 AS population,
           area / 196939900 AS area,
           (cos(latitude) * cos(longitude) + 1) / 2 AS x,
           (cos(latitude) * sin(longitude) + 1) / 2 AS y,
           (sin(latitude) + 1) / 2 AS z,
           (annual + 30) / 70 AS annual, (monthly + 30) / 70 AS monthly
    FROM panel
    WHERE population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND annual IS NOT NULL AND monthly IS NOT NULL),
samples AS (
    SELECT split, country, time, features, label FROM (
        SELECT split, country, time, monthly AS label,
               lag([[country_id, population, area, x, y, z, annual, monthly]]) OVER (
                   PARTITION BY split, country
                   ORDER BY time, country_id, population, area, x, y, z, annual, monthly) AS features
        FROM features)
    WHERE features IS NOT NULL)
"""

MONTHLY_PANEL_SQL = f"WITH {PANEL_SQL_CTE} SELECT * FROM panel"

MODEL_FEATURES_RADIANS_SQL = f"""
WITH {PANEL_SQL_CTE}
SELECT split, country, time, country_id / 234 AS country_id, population / 7900000000 AS population,
       area / 196939900 AS area,
       (cos(radians(latitude)) * cos(radians(longitude)) + 1) / 2 AS x,
       (cos(radians(latitude)) * sin(radians(longitude)) + 1) / 2 AS y,
       (sin(radians(latitude)) + 1) / 2 AS z,
       (annual + 30) / 70 AS annual, (monthly + 30) / 70 AS monthly
FROM panel
WHERE population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND annual IS NOT NULL AND monthly IS NOT NULL
"""

MODEL_FEATURES_SQL = f"WITH {PANEL_SQL_CTE} SELECT * FROM features"

ONE_STEP_DATASET_SQL = f"WITH {PANEL_SQL_CTE} SELECT * FROM samples"

PANEL_SPLIT_WRITE_SQL = f"""
WITH {PANEL_SQL_CTE}
SELECT split, count(*) AS rows, count(DISTINCT country) AS territories,
       min(year) AS first_year, max(year) AS last_year
FROM panel GROUP BY split
"""

SPLIT_SHAPES_SQL = f"""
WITH {PANEL_SQL_CTE}
SELECT split, count(*) AS samples, 1 AS steps, 8 AS width, count(DISTINCT country) AS territories
FROM samples GROUP BY split
"""

LAG_LEAD_FRAME_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
f AS (SELECT country, time, lag(monthly, 2) OVER w AS monthly_lag2, lag(monthly, 1) OVER w AS monthly_lag1,
             monthly, lead(monthly, 1) OVER w AS monthly_lead1
      FROM absolute_series WINDOW w AS (PARTITION BY country ORDER BY year, month))
SELECT * FROM f
WHERE monthly_lag2 IS NOT NULL AND monthly_lag1 IS NOT NULL AND monthly IS NOT NULL
  AND monthly_lead1 IS NOT NULL
"""

SPHERE_COORDINATES_SQL = """
SELECT country, latitude, longitude,
       (cos(radians(latitude)) * cos(radians(longitude)) + 1) / 2 AS x,
       (cos(radians(latitude)) * sin(radians(longitude)) + 1) / 2 AS y,
       (sin(radians(latitude)) + 1) / 2 AS z
FROM coordinates WHERE country IS NOT NULL
"""

PANEL_COMPLETENESS_SQL = f"""
WITH {PANEL_SQL_CTE}
SELECT country, split, count(*) AS rows,
       count(*) FILTER (WHERE population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL
                        AND longitude IS NOT NULL AND annual IS NOT NULL AND monthly IS NOT NULL) AS kept,
       count(*) FILTER (WHERE population IS NULL) AS no_indicators,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_location,
       count(*) FILTER (WHERE area IS NULL) AS no_area,
       count(*) FILTER (WHERE annual IS NULL OR monthly IS NULL) AS no_temperature
FROM panel GROUP BY country, split
"""

FEATURE_SUMMARY_BY_SPLIT_SQL = f"""
WITH {PANEL_SQL_CTE},
long AS (UNPIVOT (SELECT split, country_id, population, area, x, y, z, annual, monthly FROM features)
         ON country_id, population, area, x, y, z, annual, monthly INTO NAME feature VALUE value)
SELECT split, feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM long GROUP BY split, feature
"""

SCALED_RANGE_VIOLATIONS_SQL = f"""
WITH {PANEL_SQL_CTE}
SELECT split, count(*) AS rows,
       count(*) FILTER (WHERE annual < 0 OR annual > 1) AS annual_out,
       count(*) FILTER (WHERE monthly < 0 OR monthly > 1) AS monthly_out,
       count(*) FILTER (WHERE country_id > 1) AS country_id_over
FROM features GROUP BY split
"""

PERSISTENCE_METRICS_SQL = f"""
WITH {PANEL_SQL_CTE},
p AS (SELECT split, label, features[1][8] AS prediction FROM samples)
SELECT split, count(*) AS samples, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       avg(abs(label - prediction)) AS mae,
       CASE WHEN sum((label - m) ^ 2) > 0 THEN 1 - sum((label - prediction) ^ 2) / sum((label - m) ^ 2)
            WHEN sum((label - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM (SELECT *, avg(label) OVER (PARTITION BY split) AS m FROM p) GROUP BY split
"""
