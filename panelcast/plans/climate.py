"""Climate analytics over the current absolute series.

Every job starts from the current series (one row per territory-month), so
groups keyed by territory are bounded by the calendar.  Aggregations are
partial on the map side; windows are partitioned by territory (and calendar
month where that is the grain).  Regression slopes and correlations use the
built-in ``regr_slope`` / ``corr`` aggregates; percentiles use the mergeable
``percentile_approx`` sketch and distinct counts HyperLogLog++, so a decade
or a day holding a large share of all rows is still aggregated in one pass
without sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import (floor_to, month_index, time_split, warming_parts)
from panelcast.plans.indicators import emissions_by_key
from panelcast.plans.series import CURRENT_SERIES_SQL_CTE, absolute_from_current, current_series
from panelcast.sources.tables import ClimateTables

# Years a warming trend is fitted from, and the fewest complete years it needs.
TREND_START = 1960
TREND_MIN_YEARS = 10
# Climatological reference period.
REFERENCE_START, REFERENCE_END = 1951, 1980
# Tolerance, in degrees, between a recomputed and a delivered moving average
# (the delivered values carry three decimals).
MOVING_AVERAGE_TOLERANCE = 0.00151
# |z| above which a month is an outlier, and the fewest years a calendar
# month needs before its spread is trusted.
OUTLIER_Z = 4.0
OUTLIER_MIN_YEARS = 10
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def _absolute(t: ClimateTables) -> DataFrame:
    return absolute_from_current(current_series(t.anomaly_series, t.territory_manifest, with_ids=False))


def annual_means_of(absolute: DataFrame) -> DataFrame:
    """Mean absolute temperature per territory-year with all twelve months present."""
    return (absolute.groupBy("country", "year")
                    .agg(F.count("monthly").alias("_months"), F.avg("monthly").alias("mean_temp"),
                         F.first("baseline").alias("_baseline"))
                    .where(F.col("_months") == 12)
                    .select("country", "year", "mean_temp",
                            (F.col("mean_temp") - F.col("_baseline")).alias("mean_anomaly")))


def warming_trends_of(annual: DataFrame, start: int = TREND_START,
                      min_years: int = TREND_MIN_YEARS) -> DataFrame:
    """Least-squares warming rate (degrees per century) from complete years since ``start``."""
    points = annual.where(F.col("year") >= start)
    fitted = points.groupBy("country").agg(
        F.count("*").alias("years"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope("mean_temp", "year") * 100).alias("rate"))
    return fitted.where(F.col("years") >= min_years)


def warming_text_of(manifest: DataFrame) -> DataFrame:
    rate, uncertainty, parsed = warming_parts("warming")
    return manifest.select("line_no", "country", rate.alias("rate"),
                           uncertainty.alias("uncertainty"), parsed.alias("parsed"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def annual_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute temperature per territory and year over years with all twelve months."""
    return annual_means_of(_absolute(ClimateTables(spark, data_dir)))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each territory's linear warming rate since 1960, in degrees per century."""
    return warming_trends_of(annual_mean_temperature(spark, data_dir))


def warming_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's warming text parsed into a numeric rate and its uncertainty."""
    return warming_text_of(ClimateTables(spark, data_dir).territory_manifest)


def warming_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted warming rate against the rate the manifest states, flagging inconsistent deliveries."""
    t = ClimateTables(spark, data_dir)
    trend = warming_trends_of(annual_means_of(_absolute(t))).select(
        "country", F.col("rate").alias("fitted_rate"))
    stated = (warming_text_of(t.territory_manifest).where("parsed")
              .select("country", "line_no", F.col("rate").alias("stated_rate"), "uncertainty"))
    difference = F.col("fitted_rate") - F.col("stated_rate")
    return trend.join(stated, "country").select(
        "country", "line_no", "stated_rate", "uncertainty", "fitted_rate",
        difference.alias("difference"),
        (F.abs(difference) <= 2 * F.col("uncertainty")).alias("consistent"))


def moving_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the delivered 12-month moving average departs from one recomputed from the months.

    The recomputed value for month t averages months t-5 to t+6 and exists
    only when all twelve are present with a value: a range frame over the
    month index, so gaps in the calendar are respected.
    """
    t = ClimateTables(spark, data_dir)
    current = current_series(t.anomaly_series, t.territory_manifest, with_ids=False).withColumn("_m", month_index())
    frame = Window.partitionBy("country").orderBy("_m").rangeBetween(-5, 6)
    recomputed = F.when(F.count("monthly").over(frame) == 12, F.avg("monthly").over(frame))
    compared = (current.withColumn("_diff", F.abs(recomputed - F.col("annual")))
                       .where(F.col("_diff").isNotNull()))
    return compared.groupBy("country").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("_diff") > MOVING_AVERAGE_TOLERANCE).alias("mismatches"),
        F.max("_diff").alias("max_abs_diff"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory and calendar month, the mean anomaly over the 1951-1980 reference period."""
    t = ClimateTables(spark, data_dir)
    current = current_series(t.anomaly_series, t.territory_manifest, with_ids=False)
    ref = current.where(F.col("year").between(REFERENCE_START, REFERENCE_END) & F.col("monthly").isNotNull())
    out = ref.groupBy("country", "month").agg(
        F.count("*").alias("years"), F.avg("monthly").alias("mean_anomaly"),
        F.first("baseline").alias("_baseline"))
    return out.select("country", "month", "years", "mean_anomaly",
                      (F.col("mean_anomaly") + F.col("_baseline")).alias("mean_temp"))


def hottest_months_top3(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three hottest months on record per territory; ties ranked by the earlier month."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    order = Window.partitionBy("country").orderBy(F.desc("monthly"), "year", "month")
    ranked = absolute.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("country", "rank", "year", "month", "monthly")


def regional_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average absolute temperature across each manifest region's territories, per month."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    return absolute.groupBy("region", "year", "month").agg(
        F.count("*").alias("territories"), F.avg("monthly").alias("mean_temp"),
        F.min("monthly").alias("min_temp"), F.max("monthly").alias("max_temp"))


def emissions_temperature_correlation(spark: SparkSession, data_dir: str, min_years: int = 3) -> DataFrame:
    """Per territory, the Pearson correlation of yearly emissions and yearly mean temperature."""
    t = ClimateTables(spark, data_dir)
    annual = annual_means_of(_absolute(t))
    pairs = annual.join(emissions_by_key(t.co2_emissions), ["country", "year"])
    out = pairs.groupBy("country").agg(
        F.count("*").alias("years"), F.corr("value", "mean_temp").alias("_r"),
        F.var_pop("value").alias("_vx"), F.var_pop("mean_temp").alias("_vy"))
    pearson = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r"))
    return out.where(F.col("years") >= min_years).select("country", "years", pearson.alias("pearson"))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory and decade: months, mean, lowest and highest absolute monthly temperature."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    return absolute.groupBy("country", floor_to("year", 10).alias("decade")).agg(
        F.count("*").alias("months"), F.avg("monthly").alias("mean_temp"),
        F.min("monthly").alias("min_temp"), F.max("monthly").alias("max_temp"))


def anomaly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose anomaly lies more than four deviations from its territory's calendar-month mean."""
    t = ClimateTables(spark, data_dir)
    current = current_series(t.anomaly_series, t.territory_manifest, with_ids=False).where(F.col("monthly").isNotNull())
    w = Window.partitionBy("country", "month")
    stats = current.select("country", "year", "month", "monthly",
                           F.count("*").over(w).alias("_n"), F.avg("monthly").over(w).alias("_mean"),
                           F.stddev_samp("monthly").over(w).alias("_sd"))
    z = (F.col("monthly") - F.col("_mean")) / F.col("_sd")
    return (stats.where((F.col("_n") >= OUTLIER_MIN_YEARS) & (F.col("_sd") > 0))
                 .withColumn("z", z)
                 .where(F.abs(F.col("z")) > OUTLIER_Z)
                 .select("country", "year", "month", "monthly", "z"))


def latitude_band_warming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fitted warming rate of territories grouped into ten-degree latitude bands.

    Only territories with exactly one coordinates row of that name take part.
    """
    t = ClimateTables(spark, data_dir)
    trend = warming_trends_of(annual_means_of(_absolute(t)))
    single = (t.coordinates.where(F.col("country").isNotNull())
              .groupBy("country").agg(F.count("*").alias("_n"), F.first("latitude").alias("latitude"))
              .where(F.col("_n") == 1))
    banded = trend.join(single, "country").withColumn("band", floor_to("latitude", 10))
    return banded.groupBy("band").agg(
        F.count("*").alias("territories"), F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))


def anomaly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the monthly anomaly per decade."""
    t = ClimateTables(spark, data_dir)
    current = current_series(t.anomaly_series, t.territory_manifest, with_ids=False).where(F.col("monthly").isNotNull())
    q = F.percentile_approx("monthly", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    out = current.groupBy(floor_to("year", 10).alias("decade")).agg(
        F.count("*").alias("n"), q.alias("_q"))
    return out.select("decade", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def territory_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median absolute monthly temperature of every territory, in one pass."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    return absolute.groupBy("country").agg(
        F.count("*").alias("months"),
        F.percentile_approx("monthly", 0.5, PERCENTILE_ACCURACY).alias("median"))


def distinct_files_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct series files delivered on each load day."""
    series = ClimateTables(spark, data_dir).anomaly_series
    out = series.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("file_name", DISTINCT_RSD).alias("files"))
    return out.withColumn("files", F.greatest(F.col("files"), F.lit(1)))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute monthly temperatures in one-degree bins, per split period."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    return absolute.groupBy(time_split("year").alias("split"),
                            F.floor("monthly").cast("int").alias("bin")).agg(F.count("*").alias("months"))


def seasonal_naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasting a month by the same month a year earlier, per split, in degrees."""
    absolute = _absolute(ClimateTables(spark, data_dir)).where(F.col("monthly").isNotNull())
    w = Window.partitionBy("country", "month").orderBy("year")
    paired = absolute.select("year", "monthly", F.lag("year").over(w).alias("_py"),
                             F.lag("monthly").over(w).alias("_pm"))
    diffs = (paired.where(F.col("_py") == F.col("year") - 1)
                   .select(time_split("year").alias("split"), (F.col("monthly") - F.col("_pm")).alias("_d")))
    return diffs.groupBy("split").agg(
        F.count("*").alias("pairs"), F.sqrt(F.avg(F.col("_d") * F.col("_d"))).alias("rmse"),
        F.avg(F.abs("_d")).alias("mae"), F.avg("_d").alias("bias"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered as views)
# used by the tests to check the jobs above row for row.
# --------------------------------------------------------------------------

ANNUAL_MEANS_SQL_CTE = """
annual_means AS (
    SELECT country, year, avg(monthly) AS mean_temp, avg(monthly) - any_value(baseline) AS mean_anomaly
    FROM absolute_series GROUP BY country, year HAVING count(monthly) = 12),
trends AS (
    SELECT country, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
           regr_slope(mean_temp, year) * 100 AS rate
    FROM annual_means WHERE year >= 1960 GROUP BY country HAVING count(*) >= 10),
warming_text AS (
    SELECT line_no, country,
           CASE WHEN ok THEN CAST(regexp_extract(t, '^(-?[0-9]+(?:\\.[0-9]+)?) *± *(-?[0-9]+(?:\\.[0-9]+)?)$', 1) AS DOUBLE) END AS rate,
           CASE WHEN ok THEN CAST(regexp_extract(t, '^(-?[0-9]+(?:\\.[0-9]+)?) *± *(-?[0-9]+(?:\\.[0-9]+)?)$', 2) AS DOUBLE) END AS uncertainty,
           ok AS parsed
    FROM (SELECT *, coalesce(regexp_full_match(t, '(-?[0-9]+(?:\\.[0-9]+)?) *± *(-?[0-9]+(?:\\.[0-9]+)?)'), false) AS ok
          FROM (SELECT *, regexp_replace(warming, '^\\s+|\\s+$', '', 'g') AS t FROM territory_manifest)))
"""

ANNUAL_MEAN_TEMPERATURE_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE}
SELECT * FROM annual_means
"""

WARMING_TREND_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE}
SELECT * FROM trends
"""

WARMING_TEXT_PARSE_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE}
SELECT * FROM warming_text
"""

WARMING_CHECK_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE}
SELECT tr.country, w.line_no, w.rate AS stated_rate, w.uncertainty, tr.rate AS fitted_rate,
       tr.rate - w.rate AS difference, abs(tr.rate - w.rate) <= 2 * w.uncertainty AS consistent
FROM trends tr JOIN warming_text w ON w.country = tr.country
WHERE w.parsed
"""

MOVING_AVERAGE_CHECK_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
m AS (SELECT *, year * 12 + month - 1 AS mi FROM current_series),
r AS (SELECT *, CASE WHEN count(monthly) OVER w = 12 THEN avg(monthly) OVER w END AS recomputed
      FROM m WINDOW w AS (PARTITION BY country ORDER BY mi RANGE BETWEEN 5 PRECEDING AND 6 FOLLOWING))
SELECT country, count(*) AS compared,
       count(*) FILTER (WHERE abs(recomputed - annual) > 0.00151) AS mismatches,
       max(abs(recomputed - annual)) AS max_abs_diff
FROM r WHERE recomputed IS NOT NULL AND annual IS NOT NULL
GROUP BY country
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT country, month, count(*) AS years, avg(monthly) AS mean_anomaly,
       avg(monthly) + any_value(baseline) AS mean_temp
FROM current_series
WHERE year BETWEEN 1951 AND 1980 AND monthly IS NOT NULL
GROUP BY country, month
"""

HOTTEST_MONTHS_TOP3_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT country, rank, year, month, monthly FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY monthly DESC, year, month) AS INTEGER) AS rank
    FROM absolute_series WHERE monthly IS NOT NULL)
WHERE rank <= 3
"""

REGIONAL_MONTHLY_MEAN_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT region, year, month, count(*) AS territories, avg(monthly) AS mean_temp,
       min(monthly) AS min_temp, max(monthly) AS max_temp
FROM absolute_series WHERE monthly IS NOT NULL
GROUP BY region, year, month
"""

EMISSIONS_TEMPERATURE_CORRELATION_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE},
e AS (SELECT country, year, sum(annual_co2_emissions) AS value
      FROM (SELECT DISTINCT * FROM co2_emissions) GROUP BY ALL
      HAVING sum(annual_co2_emissions) IS NOT NULL),
pairs AS (SELECT a.country, a.mean_temp, e.value FROM annual_means a
          JOIN e ON e.country = a.country AND e.year = a.year)
SELECT country, count(*) AS years,
       CASE WHEN var_pop(value) > 0 AND var_pop(mean_temp) > 0 THEN corr(value, mean_temp) END AS pearson
FROM pairs GROUP BY country HAVING count(*) >= 3
"""

DECADE_SUMMARY_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT country, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS months,
       avg(monthly) AS mean_temp, min(monthly) AS min_temp, max(monthly) AS max_temp
FROM absolute_series WHERE monthly IS NOT NULL
GROUP BY ALL
"""

ANOMALY_OUTLIERS_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
s AS (SELECT country, year, month, monthly,
             count(*) OVER w AS n, avg(monthly) OVER w AS mu, stddev_samp(monthly) OVER w AS sd
      FROM current_series WHERE monthly IS NOT NULL
      WINDOW w AS (PARTITION BY country, month))
SELECT country, year, month, monthly, (monthly - mu) / sd AS z
FROM s WHERE n >= 10 AND sd > 0 AND abs((monthly - mu) / sd) > 4
"""

LATITUDE_BAND_WARMING_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}, {ANNUAL_MEANS_SQL_CTE},
single AS (SELECT country, any_value(latitude) AS latitude FROM coordinates
           WHERE country IS NOT NULL GROUP BY country HAVING count(*) = 1)
SELECT CAST(floor(s.latitude / 10) * 10 AS INTEGER) AS band, count(*) AS territories,
       avg(tr.rate) AS mean_rate, min(tr.rate) AS min_rate, max(tr.rate) AS max_rate
FROM trends tr JOIN single s ON s.country = tr.country
GROUP BY band
"""

TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT CASE WHEN year <= 2000 THEN 'train' WHEN year <= 2016 THEN 'validation' ELSE 'test' END AS split,
       CAST(floor(monthly) AS INTEGER) AS bin, count(*) AS months
FROM absolute_series WHERE monthly IS NOT NULL
GROUP BY ALL
"""

SEASONAL_NAIVE_METRICS_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
p AS (SELECT cur.year, cur.monthly - prev.monthly AS d
      FROM absolute_series cur JOIN absolute_series prev
        ON prev.country = cur.country AND prev.month = cur.month AND prev.year = cur.year - 1
      WHERE cur.monthly IS NOT NULL AND prev.monthly IS NOT NULL)
SELECT CASE WHEN year <= 2000 THEN 'train' WHEN year <= 2016 THEN 'validation' ELSE 'test' END AS split,
       count(*) AS pairs, sqrt(avg(d * d)) AS rmse, avg(abs(d)) AS mae, avg(d) AS bias
FROM p GROUP BY split
"""
