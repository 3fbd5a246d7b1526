"""Yearly indicators: GDP, population and emissions, with coordinates and land area.

Wide tables (one column per year) are unpivoted with a narrow ``Expand``;
every join is an exact equi-join on the territory name (and year), where a
null name never matches.  Inputs are de-duplicated first because deliveries
repeat rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.cleaning import distinct_rows, fill_group_min
from panelcast.operators.joins import (cogroup_by_key, dimension_join, first_match_left_join,
                                       indicator_join)
from panelcast.operators.reshape import sort_rows, union_all, unpivot_years
from panelcast.operators.timeseries import dense_rank_within
from panelcast.session import ensure_checkpoint_dir, fresh_work_dir, join_path
from panelcast.sources.tables import GDP_YEARS, POPULATION_YEARS, ClimateTables, year_column

INDICATOR_COLUMNS = ["country", "year", "annual_co2_emissions", "gdp", "population",
                     "latitude", "longitude", "area"]


def gdp_long_of(gdp_wide: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per GDP row and year 1960-2021, null cells kept."""
    src = distinct_rows(gdp_wide) if dedupe else gdp_wide
    return unpivot_years(src, ["country"], [year_column(y) for y in GDP_YEARS], "gdp")


def population_long_of(population_wide: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per population row and listed year, null cells kept; no year is interpolated."""
    src = distinct_rows(population_wide) if dedupe else population_wide
    return unpivot_years(src, ["country"], [year_column(y) for y in POPULATION_YEARS], "population")


def emissions_by_key(co2: DataFrame) -> DataFrame:
    """Per (country, year): the sum of non-null emissions over distinct rows; absent if all null."""
    return (distinct_rows(co2).groupBy("country", "year")
            .agg(F.sum("annual_co2_emissions").alias("value"))
            .where(F.col("value").isNotNull()))


def yearly_indicators_of(gdp_wide: DataFrame, population_wide: DataFrame, co2: DataFrame,
                         coordinates: DataFrame, land_area: DataFrame) -> DataFrame:
    """One enriched row per emissions territory-year, gaps filled with the territory minimum.

    GDP drives the GDP-population join, so years without GDP (2022) lose
    their population; emissions drive the rest.  Repeated keys multiply rows.
    The fill takes the least non-null value of the territory's output rows.
    """
    gp = indicator_join(gdp_long_of(gdp_wide), population_long_of(population_wide), ["country", "year"])
    base = indicator_join(distinct_rows(co2), gp, ["country", "year"])
    coords = distinct_rows(coordinates).select("country", "latitude", "longitude")
    area = distinct_rows(land_area).select("country", F.col("area_sq_mi").alias("area"))
    enriched = dimension_join(base, [coords, area], "country")
    return fill_group_min(enriched, ["country"], ["gdp", "population"]).select(*INDICATOR_COLUMNS)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def gdp_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide GDP table as one row per territory and year, empty cells kept."""
    return gdp_long_of(ClimateTables(spark, data_dir).gdp_wide)


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide population table as one row per territory and listed year, empty cells kept."""
    return population_long_of(ClimateTables(spark, data_dir).population_wide)


def yearly_indicators(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the enriched territory-year indicators for reuse by the panel.

    The table is written to ``output_dir`` (a fresh folder under the shared
    checkpoint root by default), partitioned by nothing and sorted by
    territory and year, and returned as read back.
    """
    t = ClimateTables(spark, data_dir)
    output_dir = output_dir or fresh_work_dir(spark, "yearly-indicators")
    path = join_path(output_dir, "indicators")
    (yearly_indicators_of(t.gdp_wide, t.population_wide, t.co2_emissions, t.coordinates, t.land_area)
        .repartition("country").sortWithinPartitions("country", "year")
        .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def gdp_fill_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP cells filled with the territory's smallest reported GDP, flagging filled cells."""
    long = gdp_long_of(ClimateTables(spark, data_dir).gdp_wide)
    filled = fill_group_min(long.withColumn("_was_null", F.col("gdp").isNull()), ["country"], ["gdp"])
    return filled.select("country", "year", "gdp",
                         (F.col("_was_null") & F.col("gdp").isNotNull()).alias("filled"))


def co2_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory-years delivered more than once, and whether the copies disagree."""
    v = F.col("annual_co2_emissions")
    out = ClimateTables(spark, data_dir).co2_emissions.groupBy("country", "year").agg(
        F.count("*").alias("rows"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias("values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    return (out.where(F.col("rows") >= 2)
               .select("country", "year", "rows", "values", (F.col("values") > 1).alias("conflicting"),
                       "min_value", "max_value"))


def co2_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of emissions per territory, year by year (missing years add nothing)."""
    co2 = distinct_rows(ClimateTables(spark, data_dir).co2_emissions)
    per_year = co2.groupBy("country", "year").agg(F.sum("annual_co2_emissions").alias("value"))
    running = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative", F.sum("value").over(running))


def emissions_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of territories by emissions within each year, with the share of the year's total."""
    ensure_checkpoint_dir(spark)
    values = emissions_by_key(ClimateTables(spark, data_dir).co2_emissions).checkpoint()
    totals = values.groupBy(F.col("year").alias("_year")).agg(F.sum("value").alias("_total"))
    return (dense_rank_within(values, "year", "value")
            .join(totals, F.col("year").eqNullSafe(F.col("_year")))
            .select("country", "year", "value", "rank",
                    (F.col("value") / F.nullif(F.col("_total"), F.lit(0.0))).alias("share")))


def top_emitters_share(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per year, the share of total emissions produced by the ten largest emitters.

    Totals are a plain aggregate; the top ten per year is a ranked window
    with a limit, which Spark evaluates as a per-task group limit before the
    shuffle, so only ten rows per year and task cross the network.
    """
    values = emissions_by_key(ClimateTables(spark, data_dir).co2_emissions)
    totals = values.groupBy("year").agg(F.count("*").alias("countries"), F.sum("value").alias("total"))
    ranked = values.withColumn("_rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("value"), F.asc("country"))))
    top_sum = ranked.where(F.col("_rank") <= top).groupBy("year").agg(F.sum("value").alias("top10"))
    return (totals.join(top_sum, "year")
                  .select("year", "countries", "total", "top10",
                          (F.col("top10") / F.nullif(F.col("total"), F.lit(0.0))).alias("share")))


def emissions_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions per person where both an emissions value and a population count exist."""
    t = ClimateTables(spark, data_dir)
    pop = population_long_of(t.population_wide)
    joined = distinct_rows(t.co2_emissions).join(pop, ["country", "year"])
    return (joined.where(F.col("annual_co2_emissions").isNotNull() & (F.col("population") > 0))
                  .select("country", "year", "annual_co2_emissions", "population",
                          (F.col("annual_co2_emissions") / F.col("population")).alias("per_capita")))


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per unit of land area for each territory and listed population year."""
    t = ClimateTables(spark, data_dir)
    pop = population_long_of(t.population_wide)
    area = t.land_area.select("country", F.col("area_sq_mi").alias("area"))
    joined = pop.join(area, "country")
    return (joined.where(F.col("population").isNotNull() & (F.col("area") > 0))
                  .select("country", "year", "population", "area",
                          (F.col("population") / F.col("area")).alias("density")))


def gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year GDP growth per territory, skipping names with conflicting rows.

    Growth is computed inside each wide row (year against the previous year
    column), so after the one aggregation that checks a name has a single
    distinct row, the unpivot needs no window and no further shuffle.
    """
    gdp = ClimateTables(spark, data_dir).gdp_wide
    cols = [year_column(y) for y in GDP_YEARS]
    row = F.struct(*cols)
    single = (gdp.groupBy("country").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                 .where(F.col("_lo").eqNullSafe(F.col("_hi")))
                 .select("country", *[F.col(f"_lo.{c}").alias(c) for c in cols]))
    pairs = []
    for prev, year in zip(GDP_YEARS, GDP_YEARS[1:]):
        cur, before = F.col(year_column(year)), F.col(year_column(prev))
        growth = F.when(before != 0, cur / before - 1)
        pairs.append(F.struct(F.lit(year).alias("year"), cur.alias("gdp"), growth.alias("growth")))
    return single.select("country", F.explode(F.array(*pairs)).alias("_p")).select(
        "country", "_p.year", "_p.gdp", "_p.growth")


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory and source table: years with a value, and the first and last of them."""
    t = ClimateTables(spark, data_dir)
    gdp = gdp_long_of(t.gdp_wide, dedupe=False).select("country", "year", F.col("gdp").alias("value"),
                                                        F.lit("gdp").alias("source"))
    pop = population_long_of(t.population_wide, dedupe=False).select(
        "country", "year", F.col("population").alias("value"), F.lit("population").alias("source"))
    co2 = t.co2_emissions.select("country", "year", F.col("annual_co2_emissions").alias("value"),
                                 F.lit("co2").alias("source"))
    has = F.col("value").isNotNull()
    return (union_all([gdp, pop, co2]).groupBy("country", "source").agg(
        F.count_distinct(F.when(has, F.col("year"))).alias("years"),
        F.min(F.when(has, F.col("year"))).alias("first_year"),
        F.max(F.when(has, F.col("year"))).alias("last_year")))


def indicator_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and population for every year between the reported ones, on the straight line that joins them.

    Each reported value is carried up to the year before the next one, so a
    territory's years need no join.  A repeated year counts with its greatest value.
    """
    t = ClimateTables(spark, data_dir)
    reported = union_all(
        long.select("country", F.lit(name).alias("indicator"), "year", F.col(name).alias("value"))
        for name, long in (("gdp", gdp_long_of(t.gdp_wide)), ("population", population_long_of(t.population_wide))))
    reported = (reported.where(F.col("value").isNotNull()).groupBy("country", "indicator", "year")
                .agg(F.max("value").alias("value")))
    series = Window.partitionBy("country", "indicator").orderBy("year")
    spans = reported.withColumns({"next": F.lead("year").over(series), "next_value": F.lead("value").over(series)})
    rows = spans.withColumn("at", F.explode(F.sequence("year", F.coalesce(F.col("next") - 1, "year"))))
    passed = (F.col("at") - F.col("year")) / (F.col("next") - F.col("year"))
    line = F.col("value") + passed * (F.col("next_value") - F.col("value"))
    # Rounding must not carry an estimate beyond the values it joins.
    between = F.least(F.greatest(line, F.least("value", "next_value")), F.greatest("value", "next_value"))
    estimated = F.col("at") != F.col("year")
    return rows.select("country", "indicator", F.col("at").alias("year"),
                       F.when(estimated, between).otherwise(F.col("value")).alias("value"), estimated.alias("estimated"))


def cogroup_emissions_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every territory-year on either side, the emissions list and the population list."""
    t = ClimateTables(spark, data_dir)
    pop = population_long_of(t.population_wide, dedupe=False)
    return cogroup_by_key({"co2": t.co2_emissions, "population": pop}, ["country", "year"],
                          {"co2": "annual_co2_emissions", "population": "population"})


def first_match_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emissions row with exactly one GDP value: the key's greatest, never duplicating rows."""
    t = ClimateTables(spark, data_dir)
    right = gdp_long_of(t.gdp_wide, dedupe=False)
    out = first_match_left_join(t.co2_emissions, right, ["country", "year"], ["gdp"])
    return out.select("country", "year", "annual_co2_emissions", "gdp", "matched")


def sorted_indicators_of(gdp_wide: DataFrame, population_wide: DataFrame) -> DataFrame:
    gdp = gdp_long_of(gdp_wide)
    pop = population_long_of(population_wide)
    return sort_rows(gdp.join(pop, ["country", "year"], "full"), ["country", "year"]).select(
        "country", "year", "gdp", "population")


def sorted_indicators(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """GDP and population side by side, written sorted by territory then year.

    The global sort is a range-partitioned exchange, so part files hold
    consecutive key ranges in file-name order.  Readers restore the order
    with :func:`read_sorted_indicators`, which sorts on the same keys.
    """
    t = ClimateTables(spark, data_dir)
    output_dir = output_dir or fresh_work_dir(spark, "sorted-indicators")
    path = join_path(output_dir, "indicators_sorted")
    sorted_indicators_of(t.gdp_wide, t.population_wide).write.mode("overwrite").parquet(path)
    return read_sorted_indicators(spark, path)


def read_sorted_indicators(spark: SparkSession, path: str) -> DataFrame:
    return sort_rows(spark.read.parquet(path), ["country", "year"])


def name_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each manifest row, which tables carry exactly its name.

    The five name sets are unioned and reduced to one row of flags per
    name in a single aggregation, then joined to the manifest.
    """
    t = ClimateTables(spark, data_dir)
    sources = {"gdp": t.gdp_wide, "population": t.population_wide, "co2": t.co2_emissions,
               "coordinates": t.coordinates, "area": t.land_area}
    names = union_all(df.select("country", F.lit(source).alias("source")).where(F.col("country").isNotNull())
                      for source, df in sources.items())
    flags = names.groupBy("country").agg(
        *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in sources])
    joined = t.territory_manifest.select("line_no", "country").join(flags, "country", "left")
    flag_cols = [F.coalesce(F.col(f"in_{s}"), F.lit(False)).alias(f"in_{s}") for s in sources]
    out = joined.select("line_no", "country", *flag_cols)
    return out.withColumn("matched", sum(F.col(f"in_{s}").cast("int") for s in sources).cast("int"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered as views)
# used by the tests to check the jobs above row for row.
# --------------------------------------------------------------------------

GDP_LONG_SQL = """
SELECT country, CAST(substr(name, 2) AS INTEGER) AS year, gdp
FROM (SELECT DISTINCT * FROM gdp_wide)
     UNPIVOT INCLUDE NULLS (gdp FOR name IN (COLUMNS(* EXCLUDE (country))))
"""

POPULATION_LONG_SQL = """
SELECT country, CAST(substr(name, 2) AS INTEGER) AS year, population
FROM (SELECT DISTINCT * FROM population_wide)
     UNPIVOT INCLUDE NULLS (population FOR name IN (COLUMNS(* EXCLUDE (country))))
"""

# Unpivoted tables that keep repeated rows.
GDP_LONG_ALL_SQL = GDP_LONG_SQL.replace("SELECT DISTINCT * FROM gdp_wide", "SELECT * FROM gdp_wide")
POPULATION_LONG_ALL_SQL = POPULATION_LONG_SQL.replace("SELECT DISTINCT * FROM population_wide",
                                                      "SELECT * FROM population_wide")

EMISSION_VALUES_SQL_CTE = """
emission_values AS (
    SELECT country, year, sum(annual_co2_emissions) AS value
    FROM (SELECT DISTINCT * FROM co2_emissions) GROUP BY ALL
    HAVING sum(annual_co2_emissions) IS NOT NULL)
"""

YEARLY_INDICATORS_SQL = f"""
WITH g AS ({GDP_LONG_SQL}), p AS ({POPULATION_LONG_SQL}),
gp AS (SELECT g.country, g.year, g.gdp, p.population
       FROM g LEFT JOIN p ON p.country = g.country AND p.year = g.year),
base AS (SELECT c.country, c.year, c.annual_co2_emissions, gp.gdp, gp.population
         FROM (SELECT DISTINCT * FROM co2_emissions) c
         LEFT JOIN gp ON gp.country = c.country AND gp.year = c.year),
enriched AS (SELECT b.*, geo.latitude, geo.longitude, a.area_sq_mi AS area
             FROM base b
             LEFT JOIN (SELECT DISTINCT * FROM coordinates) geo ON geo.country = b.country
             LEFT JOIN (SELECT DISTINCT * FROM land_area) a ON a.country = b.country)
SELECT country, year, annual_co2_emissions,
       coalesce(gdp, min(gdp) OVER (PARTITION BY country)) AS gdp,
       coalesce(population, min(population) OVER (PARTITION BY country)) AS population,
       latitude, longitude, area
FROM enriched
"""

GDP_FILL_MIN_SQL = f"""
WITH g AS ({GDP_LONG_SQL})
SELECT country, year, coalesce(gdp, min(gdp) OVER (PARTITION BY country)) AS gdp,
       (gdp IS NULL AND min(gdp) OVER (PARTITION BY country) IS NOT NULL) AS filled
FROM g
"""

CO2_KEY_CONFLICTS_SQL = """
SELECT country, year, count(*) AS rows,
       count(DISTINCT annual_co2_emissions)
         + max(CASE WHEN annual_co2_emissions IS NULL THEN 1 ELSE 0 END) AS "values",
       count(DISTINCT annual_co2_emissions)
         + max(CASE WHEN annual_co2_emissions IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting,
       min(annual_co2_emissions) AS min_value, max(annual_co2_emissions) AS max_value
FROM co2_emissions GROUP BY country, year HAVING count(*) >= 2
"""

CO2_CUMULATIVE_SQL = """
WITH v AS (SELECT country, year, sum(annual_co2_emissions) AS value
           FROM (SELECT DISTINCT * FROM co2_emissions) GROUP BY ALL)
SELECT country, year, value,
       sum(value) OVER (PARTITION BY country ORDER BY year
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM v
"""

EMISSIONS_RANK_BY_YEAR_SQL = f"""
WITH {EMISSION_VALUES_SQL_CTE}
SELECT country, year, value,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank,
       value / nullif(sum(value) OVER (PARTITION BY year), 0) AS share
FROM emission_values
"""

TOP_EMITTERS_SHARE_SQL = f"""
WITH {EMISSION_VALUES_SQL_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY value DESC, country) AS rn
           FROM emission_values)
SELECT year, count(*) AS countries, sum(value) AS total,
       sum(value) FILTER (WHERE rn <= 10) AS top10,
       sum(value) FILTER (WHERE rn <= 10) / nullif(sum(value), 0) AS share
FROM ranked GROUP BY year
"""

EMISSIONS_PER_CAPITA_SQL = f"""
WITH p AS ({POPULATION_LONG_SQL})
SELECT c.country, c.year, c.annual_co2_emissions, p.population,
       c.annual_co2_emissions / p.population AS per_capita
FROM (SELECT DISTINCT * FROM co2_emissions) c
JOIN p ON p.country = c.country AND p.year = c.year
WHERE c.annual_co2_emissions IS NOT NULL AND p.population > 0
"""

POPULATION_DENSITY_SQL = f"""
WITH p AS ({POPULATION_LONG_SQL})
SELECT p.country, p.year, p.population, a.area_sq_mi AS area, p.population / a.area_sq_mi AS density
FROM p JOIN land_area a ON a.country = p.country
WHERE p.population IS NOT NULL AND a.area_sq_mi > 0
"""

GDP_GROWTH_SQL = f"""
WITH g AS ({GDP_LONG_SQL}),
single AS (SELECT country FROM (SELECT DISTINCT * FROM gdp_wide) GROUP BY country HAVING count(*) = 1),
s AS (SELECT * FROM g WHERE country IN (SELECT country FROM single))
SELECT cur.country, cur.year, cur.gdp,
       CASE WHEN prev.gdp <> 0 THEN cur.gdp / prev.gdp - 1 END AS growth
FROM s cur JOIN s prev ON prev.country = cur.country AND prev.year = cur.year - 1
"""

INDICATOR_COVERAGE_SQL = f"""
WITH u AS (
    SELECT country, 'gdp' AS source, year, gdp AS value FROM ({GDP_LONG_ALL_SQL})
    UNION ALL
    SELECT country, 'population', year, population FROM ({POPULATION_LONG_ALL_SQL})
    UNION ALL
    SELECT country, 'co2', year, annual_co2_emissions FROM co2_emissions)
SELECT country, source,
       count(DISTINCT year) FILTER (WHERE value IS NOT NULL) AS years,
       CAST(min(year) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS first_year,
       CAST(max(year) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS last_year
FROM u GROUP BY country, source
"""

COGROUP_EMISSIONS_POPULATION_SQL = f"""
WITH p AS ({POPULATION_LONG_ALL_SQL}),
c AS (SELECT country, year, list(annual_co2_emissions) AS co2
      FROM co2_emissions WHERE country IS NOT NULL GROUP BY ALL),
pp AS (SELECT country, year, list(population) AS population
       FROM p WHERE country IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.country, pp.country) AS country, coalesce(c.year, pp.year) AS year,
       coalesce(c.co2, []) AS co2, coalesce(pp.population, []) AS population
FROM c FULL JOIN pp ON c.country = pp.country AND c.year = pp.year
"""

FIRST_MATCH_ENRICH_SQL = f"""
WITH g AS ({GDP_LONG_ALL_SQL}),
f AS (SELECT country, year, max(gdp) AS gdp FROM g GROUP BY ALL)
SELECT c.country, c.year, c.annual_co2_emissions, f.gdp, f.year IS NOT NULL AS matched
FROM co2_emissions c LEFT JOIN f ON f.country = c.country AND f.year = c.year
"""

SORTED_INDICATORS_SQL = f"""
WITH g AS ({GDP_LONG_SQL}), p AS ({POPULATION_LONG_SQL})
SELECT coalesce(g.country, p.country) AS country, coalesce(g.year, p.year) AS year,
       g.gdp, p.population
FROM g FULL JOIN p ON g.country = p.country AND g.year = p.year
ORDER BY country, year
"""

NAME_MATCH_REPORT_SQL = """
WITH flags AS (
    SELECT m.line_no, m.country,
           EXISTS (SELECT 1 FROM gdp_wide t WHERE t.country = m.country) AS in_gdp,
           EXISTS (SELECT 1 FROM population_wide t WHERE t.country = m.country) AS in_population,
           EXISTS (SELECT 1 FROM co2_emissions t WHERE t.country = m.country) AS in_co2,
           EXISTS (SELECT 1 FROM coordinates t WHERE t.country = m.country) AS in_coordinates,
           EXISTS (SELECT 1 FROM land_area t WHERE t.country = m.country) AS in_area
    FROM territory_manifest m)
SELECT *, CAST(in_gdp AS INTEGER) + CAST(in_population AS INTEGER) + CAST(in_co2 AS INTEGER)
          + CAST(in_coordinates AS INTEGER) + CAST(in_area AS INTEGER) AS matched
FROM flags
"""

INDICATOR_INTERPOLATION_SQL = f"""
WITH reported AS (
    SELECT country, indicator, year, max(value) AS value FROM (
        SELECT country, 'gdp' AS indicator, year, gdp AS value FROM ({GDP_LONG_SQL})
        UNION ALL SELECT country, 'population', year, population FROM ({POPULATION_LONG_SQL}))
    WHERE value IS NOT NULL GROUP BY ALL),
years AS (
    SELECT country, indicator, unnest(range(min(year), max(year) + 1)) AS year
    FROM reported GROUP BY country, indicator)
SELECT y.country, y.indicator, CAST(y.year AS INTEGER) AS year,
       coalesce(r.value, a.value + (y.year - a.year) * (b.value - a.value) / (b.year - a.year)) AS value,
       r.value IS NULL AS estimated
FROM years y LEFT JOIN reported r USING (country, indicator, year)
ASOF JOIN reported a ON a.country = y.country AND a.indicator = y.indicator AND a.year <= y.year
ASOF JOIN reported b ON b.country = y.country AND b.indicator = y.indicator AND b.year >= y.year
"""
