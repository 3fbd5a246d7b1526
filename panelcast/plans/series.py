"""Series deliveries: validation, quarantine, newest-version selection and audits.

A territory's series arrives as files named ``<territory>.csv``, delivered
again and again; a later delivery revises a trailing range of months.  The
current value of a territory-month is the row with the newest ``loaded_at``
(ties: greatest monthly, then annual, nulls lowest).

Scale notes.  The raw table is the big one, and one file can hold a large
share of its rows because it is revised so often.  The newest versions are
therefore selected by territory and year: that spreads a heavily revised file
over many tasks, and the raw rows are shuffled only once, also for joins by
territory and year.  After that step a territory has at most one
row per calendar month, so later windows partitioned by territory are
bounded by the calendar, not by the delivery volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import (add_baseline, is_valid_series_row, month_index,
                                         month_start, territory_of_file, year_month_code)
from panelcast.operators.cleaning import latest_per_key
from panelcast.operators.timeseries import entity_ordinal
from panelcast.session import fresh_work_dir, join_path
from panelcast.sources.tables import SERIES_VALUES, SCHEMAS, ClimateTables

SERIES_COLUMNS = [f.name for f in SCHEMAS["anomaly_series"].fields]
# Order of preference among versions of one territory-month.
VERSION_ORDER = ["loaded_at", "monthly", "annual"]
CURRENT_COLUMNS = ["country", "country_id", "year", "month", *SERIES_VALUES, "loaded_at"]


# --------------------------------------------------------------------------
# Manifest
# --------------------------------------------------------------------------

def numbered_manifest(manifest: DataFrame) -> DataFrame:
    """Every manifest row with ``country_id`` = 1 + rows with a smaller ``line_no``."""
    return entity_ordinal(manifest, "line_no", "country_id")


def manifest_by_name(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per manifest name: the row with the lowest ``line_no`` (and its id).

    Numbering needs a range-partitioned pass over the manifest, so jobs that
    never output ``country_id`` skip it with ``with_ids=False``.
    """
    numbered = numbered_manifest(manifest) if with_ids else manifest
    fields = ["line_no", *(["country_id"] if with_ids else []), "region", "baseline", "warming"]
    first = F.min(F.struct(*fields)).alias("_m")
    return numbered.groupBy("country").agg(first).select("country", *[f"_m.{c}" for c in fields])


def manifest_ordinals_of(manifest: DataFrame) -> DataFrame:
    return numbered_manifest(manifest).select("country_id", "line_no", "country", "region", "baseline")


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

def valid_rows(series: DataFrame) -> DataFrame:
    return series.where(is_valid_series_row())


def quarantined_rows(series: DataFrame) -> DataFrame:
    """Rows failing validation, unchanged, with a reason; null year wins over bad month."""
    reason = F.when(F.col("year").isNull(), "null_year").otherwise("bad_month")
    return series.where(~F.coalesce(is_valid_series_row(), F.lit(False))).select(
        *SERIES_COLUMNS, reason.alias("reason"))


# --------------------------------------------------------------------------
# Current series
# --------------------------------------------------------------------------

def current_by_territory(series: DataFrame, with_deliveries: bool = False) -> DataFrame:
    """Newest valid version of every (territory, year, month), territory taken from the file name.

    With ``with_deliveries`` the result also counts the distinct ``loaded_at``
    values of each key; versions are first reduced per (key, loaded_at), which
    also removes exact repeats, and then per key.
    """
    tagged = valid_rows(series).withColumn("territory", territory_of_file("file_name"))
    keys = ["territory", "year", "month"]
    if not with_deliveries:
        return latest_per_key(tagged, keys, VERSION_ORDER, carry=SERIES_VALUES[2:], deal_by=keys[:2])
    per_version = latest_per_key(tagged, [*keys, "loaded_at"], ["monthly", "annual"],
                                 carry=SERIES_VALUES[2:], deal_by=keys[:2])
    best = F.max(F.struct(*[F.col(c) for c in [*VERSION_ORDER, *SERIES_VALUES[2:]]])).alias("_best")
    return (per_version.groupBy(*keys).agg(best, F.count("*").alias("deliveries"))
                       .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*VERSION_ORDER, *SERIES_VALUES[2:]]],
                               "deliveries"))


def current_series(series: DataFrame, manifest: DataFrame, with_deliveries: bool = False,
                   with_ids: bool = True) -> DataFrame:
    """Current series of every manifest territory, with its baseline, region and (optionally) id.

    Files whose territory matches no manifest name exactly are left out; a
    repeated manifest name uses its lowest ``line_no``.  The names, one short row
    for thousands of series rows, are sent to every task.
    """
    current = current_by_territory(series, with_deliveries)
    names = manifest_by_name(manifest, with_ids).select(
        "country", *(["country_id"] if with_ids else []), "baseline", "region")
    return current.join(F.broadcast(names), current["territory"] == names["country"], "inner").drop("territory")


def absolute_from_current(current: DataFrame) -> DataFrame:
    """Anomalies plus the territory's baseline; a null baseline makes every value null."""
    return current.withColumns({**add_baseline("baseline"), "time": month_start()})


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def manifest_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number manifest territories by their position in the delivered manifest."""
    return manifest_ordinals_of(ClimateTables(spark, data_dir).territory_manifest)


def series_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows that fail validation, with the reason, for inspection and redelivery."""
    return quarantined_rows(ClimateTables(spark, data_dir).anomaly_series)


def series_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load, validate and tag all deliveries; store the current series and the quarantine.

    Writes ``<output_dir>/quarantine`` (invalid rows with their reason) and
    ``<output_dir>/current`` (one row per country, year and month, hash
    partitioned by country and year and sorted by that key within each file),
    and returns the stored current table.
    """
    t = ClimateTables(spark, data_dir)
    output_dir = output_dir or fresh_work_dir(spark, "series-ingest")
    quarantined_rows(t.anomaly_series).write.mode("overwrite").parquet(join_path(output_dir, "quarantine"))
    current = current_series(t.anomaly_series, t.territory_manifest, with_deliveries=True)
    (current.select(*CURRENT_COLUMNS, "deliveries")
            .sortWithinPartitions("country", "year", "month")
            .write.mode("overwrite").parquet(join_path(output_dir, "current")))
    return spark.read.parquet(join_path(output_dir, "current"))


def absolute_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current anomaly series turned into absolute temperatures with the manifest baseline."""
    t = ClimateTables(spark, data_dir)
    absolute = absolute_from_current(current_series(t.anomaly_series, t.territory_manifest, with_ids=False))
    return absolute.select("country", "time", "year", "month", *SERIES_VALUES)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery (file, loaded_at): rows, malformed rows, exact repeats, month range, null values.

    Exact repeats are counted by a partial aggregate over whole rows, then
    the per-delivery totals by a second partial aggregate, so even a single
    delivery holding a large share of all rows is reduced on the map side.
    """
    series = ClimateTables(spark, data_dir).anomaly_series
    valid = is_valid_series_row()
    distinct = series.groupBy(*SERIES_COLUMNS).agg(F.count("*").alias("_copies"))
    c = F.col("_copies")
    return distinct.groupBy("file_name", "loaded_at").agg(
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(F.when(~F.coalesce(valid, F.lit(False)), c)), F.lit(0)).cast("long").alias("bad_rows"),
        (F.sum(c) - F.count("*")).alias("repeated_rows"),
        F.min(F.when(valid, year_month_code())).alias("first_month"),
        F.max(F.when(valid, year_month_code())).alias("last_month"),
        F.coalesce(F.sum(F.when(valid & F.col("monthly").isNull(), c)), F.lit(0)).cast("long").alias("null_monthly"))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For file-months delivered more than once, the current value beside the one it replaced.

    Rows are first reduced to one per version.  In load order, the newest
    version's position is the number of versions, and the row before it is the
    version it replaced, so one pass over the series gives all columns.
    """
    keys = ["file_name", "year", "month"]
    versions = (valid_rows(ClimateTables(spark, data_dir).anomaly_series)
                .groupBy(*keys, "loaded_at").agg(F.max("monthly").alias("monthly")))
    in_order = Window.partitionBy(*keys).orderBy("loaded_at")
    return (versions.select(
                *keys, F.row_number().over(in_order).cast("long").alias("versions"),
                F.lag("loaded_at").over(in_order).alias("previous_loaded_at"),
                F.col("loaded_at").alias("current_loaded_at"),
                F.lag("monthly").over(in_order).alias("previous_monthly"),
                F.col("monthly").alias("current_monthly"),
                F.lead(F.lit(True)).over(in_order).alias("_replaced"))
            .where(F.col("_replaced").isNull() & (F.col("versions") >= 2)).drop("_replaced")
            .withColumn("change", F.col("current_monthly") - F.col("previous_monthly")))


def orphan_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series files whose territory matches no manifest name, with their size."""
    t = ClimateTables(spark, data_dir)
    per_delivery = t.anomaly_series.groupBy("file_name", "loaded_at").agg(F.count("*").alias("_n"))
    per_file = per_delivery.groupBy("file_name").agg(F.sum("_n").alias("rows"),
                                                     F.count("loaded_at").alias("deliveries"))
    names = t.territory_manifest.select("country")
    tagged = per_file.withColumn("_territory", territory_of_file("file_name"))
    return (tagged.join(names, tagged["_territory"] == names["country"], "left_anti")
                  .select("file_name", "rows", "deliveries"))


def manifest_without_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest territories without any valid series row; they never reach the panel."""
    t = ClimateTables(spark, data_dir)
    territories = valid_rows(t.anomaly_series).select(territory_of_file("file_name").alias("country")).distinct()
    return (numbered_manifest(t.territory_manifest)
            .join(territories, "country", "left_anti")
            .select("country_id", "line_no", "country"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of months per territory, months present, months missing inside the span, null values."""
    t = ClimateTables(spark, data_dir)
    current = current_series(t.anomaly_series, t.territory_manifest, with_ids=False)
    m = month_index()
    return (current.groupBy("country").agg(
                F.min(year_month_code()).alias("first_month"),
                F.max(year_month_code()).alias("last_month"),
                F.count("*").alias("months"),
                (F.max(m) - F.min(m) + 1).alias("_span"),
                F.count_if(F.col("monthly").isNull()).alias("null_monthly"))
            .select("country", "first_month", "last_month", "months",
                    (F.col("_span") - F.col("months")).alias("missing"), "null_monthly"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery of each file: how far its load time trails the months it carries.

    A delivery revises a month when an earlier delivery of the same file
    already carried it.  For each (file, loaded_at) the job reports the
    distinct valid months delivered, their range, how many of them are
    revisions, and two lags in calendar months counted from the load month:
    to the newest month delivered and to the oldest month revised.  The
    largest ``oldest_revised_lag`` of a file says how long late rows keep
    arriving for it, which sizes how far back incremental refreshes must
    look.

    Exact repeats and the first delivery of every file-month are both
    reduced by partial aggregates before their shuffles, and the final
    per-delivery summary is one too, so a file revised very often never
    sends all its rows to one task.
    """
    series = ClimateTables(spark, data_dir).anomaly_series
    keys = ["file_name", "year", "month"]
    versions = valid_rows(series).select(*keys, "loaded_at").distinct()
    firsts = versions.groupBy(*keys).agg(F.min("loaded_at").alias("_first"))
    load_month = F.year("loaded_at") * 12 + F.month("loaded_at") - 1
    lag = (load_month - month_index()).cast("int")
    revised = F.col("loaded_at") > F.col("_first")
    return (versions.join(firsts, keys)
                    .groupBy("file_name", "loaded_at").agg(
                        F.count("*").alias("months"),
                        F.min(year_month_code()).alias("first_month"),
                        F.max(year_month_code()).alias("last_month"),
                        F.count_if(revised).alias("revised_months"),
                        F.max(F.when(revised, lag)).alias("oldest_revised_lag"),
                        F.min(lag).alias("newest_lag")))


def panel_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh of the panel, the territory-months it changed and by how much.

    Every delivery load time is a refresh: the rows it carries become the
    current values of their territory-months, because the newest load wins.
    For each manifest territory the log lists every month whose monthly or
    annual value a refresh changed, with the value it replaced and the new
    one as absolute temperatures (as they appear in the panel), and the
    change in degrees.  A month's first delivery is not a change, and a
    redelivery with equal values is not listed, so consumers can apply
    refreshes incrementally instead of rereading the whole panel.

    Versions are first reduced per (territory-month, load time) by a partial
    aggregate, which also removes exact repeats; the window that pairs each
    version with the one before it then holds one row per delivery of one
    month, a group bounded by the number of deliveries.
    """
    t = ClimateTables(spark, data_dir)
    tagged = valid_rows(t.anomaly_series).withColumn("territory", territory_of_file("file_name"))
    keys = ["territory", "year", "month"]
    per_load = latest_per_key(tagged, [*keys, "loaded_at"], ["monthly", "annual"], carry=SERIES_VALUES[2:])
    in_order = Window.partitionBy(*keys).orderBy("loaded_at")
    paired = per_load.select(
        *keys, "loaded_at", "monthly", "annual",
        F.lag("loaded_at").over(in_order).alias("_previous_load"),
        F.lag("monthly").over(in_order).alias("_previous_monthly"),
        F.lag("annual").over(in_order).alias("_previous_annual"))
    changed = paired.where(F.col("_previous_load").isNotNull()
                           & ~(F.col("monthly").eqNullSafe(F.col("_previous_monthly"))
                               & F.col("annual").eqNullSafe(F.col("_previous_annual"))))
    names = manifest_by_name(t.territory_manifest, with_ids=False).select("country", "baseline")
    base = F.col("baseline")
    return (changed.join(names, changed["territory"] == names["country"])
                   .select(F.col("loaded_at").alias("refreshed_at"), "country", "year", "month",
                           (F.col("_previous_monthly") + base).alias("previous_monthly"),
                           (F.col("monthly") + base).alias("monthly"),
                           (F.col("monthly") - F.col("_previous_monthly")).alias("change"),
                           (F.col("_previous_annual") + base).alias("previous_annual"),
                           (F.col("annual") + base).alias("annual")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the input tables registered as views)
# used by the tests to check the jobs above row for row.
# --------------------------------------------------------------------------

# Common table expressions: numbered manifest, first row per name, and the
# current series of every manifest territory.
CURRENT_SERIES_SQL_CTE = r"""
manifest_ids AS (
    SELECT *, CAST(rank() OVER (ORDER BY line_no) AS INTEGER) AS country_id
    FROM territory_manifest),
manifest_first AS (
    SELECT country, line_no, country_id, region, baseline FROM (
        SELECT *, row_number() OVER (PARTITION BY country ORDER BY line_no) AS rn FROM manifest_ids)
    WHERE rn = 1),
valid_series AS (
    SELECT *, regexp_replace(file_name, '\.csv$', '') AS territory
    FROM anomaly_series WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
ranked_series AS (
    SELECT *, row_number() OVER (
        PARTITION BY territory, year, month
        ORDER BY loaded_at DESC, monthly DESC NULLS LAST, annual DESC NULLS LAST,
                 five_year DESC NULLS LAST, ten_year DESC NULLS LAST, twenty_year DESC NULLS LAST) AS rn
    FROM valid_series),
current_series AS (
    SELECT m.country, m.country_id, m.baseline, m.region, r.year, r.month, r.monthly, r.annual,
           r.five_year, r.ten_year, r.twenty_year, r.loaded_at
    FROM ranked_series r JOIN manifest_first m ON r.territory = m.country
    WHERE r.rn = 1),
absolute_series AS (
    SELECT country, country_id, region, baseline, make_date(year, month, 1) AS time, year, month,
           monthly + baseline AS monthly, annual + baseline AS annual,
           five_year + baseline AS five_year, ten_year + baseline AS ten_year,
           twenty_year + baseline AS twenty_year
    FROM current_series)
"""

MANIFEST_ORDINALS_SQL = """
SELECT CAST(rank() OVER (ORDER BY line_no) AS INTEGER) AS country_id, line_no, country, region, baseline
FROM territory_manifest
"""

SERIES_QUARANTINE_SQL = """
SELECT *, CASE WHEN year IS NULL THEN 'null_year' ELSE 'bad_month' END AS reason
FROM anomaly_series
WHERE year IS NULL OR month NOT BETWEEN 1 AND 12
"""

SERIES_INGEST_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
deliveries AS (
    SELECT territory, year, month, count(DISTINCT loaded_at) AS deliveries
    FROM valid_series GROUP BY ALL)
SELECT c.country, c.country_id, c.year, c.month, c.monthly, c.annual, c.five_year, c.ten_year,
       c.twenty_year, c.loaded_at, d.deliveries
FROM current_series c JOIN deliveries d
  ON d.territory = c.country AND d.year = c.year AND d.month = c.month
"""

ABSOLUTE_TEMPERATURES_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT country, time, year, month, monthly, annual, five_year, ten_year, twenty_year
FROM absolute_series
"""

LOAD_AUDIT_SQL = """
WITH flagged AS (
    SELECT *, (year IS NOT NULL AND month BETWEEN 1 AND 12) AS ok FROM anomaly_series),
distinct_rows AS (
    SELECT file_name, loaded_at, count(*) AS n FROM (SELECT DISTINCT * FROM anomaly_series)
    GROUP BY ALL)
SELECT f.file_name, f.loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS bad_rows,
       count(*) - any_value(d.n) AS repeated_rows,
       CAST(min(year * 100 + month) FILTER (WHERE ok) AS INTEGER) AS first_month,
       CAST(max(year * 100 + month) FILTER (WHERE ok) AS INTEGER) AS last_month,
       count(*) FILTER (WHERE ok AND monthly IS NULL) AS null_monthly
FROM flagged f JOIN distinct_rows d ON d.file_name = f.file_name AND d.loaded_at = f.loaded_at
GROUP BY f.file_name, f.loaded_at
"""

REVISION_DIFF_SQL = """
WITH versions AS (
    SELECT file_name, year, month, loaded_at, max(monthly) AS monthly
    FROM anomaly_series WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, year, month ORDER BY loaded_at DESC) AS rk,
           count(*) OVER (PARTITION BY file_name, year, month) AS versions
    FROM versions)
SELECT cur.file_name, cur.year, cur.month, cur.versions,
       prev.loaded_at AS previous_loaded_at, cur.loaded_at AS current_loaded_at,
       prev.monthly AS previous_monthly, cur.monthly AS current_monthly,
       cur.monthly - prev.monthly AS change
FROM ranked cur JOIN ranked prev
  ON prev.file_name = cur.file_name AND prev.year = cur.year AND prev.month = cur.month AND prev.rk = 2
WHERE cur.rk = 1
"""

ORPHAN_SERIES_FILES_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT loaded_at) AS deliveries
FROM anomaly_series
WHERE regexp_replace(file_name, '\\.csv$', '') NOT IN (SELECT country FROM territory_manifest)
GROUP BY file_name
"""

MANIFEST_WITHOUT_SERIES_SQL = """
WITH ids AS (
    SELECT CAST(rank() OVER (ORDER BY line_no) AS INTEGER) AS country_id, line_no, country
    FROM territory_manifest)
SELECT * FROM ids WHERE country NOT IN (
    SELECT regexp_replace(file_name, '\\.csv$', '') FROM anomaly_series
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
"""

SERIES_COVERAGE_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE}
SELECT country,
       CAST(min(year * 100 + month) AS INTEGER) AS first_month,
       CAST(max(year * 100 + month) AS INTEGER) AS last_month,
       count(*) AS months,
       max(year * 12 + month) - min(year * 12 + month) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE monthly IS NULL) AS null_monthly
FROM current_series GROUP BY country
"""

DELIVERY_LATENESS_SQL = """
WITH versions AS (
    SELECT DISTINCT file_name, year, month, loaded_at
    FROM anomaly_series WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
firsts AS (
    SELECT file_name, year, month, min(loaded_at) AS first_loaded_at FROM versions GROUP BY ALL),
tagged AS (
    SELECT v.file_name, v.loaded_at, v.year, v.month, v.loaded_at > f.first_loaded_at AS revised,
           CAST(year(v.loaded_at) * 12 + month(v.loaded_at) - (v.year * 12 + v.month) AS INTEGER) AS lag
    FROM versions v JOIN firsts f
      ON f.file_name = v.file_name AND f.year = v.year AND f.month = v.month)
SELECT file_name, loaded_at, count(*) AS months,
       CAST(min(year * 100 + month) AS INTEGER) AS first_month,
       CAST(max(year * 100 + month) AS INTEGER) AS last_month,
       count(*) FILTER (WHERE revised) AS revised_months,
       max(lag) FILTER (WHERE revised) AS oldest_revised_lag,
       min(lag) AS newest_lag
FROM tagged GROUP BY file_name, loaded_at
"""

PANEL_CHANGE_LOG_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY territory, year, month, loaded_at
            ORDER BY monthly DESC NULLS LAST, annual DESC NULLS LAST) AS rn
        FROM valid_series)
    WHERE rn = 1),
paired AS (
    SELECT territory, year, month, loaded_at, monthly, annual,
           lag(loaded_at) OVER w AS previous_load,
           lag(monthly) OVER w AS previous_monthly,
           lag(annual) OVER w AS previous_annual
    FROM per_load
    WINDOW w AS (PARTITION BY territory, year, month ORDER BY loaded_at))
SELECT p.loaded_at AS refreshed_at, m.country, p.year, p.month,
       p.previous_monthly + m.baseline AS previous_monthly, p.monthly + m.baseline AS monthly,
       p.monthly - p.previous_monthly AS change,
       p.previous_annual + m.baseline AS previous_annual, p.annual + m.baseline AS annual
FROM paired p JOIN manifest_first m ON p.territory = m.country
WHERE p.previous_load IS NOT NULL
  AND (p.monthly IS DISTINCT FROM p.previous_monthly OR p.annual IS DISTINCT FROM p.previous_annual)
"""
