"""Lasting releases of the current series, one per load year.

A release holds the current series as it stood at the end of a year, whole, in a
folder of its own.  A small entry, put in place last, names that folder, so
readers see a release only once it is complete and a run that stops midway
leaves the earlier ones as they were.  An entry also records what its release was
built from.  A rerun keeps every release whose deliveries are unchanged; if
a year's deliveries changed, it publishes that year and the later ones again.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import territory_of_file
from panelcast.operators.cleaning import latest_per_key
from panelcast.plans.series import CURRENT_SERIES_SQL_CTE, VERSION_ORDER, valid_rows
from panelcast.session import file_names, fresh_work_dir, join_path, read_small_file, write_small_file
from panelcast.sources.tables import SERIES_VALUES, ClimateTables

MONTH = ["country", "year", "month"]
CARRIED = SERIES_VALUES[2:]


def _entry(spark: SparkSession, path: str, release: int) -> tuple[int, dict]:
    """Number and content of a release's newest entry; 0 if it isn't published."""
    folder = join_path(path, "releases", str(release))
    newest = max((int(n) for n in file_names(spark, folder) if n.isdigit()), default=0)
    return newest, json.loads(read_small_file(spark, join_path(folder, str(newest)))) if newest else {}


def read_release(spark: SparkSession, path: str, release: int) -> DataFrame:
    """The current series as released for a year: one row per country, year and month."""
    number, entry = _entry(spark, path, release)
    if not number:
        raise LookupError(f"{path} has no release {release}")
    return spark.read.parquet(join_path(path, entry["folder"]))


def _history(series: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each month's newest row of every load year, and the ``next`` year that replaces it, stored once.

    What a later year loads is newer than anything before, so a row belongs to the
    releases from its own year until the next.  ``added`` and ``revised`` compare
    it with the row that it replaces.
    """
    spark = series.sparkSession
    counted = (valid_rows(series).withColumns({"country": territory_of_file("file_name"), "release": F.year("loaded_at")})
               .join(F.broadcast(manifest.select("country").distinct()), "country", "left_semi"))
    newest = latest_per_key(counted, [*MONTH, "release"], VERSION_ORDER, CARRIED, deal_by=MONTH[:2])
    of_month = Window.partitionBy(*MONTH).orderBy("release")
    values = F.struct("monthly", "annual")
    added = F.lag("release").over(of_month).isNull()
    path = fresh_work_dir(spark, "release-history")
    newest.withColumns({"next": F.lead("release").over(of_month), "added": added,
                        "revised": ~added & ~values.eqNullSafe(F.lag(values).over(of_month))}).write.parquet(path)
    return spark.read.parquet(path)


def publish_releases(series: DataFrame, manifest: DataFrame, path: str) -> list[int]:
    """Publish a release for every year in which rows of manifest territories were loaded; returns the years."""
    return [year["release"] for year in _publish(_history(series, manifest), path)]


def _publish(history: DataFrame, path: str) -> list[Row]:
    """Publish the releases; returns the load years in order, each with the months it added and revised."""
    spark = history.sparkSession
    # One row per load year reaches the driver; the sum of hashes does not depend on the order of rows.
    row_hash = F.xxhash64(*MONTH, *VERSION_ORDER, *CARRIED).cast("decimal(20,0)")
    years = (history.groupBy("release")
             .agg(F.count("*").alias("n"), F.sum(row_hash).alias("hash"),
                  F.count_if("added").alias("added"), F.count_if("revised").alias("revised"))
             .orderBy("release").collect())
    built_from = []
    for year in years:
        release = year["release"]
        built_from.append([release, year["n"], str(year["hash"])])
        number, entry = _entry(spark, path, release)
        if entry.get("built_from") != built_from:
            rows = history.where((F.col("release") <= release) & (F.col("next").isNull() | (F.col("next") > release)))
            folder = join_path("data", f"{release}-{uuid.uuid4().hex}")
            rows.select(*MONTH, *VERSION_ORDER, *CARRIED).write.parquet(join_path(path, folder))
            write_small_file(spark, join_path(path, "releases", str(release), str(number + 1)),
                             json.dumps({"folder": folder, "built_from": built_from}))
    return years


def series_releases(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the yearly releases and count, for each, its rows and those it added and revised.

    A month never leaves the series, so a release has all rows added up to its year.
    """
    tables = ClimateTables(spark, data_dir)
    path = output_dir or fresh_work_dir(spark, "series-releases")
    years = _publish(_history(tables.anomaly_series, tables.territory_manifest), path)
    rows = accumulate(year["added"] for year in years)
    return spark.createDataFrame([(year["release"], n, year["added"], year["revised"]) for year, n in zip(years, rows)],
                                 "release int, rows bigint, added bigint, revised bigint")


SERIES_RELEASES_SQL = f"""
WITH {CURRENT_SERIES_SQL_CTE},
counted AS (
    SELECT territory, year, month, monthly, annual, loaded_at, CAST(date_part('year', loaded_at) AS INTEGER) AS load_year
    FROM valid_series WHERE territory IN (SELECT country FROM territory_manifest)),
released AS (
    SELECT r.release, c.* FROM (SELECT DISTINCT load_year AS release FROM counted) r
    JOIN counted c ON c.load_year <= r.release
    QUALIFY row_number() OVER (PARTITION BY r.release, territory, year, month
        ORDER BY loaded_at DESC, monthly DESC NULLS LAST, annual DESC NULLS LAST) = 1),
compared AS (
    SELECT *, lag(release) OVER history AS before, lag(monthly) OVER history AS old_monthly,
           lag(annual) OVER history AS old_annual
    FROM released WINDOW history AS (PARTITION BY territory, year, month ORDER BY release))
SELECT release, count(*) AS rows, count(*) FILTER (before IS NULL) AS added,
       count(*) FILTER (before IS NOT NULL AND (monthly IS DISTINCT FROM old_monthly
                                                OR annual IS DISTINCT FROM old_annual)) AS revised
FROM compared GROUP BY release
"""
