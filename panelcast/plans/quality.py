"""Data-quality jobs: manifest and dimension validation, and name reconciliation.

Territory names are joined exactly everywhere else, so a name spelled with a
missing accent, a different case or one letter off silently drops a
territory's indicators.  These jobs find such rows before the joins run.

Name matching never compares all pairs: folded names are equi-joined on the
fold, and one-edit neighbours are found through deletion neighbourhoods (a
name and each copy of it with one code point removed), which turns "edit
distance 1" into an equi-join on the variants.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import issue_list, warming_parts
from panelcast.sources.tables import ClimateTables

# Plausible baseline range, in degrees Celsius.
BASELINE_LOW, BASELINE_HIGH = -30.0, 40.0


def fold_text(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, case-fold, trim and collapse white space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text` over an Arrow batch of names."""
    return names.map(fold_text, na_action="ignore")


def _untrimmed(c: Column) -> Column:
    return c != F.regexp_replace(c, r"^\s+|\s+$", "")


def with_name_copies(df: DataFrame, name: str = "country") -> DataFrame:
    """Add ``_copies``: how many rows of ``df`` carry the identical non-null name.

    A partial aggregate joined back on the name, so a name repeated on a
    large share of the rows is counted on the map side instead of being
    gathered into one window partition.
    """
    copies = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_copies"))
    return df.join(copies, name, "left")


def _duplicate() -> Column:
    """True when another row carries the identical non-null name (after :func:`with_name_copies`)."""
    return F.coalesce(F.col("_copies") > 1, F.lit(False))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows that would break or distort later jobs, with sorted issue codes."""
    manifest = with_name_copies(ClimateTables(spark, data_dir).territory_manifest)
    _, _, parsed = warming_parts("warming")
    baseline = F.col("baseline")
    issues = issue_list(
        (_duplicate(), "duplicate_name"),
        (_untrimmed(F.col("country")), "untrimmed_name"),
        (baseline.isNull(), "null_baseline"),
        (~baseline.between(BASELINE_LOW, BASELINE_HIGH), "baseline_out_of_range"),
        (F.col("region").isNull(), "null_region"),
        (~parsed, "bad_warming"))
    return (manifest.select("line_no", "country", issues.alias("issues"))
                    .where(F.size("issues") > 0))


def dimension_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate and area rows that cannot be joined or used, with sorted issue codes."""
    t = ClimateTables(spark, data_dir)
    lat, lon, area = F.col("latitude"), F.col("longitude"), F.col("area_sq_mi")
    coords = with_name_copies(t.coordinates).select(
        F.lit("coordinates").alias("source"), "country", lat.alias("value1"), lon.alias("value2"),
        issue_list((F.col("country").isNull(), "null_name"),
                   (_duplicate(), "duplicate_name"),
                   (lat.isNull() | ~lat.between(-90, 90), "bad_latitude"),
                   (lon.isNull() | ~lon.between(-180, 180), "bad_longitude")).alias("issues"))
    areas = with_name_copies(t.land_area).select(
        F.lit("land_area").alias("source"), "country", area.alias("value1"),
        F.lit(None).cast("double").alias("value2"),
        issue_list((F.col("country").isNull(), "null_name"),
                   (_duplicate(), "duplicate_name"),
                   (area.isNull() | (area <= 0), "bad_area")).alias("issues"))
    return coords.unionByName(areas).where(F.size("issues") > 0)


def accent_fold_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate partners for manifest names that match only after folding case, accents and spacing."""
    t = ClimateTables(spark, data_dir)
    manifest = t.territory_manifest.select("country").distinct().withColumn("_fold", fold_name("country"))
    out = None
    for target, table in (("coordinates", t.coordinates), ("land_area", t.land_area)):
        names = table.select("country").where(F.col("country").isNotNull()).distinct()
        unmatched = manifest.join(names, "country", "left_anti")
        folded = names.select(F.col("country").alias("candidate"), fold_name("country").alias("_fold"))
        pairs = unmatched.join(folded, "_fold").select("country", F.lit(target).alias("target"), "candidate")
        out = pairs if out is None else out.unionByName(pairs)
    return out


def _deletion_neighbourhood(name: str) -> Column:
    """The name itself (position -1) and every copy with one code point removed."""
    return F.expr(
        f"array_union(array(named_struct('pos', -1, 'variant', {name})), "
        f"transform(sequence(0, char_length({name}) - 1), "
        f"i -> named_struct('pos', i, 'variant', concat(substr({name}, 1, i), substr({name}, i + 2)))))")


def near_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate names one insertion, deletion or substitution away from an unmatched manifest name.

    Two different strings are one edit apart exactly when one equals the
    other with a code point deleted, or both become equal after deleting the
    code point at the same position.  Exploding each name into those
    variants makes the search an equi-join on the variant.
    """
    t = ClimateTables(spark, data_dir)
    names = t.coordinates.select("country").where(F.col("country").isNotNull()).distinct()
    unmatched = t.territory_manifest.select("country").distinct().join(names, "country", "left_anti")

    def variants(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col("country").alias(alias),
                         F.explode(F.array_distinct(_deletion_neighbourhood("country"))).alias("_v")
                         ).select(alias, F.col("_v.pos").alias(f"{alias}_pos"), F.col("_v.variant").alias("_key"))

    left = variants(unmatched, "country")
    right = variants(names, "candidate")
    pa, pb = F.col("country_pos"), F.col("candidate_pos")
    one_edit = (((pa == -1) & (pb >= 0)) | ((pb == -1) & (pa >= 0)) | ((pa == pb) & (pa >= 0)))
    return (left.join(right, "_key")
                .where(one_edit & (F.col("country") != F.col("candidate")))
                .select("country", "candidate").distinct()
                .withColumn("distance", F.lit(1)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) used by the tests to check the jobs above.
# --------------------------------------------------------------------------

MANIFEST_VALIDATION_SQL = r"""
WITH flagged AS (
    SELECT line_no, country, list_sort(list_filter([
        CASE WHEN count(*) OVER (PARTITION BY country) > 1 THEN 'duplicate_name' END,
        CASE WHEN country <> regexp_replace(country, '^\s+|\s+$', '', 'g') THEN 'untrimmed_name' END,
        CASE WHEN baseline IS NULL THEN 'null_baseline' END,
        CASE WHEN baseline < -30 OR baseline > 40 THEN 'baseline_out_of_range' END,
        CASE WHEN region IS NULL THEN 'null_region' END,
        CASE WHEN NOT coalesce(regexp_full_match(regexp_replace(warming, '^\s+|\s+$', '', 'g'),
                  '(-?[0-9]+(?:\.[0-9]+)?) *± *(-?[0-9]+(?:\.[0-9]+)?)'), false)
             THEN 'bad_warming' END], lambda x: x IS NOT NULL)) AS issues
    FROM territory_manifest)
SELECT * FROM flagged WHERE len(issues) > 0
"""

DIMENSION_VALIDATION_SQL = r"""
WITH c AS (
    SELECT 'coordinates' AS source, country, latitude AS value1, longitude AS value2,
           list_sort(list_filter([
             CASE WHEN country IS NULL THEN 'null_name' END,
             CASE WHEN country IS NOT NULL AND count(*) OVER (PARTITION BY country) > 1 THEN 'duplicate_name' END,
             CASE WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 THEN 'bad_latitude' END,
             CASE WHEN longitude IS NULL OR longitude < -180 OR longitude > 180 THEN 'bad_longitude' END],
             lambda x: x IS NOT NULL)) AS issues
    FROM coordinates),
a AS (
    SELECT 'land_area' AS source, country, area_sq_mi AS value1, CAST(NULL AS DOUBLE) AS value2,
           list_sort(list_filter([
             CASE WHEN country IS NULL THEN 'null_name' END,
             CASE WHEN country IS NOT NULL AND count(*) OVER (PARTITION BY country) > 1 THEN 'duplicate_name' END,
             CASE WHEN area_sq_mi IS NULL OR area_sq_mi <= 0 THEN 'bad_area' END],
             lambda x: x IS NOT NULL)) AS issues
    FROM land_area)
SELECT * FROM c WHERE len(issues) > 0
UNION ALL
SELECT * FROM a WHERE len(issues) > 0
"""
