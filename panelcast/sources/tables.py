"""Declared schemas and readers for the climate panel's input tables.

Every table is read with an explicit schema: the reader never infers types,
so a delivery with a drifted column type fails loudly instead of silently
changing the meaning of a column.  Readers only declare the scan; Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Year columns of the wide GDP table: every year from 1960 to 2021.
GDP_YEARS = list(range(1960, 2022))
# Year columns of the wide population table: 1960, every fifth year from
# 1975 to 2015, then each year from 2016 to 2022.
POPULATION_YEARS = [1960] + list(range(1975, 2016, 5)) + list(range(2016, 2023))


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


def year_column(year: int) -> str:
    """Name of the wide-table column holding one year."""
    return f"y{year}"


SCHEMAS: dict[str, T.StructType] = {
    "territory_manifest": _fields(
        ("line_no", T.LongType()),
        ("country", T.StringType()),
        ("region", T.StringType()),
        ("baseline", T.DoubleType()),
        ("warming", T.StringType()),
    ),
    "anomaly_series": _fields(
        ("file_name", T.StringType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("monthly", T.DoubleType()),
        ("annual", T.DoubleType()),
        ("five_year", T.DoubleType()),
        ("ten_year", T.DoubleType()),
        ("twenty_year", T.DoubleType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "gdp_wide": _fields(("country", T.StringType()),
                        *[(year_column(y), T.DoubleType()) for y in GDP_YEARS]),
    "population_wide": _fields(("country", T.StringType()),
                               *[(year_column(y), T.DoubleType()) for y in POPULATION_YEARS]),
    "co2_emissions": _fields(
        ("country", T.StringType()),
        ("year", T.IntegerType()),
        ("annual_co2_emissions", T.DoubleType()),
    ),
    "coordinates": _fields(
        ("country", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ),
    "land_area": _fields(
        ("country", T.StringType()),
        ("area_sq_mi", T.DoubleType()),
    ),
}

# The series value columns, in delivery order.
SERIES_VALUES = ["monthly", "annual", "five_year", "ten_year", "twenty_year"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class ClimateTables:
    """Lazy access to the seven input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
