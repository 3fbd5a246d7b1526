"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.sources.tables import SERIES_VALUES

# Scaling constants of the forecaster's inputs: world population, the Earth's
# surface (in square miles, applied to areas in square kilometres) and the
# number of territories in the original manifest.
WORLD_POPULATION = 7_900_000_000
EARTH_SURFACE = 196_939_900
TERRITORY_COUNT = 234
# Temperature range, in degrees Celsius, mapped onto [0, 1] without clipping.
TEMPERATURE_LOW = -30.0
TEMPERATURE_HIGH = 40.0

# Default split cut-offs: train up to 2000, validation 2001-2016, test after.
TRAIN_END = 2000
VALIDATION_END = 2016

# Warming text such as "2.54 ± 0.30": number, optional spaces, plus-minus
# sign, optional spaces, number.
WARMING_PATTERN = r"^(-?[0-9]+(?:\.[0-9]+)?) *± *(-?[0-9]+(?:\.[0-9]+)?)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the month; an invalid month is an error under ANSI mode."""
    return F.make_date(col(year), col(month), F.lit(1))


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return col(year) * 12 + col(month) - 1


def year_month_code(year: str | Column = "year", month: str | Column = "month") -> Column:
    """``year * 100 + month``, the compact month label used in reports."""
    return col(year) * 100 + col(month)


def is_valid_series_row(year: str | Column = "year", month: str | Column = "month") -> Column:
    """A series row is usable when its year is known and its month is 1 to 12."""
    return col(year).isNotNull() & col(month).between(1, 12)


def territory_of_file(file_name: str | Column = "file_name") -> Column:
    """Territory key of a series file: the name with one trailing ``.csv`` removed."""
    return F.regexp_replace(col(file_name), r"\.csv\z", "")


def time_split(year: str | Column = "year", train_end: int = TRAIN_END,
               validation_end: int = VALIDATION_END) -> Column:
    """'train', 'validation' or 'test' by year; a null year is in no split."""
    y = col(year)
    return (F.when(y <= train_end, "train")
            .when(y <= validation_end, "validation")
            .when(y > validation_end, "test"))


def floor_to(value: str | Column, step: int) -> Column:
    """Round down to a multiple of ``step`` (1743 -> 1740, -5.2 -> -10)."""
    return (F.floor(col(value) / step) * step).cast("int")


def scale_fixed_range(value: str | Column, low: float = TEMPERATURE_LOW,
                      high: float = TEMPERATURE_HIGH) -> Column:
    """``(v - low) / (high - low)`` with fixed bounds and no clipping."""
    return (col(value) - F.lit(low)) / F.lit(high - low)


def unscale_fixed_range(value: str | Column, low: float = TEMPERATURE_LOW,
                        high: float = TEMPERATURE_HIGH) -> Column:
    return col(value) * F.lit(high - low) + F.lit(low)


def sphere_xyz(lat: str | Column, lon: str | Column, to_radians: bool) -> tuple[Column, Column, Column]:
    """Unit-sphere coordinates of a latitude/longitude pair, each mapped to [0, 1].

    ``to_radians=False`` feeds the numbers to sine and cosine as they are,
    which is what the original forecaster did with degrees.
    """
    la, lo = col(lat), col(lon)
    if to_radians:
        la, lo = F.radians(la), F.radians(lo)
    x = (F.cos(la) * F.cos(lo) + 1) / 2
    y = (F.cos(la) * F.sin(lo) + 1) / 2
    z = (F.sin(la) + 1) / 2
    return x, y, z


def warming_parts(text: str | Column = "warming") -> tuple[Column, Column, Column]:
    """Parse ``NUMBER ± NUMBER`` (after trimming white space) into rate, uncertainty, parsed."""
    trimmed = F.regexp_replace(col(text), r"^\s+|\s+$", "")
    parsed = F.coalesce(trimmed.rlike(WARMING_PATTERN), F.lit(False))
    rate = F.when(parsed, F.regexp_extract(trimmed, WARMING_PATTERN, 1).cast("double"))
    uncertainty = F.when(parsed, F.regexp_extract(trimmed, WARMING_PATTERN, 2).cast("double"))
    return rate, uncertainty, parsed


def issue_list(*checks: tuple[Column, str]) -> Column:
    """Sorted distinct list of the codes whose condition holds."""
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in checks])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))


def add_baseline(baseline: str | Column = "baseline", cols: list[str] | None = None) -> dict[str, Column]:
    """Absolute values: every anomaly column plus the territory's one baseline."""
    return {c: F.col(c) + col(baseline) for c in (cols or SERIES_VALUES)}
