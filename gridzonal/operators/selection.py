"""Selection of observation rows by year, months, days, hours, quarter and box.

These are the predicates of a download request, applied to the stored archive. Year bounds
are written as ranges on ``time`` so that Parquet row-group statistics can skip data; month,
day and hour tests are evaluated after the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.values import round_coord


def ntz(text: str) -> Column:
    """A zone-less timestamp literal, comparable with ``TIMESTAMP_NTZ`` columns and pushed to scans."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def year_range(year: int, time: str = "time") -> Column:
    """time within the calendar year, as a range that Parquet statistics can use."""
    t = F.col(time)
    return (t >= ntz(f"{year:04d}-01-01 00:00:00")) & (t < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def filter_year(df: DataFrame, year: int, time: str = "time") -> DataFrame:
    """Rows whose time lies in the calendar year."""
    return df.where(year_range(year, time))


def filter_time_selection(
    df: DataFrame,
    year: int,
    months: Iterable[int] = range(1, 13),
    days: Iterable[int] = range(1, 32),
    hours: Iterable[int] = range(24),
    time: str = "time",
) -> DataFrame:
    """Rows of one year, one of the months, one of the days and one of the hours (UTC wall clock).

    The hour list samples times (00, 06, 12, 18 keeps those instants); it does not average.
    """
    t = F.col(time)
    months, days, hours = sorted(set(months)), sorted(set(days)), sorted(set(hours))
    cond = year_range(year, time)
    if months != list(range(1, 13)):
        cond = cond & F.month(t).isin(months)
    if days != list(range(1, 32)):
        cond = cond & F.dayofmonth(t).isin(days)
    if hours != list(range(24)):
        cond = cond & F.hour(t).isin(hours)
    return df.where(cond)


def filter_quarter(df: DataFrame, quarter: int, time: str = "time") -> DataFrame:
    """Rows of one calendar quarter: months 3q-2 to 3q inclusive."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1-4, got {quarter}")
    return df.where(F.month(F.col(time)).between(3 * quarter - 2, 3 * quarter))


def bbox_condition(
    north: float, west: float, south: float, east: float, lon: Column | None = None, lat: Column | None = None
) -> Column:
    """Point in a north, west, south, east box, edges included, on coordinates rounded to 4 decimals."""
    x = round_coord(F.col("longitude")) if lon is None else lon
    y = round_coord(F.col("latitude")) if lat is None else lat
    return y.between(F.lit(south), F.lit(north)) & x.between(F.lit(west), F.lit(east))


def filter_bbox(df: DataFrame, north: float, west: float, south: float, east: float) -> DataFrame:
    """Rows inside the box, edges included, tolerating coordinates widened from 32-bit floats.

    A cheap widened range on the raw columns is added first so the scan can skip row groups;
    the exact test on rounded coordinates decides.
    """
    slack = 1e-4
    raw = F.col("latitude").between(south - slack, north + slack) & F.col("longitude").between(
        west - slack, east + slack
    )
    return df.where(raw).where(bbox_condition(north, west, south, east))
