"""Calendar parts of zone-less observation times.

Times are ``TIMESTAMP_NTZ`` UTC wall-clock hours; every part is taken without a zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_parts_columns(time: Column | str = "time") -> list[Column]:
    """year, month, day and hour of a time, as the extracted table stores them."""
    t = _col(time)
    return [
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
    ]


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number (1-53) of a date."""
    return F.weekofyear(_col(date))


def iso_year(date: Column | str) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")
