"""Measurement values and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridzonal.catalog import FILL_MAGNITUDE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean(c: Column | str) -> Column:
    """True for a usable measurement: not null, not NaN and below the fill magnitude."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(FILL_MAGNITUDE))


def clean_value(c: Column | str) -> Column:
    """The value when it is usable, else null; aggregates over it skip missing cells."""
    v = _col(c)
    return F.when(is_clean(v), v)


def round_coord(c: Column | str) -> Column:
    """Coordinate rounded to 4 decimals (halves away from zero), undoing the widening of 32-bit float axes.

    ``round`` goes through decimal text, which is slow on every observation row. So it only decides
    where the coordinate is close to half a step; elsewhere whole steps give the same double.
    """
    steps = _col(c) * 10_000.0
    # Adding zero turns -0.0 into 0.0, as ``round`` does.
    return F.when(F.abs(steps - F.rint(steps)) < 0.499, F.rint(steps) / 10_000.0 + 0.0).otherwise(F.round(_col(c), 4))
