"""Decoding of downloaded grid files held as packed slices.

A grid file is stored as one row per time step: its latitude and longitude axes, the packed
16-bit values of the whole grid (latitude-major, longitude fastest), the scale factor, offset
and fill value, and the time axis value with its units text. Decoding is a ``posexplode`` of
the packed array: each cell's axes are looked up by position, so the work is spread over all
slices and never needs a per-file task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.functions.calendar import time_parts_columns
from gridzonal.functions.values import round_coord

# Cells that one task decodes on average.
CELLS_PER_TASK = 500_000

_UNITS = r"^\s*(hours|days|minutes|seconds)\s+since\s+(\d{4}-\d{2}-\d{2})(?:[ T](\d{1,2}:\d{2})(?::(\d{2})(?:\.\d+)?)?)?\s*(?:Z|UTC)?\s*$"


def axis_time(value: Column, units: Column) -> Column:
    """Instant of a time-axis value: the base instant in ``units`` plus the value in its unit."""
    unit = F.regexp_extract(units, _UNITS, 1)
    day, minute, second = (F.nullif(F.regexp_extract(units, _UNITS, group), F.lit("")) for group in (2, 3, 4))
    clock = F.concat(F.coalesce(minute, F.lit("00:00")), F.lit(":"), F.coalesce(second, F.lit("00")))
    base = F.to_timestamp_ntz(F.concat(day, F.lit(" "), clock), F.lit("yyyy-MM-dd H:mm:ss"))
    return (
        F.when(unit == "hours", F.timestamp_add("HOUR", value, base))
        .when(unit == "days", F.timestamp_add("DAY", value, base))
        .when(unit == "minutes", F.timestamp_add("MINUTE", value, base))
        .when(unit == "seconds", F.timestamp_add("SECOND", value, base))
    )


def well_formed(slices: DataFrame) -> Column:
    """A slice whose packed array holds exactly one value per cell and whose time units are understood."""
    whole = F.col("packed").isNotNull() & (F.size("packed") == F.size("latitudes") * F.size("longitudes"))
    return F.coalesce(whole & F.col("time_units").rlike(_UNITS), F.lit(False))


def decode_slices(slices: DataFrame) -> DataFrame:
    """One row per well-formed slice and grid cell, with decoded value and time parts.

    value = packed x scale_factor + add_offset, null where packed equals fill_value (missing
    cells stay as rows); coordinates are rounded to 4 decimals, undoing 32-bit widening.
    """
    # A slice's time is worked out once, before its cells are unfolded.
    good = slices.where(well_formed(slices)).withColumn("time", axis_time(F.col("time_value"), F.col("time_units")))
    cells = good.select(
        "file_id",
        "source_file",
        "dataset",
        "variable",
        "latitudes",
        "longitudes",
        "scale_factor",
        "add_offset",
        "fill_value",
        "time",
        F.posexplode("packed").alias("pos", "packed_value"),
    )
    n_lon = F.size("longitudes")
    lat = F.element_at("latitudes", (F.floor(F.col("pos") / n_lon) + 1).cast("int"))
    lon = F.element_at("longitudes", (F.col("pos") % n_lon + 1).cast("int"))
    value = F.when(
        F.col("packed_value") != F.col("fill_value"),
        F.col("packed_value") * F.col("scale_factor") + F.col("add_offset"),
    )
    return cells.select(
        "file_id",
        "source_file",
        "dataset",
        "variable",
        round_coord(lon).alias("longitude"),
        round_coord(lat).alias("latitude"),
        "time",
        value.alias("value"),
        *time_parts_columns("time"),
    )


def spread_slices(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """``slices`` in the order of ``by``, over as many tasks as their cells ask for.

    Packed slices are small beside the rows that they unfold to, so a file's size says little about the work.
    """
    cells = slices.agg(F.sum(F.size("packed").cast("long"))).first()[0] or 0
    return slices.repartitionByRange(max(1, math.ceil(cells / CELLS_PER_TASK)), *by)


def malformed_slices(slices: DataFrame) -> DataFrame:
    """Slices that cannot be decoded, with the reason."""
    reason = F.when(~F.coalesce(F.col("time_units").rlike(_UNITS), F.lit(False)), F.lit("time_units")).otherwise(F.lit("packed_length"))
    return slices.where(~well_formed(slices)).select("file_id", "source_file", "time_value", reason.alias("reason"))
