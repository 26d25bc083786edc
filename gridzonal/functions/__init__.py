"""Column expressions shared by the operators. All run inside Spark's generated code except ``nfc``."""

from gridzonal.functions.calendar import iso_week, iso_year, time_parts_columns
from gridzonal.functions.names import nfc, norm_name, norm_text
from gridzonal.functions.values import clean_value, is_clean, round_coord

__all__ = [
    "clean_value",
    "is_clean",
    "iso_week",
    "iso_year",
    "nfc",
    "norm_name",
    "norm_text",
    "round_coord",
    "time_parts_columns",
]
