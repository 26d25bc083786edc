"""Products, variables and request vocabulary of the gridded archive."""

from __future__ import annotations

# Grid spacing in degrees of each product.
GRID_SPACING = {"era5": 0.25, "era5_land": 0.1}

# Products known to the archive.
DATASETS = ("era5", "era5_land")

# Short variable names in the order of the request menu; a numeric menu answer i picks entry i.
VARIABLE_MENU = ("t2m", "d2m", "ssr", "str", "sro", "tp", "e", "mn2t", "mx2t")

# Hours kept by the four-times-daily request frequency.
FOUR_TIMES_DAILY_HOURS = (0, 6, 12, 18)

# Request frequencies and their hour sets.
FREQUENCY_HOURS = {"hourly": tuple(range(24)), "4x": FOUR_TIMES_DAILY_HOURS}

# A stored value at or above this magnitude is an undecoded fill value, not a measurement.
FILL_MAGNITUDE = 1e30

# Accumulated variables: stored as totals over a period rather than instants.
ACCUMULATED = ("ssr", "str", "sro", "tp", "e")
