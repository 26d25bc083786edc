"""Normalisation of product, variable and area names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text: how product, variable and region spellings are compared."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark has no built-in Unicode normalisation, so this is an Arrow-batched helper. It is
    applied to boundary features (thousands of rows), never to observation rows.
    """
    return _nfc(F.col(c) if isinstance(c, str) else c)


def norm_name(c: Column | str) -> Column:
    """Area name as grouped: trimmed and NFC-normalised, case kept."""
    return nfc(F.trim(F.col(c) if isinstance(c, str) else c))
