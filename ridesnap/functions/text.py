"""Text helpers for place names and coordinates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def _ascii_fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def ascii_fold(col: Column | str) -> Column:
    """Unicode NFKD decomposition, then every non-ASCII character deleted.

    ``Nîmes`` gives ``Nimes`` and ``Bœuf`` gives ``Buf`` (the ligature has no
    decomposition, so it is dropped).  Spark has no built-in Unicode
    normalisation, so this runs as an Arrow-batched pandas UDF; it is only
    applied to the small place list.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _ascii_fold_udf(c)


def _coord_text(value: float, scale: int) -> str:
    # Python rounds the exact binary value half to even and prints the
    # shortest text that reads back as the same float ("2.0", "48.8566").
    return repr(round(float(value), scale))


def _coord(lat: float | None, lon: float | None, scale: int) -> str | None:
    if lat is None or lon is None or pd.isna(lat) or pd.isna(lon):
        return None
    return f"{_coord_text(lat, scale)},{_coord_text(lon, scale)}"


@pandas_udf(StringType())
def _coord_udf(lat: pd.Series, lon: pd.Series, scale: pd.Series) -> pd.Series:
    return pd.Series([_coord(a, b, int(s)) for a, b, s in zip(lat, lon, scale)],
                     dtype=object)


def coord_key(lat: Column | str, lon: Column | str, scale: int = 4) -> Column:
    """``lat,lon`` each rounded to ``scale`` decimals, e.g. ``48.8566,2.0``.

    Rounding is half to even on the exact binary value of the double, and
    each number is written as the shortest decimal text with at least one
    digit after the point and no exponent.  NULL when either side is NULL.
    Spark's ``bround`` rounds the shortest decimal text instead, which
    differs on values such as 49.82565, so this small helper runs as an
    Arrow-batched pandas UDF; it is only applied to the place list.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return _coord_udf(la, lo, F.lit(scale))
