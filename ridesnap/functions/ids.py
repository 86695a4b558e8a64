"""Trip identifiers.

A trip link looks like ``.../trip?source=CARPOOLING&id=<num>-<from>-<to>``.
The text after ``id=`` is the trip id; one physical trip is listed under
several ``<from>-<to>`` suffixes, so its number (``num_id``) is the real key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_trip_id(link: Column | str) -> Column:
    """All text after the first ``id=`` of a link, line breaks included; NULL when absent or empty."""
    extracted = F.regexp_extract(_col(link), r"(?s)id=(.*)", 1)
    return F.when(extracted != "", extracted)


def extract_num_id(trip_id: Column | str, before_dash: bool = False) -> Column:
    """The first run of digits anywhere in a trip id, as a bigint; else NULL.

    With ``before_dash`` the digits must sit right before the first ``-``
    (see :func:`num_id_before_dash`).
    """
    if before_dash:
        return num_id_before_dash(trip_id)
    digits = F.regexp_extract(_col(trip_id), r"([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def num_id_before_dash(trip_id: Column | str) -> Column:
    """The run of digits right before the first ``-`` of a trip id, as a bigint.

    NULL when there is no ``-`` or no digit immediately before it.
    """
    digits = F.regexp_extract(_col(trip_id), r"^[^-]*?([0-9]+)-", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def strip_query_suffix(trip_id: Column | str) -> Column:
    """A trip id up to, not including, its first ``&`` (all of it without one)."""
    return F.substring_index(_col(trip_id), "&", 1)
