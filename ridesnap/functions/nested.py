"""Helpers for trips nested the way a search client holds them.

A poll can also be kept as one row per origin with ``results``, an array
of ``(destination, time, trips)`` records, each trip holding its
waypoints.  These helpers unnest that shape; the page-level jobs in
:mod:`ridesnap.plans.search` do not need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridesnap.functions.times import parse_local_datetime
from ridesnap.operators.reshape import flatten_struct


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_route_results(df: DataFrame, column: str = "results") -> DataFrame:
    """One row per destination record; ``(destination, time, trips)`` become columns.

    An origin with no results keeps one row of NULLs (``inline_outer``).
    """
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.inline_outer(column))


def explode_trips(df: DataFrame, column: str = "trips") -> DataFrame:
    """One row per trip with its 0-based ``pos``; an empty or NULL list keeps one NULL row."""
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.posexplode_outer(column).alias("pos", "trip"))


def default_missing_nested(df: DataFrame, trip: str = "trip") -> DataFrame:
    """Give a missing trip an empty record and a trip without waypoints two empty ones.

    Later field access then yields NULLs instead of failing.
    """
    dtype = df.schema[trip].dataType
    wp_type = dtype["waypoints"].dataType
    empty_trip = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in dtype.fields])
    filled = F.coalesce(F.col(trip), empty_trip)
    two_empty = F.array(F.lit(None).cast(wp_type.elementType), F.lit(None).cast(wp_type.elementType))
    waypoints = F.when(F.size(F.coalesce(filled["waypoints"], F.array())) > 0,
                       filled["waypoints"]).otherwise(two_empty)
    return df.withColumn(trip, filled.withField("waypoints", waypoints))


def trip_endpoints(df: DataFrame, trip: str = "trip") -> DataFrame:
    """Waypoints 0 and 1 (not the last) flattened as ``start_*`` and ``end_*``.

    A trip with a stop has three waypoints; the second is the stop, as the
    listing reports it.  Missing waypoints give NULLs (``get`` is safe).
    """
    wps = F.col(trip)["waypoints"]
    out = df.withColumn("start", F.get(wps, 0)).withColumn("end", F.get(wps, 1))
    return flatten_struct(flatten_struct(out, "start"), "end")


def parse_trip_times(df: DataFrame, columns: tuple[str, ...] = ("start_date_time",
                                                                "end_date_time")) -> DataFrame:
    """Add ``<column>_ts`` TIMESTAMP_NTZ columns; unreadable text gives NULL."""
    for c in columns:
        df = df.withColumn(f"{c}_ts", parse_local_datetime(c))
    return df


def flatten_rating_pages(pages: Column | str) -> Column:
    """An attempt's list of rating pages as one list of ratings.

    NULL pages are dropped first; a bare ``flatten`` would return NULL if any
    page were NULL.
    """
    return F.flatten(F.array_compact(_col(pages)))
