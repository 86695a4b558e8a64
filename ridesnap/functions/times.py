"""Time parsing and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing UTC offset after a clock time, e.g. "+01:00", "-0530" or "Z".
_OFFSET = r"^(.*[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DATE_AND_CLOCK = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d"


def parse_local_datetime(text: Column | str) -> Column:
    """Read ISO-like local date-time text as TIMESTAMP_NTZ.

    A trailing offset is dropped and the clock time kept, as the listing
    shows local time.  NULL, unreadable text (for example ``None``) and text
    without both a date and a clock time give NULL instead of an error.
    """
    cleaned = F.regexp_replace(_col(text), _OFFSET, "$1")
    return F.when(cleaned.rlike(_DATE_AND_CLOCK), cleaned).try_cast("timestamp_ntz")


def local_date(text: Column | str) -> Column:
    """The calendar date of a local date-time text; NULL when unreadable."""
    return F.to_date(parse_local_datetime(text))


def run_label(ts: Column | str) -> Column:
    """The ``yyyyMMdd_HH`` label of a run time, used to name hourly outputs."""
    return F.date_format(_col(ts), "yyyyMMdd_HH")


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a wall-clock TIMESTAMP_NTZ read as UTC; half seconds go to the even one."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts))
    return F.bround(micros / 1_000_000).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 3_600_000_000.0


# A calendar date written anywhere in a file path, e.g. archive/2024-02-09/.
DATE_IN_PATH = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def file_date_of(path: Column | str) -> Column:
    """The first ``dddd-dd-dd`` anywhere in a path, as a date (NULL if invalid).

    A dated archive folder therefore wins over the date in the file name.
    """
    found = F.regexp_extract(_col(path), DATE_IN_PATH, 1)
    return F.when(found != "", found).try_cast("date")


def run_stamps(ts: Column | str) -> Column:
    """Run date, ``yyyyMMdd_HH`` label and rounded epoch seconds of a run time."""
    t = _col(ts)
    return F.struct(F.to_date(t).alias("run_date"), run_label(t).alias("run_label"),
                    epoch_seconds(t).alias("epoch_seconds"))
