"""Row filters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridesnap.functions.jsonbody import has_value, is_json_object, parse_json
from ridesnap.functions.times import local_date


def filter_numeric_dept(places: DataFrame, below: int = 100, code: str = "dept_code",
                        out: str = "dept_num") -> DataFrame:
    """Keep places whose code reads as a whole as an integer under ``below``.

    ``try_cast`` turns codes such as '2A' into NULL instead of failing, so
    they drop out with the overseas three-digit codes; '01' becomes 1.
    """
    num = F.col(code).try_cast("int")
    return places.where(num < below).withColumn(out, num)


def filter_origin_cities(places: DataFrame, names: Sequence[str],
                         column: str = "commune") -> DataFrame:
    """Keep places whose (already folded) name is one of ``names``, exactly."""
    return places.where(F.col(column).isin(*names))


def filter_departing_on(df: DataFrame, day: dt.date | str | None = None, horizon_days: int = 0,
                        start: str = "start_date_time") -> DataFrame:
    """Keep trips departing on ``day`` (or up to ``horizon_days`` later).

    With ``day`` None each row is compared with its own ``scrape_date``.
    Unreadable departure text never matches.
    """
    ref = F.col("scrape_date") if day is None else F.lit(day).cast("date")
    dep = local_date(start)
    if horizon_days == 0:
        return df.where(dep == ref)
    return df.where(dep.between(ref, F.date_add(ref, horizon_days)))


def filter_settled(attempts: DataFrame, status: str = "status") -> DataFrame:
    """Keep attempts that settled their trip: fetched (``ok``) or found ``deleted``."""
    return attempts.where(F.col(status).isin("ok", "deleted"))


REQUIRED_PARTS = ("multimodal_id", "driver", "vehicle", "seats")


def drop_incomplete_rides(attempts: DataFrame, required: Sequence[str] = REQUIRED_PARTS,
                          body: str = "ride_body", status: str = "status") -> DataFrame:
    """Drop deleted trips and rides whose body lacks any ``required`` object.

    A body that is not a JSON object is dropped too.
    """
    v = parse_json(body)
    keep = (F.col(status) != "deleted") & is_json_object(body, v)
    for part in required:
        keep = keep & has_value(v, f"$.{part}")
    return attempts.where(keep)
