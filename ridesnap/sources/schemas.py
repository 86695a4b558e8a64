"""Declared schemas of the landed tables.

Reading with a declared schema keeps types stable when a file is missing a
column or a value is odd, and lets Spark skip schema inference.  Times that
arrive as text (trip departure and arrival) stay text here and are parsed by
:func:`ridesnap.functions.times.parse_local_datetime`.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "places": (
        "dept_code STRING, dept_name STRING, commune STRING, site_name STRING, "
        "lat DOUBLE, lon DOUBLE"),
    "search_pages": (
        "request_id BIGINT, scrape_date DATE, run_ts TIMESTAMP_NTZ, origin_dept INT, "
        "dest_dept INT, try_no INT, page_no INT, fetched_at TIMESTAMP_NTZ, body STRING"),
    "snapshots": (
        "seq BIGINT, scrape_date DATE, day_counter INT, origin_dept INT, commune STRING, "
        "coord STRING, dest_dept INT, api_scrape_time TIMESTAMP_NTZ, link STRING, "
        "trip_id STRING, num_id BIGINT, start_date_time STRING, end_date_time STRING, "
        "price DOUBLE"),
    "attempts": (
        "attempt_seq BIGINT, scrape_date DATE, trip_id STRING, round INT, "
        "session_ok BOOLEAN, landing_status INT, ride_status INT, error STRING, "
        "ride_body STRING, web_scrape_time BIGINT"),
    "rating_pages": (
        "attempt_seq BIGINT, trip_id STRING, page_no INT, http_status INT, body STRING"),
    "rides": (
        "trip_id STRING, source_file STRING, row_no INT, comment STRING, "
        "flags ARRAY<STRING>, driver_id STRING, driver_display_name STRING, "
        "driver_gender STRING, driver_thumbnail STRING, vehicle_make STRING, "
        "vehicle_model STRING, seats_total INT, web_scrape_time BIGINT, "
        "passengers ARRAY<STRUCT<id: STRING, display_name: STRING, gender: STRING, "
        "thumbnail: STRING>>, "
        "ratings ARRAY<STRUCT<sender_uuid: STRING, sender_display_name: STRING, "
        "sender_profil_picture: STRING>>"),
    "asset_files": "path STRING, length BIGINT, modification_time TIMESTAMP_NTZ",
    "blocklist": "user_id STRING",
    "thumb_fetches": (
        "user_id STRING, thumbnail STRING, http_status INT, content BINARY, "
        "error STRING, fetched_at TIMESTAMP_NTZ"),
    "legacy_pages": "page_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING",
}
# Parsed rides whose pictures are data: URLs.
SCHEMAS["inline_rides"] = SCHEMAS["rides"]


def schema_of(name: str) -> StructType:
    """The declared schema of a landed table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared schema, without a Spark session."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names
