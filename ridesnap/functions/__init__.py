"""Column -> Column helpers used across the jobs."""

from ridesnap.functions.ids import (
    extract_num_id, extract_trip_id, num_id_before_dash, strip_query_suffix,
)
from ridesnap.functions.jsonbody import get_path, has_value, is_json_object, parse_json
from ridesnap.functions.nested import (
    default_missing_nested, explode_route_results, explode_trips, flatten_rating_pages,
    parse_trip_times, trip_endpoints,
)
from ridesnap.functions.text import ascii_fold, coord_key
from ridesnap.functions.times import (
    epoch_seconds, file_date_of, hours_between, local_date, parse_local_datetime, run_label,
    run_stamps,
)

__all__ = [
    "extract_num_id", "extract_trip_id", "num_id_before_dash", "strip_query_suffix",
    "get_path", "has_value", "is_json_object", "parse_json", "default_missing_nested",
    "explode_route_results", "explode_trips", "flatten_rating_pages", "parse_trip_times",
    "trip_endpoints", "ascii_fold", "coord_key", "epoch_seconds", "file_date_of",
    "hours_between", "local_date", "parse_local_datetime", "run_label", "run_stamps",
]
