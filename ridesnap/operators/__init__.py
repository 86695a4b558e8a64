"""Reusable DataFrame -> DataFrame building blocks."""

from ridesnap.operators.dedup import first_per_key, latest_per_key
from ridesnap.operators.filters import (
    drop_incomplete_rides, filter_departing_on, filter_numeric_dept, filter_origin_cities,
    filter_settled,
)
from ridesnap.operators.joins import (
    attach_origin, pending_origins, route_pairs, skip_blocked_ids, skip_ids, skip_stored_assets,
)
from ridesnap.operators.ordering import shuffle_rows, sort_snapshots
from ridesnap.operators.reshape import (
    drop_and_rename, drop_null_keys, flatten_struct, select_by_prefix, union_by_name,
)
from ridesnap.operators.sequence import previous_in_key

__all__ = [
    "first_per_key", "latest_per_key", "drop_incomplete_rides", "filter_departing_on",
    "filter_numeric_dept", "filter_origin_cities", "filter_settled", "attach_origin",
    "pending_origins", "route_pairs", "skip_blocked_ids", "skip_ids", "skip_stored_assets",
    "shuffle_rows", "sort_snapshots", "drop_and_rename", "drop_null_keys", "flatten_struct",
    "select_by_prefix", "union_by_name", "previous_in_key",
]
