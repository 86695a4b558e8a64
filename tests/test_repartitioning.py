"""Results do not depend on how the input is split over tasks."""

from __future__ import annotations

import pytest

from ridesnap.plans import assets, details, people, search, snapshots, trips
from ridesnap.sources.tables import read_table


def tables(spark, folder, split=None):
    out = {}
    for name in ["places", "search_pages", "snapshots", "attempts", "rating_pages", "rides",
                 "asset_files", "blocklist", "thumb_fetches"]:
        df = read_table(spark, folder, name)
        out[name] = df.repartition(split) if split else df
    return out


JOBS = {
    "latest_trip_versions": lambda t: snapshots.latest_trip_versions(t["snapshots"]),
    "new_listings_per_poll": lambda t: trips.new_listings_per_poll(t["snapshots"]),
    "trip_price_history": lambda t: trips.trip_price_history(t["snapshots"]),
    "search_snapshot": lambda t: search.search_snapshot(t["places"], t["search_pages"]),
    "ride_details": lambda t: details.ride_details(t["attempts"], t["rating_pages"]),
    "detail_retry_worklist": lambda t: details.detail_retry_worklist(t["attempts"]),
    "passenger_additions": lambda t: people.passenger_additions(t["rides"]),
    "reviewer_profiles": lambda t: people.reviewer_profiles(t["rides"]),
    "asset_worklist": lambda t: assets.asset_worklist(
        t["rides"], assets.asset_inventory(t["asset_files"]), t["blocklist"]),
    "stored_assets": lambda t: assets.stored_assets(t["thumb_fetches"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_for_any_split(spark, small_dir, name):
    one = sorted(JOBS[name](tables(spark, small_dir)).collect())
    many = sorted(JOBS[name](tables(spark, small_dir, split=11)).collect())
    assert one == many and len(one) > 0
