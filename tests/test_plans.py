"""Physical plan checks: pushdown, pruning, shuffles and where Python runs."""

from __future__ import annotations

import pytest

from ridesnap.plans import assets, details, people, search, snapshots, trips


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_probe")
    return "\n".join(r[0] for r in spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").collect())


def shuffles(plan: str, prefix: str = "") -> int:
    """Number of hash-partitioning exchanges whose first key starts with ``prefix``."""
    return sum(1 for line in plan.splitlines()
               if line.startswith("Arguments: hashpartitioning(" + prefix))


def nodes(plan: str, name: str) -> int:
    """Number of physical operators called ``name`` (from the plan's detail headers)."""
    return sum(1 for line in plan.splitlines()
               if line.startswith("(") and line.split(") ", 1)[-1].split(" ")[0] == name)


def test_worklist_prunes_columns_pushes_filters_and_shuffles_once(spark, sf_dir):
    plan = physical_plan(spark, snapshots.daily_worklist(snapshots._snapshots(spark, sf_dir)))
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(num_id)" in plan
    assert "ReadSchema: struct<seq:bigint,scrape_date:date,day_counter:int,trip_id:string," \
           "num_id:bigint,start_date_time:string,price:double>" in plan
    assert shuffles(plan) == 1
    assert "Python" not in plan


def test_one_day_reaches_the_scan(spark, sf_dir):
    df = snapshots.daily_worklist(snapshots._snapshots(spark, sf_dir), day="2024-02-07")
    plan = physical_plan(spark, df)
    assert "EqualTo(scrape_date,2024-02-07)" in plan


@pytest.mark.parametrize("job", [
    snapshots.run_latest_trip_versions, trips.run_route_supply_daily,
    trips.run_vanished_trips, details.run_rating_lists, details.run_detail_coverage,
    people.run_reviewer_roles, people.run_ride_occupancy, assets.run_asset_fetch_outcomes,
    search.run_search_page_outcomes, search.run_poll_coverage,
])
def test_no_python_outside_the_place_list_and_downloads(spark, sf_dir, job):
    plan = physical_plan(spark, job(spark, sf_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_snapshot_python_only_on_the_place_list(spark, sf_dir):
    plan = physical_plan(spark, search.search_snapshot(search._places(spark, sf_dir), search._pages(spark, sf_dir)))
    assert nodes(plan, "ArrowEvalPython") == 1
    # Bodies are parsed once, and pages are shuffled once by request, without their bodies.
    assert shuffles(plan, "request_id") == 1
    assert sum("body:string" in line for line in plan.splitlines() if line.startswith("ReadSchema")) == 1
    lines = plan.splitlines()
    moved = [below for line, below in zip(lines, lines[1:]) if line.startswith("(") and line.endswith(") Exchange")]
    assert moved and not any("body#" in line for line in moved)


def test_growing_id_sets_are_not_force_broadcast(spark, sf_dir):
    df = assets.run_asset_worklist(spark, sf_dir)
    df.createOrReplaceTempView("plan_probe")
    logical = "\n".join(r[0] for r in spark.sql(
        "EXPLAIN EXTENDED SELECT * FROM plan_probe").collect())
    assert "broadcast" not in logical.split("== Optimized Logical Plan ==")[1].split(
        "== Physical Plan ==")[0].lower()
