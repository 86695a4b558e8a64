"""Nested search results: the snapshot made from them, and how little of them it reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridesnap.plans import origin_results as R
from ridesnap.plans import search
from ridesnap.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_plans import physical_plan
from tests.test_search import PAGES, page, trip


def test_equals_the_snapshot_of_landed_pages(spark, sf_dir, duck):
    found = R.run_snapshot_of_results(spark, sf_dir)
    assert_same_rows(found, duck.sql(R.SNAPSHOT_OF_RESULTS_SQL).df())
    direct = search.run_search_snapshot(spark, sf_dir)
    assert found.schema == direct.schema and found.exceptAll(direct).count() == 0


def test_reads_only_the_needed_leaves(spark, sf_dir):
    plan = physical_plan(spark, R.run_snapshot_of_results(spark, sf_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "results" in line]
    assert read and not any(name in line for line in read
                            for name in ("city", "latitude", "currency", "seats_left", "vehicle", "meters", "seconds"))


def test_one_row_per_poll_and_origin(spark, sf_dir):
    pages = read_table(spark, sf_dir, "search_pages")
    results = R.origin_results(pages)
    assert results.count() == pages.select(*R.POLL_ORIGIN).distinct().count()
    n_requests = results.agg(F.sum(F.size("results"))).first()[0]
    assert n_requests == pages.select("request_id").distinct().count()


def test_failed_and_empty_routes(spark):
    # Search pages made up for the test: two pages of trips, an empty route, a broken page; one page landed twice.
    rows = [page(1, 2, '{"trips":[%s]}' % trip(3)), page(1, 1, '{"trips":[%s,%s]}' % (trip(1), trip(2, 0))),
            page(2, 1, '{"trips":[]}'), page(3, 1, "<html>"), page(3, 1, "<html>")]
    results = R.origin_results(spark.createDataFrame(rows, PAGES)).first()["results"]
    assert [(r.request_id, r.trips and [t.price for t in r.trips]) for r in results] == [(1, [1, 2, 3]), (2, []), (3, None)]


def test_trip_id_keeps_line_breaks(spark):
    link = spark.createDataFrame([("x?id=7-a\nb-c",)], "link string")
    assert link.select(search.extract_trip_id("link")).first()[0] == "7-a\nb-c"
