"""Search poll jobs against the SQL stating their results and edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridesnap.functions.ids import extract_num_id, extract_trip_id, num_id_before_dash
from ridesnap.functions.text import ascii_fold, coord_key
from ridesnap.plans import search as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.run_places_clean, Q.PLACES_CLEAN_SQL),
    (Q.run_search_request_plan, Q.SEARCH_REQUEST_PLAN_SQL),
    (Q.run_search_page_outcomes, Q.SEARCH_PAGE_OUTCOMES_SQL),
    (Q.run_search_request_results, Q.SEARCH_REQUEST_RESULTS_SQL),
    (Q.run_poll_run_counters, Q.POLL_RUN_COUNTERS_SQL),
    (Q.run_search_snapshot, Q.SEARCH_SNAPSHOT_SQL),
    (Q.run_search_worklist, Q.SEARCH_WORKLIST_SQL),
    (Q.run_search_route_supply, Q.SEARCH_ROUTE_SUPPLY_SQL),
    (Q.run_search_retry_routes, Q.SEARCH_RETRY_ROUTES_SQL),
    (Q.run_search_retry_progress, Q.SEARCH_RETRY_PROGRESS_SQL),
    (Q.run_poll_coverage, Q.POLL_COVERAGE_SQL),
    (Q.run_response_log, Q.RESPONSE_LOG_SQL),
    (Q.run_poll_fetch_span, Q.POLL_FETCH_SPAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("Nîmes", 48.85661, 2.0, "x?id=22-a-b", "3000000001-a-b", "01"),
         ("Saint-Étienne", 45.75, 0.0005, "x?id=22-a&x=1", "a-12-b", "2A"),
         ("Bœuf", 49.82565, -2.75845, "no-id-here", "ab-12", "971"),
         (None, None, 1.0, None, None, None)],
        "c string, lat double, lon double, link string, tid string, code string")
    got = df.select(ascii_fold("c").alias("f"), coord_key("lat", "lon").alias("k"),
                    extract_trip_id("link").alias("t"), extract_num_id("tid").alias("n"),
                    num_id_before_dash("tid").alias("d")).collect()
    assert [r.f for r in got] == ["Nimes", "Saint-Etienne", "Buf", None]
    assert [r.k for r in got] == ["48.8566,2.0", "45.75,0.0005", "49.8257,-2.7584", None]
    assert [r.t for r in got] == ["22-a-b", "22-a&x=1", None, None]
    assert [r.n for r in got] == [3000000001, 12, 12, None]
    assert [r.d for r in got] == [3000000001, None, None, None]


def test_plan_has_ten_origins_and_no_self_pairs(spark, sf_dir):
    plan = Q.run_search_request_plan(spark, sf_dir, day=dt.date(2024, 3, 4))
    assert plan.select("origin_dept").distinct().count() == 10
    assert plan.where(F.col("origin_dept") == F.col("dest_dept")).count() == 0


PAGES = ("request_id bigint, scrape_date date, run_ts timestamp_ntz, origin_dept int, "
         "dest_dept int, try_no int, page_no int, fetched_at timestamp_ntz, body string")


def page(req, no, body, fetched=6):
    return (req, dt.date(2024, 3, 4), dt.datetime(2024, 3, 4, 6), 75, 69, 1, no,
            dt.datetime(2024, 3, 4, fetched), body)


def trip(i, waypoints=2):
    wps = ",".join('{"date_time":"2024-03-04T0%d:00:00"}' % k for k in range(waypoints))
    return '{"link":"https://x/trip?id=%d-paris-lyon","waypoints":[%s],"price":%d}' % (i, wps, i)


def test_pages_assembled_in_order_and_failures_kept(spark):
    # Search pages made up for the test; request 2 ends in a broken HTML page.
    rows = [page(1, 2, '{"trips":[%s]}' % trip(3)),
            page(1, 1, '{"trips":[%s,%s],"next_cursor":"c"}' % (trip(1, 3), trip(2, 1))),
            page(2, 1, '{"trips":[%s],"next_cursor":"c"}' % trip(4)),
            page(2, 2, "<html>oops</html>"),
            page(3, 1, '{"trips":[]}'),
            page(4, 1, '{"error":"quota"}')]
    pages = spark.createDataFrame(rows, PAGES)
    places = spark.createDataFrame([("75", "P", "Paris", "s", 48.0, 2.0)],
                                   "dept_code string, dept_name string, commune string, "
                                   "site_name string, lat double, lon double")
    out = {r.request_id: r for r in Q.search_request_results(pages).collect()}
    assert out[1].trip_links == [f"https://x/trip?id={i}-paris-lyon" for i in (1, 2, 3)]
    assert out[2].outcome == "failed" and out[2].trip_links is None
    assert out[3].trip_links == [] and out[3].n_trips == 0
    snap = Q.search_snapshot(places, pages).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.num_id) for r in snap] == [
        (1, 0, 1), (1, 1, 2), (1, 2, 3), (2, None, None), (3, None, None), (4, None, None)]
    first = snap[0]
    assert first.end_date_time == "2024-03-04T01:00:00" and first.commune == "Paris"
    assert snap[1].end_date_time is None


def test_outcome_classes(spark):
    # Bodies made up for the test: an empty result, a quota error, broken HTML.
    rows = [page(1, 1, '{"trips":[]}'), page(2, 1, '{"error":"x"}'), page(3, 1, "<html>"),
            page(3, 1, "<html>")]
    out = {r.request_id: r.outcome for r in Q.search_page_outcomes(
        spark.createDataFrame(rows, PAGES)).collect()}
    assert out == {1: "ok", 2: "api_error", 3: "decode_error"}


def test_run_counters_per_day(spark):
    day2 = dt.date(2024, 3, 5)
    rows = [page(1, 1, "{}"), page(2, 1, "{}"), page(3, 1, "{}")]
    rows = [(r[0], r[1], dt.datetime(2024, 3, 4, h), *r[3:]) for r, h in zip(rows, (6, 11, 16))]
    rows.append((4, day2, dt.datetime(2024, 3, 5, 6), 75, 69, 1, 1, dt.datetime(2024, 3, 5, 6), "{}"))
    rows.append(rows[0])
    out = Q.poll_run_counters(spark.createDataFrame(rows, PAGES)).orderBy("run_ts").collect()
    assert [(r.day_counter, r.n_requests) for r in out] == [(0, 1), (1, 1), (2, 1), (0, 1)]


def test_snapshot_store_round_trip(spark, sf_dir, tmp_folder):
    snap = Q.run_search_snapshot(spark, sf_dir)
    Q.write_snapshot(snap, f"{tmp_folder}/snap", "r1")
    back = spark.read.parquet(f"{tmp_folder}/snap").drop("run_id").select(*snap.columns)
    assert back.count() == snap.count()
    assert back.exceptAll(snap).count() == 0
    day = snap.agg(F.min("scrape_date")).first()[0]
    one = Q.run_search_snapshot(spark, sf_dir, day=day)
    assert one.count() == snap.where(F.col("scrape_date") == day).count()


def test_older_pages_match_a_plain_json_reading(spark, sf_dir):
    from ridesnap.sources.tables import read_table

    expected = {}
    for page in read_table(spark, sf_dir, "legacy_pages").collect():
        try:
            trips = json.loads(page.body).get("trips") or []
        except ValueError:
            continue
        for pos, t in enumerate(trips):
            car = t.get("car") or {}
            expected[page.page_id, pos] = (
                t["links"]["_front"], t["departure_place"]["latitude"], t["departure_place"]["longitude"],
                t["arrival_place"]["latitude"], t["arrival_place"]["longitude"], car.get("comfort_nb_star"),
                car.get("make"), t["departure_date"], t["distance"]["value"], t["duration"]["value"],
                t["price_with_commission"]["value"], t["seats"])
    rows = Q.run_legacy_trip_rows(spark, sf_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.page_id, r.pos): tuple(r)[2:] for r in rows} == expected
