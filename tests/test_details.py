"""Ride-detail jobs against the SQL stating their results and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridesnap.plans import details as D
from ridesnap.sources.schemas import schema_of
from ridesnap.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_plans import physical_plan

CASES = [
    (D.run_attempt_outcomes, D.ATTEMPT_OUTCOMES_SQL),
    (D.run_settled_attempts, D.SETTLED_ATTEMPTS_SQL),
    (D.run_detail_retry_worklist, D.DETAIL_RETRY_WORKLIST_SQL),
    (D.run_detail_retry_progress, D.DETAIL_RETRY_PROGRESS_SQL),
    (D.run_detail_status_daily, D.DETAIL_STATUS_DAILY_SQL),
    (D.run_rating_lists, D.RATING_LISTS_SQL),
    (D.run_rejected_rides, D.REJECTED_RIDES_SQL),
    (D.run_ride_details, D.RIDE_DETAILS_SQL),
    (D.run_ride_details_from_store, D.RIDE_DETAILS_SQL),
    (D.run_detail_dump, D.DETAIL_DUMP_SQL),
    (D.run_detail_coverage, D.DETAIL_COVERAGE_SQL),
    (D.run_driver_rating_summary, D.DRIVER_RATING_SUMMARY_SQL),
    (D.run_trip_study_table, D.TRIP_STUDY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


ATT = ("attempt_seq bigint, scrape_date date, trip_id string, round int, session_ok boolean, "
       "landing_status int, ride_status int, error string, ride_body string, "
       "web_scrape_time bigint")


def test_status_rules(spark):
    rows = [(1, None, "t1", 1, True, 502, None, None, None, None),
            (2, None, "t2", 1, True, 200, 404, None, None, None),
            (3, None, "t3", 1, True, 200, 502, None, None, None),
            (4, None, "t4", 1, True, 404, 200, None, "{}", None),
            (5, None, "t5", 1, False, None, None, None, None, None),
            (6, None, "t6", 1, True, 200, 200, "ReadTimeout", None, None)]
    out = D.attempt_outcomes(spark.createDataFrame(rows, ATT)).orderBy("attempt_seq")
    assert [r.status for r in out.collect()] == [
        "failed", "deleted", "failed", "ok", "failed", "failed"]


def test_retry_and_settled(spark):
    ok = (True, 200, 200, None, "{}", 1)
    bad = (True, 502, None, None, None, None)
    gone = (True, 200, 404, None, None, None)
    rows = [(1, None, "a", 1, *bad), (2, None, "a", 2, *ok),
            (3, None, "b", 1, *bad), (4, None, "b", 2, *gone),
            (5, None, "c", 1, *bad), (6, None, "c", 2, *bad), (6, None, "c", 2, *bad)]
    df = spark.createDataFrame(rows, ATT)
    assert sorted(r.trip_id for r in D.settled_attempts(df).collect()) == ["a", "b"]
    retry = D.detail_retry_worklist(df).collect()
    assert [(r.trip_id, r.attempts, r.last_attempt_seq, r.next_round) for r in retry] == [
        ("c", 2, 6, 3)]


def test_rejected_reasons(spark):
    # Ride bodies made up for the test, including a deliberately broken one.
    body_no_vehicle = '{"multimodal_id":{"id":"x"},"driver":{"id":"d"},"seats":{"total":3}}'
    rows = [(1, None, "a", 1, True, 200, 404, None, None, None),
            (2, None, "b", 1, True, 200, 200, None, body_no_vehicle, None),
            (3, None, "c", 1, True, 200, 200, None, "<html>", None),
            (4, None, "d", 1, True, 200, 200, None,
             '{"multimodal_id":{"id":"x"},"driver":{"id":"d"},"vehicle":{"make":"M"},'
             '"seats":{"total":3},"passengers":[{"id":"p1"},{"id":"p2"}]}', 9)]
    df = spark.createDataFrame(rows, ATT)
    got = {r.trip_id: r.reason for r in D.rejected_rides(df).collect()}
    assert got == {"a": "deleted", "b": "no_vehicle", "c": "unreadable"}
    pages = spark.createDataFrame([], "attempt_seq bigint, trip_id string, page_no int, "
                                      "http_status int, body string")
    rides = D.ride_details(df, pages).collect()
    assert [(r.trip_id, r.passenger_ids, r.reviewer_ids, r.n_ratings) for r in rides] == [
        ("d", ["p1", "p2"], [], 0)]


def test_rating_pages_in_order_and_failed_pages_skipped(spark):
    # Rating pages made up for the test; page 3 is a deliberately broken body.
    page = '{{"ratings":[{items}],"pager":{{"total":{total}}}}}'
    r = lambda u: '{"sender_uuid":"%s"}' % u
    rows = [(1, "t", 2, 200, page.format(items=r("c"), total=3)),
            (1, "t", 1, 200, page.format(items=r("a") + "," + r("b"), total=3)),
            (1, "t", 3, 500, "<html>"),
            (1, "t", 4, 200, '{"message":"no ratings"}'),
            (2, "u", 1, 200, '{"message":"no ratings"}')]
    df = spark.createDataFrame(rows, "attempt_seq bigint, trip_id string, page_no int, "
                                     "http_status int, body string")
    got = {x.attempt_seq: x for x in D.rating_lists(df).collect()}
    assert got[1].reviewer_ids == ["a", "b", "c"] and got[1].pages_failed == 2
    assert got[1].reported_total == 3
    assert got[2].reviewer_ids == [] and got[2].n_ratings == 0 and got[2].reported_total is None


def test_empty_input_gives_empty_table(spark):
    att = spark.createDataFrame([], ATT)
    pages = spark.createDataFrame([], "attempt_seq bigint, trip_id string, page_no int, "
                                      "http_status int, body string")
    assert D.ride_details(att, pages).count() == 0


def test_ride_table_keeps_earlier_runs(spark, sf_dir, tmp_folder):
    rides = D.run_ride_details(spark, sf_dir)
    n = rides.count()
    D.write_rides(rides, f"{tmp_folder}/rides", "run1")
    D.write_rides(rides, f"{tmp_folder}/rides", "run2")
    back = spark.read.parquet(f"{tmp_folder}/rides")
    assert back.count() == 2 * n
    assert back.where("run_id = 'run1'").drop("run_id").select(*rides.columns).exceptAll(
        rides).count() == 0


def test_no_body_crosses_a_shuffle(spark, sf_dir):
    for job in (D.run_rejected_rides, D.run_ride_details, D.run_driver_rating_summary):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan()
        aggregates = [line for line in plan.toString().splitlines() if "Aggregate [" in line]
        assert aggregates and not any("body" in line for line in aggregates)


def test_rides_from_day_dumps_equal_the_rides_of_each_day(spark, small_dir):
    attempts, pages = D._attempts(spark, small_dir), D._pages(spark, small_dir)
    got = D.run_rides_from_dump(spark, small_dir)
    days = [r[0] for r in attempts.select("scrape_date").distinct().collect()]
    expected = []
    for day in days[:4]:
        rides = D.ride_details(attempts.where(F.col("scrape_date") == day), pages)
        expected += rides.withColumnRenamed("scrape_date", "file_date").select(*got.columns).collect()
    assert expected
    assert sorted(map(str, got.where(F.col("file_date").isin(days[:4])).collect())) == sorted(map(str, expected))


def test_parsed_store_serves_all_jobs_without_json_text(spark, small_dir, tmp_folder):
    landed = [read_table(spark, small_dir, t) for t in ("attempts", "rating_pages")]
    D.write_parsed(*landed, tmp_folder)
    stored = D.read_parsed(spark, tmp_folder)
    for job in (D.ride_details, D.driver_rating_summary):
        found, expected = job(*stored), job(*landed)
        assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
        read = [line for line in physical_plan(spark, found).splitlines() if line.startswith("ReadSchema")]
        assert read and not any("body:string" in line for line in read)
    assert D.rejected_rides(stored[0]).exceptAll(D.rejected_rides(landed[0])).count() == 0


def test_fields_of_parsed_bodies_are_never_broadcast(spark, tmp_folder):
    # One fetched ride and its rating page, made up for the test.
    ride = '{"multimodal_id":{"id":"x"},"driver":{"id":"d"},"vehicle":{"make":"M"},"seats":{"total":3}}'
    attempts = spark.createDataFrame([(1, dt.date(2024, 2, 19), "7-a-b", 1, True, 200, 200, None, ride, 9)], ATT)
    pages = spark.createDataFrame([(1, "7-a-b", 1, 200, '{"ratings":[{"sender_uuid":"u","global_rating":5}]}')],
                                  "attempt_seq bigint, trip_id string, page_no int, http_status int, body string")
    D.write_parsed(attempts, pages, tmp_folder)
    for job in (D.ride_details, D.driver_rating_summary):
        found = job(*D.read_parsed(spark, tmp_folder))
        plan = physical_plan(spark, found)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert [(r.driver_id, r.n_ratings) for r in found.collect()] == [("d", 1)]


def test_untried_trips_of_the_study_table_stay_spread_over_tasks(spark):
    day, now = dt.date(2024, 2, 19), dt.datetime(2024, 2, 19, 6)
    listed = [(n, day, 0, 31, "Toulouse", "1,1", 75, now, None, f"{n}-a-b", n, "2024-02-19T09:00:00", None, 5.0)
              for n in range(1, 201)]
    tables = (spark.createDataFrame(listed, schema_of("snapshots")),
              spark.createDataFrame([(1, day, "1-a-b", 1, True, 200, 404, None, None, None)], ATT),
              spark.createDataFrame([(1, "1-a-b", 1, 500, None)], schema_of("rating_pages")))
    # Joins and partitions as for tables that are too large to broadcast or to merge into one task.
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        study = D.trip_study_table(*tables).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    tasks = [r.task for r in study if r.detail == "untried"]
    assert len(tasks) == 199 and max(map(tasks.count, set(tasks))) < 100
