"""Snapshot reconciliation jobs against the SQL stating their results and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridesnap.plans import snapshots as S
from ridesnap.sources import files
from tests.compare import assert_same_rows

CASES = [
    (S.run_daily_worklist, S.DAILY_WORKLIST_SQL),
    (S.run_daily_worklist_horizon, S.DAILY_WORKLIST_HORIZON_SQL),
    (S.run_latest_trip_versions, S.LATEST_TRIP_VERSIONS_SQL),
    (S.run_worklist_price_drift, S.WORKLIST_PRICE_DRIFT_SQL),
    (S.run_iter_found_distribution, S.ITER_FOUND_DISTRIBUTION_SQL),
    (S.run_route_first_sightings, S.ROUTE_FIRST_SIGHTINGS_SQL),
    (S.run_snapshots_for_day, S.SNAPSHOTS_FOR_DAY_SQL),
    (S.run_snapshot_validation, S.SNAPSHOT_VALIDATION_SQL),
    (S.run_late_snapshot_rows, S.LATE_SNAPSHOT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


SNAP = ("seq bigint, scrape_date date, day_counter int, origin_dept int, commune string, "
        "coord string, dest_dept int, api_scrape_time timestamp_ntz, link string, "
        "trip_id string, num_id bigint, start_date_time string, end_date_time string, "
        "price double")
D = dt.date(2024, 3, 1)
T = dt.datetime(2024, 3, 1, 6, 0)


def snap(seq, counter, num, start, price=10.0, dest=2, trip=None):
    trip = trip if trip is not None else (f"{num}-a-b" if num is not None else None)
    return (seq, D, counter, 1, "Paris", "1.0,2.0", dest, T, None, trip, num, start, None, price)


def test_moved_departure_drops_out(spark):
    rows = [snap(1, 0, 7, "2024-03-01T20:00:00"), snap(2, 1, 7, "2024-03-02T08:00:00")]
    out = S.daily_worklist(spark.createDataFrame(rows, SNAP))
    assert out.count() == 0


def test_latest_poll_wins_and_iter_found(spark):
    rows = [snap(5, 0, 7, "2024-03-01T20:00:00", 10.0),
            snap(3, 2, 7, "2024-03-01T20:00:00+01:00", 12.0),
            snap(9, 4, 7, "2024-03-01T20:00:00", 15.0),
            snap(10, 4, None, None), snap(11, 1, 8, "None")]
    out = S.daily_worklist(spark.createDataFrame(rows, SNAP)).collect()
    assert [(r.num_id, r.day_counter, r.iter_found, r.price) for r in out] == [(7, 4, 0, 15.0)]


def test_same_poll_two_routes(spark):
    rows = [snap(1, 0, 7, "2024-03-01T20:00:00", 10.0, dest=2),
            snap(2, 0, 7, "2024-03-01T20:00:00", 11.0, dest=3)]
    df = spark.createDataFrame(rows, SNAP)
    assert [r.price for r in S.daily_worklist(df).collect()] == [11.0]
    assert S.route_first_sightings(df).count() == 2


def test_results_survive_repartitioning(spark, sf_dir):
    snaps = S._snapshots(spark, sf_dir)
    a = S.daily_worklist(snaps).orderBy("scrape_date", "num_id").collect()
    b = S.daily_worklist(snaps.repartition(13, "seq")).orderBy("scrape_date", "num_id").collect()
    assert a == b


def test_validation_counts_sum_to_rows(spark, sf_dir):
    snaps = S._snapshots(spark, sf_dir)
    per_day = snaps.groupBy("scrape_date").count()
    sums = S.snapshot_validation(snaps).groupBy("scrape_date").agg(F.sum("n_rows").alias("n"))
    joined = per_day.join(sums, "scrape_date")
    assert joined.where(F.col("count") != F.col("n")).count() == 0
    assert joined.count() == per_day.count()


def test_store_aligns_columns_by_name(spark, tmp_folder):
    df = spark.createDataFrame([snap(1, 0, 7, "2024-03-01T20:00:00")], SNAP)
    df.select("seq", "scrape_date", "price", "trip_id").write.parquet(
        f"{tmp_folder}/store/scrape_date=2024-03-01/part-a")
    df.select("trip_id", "seq", "num_id").withColumn("seq", F.lit(2).cast("bigint")).write.parquet(
        f"{tmp_folder}/store/scrape_date=2024-03-01/part-b")
    df.select("seq", "trip_id").write.parquet(f"{tmp_folder}/store/scrape_date=2024-03-02/x")
    out = files.scan_snapshots_for_day(spark, f"{tmp_folder}/store", "2024-03-01")
    got = sorted((r.seq, r.trip_id, r.price, r.num_id) for r in out.collect())
    assert got == [(1, "7-a-b", 10.0, None), (2, "7-a-b", None, 7)]


def test_csv_files_aligned_by_header(spark, tmp_folder):
    a = f"{tmp_folder}/a.csv"
    b = f"{tmp_folder}/b.csv"
    with open(a, "w") as f:
        f.write("seq,trip_id,price\n1,7-a-b,10.5\n")
    with open(b, "w") as f:
        f.write("price,seq,trip_id\n11.5,2,8-a-b\n")
    out = files.read_snapshot_csvs(spark, [a, b])
    assert sorted((r.seq, r.trip_id, r.price) for r in out.collect()) == [
        (1, "7-a-b", 10.5), (2, "8-a-b", 11.5)]


def test_route_sightings_csv_round_trip(spark, tmp_folder, sf_dir):
    sightings = S.run_route_first_sightings(spark, sf_dir)
    path = S.write_route_sightings(sightings, tmp_folder, dt.datetime(2024, 3, 4, 7, 30))
    assert path.endswith("route_sightings_20240304_07")
    back = spark.read.option("header", True).csv(path)
    assert back.columns == sightings.columns
    assert back.count() == sightings.count()


def test_quarantine_counts_match_validation(spark, sf_dir, tmp_folder):
    snaps = S._snapshots(spark, sf_dir)
    S.write_quarantine(snaps, f"{tmp_folder}/quarantine", "first")
    back = spark.read.parquet(f"{tmp_folder}/quarantine")
    got = {(r.scrape_date, r.reason): r.n for r in
           back.groupBy("scrape_date", "reason").agg(F.sum("n_rows").alias("n")).collect()}
    expected = {(r.scrape_date, r.reason): r.n_rows for r in
                S.snapshot_validation(snaps).where(F.col("reason") != "ok").collect()}
    assert got == expected


def test_a_row_landed_many_times_is_one_repeat_entry(spark):
    rows = [snap(1, 0, 7, "2024-03-01T20:00:00")] * 50 + [snap(2, 0, None, None)]
    out = S.quarantine_rows(spark.createDataFrame(rows, SNAP)).collect()
    assert sorted((r.seq, r.reason, r.n_rows) for r in out) == [(1, "repeat", 49),
                                                                (2, "empty_route", 1)]


def test_reconcile_day_writes_both_outputs(spark, sf_dir, tmp_folder):
    snaps = S._snapshots(spark, sf_dir)
    day = S.latest_day(snaps)
    out = S.reconcile_day(snaps, day, tmp_folder, dt.datetime(2024, 3, 3, 18), "r1")
    worklist = spark.read.parquet(out["worklist"])
    assert worklist.count() == S.daily_worklist(snaps, day=day).count()
    assert {r.scrape_date for r in worklist.select("scrape_date").distinct().collect()} == {day}
    sightings = spark.read.option("header", True).csv(out["route_sightings"])
    assert sightings.count() == S.route_first_sightings(snaps, day=day).count()


def test_latest_run_of_each_day_is_read_and_a_repeated_run_refused(spark, tmp_folder):
    from ridesnap.sources.tables import read_latest_run, write_run

    path = f"{tmp_folder}/runs"
    both = spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int")
    write_run(both, path, "r1", by=["day"])
    write_run(spark.createDataFrame([("b", 3)], "day string, n int"), path, "r2", by=["day"])
    with pytest.raises(FileExistsError):
        write_run(both, path, "r1", by=["day"])
    assert sorted((r.day, r.n) for r in read_latest_run(spark, path, by=["day"]).collect()) == [("a", 1), ("b", 3)]
