"""The daily run's outputs, and repaired worklists."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ridesnap.plans import daily_run as R
from ridesnap.plans import details, snapshots
from ridesnap.sources import files
from ridesnap.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_plans import physical_plan


def folder(path: str) -> dict[str, float]:
    return {os.path.join(top, f): os.path.getmtime(os.path.join(top, f)) for top, _, names in os.walk(path) for f in names}


def test_daily_run_counts_its_own_outputs(spark, small_dir, tmp_folder):
    hour = dt.datetime(2024, 3, 4, 18, 20)
    report = R.run_daily_run(spark, small_dir, hour, tmp_folder)
    found = {(r.scrape_date, r.output): r.n_rows for r in report.collect()}
    assert {r.run_label for r in report.collect()} == {"20240304_18"}
    landed, attempts = read_table(spark, small_dir, "snapshots"), read_table(spark, small_dir, "attempts")
    days = {r.scrape_date for df in (landed, attempts) for r in df.select("scrape_date").distinct().collect()}
    assert set(found) == {(d, o) for d in days for o in ("worklist", "route_sightings", "detail_dump", "rides", "rejected")}
    for output, rows in (("worklist", snapshots.daily_worklist(landed)),
                         ("route_sightings", snapshots.route_first_sightings(landed)),
                         ("detail_dump", details.attempt_outcomes(attempts)),
                         ("rides", details.run_rides_from_dump(spark, small_dir).withColumnRenamed("file_date", "scrape_date"))):
        expected = {r.scrape_date: r["count"] for r in rows.groupBy("scrape_date").count().collect()}
        assert {d: found[d, output] for d in days} == {d: expected.get(d, 0) for d in days}
    settled = {r.scrape_date: r["count"] for r in details.settled_attempts(attempts).groupBy("scrape_date").count().collect()}
    assert all(found[d, "rides"] + found[d, "rejected"] == settled.get(d, 0) for d in days)

    # The same hour again changes no file; another hour adds files, and reports its own rows only.
    before = folder(tmp_folder)
    assert {tuple(r) for r in R.run_daily_run(spark, small_dir, hour, tmp_folder).collect()} == {tuple(r) for r in report.collect()}
    assert folder(tmp_folder) == before
    tables = [read_table(spark, small_dir, t) for t in ("snapshots", "attempts", "rating_pages")]
    other = R.daily_run(tables[0].limit(0), *tables[1:], tmp_folder, hour + dt.timedelta(hours=1))
    assert other.where("output = 'worklist'").agg(F.sum("n_rows")).first()[0] == 0
    assert before.items() <= folder(tmp_folder).items()


def test_backfill_matches_result_sql(spark, sf_dir, duck):
    assert_same_rows(R.run_worklist_backfill(spark, sf_dir), duck.sql(R.WORKLIST_BACKFILL_SQL).df())


def test_backfill_repairs_only_some_days(spark, small_dir, tmp_folder):
    landed = read_table(spark, small_dir, "snapshots")
    last = landed.agg(F.max("scrape_date")).first()[0]
    # A day without late rows, and one whose only trip moved away by a late row.
    rows = landed.where(F.col("scrape_date") == last).limit(1).collect() * 3
    moved = [r.asDict() | {"seq": s, "scrape_date": d, "num_id": 7, "trip_id": "7-a-b", "start_date_time": f"{t}T10:00:00"}
             for r, s, d, t in zip(rows, (1, 2, 3), (dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 1)),
                                   ("2024-01-01", "2024-01-05", "2024-01-02"), strict=True)]
    spark.createDataFrame(moved, landed.schema).write.parquet(f"{tmp_folder}/snapshots.parquet")
    changes = R.run_worklist_backfill(spark, tmp_folder)
    assert [(str(r.scrape_date), r.change, r.new_trip_id) for r in changes.collect()] == [("2024-01-01", "removed", None)]
    store = os.path.dirname(changes.inputFiles()[0].removeprefix("file://").removeprefix("file:")).rsplit("/", 1)[0]
    stored = R.current_worklist(spark, f"{store}/worklist")
    assert [str(r.scrape_date) for r in stored.collect()] == ["2024-01-05"]
    before = folder(f"{store}/worklist")
    again = R.worklist_backfill(spark, f"{store}/snapshots", f"{store}/worklist", f"{tmp_folder}/again")
    assert again.count() == 0 and folder(f"{store}/worklist") == before


def test_days_are_pruned_at_run_time(spark, small_dir, tmp_folder):
    landed = read_table(spark, small_dir, "snapshots")
    first, last = landed.agg(F.min("scrape_date"), F.max("scrape_date")).first()
    path = f"{tmp_folder}/store"
    landed.where(F.col("scrape_date") < last).write.partitionBy("scrape_date").parquet(path)
    # The last day's files lack a column and have another order.
    other = [c for c in reversed(landed.columns) if c != "price"]
    (landed.where(F.col("scrape_date") == last).select(*other)
     .write.mode("append").partitionBy("scrape_date").parquet(path))
    days = landed.groupBy("scrape_date").agg(F.max("seq").alias("s")).where(
        F.col("scrape_date").isin(first, last)).where("s > 0")
    found = files.scan_snapshots_for_days(spark, path, days)
    assert "dynamicpruning" in physical_plan(spark, found)
    expected = landed.where(F.col("scrape_date").isin(first, last)).withColumn(
        "price", F.when(F.col("scrape_date") == first, F.col("price")))
    assert found.count() == expected.count()
    assert found.select(*landed.columns).exceptAll(expected).count() == 0
