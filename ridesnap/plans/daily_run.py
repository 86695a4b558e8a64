"""A day's whole chain under one run stamp, and the repair of earlier days.

:func:`daily_run` goes from landed polls and fetch attempts to worklists, route
tables, detail dumps and rides.  :func:`worklist_backfill` corrects stored
worklists when rows of a closed day have landed late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.functions.times import file_date_of
from ridesnap.plans.details import settled_in_dump, write_day_dumps
from ridesnap.plans.snapshots import (
    daily_worklist, read_route_sightings, route_first_sightings, with_lateness,
)
from ridesnap.session import run_folder
from ridesnap.sources.files import (
    scan_detail_dump, scan_snapshots_for_day, scan_snapshots_for_days, write_snapshots_csv,
)
from ridesnap.sources.tables import folder_numbers, read_or_empty, read_table, stored_once


# ---------------------------------------------------------------- daily run

def daily_run(snapshots: DataFrame, attempts: DataFrame, rating_pages: DataFrame, out_dir: str,
              run_time: dt.datetime) -> DataFrame:
    """Write all outputs of every day under the run's hour and count what each holds.

    The outputs are the worklist, the route table (CSV), the detail dump, the
    rides built from that dump, and the settled trips without a usable ride.
    Each lies in ``<out_dir>/<output>/run_label=<yyyyMMdd_HH>``.  A run that
    stopped halfway is completed by calling it again; a complete one is only
    read.  Other runs stay as they are.
    """
    spark, label = snapshots.sparkSession, f"{run_time:%Y%m%d_%H}"

    def output(name: str, write: Callable[[str], None]) -> str:
        return stored_once(spark, f"{out_dir}/{name}/run_label={label}", write)

    def table(name: str, rows: DataFrame, by: str) -> DataFrame:
        path = output(name, lambda path: rows.write.partitionBy(by).parquet(path))
        return spark.read.schema(rows.schema).parquet(path)

    worklist = table("worklist", daily_worklist(snapshots), "scrape_date")
    sightings = read_route_sightings(spark, output(
        "route_sightings", lambda path: write_snapshots_csv(route_first_sightings(snapshots), path)))
    dump = scan_detail_dump(spark, output("detail_dump", lambda path: write_day_dumps(attempts, rating_pages, path)))
    settled = settled_in_dump(dump).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rides = table("rides", settled.where("reason is null").drop("reason"), "file_date")
        rejected = table("rejected", settled.where("reason is not null").select("file_date", "trip_id", "reason"),
                         "file_date")
    finally:
        settled.unpersist()
    dates = {"worklist": worklist.select("scrape_date"), "route_sightings": sightings.select("scrape_date"),
             "detail_dump": dump.select(file_date_of(F.regexp_extract("file", "[^/]*/[^/]*$", 0))),
             "rides": rides.select("file_date"), "rejected": rejected.select("file_date")}
    counts = None
    for name, found in dates.items():
        each = found.toDF("scrape_date").groupBy("scrape_date").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "output", F.lit(name))
        counts = each if counts is None else counts.unionByName(each)
    days = snapshots.select("scrape_date").union(attempts.select("scrape_date")).distinct()
    return (days.withColumn("output", F.explode(F.array(*[F.lit(name) for name in dates])))
            .join(counts, ["scrape_date", "output"], "left")
            .select("scrape_date", "output", F.coalesce("n", F.lit(0)).alias("n_rows"), F.lit(label).alias("run_label")))


# ----------------------------------------------------------------- backfill

WORKLIST = ("scrape_date date, num_id bigint, trip_id string, day_counter int, iter_found int, price double")
CHANGES = "scrape_date date, num_id bigint, change string, " + ", ".join(
    f"{stem}_trip_id string, {stem}_day_counter int, {stem}_iter_found int, {stem}_price double" for stem in ("old", "new"))
COMPARED = ["trip_id", "day_counter", "iter_found", "price"]


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Store ``rows`` as the worklists of ``days``, leaving the files of all other days alone.

    ``rows/`` keeps every version of a day, ``versions/`` says which days a
    version has.  It is written last, so readers switch when all is there.
    """
    version = max(folder_numbers(rows.sparkSession, f"{path}/rows", "version")
                  + folder_numbers(rows.sparkSession, f"{path}/versions", "version"), default=0) + 1
    rows.write.partitionBy("scrape_date").parquet(f"{path}/rows/version={version}")
    days.select("scrape_date").coalesce(1).write.parquet(f"{path}/versions/version={version}")


def current_worklist(spark: SparkSession, path: str) -> DataFrame:
    """The stored worklist: of every day, the rows of its newest version."""
    newest = (read_or_empty(spark, f"{path}/versions", "scrape_date date, version int")
              .groupBy("scrape_date").agg(F.max("version").alias("version")))
    rows = read_or_empty(spark, f"{path}/rows", f"{WORKLIST}, version int")
    # One row per calendar day.
    return rows.join(F.broadcast(newest), ["scrape_date", "version"], "left_semi").drop("version")


def worklist_backfill(spark: SparkSession, snapshot_store: str, worklist_store: str, changes_dir: str) -> DataFrame:
    """Bring the stored worklists of days with late rows up to date; return what changed.

    Only those days are read from the snapshot store, which is partitioned by
    ``scrape_date``, and only days whose worklist differs are written anew.
    The changes are stored before the worklist is, so they survive a stop
    between the two; calling again then finds the same changes.
    """
    landed = scan_snapshots_for_day(spark, snapshot_store).select("scrape_date", "seq")
    days = with_lateness(landed).where("late").select("scrape_date").distinct()
    new = daily_worklist(scan_snapshots_for_days(spark, snapshot_store, days))
    old = current_worklist(spark, worklist_store).join(F.broadcast(days), "scrape_date", "left_semi")
    key = ["scrape_date", "num_id"]

    def renamed(rows: DataFrame, stem: str) -> DataFrame:
        return rows.select(*key, *[F.col(c).alias(f"{stem}_{c}") for c in COMPARED], F.lit(True).alias(stem))

    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = renamed(old, "old").join(renamed(new, "new"), key, "full").where(
        F.col("old").isNull() | F.col("new").isNull() | ~same)
    changed.select(*key, change.alias("change"), *[f"{stem}_{c}" for stem in ("old", "new") for c in COMPARED]
                   ).write.parquet(changes_dir)
    changes = spark.read.schema(CHANGES).parquet(changes_dir)
    affected = changes.select("scrape_date").distinct()
    if not affected.isEmpty():
        replace_days(new.join(F.broadcast(affected), "scrape_date", "left_semi"), affected, worklist_store)
    return changes


# ---------------------------------------------------------------- entry points

def run_daily_run(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Run :func:`daily_run` over the landed tables, by default as of now and into a new folder."""
    tables = [read_table(spark, data_dir, t) for t in ("snapshots", "attempts", "rating_pages")]
    return daily_run(*tables, out_dir or run_folder(spark, "daily_run"), run_time or dt.datetime.now())


def run_worklist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the worklists as they were before any late row landed, then repair them."""
    path = run_folder(spark, "worklist_backfill")
    snapshots = read_table(spark, data_dir, "snapshots")
    snapshots.write.partitionBy("scrape_date").parquet(f"{path}/snapshots")
    on_time = with_lateness(snapshots).where(~F.col("late"))
    replace_days(daily_worklist(on_time), snapshots.select("scrape_date").distinct(), f"{path}/worklist")
    return worklist_backfill(spark, f"{path}/snapshots", f"{path}/worklist", f"{path}/changes")


# ---------------------------------------------------------------- result SQL

_WORKLIST_OF = """
SELECT scrape_date, num_id, trip_id, day_counter, iter_found, price
FROM (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found
      FROM landed WHERE trip_id IS NOT NULL AND num_id IS NOT NULL {condition}
      QUALIFY row_number() OVER (PARTITION BY scrape_date, num_id ORDER BY day_counter DESC, seq DESC) = 1)
WHERE TRY_CAST(regexp_replace(start_date_time, '([+-][0-9]{{2}}:?[0-9]{{2}}|Z)$', '') AS TIMESTAMP)::DATE = scrape_date
"""
WORKLIST_BACKFILL_SQL = f"""
WITH days AS (SELECT scrape_date, min(seq) AS first_seq FROM snapshots GROUP BY 1),
closed AS (SELECT a.scrape_date, min(b.first_seq) AS closed_by
           FROM days a LEFT JOIN days b ON b.scrape_date >= a.scrape_date + 2 GROUP BY 1),
landed AS (SELECT s.*, coalesce(seq > closed_by, false) AS late FROM snapshots s JOIN closed USING (scrape_date)),
o AS ({_WORKLIST_OF.format(condition="AND NOT late")}),
n AS ({_WORKLIST_OF.format(condition="")})
SELECT coalesce(o.scrape_date, n.scrape_date) AS scrape_date, coalesce(o.num_id, n.num_id) AS num_id,
       CASE WHEN o.num_id IS NULL THEN 'added' WHEN n.num_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.trip_id AS old_trip_id, o.day_counter AS old_day_counter, o.iter_found AS old_iter_found, o.price AS old_price,
       n.trip_id AS new_trip_id, n.day_counter AS new_day_counter, n.iter_found AS new_iter_found, n.price AS new_price
FROM o FULL JOIN n ON o.scrape_date = n.scrape_date AND o.num_id = n.num_id
WHERE o.num_id IS NULL OR n.num_id IS NULL OR o.trip_id IS DISTINCT FROM n.trip_id
   OR o.day_counter IS DISTINCT FROM n.day_counter OR o.iter_found IS DISTINCT FROM n.iter_found
   OR o.price IS DISTINCT FROM n.price
"""
