"""Daily reconciliation of poll snapshots.

Each day the collector polls the search API several times (``day_counter``
0, 1, ...).  Every poll lists trips per route; a trip (``num_id``) shows up
under several routes and in several polls with a changing price.  These
jobs reduce a day's polls to the latest version of each trip, keep the poll
in which it was first seen, build the worklist of trips departing that day
for the detail fetcher, and check the raw rows.

The latest/first row choices are aggregations with ``max_by``/``min_by``
(see :mod:`ridesnap.operators.dedup`), so partial aggregation runs before
the shuffle and a hot trip or route cannot overload one task.  The date
filter of the worklist must come after choosing the latest row: a trip
moved to the next day in a later poll drops out.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.functions.times import local_date, parse_local_datetime
from ridesnap.operators.dedup import first_per_key, latest_per_key
from ridesnap.operators.filters import filter_departing_on
from ridesnap.session import run_folder
from ridesnap.sources.files import CSV_READ, scan_snapshot_csvs, write_poll_archive, write_snapshots_csv
from ridesnap.sources.tables import read_table, stored_run, write_run

DAY_KEY = ["scrape_date", "num_id"]
LATEST_ORDER = ["day_counter", "seq"]


def trip_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that list a trip (non-null ``trip_id`` and ``num_id``).

    Empty-route rows carry NULL ids; dropping them before grouping also keeps
    the NULL key from piling into one partition.
    """
    return snapshots.where(F.col("trip_id").isNotNull() & F.col("num_id").isNotNull())


def _for_day(df: DataFrame, day: dt.date | str | None) -> DataFrame:
    if day is None:
        return df
    return df.where(F.col("scrape_date") == F.lit(day).cast("date"))


def latest_trip_versions(snapshots: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The last polled version of every trip per day, whatever its departure.

    Latest means the highest ``day_counter``, then the highest ``seq``.
    ``iter_found`` is the first poll of the day that listed the trip and
    ``polls_seen`` the number of distinct polls that did.
    """
    latest = latest_per_key(
        _for_day(trip_rows(snapshots), day), DAY_KEY, LATEST_ORDER,
        payload=["seq", "trip_id", "day_counter", "origin_dept", "dest_dept",
                 "start_date_time", "price"],
        extra={"iter_found": F.min("day_counter"),
               "polls_seen": F.size(F.collect_set("day_counter"))})
    return latest.select("scrape_date", "num_id", "seq", "trip_id", "day_counter",
                         "iter_found", "polls_seen", "origin_dept", "dest_dept",
                         "start_date_time", "price")


def first_seen_iteration(snapshots: DataFrame) -> DataFrame:
    """Every trip row with ``iter_found``, the first poll of the day that listed it.

    The first poll is a partial aggregate per trip and day joined back to
    the rows, rather than a window, so a trip with a very large share of
    the rows is pre-aggregated in every map task and its side of the join
    can be split by adaptive skew handling.
    """
    rows = trip_rows(snapshots)
    first = rows.groupBy(*DAY_KEY).agg(F.min("day_counter").alias("iter_found"))
    return rows.join(first, DAY_KEY).select(*rows.columns, "iter_found")


def latest_per_trip(snapshots: DataFrame) -> DataFrame:
    """The full row of each trip's last poll per day (highest day_counter, then seq)."""
    return latest_per_key(trip_rows(snapshots), DAY_KEY, LATEST_ORDER)


def daily_worklist(snapshots: DataFrame, day: dt.date | str | None = None,
                   horizon_days: int = 0) -> DataFrame:
    """The latest version of every trip departing on the poll day.

    With ``horizon_days`` > 0 trips departing up to that many days later are
    kept too and ``dep_date`` is added.  ``day`` restricts the job to one
    scrape date (a partition filter that reaches the scan); ``None`` runs
    every landed day at once.
    """
    latest = latest_per_key(
        _for_day(trip_rows(snapshots), day), DAY_KEY, LATEST_ORDER,
        payload=["trip_id", "day_counter", "price", "start_date_time"],
        extra={"iter_found": F.min("day_counter")})
    out = filter_departing_on(latest, horizon_days=horizon_days)
    cols = ["scrape_date", "num_id", "trip_id", "day_counter", "iter_found", "price"]
    if horizon_days:
        out = out.withColumn("dep_date", local_date("start_date_time"))
        cols.append("dep_date")
    return out.select(*cols)


def worklist_price_drift(snapshots: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """For each worklist trip, its price at the day's first sighting vs now.

    The first sighting (lowest ``day_counter``, then lowest ``seq``, any
    route) is picked in the same aggregation as the latest row.
    """
    latest = latest_per_key(
        _for_day(trip_rows(snapshots), day), DAY_KEY, LATEST_ORDER,
        payload=["price", "start_date_time"],
        extra={"first": F.min_by(F.struct("day_counter", "price"),
                                 F.struct("day_counter", "seq"))})
    out = filter_departing_on(latest)
    return out.select(
        "scrape_date", "num_id",
        F.col("first.day_counter").alias("first_counter"),
        F.col("first.price").alias("first_price"),
        F.col("price").alias("last_price"),
        (F.col("price") - F.col("first.price")).alias("delta"))


def iter_found_distribution(worklist: DataFrame) -> DataFrame:
    """How early in the day worklist trips were first listed."""
    return (worklist.groupBy("scrape_date", "iter_found")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count_if(F.col("day_counter") != F.col("iter_found")).alias("n_changed_poll"),
                 F.avg("price").alias("avg_price")))


def route_first_sightings(snapshots: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The first sighting of each trip on each route per day.

    Lowest ``day_counter``, then lowest ``seq``; no departure filter.
    """
    first = first_per_key(
        _for_day(trip_rows(snapshots), day),
        ["scrape_date", "num_id", "origin_dept", "dest_dept"], ["day_counter", "seq"],
        payload=["seq", "trip_id", "day_counter", "api_scrape_time", "start_date_time",
                 "end_date_time", "price"])
    return first


def write_route_sightings(sightings: DataFrame, base_dir: str, run_ts: dt.datetime) -> str:
    """Store the route table as CSV with a header, labelled ``yyyyMMdd_HH``.

    Returns the folder written.  No row index column is written.  An
    existing folder for the same hour is an error rather than replaced.
    """
    path = f"{base_dir.rstrip('/')}/route_sightings_{run_ts.strftime('%Y%m%d_%H')}"
    write_snapshots_csv(sightings, path)
    return path


SIGHTING_COLUMNS = ("scrape_date date, num_id bigint, origin_dept int, dest_dept int, seq bigint, trip_id string, "
                    "day_counter int, api_scrape_time timestamp_ntz, start_date_time string, end_date_time string, "
                    "price double")


def read_route_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Read a route table written by :func:`write_route_sightings`."""
    return spark.read.schema(SIGHTING_COLUMNS).options(**CSV_READ).csv(path)


def write_worklist(worklist: DataFrame, path: str, run_id: str) -> None:
    """Store one run's worklist by ``scrape_date``; see :func:`ridesnap.sources.tables.write_run`."""
    write_run(worklist, path, run_id, by=["scrape_date"])


def reconcile_day(snapshots: DataFrame, day: dt.date | str, out_dir: str,
                  run_ts: dt.datetime, run_id: str) -> dict[str, str]:
    """The daily reconciliation run: worklist and route sightings of one day.

    Both outputs come from one scan of the day's trip rows, kept with
    ``persist`` for the two writes and released afterwards.  The worklist
    is appended under ``run_id``; the route table is written as
    hour-labelled CSV.  Returns the folders written.
    """
    from pyspark import StorageLevel

    rows = trip_rows(_for_day(snapshots, day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        worklist_dir = f"{out_dir.rstrip('/')}/worklist"
        write_worklist(daily_worklist(rows), worklist_dir, run_id)
        sightings_dir = write_route_sightings(route_first_sightings(rows), out_dir, run_ts)
    finally:
        rows.unpersist()
    return {"worklist": worklist_dir, "route_sightings": sightings_dir}


def snapshots_for_day(snapshots: DataFrame, day: dt.date | str) -> DataFrame:
    """Every snapshot row of one day, repeated rows kept."""
    return snapshots.where(F.col("scrape_date") == F.lit(day).cast("date"))


def _first_reason() -> Column:
    return (F.when(F.col("trip_id").isNull(), "empty_route")
            .when(F.col("num_id").isNull(), "bad_id")
            .when(parse_local_datetime("start_date_time").isNull(), "bad_time")
            .when(F.col("price").isNull(), "bad_price")
            .otherwise("ok"))


def snapshot_validation(snapshots: DataFrame) -> DataFrame:
    """Row counts per day and problem; the counts of a day sum to its rows.

    Identical copies are counted with a hash aggregate over the checked
    columns: the first copy gets its problem, the others are ``repeat``.
    """
    checked = ["seq", "scrape_date", "trip_id", "num_id", "start_date_time", "price"]
    copies = snapshots.groupBy(*checked).agg(F.count(F.lit(1)).alias("n"))
    parts = F.array(F.struct(_first_reason().alias("reason"), F.lit(1).cast("bigint").alias("k")),
                    F.struct(F.lit("repeat").alias("reason"), (F.col("n") - 1).alias("k")))
    return (copies.select("scrape_date", F.inline(parts))
            .where(F.col("k") > 0)
            .groupBy("scrape_date", "reason").agg(F.sum("k").alias("n_rows")))


def quarantine_rows(snapshots: DataFrame) -> DataFrame:
    """Every problem row with its reason and ``n_rows``, the landed copies it stands for.

    Identical copies are collapsed by a hash aggregate (partial in every
    map task, so a row landed a great many times costs one row per task):
    the first copy carries its own problem, the other ``n - 1`` copies are
    one ``repeat`` row.  Rows whose first copy is ``ok`` keep only their
    ``repeat`` entry.
    """
    copies = snapshots.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.array(F.struct(_first_reason().alias("reason"), F.lit(1).cast("bigint").alias("n_rows")),
                    F.struct(F.lit("repeat").alias("reason"), (F.col("_n") - 1).alias("n_rows")))
    return (copies.select(*snapshots.columns, F.inline(parts))
            .where((F.col("n_rows") > 0) & (F.col("reason") != "ok")))


def write_quarantine(snapshots: DataFrame, path: str, run_id: str) -> None:
    """Store one run's problem rows (with reason and copy count) in a quarantine table."""
    write_run(quarantine_rows(snapshots), path, run_id, by=["scrape_date"])


def late_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Per poll, the rows that landed after a later poll had begun landing.

    A row is late when some row of a later poll has a smaller ``seq``.  The
    per-poll minimum ``seq`` is a tiny table (one row per poll, so bounded
    by the calendar days times the polls per day), so its suffix minimum
    over the poll order is a cheap window and it is broadcast to the rows;
    the rows are never shuffled by poll, which would put each whole poll in
    one task.
    """
    rows = snapshots.select("seq", "scrape_date", "day_counter").distinct()
    polls = rows.groupBy("scrape_date", "day_counter").agg(F.min("seq").alias("min_seq"))
    later = Window.orderBy("scrape_date", "day_counter").rowsBetween(1, Window.unboundedFollowing)
    polls = polls.withColumn("later_min_seq", F.min("min_seq").over(later)).drop("min_seq")
    late = F.col("seq") > F.col("later_min_seq")
    return (rows.join(F.broadcast(polls), ["scrape_date", "day_counter"])
            .groupBy("scrape_date", "day_counter")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late).alias("n_late"),
                 F.min(F.when(late, F.col("seq"))).alias("first_late_seq")))


CLOSED_AFTER_DAYS = 2


def closing_rows(days: DataFrame) -> DataFrame:
    """``days`` (scrape_date, first_seq: a day's first landing number) with ``closed_by``.

    A day is closed by the first row to land of a day at least
    ``CLOSED_AFTER_DAYS`` later; rows of the day with a higher ``seq`` are late.
    There is one row per calendar day, so a single window holds them all.
    """
    later = Window.orderBy(F.unix_date("scrape_date")).rangeBetween(CLOSED_AFTER_DAYS, Window.unboundedFollowing)
    return days.withColumn("closed_by", F.min("first_seq").over(later))


def with_lateness(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with ``late``: whether they landed after their day was closed."""
    days = closing_rows(snapshots.groupBy("scrape_date").agg(F.min("seq").alias("first_seq")))
    late = F.coalesce(F.col("seq") > F.col("closed_by"), F.lit(False))
    return (snapshots.join(F.broadcast(days), "scrape_date")
            .select(*[snapshots[c] for c in snapshots.columns], late.alias("late")))


# ---------------------------------------------------------------- entry points

def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def run_daily_worklist(spark: SparkSession, data_dir: str,
                       day: dt.date | str | None = None) -> DataFrame:
    """Store the worklist of one scrape date, or of every landed date when ``day`` is None, and read it back."""
    return stored_run(daily_worklist(_snapshots(spark, data_dir), day=day), run_folder(spark, "daily_worklist"))


def run_daily_worklist_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`daily_worklist`."""
    return daily_worklist(_snapshots(spark, data_dir), horizon_days=1)


def run_latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`latest_trip_versions`."""
    return latest_trip_versions(_snapshots(spark, data_dir))


def run_worklist_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`worklist_price_drift`."""
    return worklist_price_drift(_snapshots(spark, data_dir))


def run_iter_found_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`iter_found_distribution`."""
    return iter_found_distribution(daily_worklist(_snapshots(spark, data_dir)))


def run_route_first_sightings(spark: SparkSession, data_dir: str,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """Store the route table as CSV under the hour of the run (by default now) and read it back."""
    sightings = route_first_sightings(_snapshots(spark, data_dir))
    path = write_route_sightings(sightings, run_folder(spark, "route_first_sightings"), run_ts or dt.datetime.now())
    return read_route_sightings(spark, path)


def latest_day(df: DataFrame) -> dt.date | None:
    """The most recent ``scrape_date`` present (a single scalar)."""
    return df.agg(F.max("scrape_date")).first()[0]


def run_snapshots_for_day(spark: SparkSession, data_dir: str,
                          day: dt.date | str | None = None) -> DataFrame:
    """One day's snapshot rows; by default the most recent landed day."""
    snaps = _snapshots(spark, data_dir)
    if day is None:
        day = latest_day(snaps)
    return snapshots_for_day(snaps, day)


def run_poll_file_archive(spark: SparkSession, data_dir: str,
                          day: dt.date | str | None = None) -> DataFrame:
    """Store every landed poll as CSV files and read the archive, or one day of it, back."""
    path = run_folder(spark, "poll_archive")
    write_poll_archive(_snapshots(spark, data_dir), path)
    return scan_snapshot_csvs(spark, path, day)


def run_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the unusable snapshot rows in a quarantine table and count all rows by problem."""
    snapshots = _snapshots(spark, data_dir)
    write_quarantine(snapshots, run_folder(spark, "snapshot_quarantine"), "first")
    return snapshot_validation(snapshots)


def run_late_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`late_snapshot_rows`."""
    return late_snapshot_rows(_snapshots(spark, data_dir))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables (registered as views under their
# names) that state what the jobs above return; the tests compare both.

DAILY_WORKLIST_SQL = r"""
SELECT scrape_date, num_id, trip_id, day_counter, iter_found, price
FROM (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found,
             row_number() OVER (PARTITION BY scrape_date, num_id
                                ORDER BY day_counter DESC, seq DESC) AS rn
      FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) AS ranked
WHERE rn = 1
  AND CAST(TRY_CAST(regexp_replace(start_date_time,
        '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
        AS TIMESTAMP) AS DATE) = scrape_date
"""

DAILY_WORKLIST_HORIZON_SQL = r"""
SELECT scrape_date, num_id, trip_id, day_counter, iter_found, price, dep_date
FROM (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found,
             row_number() OVER (PARTITION BY scrape_date, num_id
                                ORDER BY day_counter DESC, seq DESC) AS rn,
             CAST(TRY_CAST(regexp_replace(start_date_time,
               '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
               AS TIMESTAMP) AS DATE) AS dep_date
      FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) AS ranked
WHERE rn = 1 AND dep_date BETWEEN scrape_date AND scrape_date + 1
"""

LATEST_TRIP_VERSIONS_SQL = r"""
SELECT scrape_date, num_id, seq, trip_id, day_counter, iter_found, polls_seen,
       origin_dept, dest_dept, start_date_time, price
FROM (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found,
             CAST(count(DISTINCT day_counter) OVER (PARTITION BY scrape_date, num_id) AS INT)
               AS polls_seen,
             row_number() OVER (PARTITION BY scrape_date, num_id
                                ORDER BY day_counter DESC, seq DESC) AS rn
      FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) AS ranked
WHERE rn = 1
"""

WORKLIST_PRICE_DRIFT_SQL = r"""
WITH t AS (SELECT * FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scrape_date, num_id
                        ORDER BY day_counter DESC, seq DESC) AS rn FROM t) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scrape_date, num_id
                         ORDER BY day_counter, seq) AS rn FROM t) WHERE rn = 1)
SELECT l.scrape_date, l.num_id, f.day_counter AS first_counter, f.price AS first_price,
       l.price AS last_price, l.price - f.price AS delta
FROM last l JOIN first f USING (scrape_date, num_id)
WHERE CAST(TRY_CAST(regexp_replace(l.start_date_time,
        '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
        AS TIMESTAMP) AS DATE) = l.scrape_date
"""

ITER_FOUND_DISTRIBUTION_SQL = r"""
SELECT scrape_date, iter_found, count(*) AS n_trips,
       count(*) FILTER (WHERE day_counter <> iter_found) AS n_changed_poll,
       avg(price) AS avg_price
FROM (""" + DAILY_WORKLIST_SQL + r""") AS w
GROUP BY scrape_date, iter_found
"""

ROUTE_FIRST_SIGHTINGS_SQL = r"""
SELECT scrape_date, num_id, origin_dept, dest_dept, seq, trip_id, day_counter,
       api_scrape_time, start_date_time, end_date_time, price
FROM (SELECT *, row_number() OVER (PARTITION BY scrape_date, num_id, origin_dept, dest_dept
                                   ORDER BY day_counter, seq) AS rn
      FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) AS ranked
WHERE rn = 1
"""

POLL_FILE_ARCHIVE_SQL = "SELECT * FROM snapshots"

SNAPSHOTS_FOR_DAY_SQL = r"""
SELECT * FROM snapshots WHERE scrape_date = (SELECT max(scrape_date) FROM snapshots)
"""

SNAPSHOT_VALIDATION_SQL = r"""
SELECT scrape_date, reason, count(*) AS n_rows
FROM (SELECT scrape_date,
             CASE WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeat'
                  WHEN trip_id IS NULL THEN 'empty_route'
                  WHEN num_id IS NULL THEN 'bad_id'
                  WHEN TRY_CAST(regexp_replace(start_date_time,
                         '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$',
                         '\1') AS TIMESTAMP) IS NULL THEN 'bad_time'
                  WHEN price IS NULL THEN 'bad_price'
                  ELSE 'ok' END AS reason
      FROM snapshots) AS labelled
GROUP BY scrape_date, reason
"""

LATE_SNAPSHOT_ROWS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, scrape_date, day_counter FROM snapshots),
p AS (SELECT scrape_date, day_counter, min(seq) AS min_seq FROM r GROUP BY 1, 2),
l AS (SELECT a.scrape_date, a.day_counter,
             (SELECT min(b.min_seq) FROM p b
              WHERE (b.scrape_date, b.day_counter) > (a.scrape_date, a.day_counter)) AS later_min
      FROM p a)
SELECT r.scrape_date, r.day_counter, count(*) AS n_rows,
       count(*) FILTER (WHERE r.seq > l.later_min) AS n_late,
       min(r.seq) FILTER (WHERE r.seq > l.later_min) AS first_late_seq
FROM r JOIN l USING (scrape_date, day_counter)
GROUP BY r.scrape_date, r.day_counter
"""
