"""Ride-detail fetch attempts: outcomes, retries, rating lists and ride rows.

For every worklist trip the collector opens the trip page, calls the ride
API and pages through the driver's ratings.  Each try is one ``attempts``
row (HTTP statuses, exception name, raw ride body) and each ratings page a
``rating_pages`` row.  These jobs classify the attempts, say what must be
retried, and reduce the settled attempts to one wide row per ride.

Copies of a landed row share their key (``attempt_seq``, or ``attempt_seq``
and ``page_no``) and are identical.  Jobs that count project the columns
they need and take ``distinct`` rows (a hash aggregate on compact rows);
jobs that only pick the latest attempt per key need no de-duplication,
since a copy can never change which row is the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from ridesnap.functions.ids import num_id_before_dash
from ridesnap.functions.jsonbody import get_path, has_value, is_json_object, parse_json, with_object
from ridesnap.functions.times import file_date_of
from ridesnap.operators.dedup import latest_per_key
from ridesnap.operators.filters import REQUIRED_PARTS, filter_departing_on, filter_settled
from ridesnap.plans.snapshots import (
    DAILY_WORKLIST_SQL, LATEST_TRIP_VERSIONS_SQL, daily_worklist, latest_trip_versions,
)
from ridesnap.session import run_folder
from ridesnap.sources.files import scan_detail_dump
from ridesnap.sources.schemas import schema_of
from ridesnap.sources.tables import read_table, stored_run, table_path, write_run

SETTLED = ("ok", "deleted")


def attempt_status(session_ok: Column | str = "session_ok",
                   landing_status: Column | str = "landing_status",
                   ride_status: Column | str = "ride_status",
                   error: Column | str = "error") -> Column:
    """``ok``, ``deleted`` or ``failed`` from one attempt's HTTP outcomes.

    First match wins: a failed session, then a 403 or 502 landing page, are
    failures; a 404 from the ride API means the trip was deleted; a missing
    or 400+ ride status, or an exception, is a failure; anything else is ok.
    Other landing statuses (404 included) decide nothing by themselves.
    """
    c = {k: F.col(v) if isinstance(v, str) else v for k, v in dict(
        s=session_ok, l=landing_status, r=ride_status, e=error).items()}
    return (F.when(c["s"] == F.lit(False), "failed")
            .when(c["l"].isin(403, 502), "failed")
            .when(c["r"] == 404, "deleted")
            .when(c["r"].isNull() | (c["r"] >= 400) | c["e"].isNotNull(), "failed")
            .otherwise("ok"))


STATUS_INPUTS = ["session_ok", "landing_status", "ride_status", "error"]


def classify_attempts(attempts: DataFrame, columns: list[str] | None = None,
                      distinct: bool = True) -> DataFrame:
    """Attempts with their ``status``, restricted to ``columns`` (default all).

    With ``distinct`` the landed copies are dropped on the projected rows.
    """
    cols = list(columns or attempts.columns)
    rows = attempts.select(*dict.fromkeys(cols + STATUS_INPUTS))
    if distinct:
        rows = rows.distinct()
    return rows.withColumn("status", attempt_status()).select(*cols, "status")


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per attempt with its status."""
    return classify_attempts(attempts, ["attempt_seq", "scrape_date", "trip_id", "round"])


def settled_attempts(attempts: DataFrame) -> DataFrame:
    """Per trip and day, the last attempt that fetched the ride or found it deleted."""
    cols = ["scrape_date", "trip_id", "attempt_seq", "round", "web_scrape_time"]
    settled = filter_settled(classify_attempts(attempts, cols, distinct=False))
    return latest_per_key(settled, ["scrape_date", "trip_id"], ["attempt_seq"],
                          payload=["attempt_seq", "status", "round", "web_scrape_time"])


def detail_retry_worklist(attempts: DataFrame) -> DataFrame:
    """Trips whose latest attempt failed, with the round to try next.

    A trip whose latest attempt is ok or deleted is never retried.
    """
    cols = ["scrape_date", "trip_id", "attempt_seq", "round"]
    latest = latest_per_key(
        classify_attempts(attempts, cols), ["scrape_date", "trip_id"], ["attempt_seq"],
        payload=["attempt_seq", "status"],
        extra={"attempts": F.count(F.lit(1)), "next_round": F.max("round") + 1})
    return (latest.where(F.col("status") == "failed")
            .select("scrape_date", "trip_id", "attempts",
                    F.col("attempt_seq").alias("last_attempt_seq"),
                    F.col("next_round").cast("int")))


def detail_retry_progress(attempts: DataFrame) -> DataFrame:
    """Per day and round: trips tried, settled in that round, and still pending."""
    per_trip = (classify_attempts(attempts, ["scrape_date", "round", "trip_id"])
                .groupBy("scrape_date", "round", "trip_id")
                .agg(F.max(F.col("status").isin(*SETTLED)).alias("settled")))
    return (per_trip.groupBy("scrape_date", "round")
            .agg(F.count(F.lit(1)).alias("tried"), F.count_if("settled").alias("settled"))
            .withColumn("pending", F.col("tried") - F.col("settled")))


def detail_status_daily(attempts: DataFrame) -> DataFrame:
    """Trips per day by the status of their latest attempt."""
    cols = ["scrape_date", "trip_id", "attempt_seq", "round"]
    latest = latest_per_key(
        classify_attempts(attempts, cols), ["scrape_date", "trip_id"], ["attempt_seq"],
        payload=["status"], extra={"n": F.count(F.lit(1)), "max_round": F.max("round")})
    return (latest.groupBy("scrape_date", F.col("status").alias("final_status"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("n").alias("n_attempts"),
                 F.max("max_round").alias("max_round")))


# ------------------------------------------------------------------ ratings

RATING_TYPE = ("array<struct<sender_uuid: string, sender_display_name: string, "
               "sender_profil_picture: string, global_rating: double>>")


def parse_rating_pages(rating_pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Pages with ``counted`` (a 200 whose body has a ratings array), the typed
    ``ratings`` and the pager ``total``; bodies are parsed once and dropped.

    A page without ratings or pager (a driver nobody rated) or a failed
    page adds nothing and never erases the other pages.  With ``distinct``
    landed copies are dropped on the compact parsed rows.
    """
    pages = (with_object(rating_pages, "body")
             .withColumn("ratings", get_path(F.col("_v"), "$.ratings", RATING_TYPE))
             .withColumn("counted", F.coalesce((F.col("http_status") == 200)
                                               & F.col("ratings").isNotNull(), F.lit(False)))
             .withColumn("total", get_path(F.col("_v"), "$.pager.total", "int"))
             .select("attempt_seq", "trip_id", "page_no", "http_status", "counted", "ratings",
                     "total"))
    return pages.distinct() if distinct else pages


def rating_lists(rating_pages: DataFrame) -> DataFrame:
    """Each attempt's reviewers over its counted pages, in page order.

    Pages are grouped per attempt with ``collect_set`` of compact parsed
    pages, which also drops landed copies before the shuffle.
    """
    parsed = parse_rating_pages(rating_pages, distinct=False)
    page = F.struct("page_no", "counted",
                    F.transform("ratings", lambda r: r["sender_uuid"]).alias("ids"), "total")
    grouped = parsed.groupBy("attempt_seq").agg(
        F.any_value("trip_id").alias("trip_id"),
        F.array_sort(F.collect_set(page)).alias("_p"))
    counted = F.filter("_p", lambda p: p["counted"])
    reviewers = F.coalesce(F.flatten(F.transform(counted, lambda p: p["ids"])),
                           F.array().cast("array<string>"))
    return grouped.select(
        "attempt_seq", "trip_id", reviewers.alias("reviewer_ids"),
        F.size(reviewers).alias("n_ratings"),
        F.size(counted).cast("int").alias("pages_ok"),
        (F.size("_p") - F.size(counted)).cast("int").alias("pages_failed"),
        F.get(counted, 0)["total"].alias("reported_total"))


# -------------------------------------------------------------------- rides

# Columns of the ride table that come straight from the ride body: JSON path and type.
RIDE_FIELDS = {
    "comment": ("$.comment", "string"),
    "flags": ("$.flags", "array<string>"),
    "driver_id": ("$.driver.id", "string"),
    "driver_display_name": ("$.driver.display_name", "string"),
    "driver_gender": ("$.driver.gender", "string"),
    "driver_thumbnail": ("$.driver.thumbnail", "string"),
    "vehicle_make": ("$.vehicle.make", "string"),
    "vehicle_model": ("$.vehicle.model", "string"),
    "seats_total": ("$.seats.total", "int"),
    "seats_remaining": ("$.seats.remaining", "int"),
    "passengers": ("$.passengers", "array<struct<id: string>>"),
}
# The whole body, for tables that keep more than these fields.
WHOLE_BODY = {"body": ("$", "variant")}


def chosen_attempts(attempts: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Per trip, the settled attempt with the highest ``attempt_seq``, with the
    reason it yields no ride row (NULL when it does) and the named ``RIDE_FIELDS``
    (or ``body``, the parsed body itself)."""
    kept = ["trip_id", "scrape_date", "attempt_seq", "web_scrape_time"]
    settled = filter_settled(classify_attempts(attempts, [*kept, "ride_body"], distinct=False))
    return latest_per_key(_read_bodies(settled, kept, fields), ["trip_id"], ["attempt_seq"])


def _read_bodies(settled: DataFrame, kept: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The ``kept`` columns, ``reason`` and ``fields`` of settled attempts.

    Each body is parsed once, before the latest attempt of a trip is chosen,
    so bodies are never shuffled.
    """
    v = F.col("_v")
    reason = F.when(F.col("status") == "deleted", "deleted").when(v.isNull(), "unreadable")
    for part, label in zip(REQUIRED_PARTS, ("no_id", "no_driver", "no_vehicle", "no_seats")):
        reason = reason.when(~has_value(v, f"$.{part}"), label)
    return with_object(settled, "ride_body").select(
        *kept, reason.alias("reason"),
        *[get_path(v, *(RIDE_FIELDS | WHOLE_BODY)[name]).alias(name) for name in fields])


def rejected_rides(attempts: DataFrame) -> DataFrame:
    """Settled trips that give no ride row, with the first reason that applies."""
    return without_ride(chosen_attempts(attempts))


def without_ride(chosen: DataFrame) -> DataFrame:
    """The chosen attempts that give no ride row."""
    return chosen.where(F.col("reason").isNotNull()).select("trip_id", "attempt_seq", "reason")


def ride_details(attempts: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """One wide row per successfully fetched ride.

    Driver, vehicle, seats and passenger ids come from the ride body of the
    chosen attempt; reviewer ids from that attempt's rating pages.
    """
    return with_ratings(chosen_attempts(attempts, list(RIDE_FIELDS)), rating_pages)


def with_ratings(chosen: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """The ride rows of the chosen attempts, which hold all ``RIDE_FIELDS``, with their reviewers."""
    none = F.array().cast("array<string>")
    rides = chosen.where(F.col("reason").isNull())
    lists = rating_lists(rating_pages).select("attempt_seq", "reviewer_ids", "n_ratings")
    return (rides.join(lists, "attempt_seq", "left")
            .select("trip_id", "scrape_date", "attempt_seq", "web_scrape_time",
                    *[name for name in RIDE_FIELDS if name != "passengers"],
                    F.coalesce(F.transform("passengers", lambda p: p["id"]), none).alias("passenger_ids"),
                    F.coalesce("reviewer_ids", none).alias("reviewer_ids"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings")))


def write_rides(rides: DataFrame, path: str, run_id: str) -> None:
    """Store one run's ride table by ``scrape_date``; see :func:`ridesnap.sources.tables.write_run`."""
    write_run(rides, path, run_id, by=["scrape_date"])


def write_rejected(rejected: DataFrame, path: str, run_id: str) -> None:
    """Store one run's rejected rides in a quarantine table."""
    write_run(rejected, path, run_id)


# -------------------------------------------------------------- detail dump

DUMP_SCHEMA = ("attempt_seq BIGINT, scrape_date DATE, trip_id STRING, round INT, "
               "status STRING, ride_body STRING, web_scrape_time BIGINT")


def write_detail_dump(attempts: DataFrame, path: str) -> None:
    """Append every attempt, failures included, as JSON Lines.

    One object per line keeps the dump splittable, unlike one large array.
    """
    rows = attempt_outcomes_full(attempts)
    rows.write.mode("append").json(path)


def attempt_outcomes_full(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with status, in the detail-dump columns."""
    cols = ["attempt_seq", "scrape_date", "trip_id", "round", "ride_body", "web_scrape_time"]
    return classify_attempts(attempts, cols).select(
        "attempt_seq", "scrape_date", "trip_id", "round", "status", "ride_body",
        "web_scrape_time")


def read_detail_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines detail dump with its declared schema."""
    return spark.read.schema(DUMP_SCHEMA).json(path)


def write_parsed(attempts: DataFrame, rating_pages: DataFrame, path: str) -> None:
    """Store both tables with their bodies parsed, as VARIANT columns.

    The tables keep their columns, so the jobs of this module run on them as
    they do on landed ones, but read the fields they need by path and never
    parse JSON text again.  Bodies that are no JSON object become NULL.
    """
    (with_object(attempts, "ride_body").withColumn("ride_body", F.col("_v")).drop("_v")
     .write.partitionBy("scrape_date").parquet(table_path(path, "attempts")))
    (with_object(rating_pages, "body").withColumn("body", F.col("_v")).drop("_v")
     .write.parquet(table_path(path, "rating_pages")))


def read_parsed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The attempts and rating pages stored by :func:`write_parsed`.

    Spark counts a parsed body as nearly all of a row, and so estimates the
    fields read from it at a small part of their real size.  By that estimate
    tables too large for the driver would be broadcast, so joins of these
    tables are asked to merge.
    """
    def parsed(table: str, body: str) -> DataFrame:
        fields = [StructField(f.name, VariantType() if f.name == body else f.dataType) for f in schema_of(table).fields]
        return spark.read.schema(StructType(fields)).parquet(table_path(path, table)).hint("merge")
    return parsed("attempts", "ride_body"), parsed("rating_pages", "body")


def write_day_dumps(attempts: DataFrame, rating_pages: DataFrame, path: str) -> None:
    """Write every attempt, failures included, to its day's dump file.

    A dump is one JSON array in attempt order of ``{trip_id: {ride, rating,
    status, web_scrape_time}}``, in a folder named after the day; ``status`` is
    true, false or "Deleted".  The format asks for one file per day, so one
    task writes each day, streaming its sorted attempts.
    """
    pages = (rating_pages.where(F.col("http_status") == 200).groupBy("attempt_seq")
             .agg(F.array_sort(F.collect_set(F.struct("page_no", "body"))).alias("pages")))
    status = F.when(F.col("status") == "ok", "true").when(F.col("status") == "deleted", '"Deleted"')
    entry = F.struct(F.col("ride_body").alias("ride"),
                     F.coalesce(F.col("pages.body"), F.array().cast("array<string>")).alias("rating"),
                     F.parse_json(status.otherwise("false")).alias("status"), "web_scrape_time")
    day = Window.partitionBy("scrape_date").orderBy("attempt_seq")
    (attempt_outcomes_full(attempts).join(pages, "attempt_seq", "left")
     .select("scrape_date", "attempt_seq", F.to_json(F.create_map("trip_id", entry)).alias("entry"))
     .select("scrape_date", F.concat(
         F.when(F.lag("attempt_seq").over(day).isNull(), "[").otherwise(","), "entry",
         F.when(F.lead("attempt_seq").over(day).isNull(), "]").otherwise("")).alias("value"))
     .write.partitionBy("scrape_date").text(path))


def rides_from_dump(dump: DataFrame) -> DataFrame:
    """The ride table of each dump file, from rows of :func:`ridesnap.sources.files.scan_detail_dump`.

    One row per file date and trip with a usable ride, as in :func:`ride_details`.
    """
    return settled_in_dump(dump).where(F.col("reason").isNull()).drop("reason")


def settled_in_dump(dump: DataFrame) -> DataFrame:
    """Every trip that a dump file settles, with its ride fields or the ``reason`` it has no usable ride."""
    def reviewers(page: Column) -> Column:
        parsed = parse_json(page)
        ratings = F.when(is_json_object(page, parsed), get_path(parsed, "$.ratings", RATING_TYPE))
        return F.coalesce(F.transform(ratings, lambda r: r["sender_uuid"]), F.array().cast("array<string>"))

    order = ["block", "line", "attempt_seq"]
    kept = ["file_date", "trip_id", *order, "web_scrape_time", "reviewer_ids"]
    settled = filter_settled(dump.withColumnRenamed("ride", "ride_body")
                             # The day stands in the dump's own folder name; folders above may hold other dates.
                             .withColumn("file_date", file_date_of(F.regexp_extract("file", "[^/]*/[^/]*$", 0)))
                             .withColumn("reviewer_ids", F.flatten(F.transform("rating", reviewers))))
    rides = latest_per_key(_read_bodies(settled, kept, list(RIDE_FIELDS)), ["file_date", "trip_id"], order)
    passengers = F.transform("passengers", lambda p: p["id"])
    return rides.select("file_date", "trip_id", "web_scrape_time",
                        *[name for name in RIDE_FIELDS if name != "passengers"],
                        F.coalesce(passengers, F.array().cast("array<string>")).alias("passenger_ids"),
                        "reviewer_ids", F.size("reviewer_ids").alias("n_ratings"), "reason")


# ----------------------------------------------------------------- coverage

def detail_coverage(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per day: worklist trips tried, fetched, deleted or still failing.

    An attempt matches a worklist row on the day and on the digits before
    the first ``-`` of its trip id.  The status of a row is that of its
    matching attempt with the highest ``attempt_seq``.
    """
    worklist = daily_worklist(snapshots).select("scrape_date", "num_id", F.lit(True).alias("listed"))
    # A trip id belongs to one trip number, so its distinct counts add up over the numbers.
    tried = (classify_attempts(attempts, ["scrape_date", "trip_id", "attempt_seq"], distinct=False)
             .withColumn("num_id", num_id_before_dash("trip_id"))
             .groupBy("scrape_date", "num_id")
             .agg(F.max_by("status", "attempt_seq").alias("status"),
                  F.count_distinct("trip_id").alias("trips")))
    listed = F.col("listed").isNotNull()

    def with_status(status: str) -> Column:
        return F.count_if(listed & (F.col("status") == status)).alias(status)

    return (worklist.join(tried, ["scrape_date", "num_id"], "full").groupBy("scrape_date")
            .agg(F.count("listed").alias("worklist"),
                 F.count_if(listed & F.col("status").isNotNull()).alias("attempted"),
                 with_status("ok"), with_status("deleted"), with_status("failed"),
                 F.coalesce(F.sum(F.when(~listed, F.col("trips"))), F.lit(0)).alias("unmatched_trips"))
            .where(F.col("worklist") > 0))


def driver_rating_summary(attempts: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """Each driver's ratings from their latest ok attempt that has rating pages."""
    per_attempt = attempt_ratings(rating_pages)
    fetched = classify_attempts(attempts, ["attempt_seq", "ride_body"], distinct=False).where(F.col("status") == "ok")
    drivers = (with_object(fetched, "ride_body")
               .select("attempt_seq", get_path(F.col("_v"), "$.driver.id", "string").alias("driver_id"))
               .where(F.col("driver_id").isNotNull()))
    joined = drivers.join(per_attempt, "attempt_seq")
    latest = latest_per_key(joined, ["driver_id"], ["attempt_seq"],
                            payload=["attempt_seq", "n_ratings", "avg_rating", "five_star",
                                     "reported_total"])
    return latest.select("driver_id", "attempt_seq", "n_ratings", "avg_rating", "five_star",
                         "reported_total")


def attempt_ratings(rating_pages: DataFrame) -> DataFrame:
    """Per attempt with counted rating pages: number, mean and five-star count of its ratings."""
    rated = F.filter("ratings", lambda r: r["global_rating"].isNotNull())
    # Pages are reduced to numbers before copies are dropped, so no rating is shuffled.
    pages = parse_rating_pages(rating_pages, distinct=False).where("counted").select(
        "attempt_seq", "page_no", "total", F.size("ratings").alias("n"), F.size(rated).alias("n_rated"),
        F.aggregate(rated, F.lit(0.0), lambda acc, r: acc + r["global_rating"]).alias("sum"),
        F.size(F.filter(rated, lambda r: r["global_rating"] == 5)).alias("five")).distinct()
    summed = pages.groupBy("attempt_seq").agg(
        F.sum("n").cast("int").alias("n_ratings"), F.sum("sum").alias("_sum"),
        F.sum("n_rated").alias("_n"), F.sum("five").cast("int").alias("five_star"),
        F.min_by("total", "page_no").alias("reported_total"))
    return summed.withColumn("avg_rating", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))).drop("_sum", "_n")


# -------------------------------------------------------------- study table

def trip_study_table(snapshots: DataFrame, attempts: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """Every trip departing on its poll day, with what its detail fetches found.

    ``detail`` is ok or deleted by the trip's last settled attempt of that day,
    ``failed`` if none settled and ``untried`` without attempts.  Driver,
    seats, passengers and ratings are NULL unless the ride was fetched whole.
    """
    listed = filter_departing_on(latest_trip_versions(snapshots)).select(
        "scrape_date", "num_id", "origin_dept", "dest_dept", "iter_found", "price")
    kept = ["scrape_date", "trip_id", "attempt_seq", "status"]
    fields = ["driver_id", "driver_gender", "vehicle_make", "seats_total", "seats_remaining"]
    tried = classify_attempts(attempts, ["scrape_date", "trip_id", "attempt_seq", "ride_body"], distinct=False)
    known = F.size(F.filter("passengers", lambda p: p.isNotNull()))
    read = (_read_bodies(tried, kept, [*fields, "passengers"])
            .withColumn("num_id", num_id_before_dash("trip_id")).where(F.col("num_id").isNotNull())
            .withColumn("settled", F.col("status").isin(*SETTLED))
            .withColumn("n_passengers", F.coalesce(known, F.lit(0))))
    last = latest_per_key(read, ["scrape_date", "num_id"], ["settled", "attempt_seq"],
                          payload=["attempt_seq", "status", "reason", *fields, "n_passengers"])
    ratings = attempt_ratings(rating_pages).select("attempt_seq", "n_ratings", "avg_rating")
    usable = (F.col("status") == "ok") & F.col("reason").isNull()
    # Ratings are joined to the attempts before the listed trips are: trips never tried
    # have no attempt_seq, so a join on it would bring them all into one task.
    return (listed.join(last.join(ratings, "attempt_seq", "left"), ["scrape_date", "num_id"], "left")
            .withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)))
            .select(*listed.columns, F.coalesce("status", F.lit("untried")).alias("detail"),
                    *[F.when(usable, F.col(c)).alias(c) for c in
                      [*fields, "n_passengers", "n_ratings", "avg_rating"]]))


# ---------------------------------------------------------------- entry points

def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempts")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_pages")


def run_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`attempt_outcomes`."""
    return attempt_outcomes(_attempts(spark, data_dir))


def run_settled_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`settled_attempts`."""
    return settled_attempts(_attempts(spark, data_dir))


def run_detail_retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`detail_retry_worklist`."""
    return detail_retry_worklist(_attempts(spark, data_dir))


def run_detail_retry_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`detail_retry_progress`."""
    return detail_retry_progress(_attempts(spark, data_dir))


def run_detail_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`detail_status_daily`."""
    return detail_status_daily(_attempts(spark, data_dir))


def run_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`rating_lists`."""
    return rating_lists(_pages(spark, data_dir))


def run_ride_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ride table, and the settled trips without a ride row beside it; return the ride table."""
    path = run_folder(spark, "ride_details")
    chosen = chosen_attempts(_attempts(spark, data_dir), list(RIDE_FIELDS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_rejected(without_ride(chosen), f"{path}/rejected", "first")
        return stored_run(with_ratings(chosen, _pages(spark, data_dir)), f"{path}/rides")
    finally:
        chosen.unpersist()


def run_ride_details_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed attempts and rating pages parsed, and build the ride table from that store."""
    path = run_folder(spark, "parsed_details")
    write_parsed(_attempts(spark, data_dir), _pages(spark, data_dir), path)
    return ride_details(*read_parsed(spark, path))


def run_rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the settled trips without a ride row in a quarantine table and read it back."""
    return stored_run(rejected_rides(_attempts(spark, data_dir)), run_folder(spark, "rejected_rides"), by=[])


def run_detail_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's attempts to a fresh dump folder and read it back."""
    path = run_folder(spark, "detail_dump")
    write_detail_dump(_attempts(spark, data_dir), path)
    return read_detail_dump(spark, path)


def run_trip_study_table(spark: SparkSession, data_dir: str, path: str | None = None,
                         run_id: str = "first") -> DataFrame:
    """Add a run of the study table to the store at ``path`` (by default a new one) and read it back."""
    path = path or run_folder(spark, "trip_study_table")
    table = trip_study_table(read_table(spark, data_dir, "snapshots"), _attempts(spark, data_dir),
                             _pages(spark, data_dir))
    return stored_run(table, path, run_id)


def run_rides_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the landed attempts by day, build the rides from the dumps alone, store and return them."""
    path = run_folder(spark, "rides_from_dump")
    write_day_dumps(_attempts(spark, data_dir), _pages(spark, data_dir), f"{path}/dumps")
    return stored_run(rides_from_dump(scan_detail_dump(spark, f"{path}/dumps")), f"{path}/rides", by=["file_date"])


def run_detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`detail_coverage`."""
    return detail_coverage(read_table(spark, data_dir, "snapshots"), _attempts(spark, data_dir))


def run_driver_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`driver_rating_summary`."""
    return driver_rating_summary(_attempts(spark, data_dir), _pages(spark, data_dir))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables that state what the jobs return.

CLASSIFIED_ATTEMPTS_SQL = r"""
SELECT DISTINCT ON (attempt_seq) *,
       CASE WHEN session_ok = false THEN 'failed'
            WHEN landing_status IN (403, 502) THEN 'failed'
            WHEN ride_status = 404 THEN 'deleted'
            WHEN ride_status IS NULL OR ride_status >= 400 OR error IS NOT NULL THEN 'failed'
            ELSE 'ok' END AS status
FROM attempts
"""

ATTEMPT_OUTCOMES_SQL = (
    "SELECT attempt_seq, scrape_date, trip_id, round, status FROM ("
    + CLASSIFIED_ATTEMPTS_SQL + ")")

SETTLED_ATTEMPTS_SQL = r"""
SELECT scrape_date, trip_id, attempt_seq, status, round, web_scrape_time FROM (
  SELECT *, row_number() OVER (PARTITION BY scrape_date, trip_id ORDER BY attempt_seq DESC) AS rn
  FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") WHERE status IN ('ok', 'deleted'))
WHERE rn = 1
"""

DETAIL_RETRY_WORKLIST_SQL = r"""
SELECT scrape_date, trip_id, count(*) AS attempts,
       max(attempt_seq) AS last_attempt_seq, CAST(max(round) + 1 AS INT) AS next_round
FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""")
GROUP BY scrape_date, trip_id
HAVING arg_max(status, attempt_seq) = 'failed'
"""

DETAIL_RETRY_PROGRESS_SQL = r"""
SELECT scrape_date, round, count(DISTINCT trip_id) AS tried,
       count(DISTINCT trip_id) FILTER (WHERE status IN ('ok', 'deleted')) AS settled,
       count(DISTINCT trip_id) - count(DISTINCT trip_id) FILTER (WHERE status IN ('ok', 'deleted'))
         AS pending
FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") GROUP BY scrape_date, round
"""

DETAIL_STATUS_DAILY_SQL = r"""
SELECT scrape_date, final_status, count(*) AS n_trips, sum(n) AS n_attempts,
       max(max_round) AS max_round
FROM (SELECT scrape_date, trip_id, arg_max(status, attempt_seq) AS final_status,
             count(*) AS n, max(round) AS max_round
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") GROUP BY 1, 2)
GROUP BY scrape_date, final_status
"""

COUNTED_RATING_PAGES_SQL = r"""
SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body)
              THEN json_type(body) = 'OBJECT' AND json_type(body, '$.ratings') = 'ARRAY'
              ELSE false END, false) AS counted
FROM (SELECT DISTINCT ON (attempt_seq, page_no) * FROM rating_pages)
"""

RATING_LISTS_SQL = r"""
WITH p AS (SELECT *,
             CASE WHEN counted THEN list_transform(
               from_json(json_extract(body, '$.ratings'), '[{"sender_uuid":"VARCHAR"}]'),
               lambda r: r.sender_uuid) END AS ids,
             CASE WHEN counted THEN CAST(json_extract(body, '$.pager.total') AS INT) END AS total
           FROM (""" + COUNTED_RATING_PAGES_SQL + r"""))
SELECT attempt_seq, any_value(trip_id) AS trip_id,
       coalesce(flatten(list(ids ORDER BY page_no) FILTER (WHERE counted)), [])
         AS reviewer_ids,
       CAST(len(coalesce(flatten(list(ids ORDER BY page_no) FILTER (WHERE counted)), []))
            AS INT) AS n_ratings,
       CAST(count(*) FILTER (WHERE counted) AS INT) AS pages_ok,
       CAST(count(*) FILTER (WHERE NOT counted) AS INT) AS pages_failed,
       arg_min_null(total, page_no) FILTER (WHERE counted) AS reported_total
FROM p GROUP BY attempt_seq
"""

CHOSEN_ATTEMPTS_SQL = r"""
SELECT *,
  CASE WHEN status = 'deleted' THEN 'deleted'
       WHEN NOT coalesce(json_valid(ride_body), false) OR json_type(ride_body) <> 'OBJECT'
         THEN 'unreadable'
       WHEN coalesce(json_type(ride_body, '$.multimodal_id'), 'NULL') = 'NULL' THEN 'no_id'
       WHEN coalesce(json_type(ride_body, '$.driver'), 'NULL') = 'NULL' THEN 'no_driver'
       WHEN coalesce(json_type(ride_body, '$.vehicle'), 'NULL') = 'NULL' THEN 'no_vehicle'
       WHEN coalesce(json_type(ride_body, '$.seats'), 'NULL') = 'NULL' THEN 'no_seats'
  END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY attempt_seq DESC) AS rn
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") WHERE status IN ('ok', 'deleted'))
WHERE rn = 1
"""

REJECTED_RIDES_SQL = (
    "SELECT trip_id, attempt_seq, reason FROM (" + CHOSEN_ATTEMPTS_SQL
    + ") WHERE reason IS NOT NULL")

RIDE_DETAILS_SQL = r"""
WITH r AS (SELECT * FROM (""" + CHOSEN_ATTEMPTS_SQL + r""") WHERE reason IS NULL),
l AS (""" + RATING_LISTS_SQL + r""")
SELECT r.trip_id, r.scrape_date, r.attempt_seq, r.web_scrape_time,
       json_extract_string(ride_body, '$.comment') AS comment,
       from_json(json_extract(ride_body, '$.flags'), '["VARCHAR"]') AS flags,
       json_extract_string(ride_body, '$.driver.id') AS driver_id,
       json_extract_string(ride_body, '$.driver.display_name') AS driver_display_name,
       json_extract_string(ride_body, '$.driver.gender') AS driver_gender,
       json_extract_string(ride_body, '$.driver.thumbnail') AS driver_thumbnail,
       json_extract_string(ride_body, '$.vehicle.make') AS vehicle_make,
       json_extract_string(ride_body, '$.vehicle.model') AS vehicle_model,
       CAST(json_extract(ride_body, '$.seats.total') AS INT) AS seats_total,
       CAST(json_extract(ride_body, '$.seats.remaining') AS INT) AS seats_remaining,
       coalesce(list_transform(from_json(json_extract(ride_body, '$.passengers'),
                                         '[{"id":"VARCHAR"}]'), lambda p: p.id), []) AS passenger_ids,
       coalesce(l.reviewer_ids, []) AS reviewer_ids, coalesce(l.n_ratings, 0) AS n_ratings
FROM r LEFT JOIN l USING (attempt_seq)
"""

DETAIL_DUMP_SQL = (
    "SELECT attempt_seq, scrape_date, trip_id, round, status, ride_body, web_scrape_time FROM ("
    + CLASSIFIED_ATTEMPTS_SQL + ")")

DETAIL_COVERAGE_SQL = r"""
WITH w AS (SELECT scrape_date, num_id FROM (""" + r"""
  SELECT scrape_date, num_id, start_date_time, row_number() OVER (
           PARTITION BY scrape_date, num_id ORDER BY day_counter DESC, seq DESC) AS rn
  FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL)
  WHERE rn = 1 AND CAST(TRY_CAST(regexp_replace(start_date_time,
        '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
        AS TIMESTAMP) AS DATE) = scrape_date),
a AS (SELECT *, TRY_CAST(nullif(regexp_extract(trip_id, '^[^-]*?([0-9]+)-', 1), '') AS BIGINT)
                  AS num_key
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""")),
m AS (SELECT scrape_date, num_key, arg_max(status, attempt_seq) AS status
      FROM a WHERE num_key IS NOT NULL GROUP BY 1, 2),
c AS (SELECT w.scrape_date, count(*) AS worklist, count(m.status) AS attempted,
             count(*) FILTER (WHERE m.status = 'ok') AS ok,
             count(*) FILTER (WHERE m.status = 'deleted') AS deleted,
             count(*) FILTER (WHERE m.status = 'failed') AS failed
      FROM w LEFT JOIN m ON w.scrape_date = m.scrape_date AND w.num_id = m.num_key
      GROUP BY w.scrape_date),
u AS (SELECT scrape_date, count(DISTINCT trip_id) AS unmatched_trips FROM a
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.scrape_date = a.scrape_date
                                          AND w.num_id = a.num_key)
      GROUP BY scrape_date)
SELECT c.*, coalesce(u.unmatched_trips, 0) AS unmatched_trips
FROM c LEFT JOIN u USING (scrape_date)
"""

TRIP_STUDY_TABLE_SQL = r"""
WITH w AS (SELECT scrape_date, num_id, v.origin_dept, v.dest_dept, w.iter_found, w.price
           FROM (""" + DAILY_WORKLIST_SQL + r""") w
           JOIN (""" + LATEST_TRIP_VERSIONS_SQL + r""") v USING (scrape_date, num_id)),
a AS (SELECT *, TRY_CAST(nullif(regexp_extract(trip_id, '^[^-]*?([0-9]+)-', 1), '') AS BIGINT) AS num_id
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""")),
last AS (SELECT * FROM a QUALIFY row_number() OVER (
           PARTITION BY scrape_date, num_id ORDER BY status = 'failed', attempt_seq DESC) = 1),
read AS (SELECT *, CASE WHEN status = 'ok' AND json_valid(ride_body) THEN ride_body END AS body FROM last),
good AS (SELECT * FROM read WHERE json_type(body) = 'OBJECT'
           AND list_bool_and([coalesce(json_type(body, p), 'NULL') <> 'NULL'
                              FOR p IN ['$.multimodal_id', '$.driver', '$.vehicle', '$.seats']])),
stars AS (SELECT attempt_seq, avg(r.global_rating) AS avg_rating FROM (
            SELECT attempt_seq, unnest(from_json(json_extract(body, '$.ratings'),
                                                 '[{"global_rating":"DOUBLE"}]')) AS r
            FROM (""" + COUNTED_RATING_PAGES_SQL + r""") WHERE counted) GROUP BY ALL)
SELECT w.*, coalesce(last.status, 'untried') AS detail,
       json_extract_string(good.body, '$.driver.id') AS driver_id,
       json_extract_string(good.body, '$.driver.gender') AS driver_gender,
       json_extract_string(good.body, '$.vehicle.make') AS vehicle_make,
       CAST(json_extract(good.body, '$.seats.total') AS INT) AS seats_total,
       CAST(json_extract(good.body, '$.seats.remaining') AS INT) AS seats_remaining,
       CASE WHEN good.body IS NOT NULL THEN coalesce(len(list_filter(
         CAST(json_extract(good.body, '$.passengers') AS JSON[]), lambda p: json_type(p) <> 'NULL')), 0)
         END AS n_passengers,
       CASE WHEN good.body IS NOT NULL THEN coalesce(l.n_ratings, 0) END AS n_ratings, stars.avg_rating
FROM w LEFT JOIN last USING (scrape_date, num_id) LEFT JOIN good USING (scrape_date, num_id)
LEFT JOIN (""" + RATING_LISTS_SQL + r""") l ON l.attempt_seq = good.attempt_seq
LEFT JOIN stars ON stars.attempt_seq = good.attempt_seq
"""

DRIVER_RATING_SUMMARY_SQL = r"""
WITH p AS (SELECT attempt_seq, page_no,
             from_json(json_extract(body, '$.ratings'), '[{"global_rating":"DOUBLE"}]') AS rs,
             CAST(json_extract(body, '$.pager.total') AS INT) AS total
           FROM (""" + COUNTED_RATING_PAGES_SQL + r""") WHERE counted),
s AS (SELECT p.attempt_seq, CAST(count(r.x) AS INT) AS n_ratings,
             avg(r.x.global_rating) AS avg_rating,
             CAST(count(*) FILTER (WHERE r.x.global_rating = 5) AS INT) AS five_star
      FROM p, LATERAL (SELECT unnest(p.rs) AS x) r GROUP BY p.attempt_seq),
t AS (SELECT attempt_seq, arg_min_null(total, page_no) AS reported_total FROM p GROUP BY 1),
d AS (SELECT attempt_seq, json_extract_string(ride_body, '$.driver.id') AS driver_id
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""")
      WHERE status = 'ok' AND coalesce(json_valid(ride_body), false)
        AND json_type(ride_body) = 'OBJECT')
SELECT driver_id, attempt_seq, coalesce(n_ratings, 0) AS n_ratings, avg_rating,
       coalesce(five_star, 0) AS five_star, reported_total
FROM (SELECT d.*, s.n_ratings, s.avg_rating, s.five_star, t.reported_total,
             row_number() OVER (PARTITION BY driver_id ORDER BY d.attempt_seq DESC) AS rn
      FROM d JOIN t USING (attempt_seq) LEFT JOIN s USING (attempt_seq)
      WHERE driver_id IS NOT NULL)
WHERE rn = 1
"""
