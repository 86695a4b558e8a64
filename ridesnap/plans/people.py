"""Parsed ride files: current rides and the driver, passenger and reviewer tables.

Each parsed ride file holds one row per ride with the driver, the
passengers in booking order and the driver's ratings.  The file path
carries its date; a trip can be parsed again later with more passengers.
Positions inside the passenger and rating arrays are kept (``posexplode``)
because booking order matters.  All "one row per key" choices use
``max_by``/``min_by`` aggregations so busy users that recur everywhere are
pre-aggregated in every map task.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.functions.ids import num_id_before_dash
from ridesnap.functions.times import file_date_of, local_date
from ridesnap.operators.dedup import first_per_key, latest_per_key
from ridesnap.operators.sequence import previous_in_key
from ridesnap.plans.snapshots import trip_rows
from ridesnap.session import run_folder
from ridesnap.sources.schemas import column_names
from ridesnap.sources.tables import read_table
from ridesnap.streaming.keyed_table import append_batch, newest_batch, read_keyed_table


PROCESS_SECRET = secrets.token_hex(32)


def with_file_date(rides: DataFrame) -> DataFrame:
    """Rides tagged with ``file_date`` and the numeric trip number ``num_id``."""
    return (rides.withColumn("file_date", file_date_of("source_file"))
            .withColumn("num_id", num_id_before_dash("trip_id")))


def rides_with_file_date(rides: DataFrame) -> DataFrame:
    return with_file_date(rides).select("source_file", "row_no", "trip_id", "file_date",
                                        "num_id", "driver_id", "web_scrape_time")


def _non_null_count(arr: Column | str) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.size(F.filter(a, lambda x: x.isNotNull())), F.lit(0))


def current_rides(rides: DataFrame) -> DataFrame:
    """One row per trip: the newest parse (highest ``web_scrape_time``, then
    latest ``file_date``, then largest ``source_file``, ``row_no``)."""
    tagged = with_file_date(rides)
    payload = [c for c in tagged.columns if c != "trip_id"]
    return latest_per_key(tagged, ["trip_id"],
                          ["web_scrape_time", "file_date", "source_file", "row_no"],
                          payload=payload)


def rides_upsert(rides: DataFrame) -> DataFrame:
    """The current ride table keyed by ``trip_id``."""
    cur = current_rides(rides)
    return cur.select("trip_id", "source_file", "row_no", "file_date", "web_scrape_time",
                      "driver_id", _non_null_count("passengers").alias("n_passengers"))


def merge_rides(spark: SparkSession, table_dir: str, new_rides: DataFrame) -> DataFrame:
    """Merge parsed rides into the keyed table in ``table_dir`` and return that table.

    A merge appends the newest parse per trip of the new rows only; readers
    pick the newest over all merges (see :mod:`ridesnap.streaming.keyed_table`,
    whose ``compact_table`` keeps reads short).  Merging rows again, or after a
    merge that died half-way, changes nothing.
    """
    rows = new_rides.select(*column_names("rides"))
    newest = newest_batch(spark, table_dir)
    append_batch(newest_parse(rows), table_dir, 0 if newest is None else newest + 1)
    return read_keyed_table(spark, table_dir, newest_parse, rows.schema)


def newest_parse(rides: DataFrame) -> DataFrame:
    """The newest parse of every trip, in the columns of ``rides``."""
    return current_rides(rides).select(*rides.columns)


def ride_occupancy(rides: DataFrame) -> DataFrame:
    """Booked passengers against seats, from the current parse of each ride."""
    cur = current_rides(rides)
    n = _non_null_count("passengers")
    return cur.select("trip_id", "seats_total", n.alias("n_passengers"),
                      F.when(F.col("seats_total") != 0, n / F.col("seats_total"))
                      .alias("occupancy"),
                      "vehicle_make")


def driver_profiles(rides: DataFrame) -> DataFrame:
    """First ride of each driver and thumbnail per file date."""
    tagged = with_file_date(rides)
    first = first_per_key(tagged, ["file_date", "driver_id", "driver_thumbnail"],
                          ["source_file", "row_no"],
                          payload=["source_file", "row_no", "trip_id", "num_id",
                                   "driver_display_name", "driver_gender"])
    return first


def passenger_manifest(rides: DataFrame) -> DataFrame:
    """Every passenger of every ride in booking order, without de-duplication."""
    tagged = with_file_date(rides)
    exploded = tagged.select("source_file", "row_no", "file_date", "trip_id", "num_id",
                             F.posexplode("passengers").alias("pos", "p"))
    return (exploded.where(F.col("p").isNotNull())
            .select("source_file", "row_no", F.col("pos").cast("int"), "file_date", "trip_id",
                    "num_id", F.col("p.id").alias("user_id"),
                    F.col("p.display_name").alias("display_name"),
                    F.col("p.gender").alias("gender"), F.col("p.thumbnail").alias("thumbnail")))


def rating_senders(rides: DataFrame) -> DataFrame:
    """Every non-null rating element with a sender, with its position."""
    tagged = with_file_date(rides)
    exploded = tagged.select("source_file", "row_no", "file_date", "driver_id", "trip_id",
                             F.posexplode("ratings").alias("pos", "r"))
    return (exploded.where(F.col("r").isNotNull() & F.col("r.sender_uuid").isNotNull())
            .select("source_file", "row_no", F.col("pos").cast("int"), "file_date",
                    "driver_id", "trip_id",
                    F.col("r.sender_uuid").alias("user_id"),
                    F.col("r.sender_display_name").alias("display_name"),
                    F.col("r.sender_profil_picture").alias("thumbnail")))


def reviewer_profiles(rides: DataFrame) -> DataFrame:
    """The last seen name and picture of each rating sender per file date."""
    return latest_per_key(rating_senders(rides), ["file_date", "user_id"],
                          ["source_file", "row_no", "pos"],
                          payload=["display_name", "thumbnail", "source_file", "row_no", "pos"])


def passenger_additions(rides: DataFrame) -> DataFrame:
    """Passengers present in a parse of a ride but not in its previous parse.

    Parses of a trip are ordered by ``web_scrape_time``, ``source_file``,
    ``row_no``.  The previous parse's passenger ids come from
    :func:`ridesnap.operators.sequence.previous_in_key`, which splits a trip
    with very many parses over several tasks.
    """
    ids = F.transform(F.filter("passengers", lambda p: p.isNotNull()), lambda p: p["id"])
    parses = rides.select("trip_id", "web_scrape_time", "source_file", "row_no",
                          F.coalesce(F.transform("passengers", lambda p: p["id"]),
                                     F.array().cast("array<string>")).alias("all_ids"),
                          F.coalesce(ids, F.array().cast("array<string>")).alias("ids"),
                          _non_null_count("passengers").alias("new_count"))
    parses = previous_in_key(parses, ["trip_id"], ["web_scrape_time", "source_file", "row_no"],
                             ["ids", "new_count"]).where(F.col("prev_ids").isNotNull())
    added = F.array_except(F.filter("ids", lambda x: x.isNotNull()), F.col("prev_ids"))
    out = parses.select("trip_id", F.col("web_scrape_time").alias("parse_time"), "all_ids",
                        F.col("prev_new_count").alias("prev_count"), "new_count",
                        F.explode(added).alias("user_id"))
    return out.select("trip_id", "parse_time", "user_id",
                      (F.array_position("all_ids", F.col("user_id")) - 1).cast("int").alias("pos"),
                      F.col("prev_count").cast("int"), F.col("new_count").cast("int"))


def driver_activity(rides: DataFrame) -> DataFrame:
    """Per driver: rides, date range, and distinct pictures and names."""
    tagged = with_file_date(rides)
    return tagged.groupBy("driver_id").agg(
        F.count_distinct("trip_id").alias("n_rides"),
        F.count_distinct("driver_thumbnail").alias("n_thumbnails"),
        F.count_distinct("driver_display_name").alias("n_names"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"))


def _user_roles(rides: DataFrame) -> DataFrame:
    drivers = rides.select(F.col("driver_id").alias("user_id"), F.lit("driver").alias("role"),
                           F.col("trip_id").alias("target"))
    passengers = (rides.select("trip_id", F.explode("passengers").alias("p"))
                  .where(F.col("p.id").isNotNull())
                  .select(F.col("p.id").alias("user_id"), F.lit("passenger").alias("role"),
                          F.col("trip_id").alias("target")))
    reviewers = (rides.select("driver_id", F.explode("ratings").alias("r"))
                 .where(F.col("r.sender_uuid").isNotNull())
                 .select(F.col("r.sender_uuid").alias("user_id"), F.lit("reviewer").alias("role"),
                         F.col("driver_id").alias("target")))
    return drivers.unionByName(passengers).unionByName(reviewers).where(
        F.col("user_id").isNotNull())


def reviewer_roles(rides: DataFrame) -> DataFrame:
    """How often every user appears as driver, passenger and reviewer.

    Distinct (user, role, target) triples are formed first, then counted per
    user, so both steps pre-aggregate before their shuffle.
    """
    triples = _user_roles(rides).distinct()
    counts = triples.groupBy("user_id").agg(
        F.count_if(F.col("role") == "driver").alias("as_driver"),
        F.count_if(F.col("role") == "passenger").alias("as_passenger"),
        F.count_if(F.col("role") == "reviewer").alias("as_reviewer"))
    n_roles = sum((F.col(c) > 0).cast("int") for c in ("as_driver", "as_passenger", "as_reviewer"))
    return counts.withColumn("n_roles", n_roles.cast("int"))


def user_thumbnail_changes(rides: DataFrame) -> DataFrame:
    """Users shown with two or more distinct pictures, in any role."""
    pictures = (rides.select(F.col("driver_id").alias("user_id"),
                             F.col("driver_thumbnail").alias("picture"))
                .unionByName(rides.select(F.explode("passengers").alias("p"))
                             .select(F.col("p.id").alias("user_id"),
                                     F.col("p.thumbnail").alias("picture")))
                .unionByName(rides.select(F.explode("ratings").alias("r"))
                             .select(F.col("r.sender_uuid").alias("user_id"),
                                     F.col("r.sender_profil_picture").alias("picture")))
                .where(F.col("user_id").isNotNull() & F.col("picture").isNotNull())
                .distinct())
    per_user = pictures.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_thumbnails"),
        F.array_sort(F.collect_list("picture")).alias("thumbnails"))
    return per_user.where(F.col("n_thumbnails") >= 2)


def reviewer_reach_approx(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct rating senders per file date."""
    senders = (rating_senders(rides).where(F.col("file_date").isNotNull())
               .groupBy("file_date")
               .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                    .alias("approx_reviewers")))
    per_day = with_file_date(rides).groupBy("file_date").agg(F.count(F.lit(1)).alias("rides"))
    return senders.join(per_day, "file_date")


def ride_price_occupancy(rides: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each current ride with its trip's last listed price, route and fill."""
    cur = current_rides(rides)
    listed = trip_rows(snapshots)
    last_priced = F.when(F.col("price").isNotNull(),
                         F.struct("scrape_date", "day_counter", "seq"))
    per_trip = listed.groupBy("num_id").agg(
        F.max_by(F.struct("price", "origin_dept", "dest_dept"), last_priced).alias("last"))
    n = _non_null_count("passengers")
    return (cur.join(per_trip, "num_id")
            .select("trip_id", "num_id", F.col("last.origin_dept").alias("origin_dept"),
                    F.col("last.dest_dept").alias("dest_dept"),
                    F.col("last.price").alias("last_price"), "seats_total",
                    n.alias("n_passengers")))


def driver_repeat_routes(rides: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Drivers offering the same route on several days.

    Each parsed ride is tied to the routes its trip number was listed on
    (snapshot trip rows, any poll) and the departure dates listed for it;
    per driver and route, ``n_departure_days`` counts the distinct
    departure dates and ``n_trips`` the distinct trip numbers.  Routes
    driven on one date only are left out, so a single trip listed over
    several days does not count as a repeat.  Both sides are reduced to
    distinct compact rows before the join, so a trip listed very often or a
    busy driver is pre-aggregated in every map task.
    """
    listed = (trip_rows(snapshots)
              .select("num_id", "origin_dept", "dest_dept",
                      local_date("start_date_time").alias("dep_date"))
              .where(F.col("dep_date").isNotNull()).distinct())
    drivers = (with_file_date(rides).where(F.col("num_id").isNotNull())
               .select("driver_id", "num_id").distinct())
    per_route = (drivers.join(listed, "num_id")
                 .groupBy("driver_id", "origin_dept", "dest_dept")
                 .agg(F.count_distinct("dep_date").alias("n_departure_days"),
                      F.count_distinct("num_id").alias("n_trips")))
    return per_route.where(F.col("n_departure_days") >= 2)


def pseudonym(kind: str, value: Column, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256) of ``kind`` and an id, in the letters g to v.

    Without digits, a pseudonym can never hold a trip number by chance.  The
    keys made from ``secret`` are part of the query plan, so plans and event
    logs of such a job must stay as private as the secret.
    """
    key = sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(bytearray(kind.encode() + b":")), value.cast("binary"))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)
    return F.translate(digest, "0123456789abcdef", "ghijklmnopqrstuv")


def pseudonymised_rides(rides: DataFrame, secret: str) -> DataFrame:
    """The current ride table for sharing: no names, pictures, comments or real ids.

    A user has the same pseudonym in every role and ride.
    """
    def users(ids: Column) -> Column:
        known = F.filter(ids, lambda i: i.isNotNull())
        return F.coalesce(F.transform(known, lambda i: pseudonym("user", i, secret)),
                          F.array().cast("array<string>"))

    shared = current_rides(rides).select(
        pseudonym("trip", F.col("trip_id"), secret).alias("ride_key"), "file_date",
        pseudonym("user", F.col("driver_id"), secret).alias("driver_key"), "driver_gender",
        "vehicle_make", "seats_total", users(F.col("passengers.id")).alias("passenger_keys"),
        users(F.col("ratings.sender_uuid")).alias("reviewer_keys"))
    return shared.select(
        "ride_key", "file_date", "driver_key", "driver_gender", "vehicle_make", "seats_total",
        "passenger_keys", F.size("passenger_keys").alias("n_passengers"),
        "reviewer_keys", F.size("reviewer_keys").alias("n_reviewers"))


def role_candidates(rides: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Thumbnail candidates of the chosen roles (see :mod:`ridesnap.plans.assets`)."""
    frames = []
    if "drivers" in roles:
        frames.append(driver_profiles(rides).select(
            "driver_id", "driver_thumbnail", "file_date", "source_file", "row_no")
            .select(F.col("driver_id").alias("user_id"),
                    F.col("driver_thumbnail").alias("thumbnail"), "file_date",
                    "source_file", "row_no", F.lit(0).alias("pos"),
                    F.lit("driver").alias("role"), F.lit(3).alias("role_rank")))
    if "passengers" in roles:
        frames.append(passenger_manifest(rides).select(
            "user_id", "thumbnail", "file_date", "source_file", "row_no", "pos",
            F.lit("passenger").alias("role"), F.lit(2).alias("role_rank")))
    if "ratings" in roles:
        frames.append(reviewer_profiles(rides).select(
            "user_id", "thumbnail", "file_date", "source_file", "row_no", "pos",
            F.lit("reviewer").alias("role"), F.lit(1).alias("role_rank")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- entry points

def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def run_pseudonymised_rides(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The landed rides under pseudonyms made with ``secret``.

    By default the secret is the session setting ``spark.ridesnap.secret``.
    Without one, a random secret is made up that lasts as long as the process,
    so tables of different runs cannot be linked.
    """
    return pseudonymised_rides(_rides(spark, data_dir),
                               secret or spark.conf.get("spark.ridesnap.secret", None) or PROCESS_SECRET)


def run_rides_with_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`rides_with_file_date`."""
    return rides_with_file_date(_rides(spark, data_dir))


def run_driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`driver_profiles`."""
    return driver_profiles(_rides(spark, data_dir))


def run_passenger_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`passenger_manifest`."""
    return passenger_manifest(_rides(spark, data_dir))


def run_reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`reviewer_profiles`."""
    return reviewer_profiles(_rides(spark, data_dir))


def run_rides_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed rides into a new keyed table and read the current rides from it."""
    return rides_upsert(merge_rides(spark, run_folder(spark, "rides_upsert"), _rides(spark, data_dir)))


def run_passenger_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`passenger_additions`."""
    return passenger_additions(_rides(spark, data_dir))


def run_ride_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`ride_occupancy`."""
    return ride_occupancy(_rides(spark, data_dir))


def run_driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`driver_activity`."""
    return driver_activity(_rides(spark, data_dir))


def run_reviewer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`reviewer_roles`."""
    return reviewer_roles(_rides(spark, data_dir))


def run_user_thumbnail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`user_thumbnail_changes`."""
    return user_thumbnail_changes(_rides(spark, data_dir))


def run_reviewer_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`reviewer_reach_approx`."""
    return reviewer_reach_approx(_rides(spark, data_dir))


def run_driver_repeat_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`driver_repeat_routes`."""
    return driver_repeat_routes(_rides(spark, data_dir), read_table(spark, data_dir, "snapshots"))


def run_ride_price_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`ride_price_occupancy`."""
    return ride_price_occupancy(_rides(spark, data_dir), read_table(spark, data_dir, "snapshots"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables that state what the jobs return.

TAGGED_RIDES_SQL = r"""
SELECT *,
  TRY_CAST(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
    AS file_date,
  TRY_CAST(nullif(regexp_extract(trip_id, '^[^-]*?([0-9]+)-', 1), '') AS BIGINT) AS num_id
FROM rides
"""

RIDES_WITH_FILE_DATE_SQL = (
    "SELECT source_file, row_no, trip_id, file_date, num_id, driver_id, web_scrape_time FROM ("
    + TAGGED_RIDES_SQL + ")")

CURRENT_RIDES_SQL = r"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY web_scrape_time DESC,
                 file_date DESC NULLS LAST, source_file DESC, row_no DESC) AS rn
               FROM (""" + TAGGED_RIDES_SQL + r""")) WHERE rn = 1
"""

RIDES_UPSERT_SQL = r"""
SELECT trip_id, source_file, row_no, file_date, web_scrape_time, driver_id,
       CAST(coalesce(len(list_filter(passengers, lambda p: p IS NOT NULL)), 0) AS INT)
         AS n_passengers
FROM (""" + CURRENT_RIDES_SQL + ")"

RIDE_OCCUPANCY_SQL = r"""
SELECT trip_id, seats_total, n AS n_passengers,
       CASE WHEN seats_total <> 0 THEN n / seats_total END AS occupancy, vehicle_make
FROM (SELECT *, CAST(coalesce(len(list_filter(passengers, lambda p: p IS NOT NULL)), 0) AS INT)
                AS n FROM (""" + CURRENT_RIDES_SQL + "))"

DRIVER_PROFILES_SQL = r"""
SELECT file_date, driver_id, driver_thumbnail, source_file, row_no, trip_id, num_id,
       driver_display_name, driver_gender
FROM (SELECT *, row_number() OVER (PARTITION BY file_date, driver_id, driver_thumbnail
                                   ORDER BY source_file, row_no) AS rn
      FROM (""" + TAGGED_RIDES_SQL + r""")) WHERE rn = 1
"""

PASSENGER_MANIFEST_SQL = r"""
SELECT source_file, row_no, pos, file_date, trip_id, num_id, p.id AS user_id,
       p.display_name AS display_name, p.gender AS gender, p.thumbnail AS thumbnail
FROM (SELECT source_file, row_no, file_date, trip_id, num_id, unnest(passengers) AS p,
             CAST(generate_subscripts(passengers, 1) - 1 AS INT) AS pos
      FROM (""" + TAGGED_RIDES_SQL + r""")) WHERE p IS NOT NULL
"""

RATING_SENDERS_SQL = r"""
SELECT source_file, row_no, pos, file_date, driver_id, trip_id, r.sender_uuid AS user_id,
       r.sender_display_name AS display_name, r.sender_profil_picture AS thumbnail
FROM (SELECT source_file, row_no, file_date, driver_id, trip_id, unnest(ratings) AS r,
             CAST(generate_subscripts(ratings, 1) - 1 AS INT) AS pos
      FROM (""" + TAGGED_RIDES_SQL + r""")) WHERE r IS NOT NULL AND r.sender_uuid IS NOT NULL
"""

REVIEWER_PROFILES_SQL = r"""
SELECT file_date, user_id, display_name, thumbnail, source_file, row_no, pos
FROM (SELECT *, row_number() OVER (PARTITION BY file_date, user_id
                                   ORDER BY source_file DESC, row_no DESC, pos DESC) AS rn
      FROM (""" + RATING_SENDERS_SQL + r""")) WHERE rn = 1
"""

PASSENGER_ADDITIONS_SQL = r"""
WITH p AS (SELECT trip_id, web_scrape_time,
             list_transform(passengers, lambda x: x.id) AS all_ids,
             coalesce(list_transform(list_filter(passengers, lambda x: x IS NOT NULL),
                                     lambda x: x.id), []) AS ids,
             CAST(coalesce(len(list_filter(passengers, lambda x: x IS NOT NULL)), 0) AS INT)
               AS new_count,
             row_number() OVER w AS k
           FROM rides WINDOW w AS (PARTITION BY trip_id
                                   ORDER BY web_scrape_time, source_file, row_no)),
q AS (SELECT p.*, lag(ids) OVER w AS prev_ids, lag(new_count) OVER w AS prev_count
      FROM p WINDOW w AS (PARTITION BY trip_id ORDER BY k))
SELECT trip_id, web_scrape_time AS parse_time, u AS user_id,
       CAST(list_position(all_ids, u) - 1 AS INT) AS pos, prev_count, new_count
FROM (SELECT *, unnest(list_distinct(list_filter(ids, lambda x: x IS NOT NULL
                                                 AND NOT list_contains(prev_ids, x)))) AS u
      FROM q WHERE prev_ids IS NOT NULL)
"""

DRIVER_ACTIVITY_SQL = r"""
SELECT driver_id, count(DISTINCT trip_id) AS n_rides,
       count(DISTINCT driver_thumbnail) AS n_thumbnails,
       count(DISTINCT driver_display_name) AS n_names,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM (""" + TAGGED_RIDES_SQL + ") GROUP BY driver_id"

USER_ROLES_SQL = r"""
SELECT driver_id AS user_id, 'driver' AS role, trip_id AS target FROM rides
UNION ALL
SELECT p.id, 'passenger', trip_id FROM (SELECT trip_id, unnest(passengers) AS p FROM rides)
WHERE p.id IS NOT NULL
UNION ALL
SELECT r.sender_uuid, 'reviewer', driver_id FROM (SELECT driver_id, unnest(ratings) AS r FROM rides)
WHERE r.sender_uuid IS NOT NULL
"""

REVIEWER_ROLES_SQL = r"""
SELECT user_id, as_driver, as_passenger, as_reviewer,
       CAST((as_driver > 0)::INT + (as_passenger > 0)::INT + (as_reviewer > 0)::INT AS INT)
         AS n_roles
FROM (SELECT user_id,
             count(DISTINCT target) FILTER (WHERE role = 'driver') AS as_driver,
             count(DISTINCT target) FILTER (WHERE role = 'passenger') AS as_passenger,
             count(DISTINCT target) FILTER (WHERE role = 'reviewer') AS as_reviewer
      FROM (""" + USER_ROLES_SQL + r""") WHERE user_id IS NOT NULL GROUP BY user_id)
"""

USER_THUMBNAIL_CHANGES_SQL = r"""
WITH pics AS (
  SELECT driver_id AS user_id, driver_thumbnail AS picture FROM rides
  UNION SELECT p.id, p.thumbnail FROM (SELECT unnest(passengers) AS p FROM rides)
  UNION SELECT r.sender_uuid, r.sender_profil_picture FROM (SELECT unnest(ratings) AS r FROM rides))
SELECT user_id, CAST(count(*) AS INT) AS n_thumbnails, list_sort(list(picture)) AS thumbnails
FROM pics WHERE user_id IS NOT NULL AND picture IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2
"""

RIDE_PRICE_OCCUPANCY_SQL = r"""
WITH t AS (SELECT * FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL),
ids AS (SELECT DISTINCT num_id FROM t),
lp AS (SELECT num_id, arg_max(price, (scrape_date, day_counter, seq)) AS last_price,
              arg_max(origin_dept, (scrape_date, day_counter, seq)) AS origin_dept,
              arg_max(dest_dept, (scrape_date, day_counter, seq)) AS dest_dept
       FROM t WHERE price IS NOT NULL GROUP BY num_id),
c AS (""" + CURRENT_RIDES_SQL + r""")
SELECT c.trip_id, c.num_id, lp.origin_dept, lp.dest_dept, lp.last_price, c.seats_total,
       CAST(coalesce(len(list_filter(c.passengers, lambda p: p IS NOT NULL)), 0) AS INT)
         AS n_passengers
FROM c JOIN ids USING (num_id) LEFT JOIN lp USING (num_id)
"""

DRIVER_REPEAT_ROUTES_SQL = r"""
WITH l AS (SELECT DISTINCT num_id, origin_dept, dest_dept, dep_date FROM (
             SELECT *, CAST(TRY_CAST(regexp_replace(start_date_time,
               '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
               AS TIMESTAMP) AS DATE) AS dep_date
             FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL)
           WHERE dep_date IS NOT NULL),
d AS (SELECT DISTINCT driver_id, num_id FROM (""" + TAGGED_RIDES_SQL + r""") WHERE num_id IS NOT NULL)
SELECT driver_id, origin_dept, dest_dept, count(DISTINCT dep_date) AS n_departure_days,
       count(DISTINCT num_id) AS n_trips
FROM d JOIN l USING (num_id)
GROUP BY 1, 2, 3 HAVING count(DISTINCT dep_date) >= 2
"""
