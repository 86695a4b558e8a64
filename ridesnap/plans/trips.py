"""Trip and route analytics over poll snapshots.

Price traces, supply per route and day, how long trips stay listed, trips
that vanish before departure, trips listed under several routes, and
approximate distinct counts and quantiles.  Per-trip windows only run after
reducing rows to one per trip and poll, so a window partition holds at most
the polls of the observed period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.functions.ids import num_id_before_dash, strip_query_suffix
from ridesnap.functions.jsonbody import get_path, parse_json
from ridesnap.functions.times import hours_between, parse_local_datetime
from ridesnap.operators.dedup import latest_per_key
from ridesnap.plans.details import CLASSIFIED_ATTEMPTS_SQL, SETTLED, classify_attempts, settled_attempts
from ridesnap.plans.snapshots import latest_trip_versions, trip_rows
from ridesnap.sources.tables import read_table


def poll_prices(snapshots: DataFrame) -> DataFrame:
    """One price per trip and poll: the priced row with the highest ``seq``."""
    rows = trip_rows(snapshots).where(F.col("price").isNotNull())
    return latest_per_key(rows, ["num_id", "scrape_date", "day_counter"], ["seq"],
                          payload=["price"])


def trip_price_history(snapshots: DataFrame) -> DataFrame:
    """Each trip's price per poll with the previous poll's price and a change flag."""
    order = Window.partitionBy("num_id").orderBy("scrape_date", "day_counter")
    prev = F.lag("price").over(order)
    out = poll_prices(snapshots).withColumn("prev_price", prev)
    return out.withColumn(
        "changed", F.coalesce(F.col("prev_price").isNotNull()
                              & (F.col("prev_price") != F.col("price")), F.lit(False)))


def trip_price_changes(history: DataFrame) -> DataFrame:
    """Per trip: polls with a price, first/last/min/max price and changes."""
    poll = F.struct("scrape_date", "day_counter")
    return history.groupBy("num_id").agg(
        F.count(F.lit(1)).cast("int").alias("polls"),
        F.min_by("price", poll).alias("first_price"),
        F.max_by("price", poll).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if("changed").cast("int").alias("n_changes"))


def route_supply_daily(snapshots: DataFrame) -> DataFrame:
    """Distinct trips, distinct rows and price range per route and day."""
    return (trip_rows(snapshots).groupBy("scrape_date", "origin_dept", "dest_dept")
            .agg(F.count_distinct("num_id").alias("n_trips"),
                 F.count_distinct("seq").alias("n_rows"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def top_routes_by_supply(supply: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routes per day by distinct trips (ties: lower origin, then dest)."""
    order = Window.partitionBy("scrape_date").orderBy(
        F.desc("n_trips"), "origin_dept", "dest_dept")
    ranked = supply.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= top)
            .select("scrape_date", F.col("rank").cast("int"), "origin_dept", "dest_dept",
                    "n_trips"))


def _trip_spans(snapshots: DataFrame) -> DataFrame:
    latest = latest_per_key(
        trip_rows(snapshots), ["num_id"], ["scrape_date", "day_counter", "seq"],
        payload=["start_date_time"],
        extra={"first_seen": F.min("api_scrape_time"),
               "last_seen": F.max("api_scrape_time"),
               "polls_seen": F.size(F.collect_set(F.struct("scrape_date", "day_counter")))})
    return latest.withColumn("departure", parse_local_datetime("start_date_time"))


def trip_visibility_span(snapshots: DataFrame) -> DataFrame:
    """How long each trip stayed listed and how early it first appeared."""
    spans = _trip_spans(snapshots)
    return spans.select("num_id", "first_seen", "last_seen", "polls_seen", "departure",
                        hours_between("first_seen", "departure").alias("lead_hours"))


def vanished_trips(snapshots: DataFrame) -> DataFrame:
    """Trips that stopped being listed while polls still ran before departure.

    ``missed_polls`` counts polls that started after the trip was last seen
    and before it departed.  Instead of comparing every trip with every
    poll, each trip is expanded to the calendar days between its last
    sighting and its departure and equi-joined with the polls of those days
    (polls are keyed by the date of their start time), so the work grows
    with the days a trip spans, not with the number of polls.  Days after
    the last landed row hold no poll and are left out.
    """
    last_day = snapshots.agg(F.to_date(F.max("api_scrape_time"))).scalar()
    polls = (snapshots.groupBy("scrape_date", "day_counter")
             .agg(F.min("api_scrape_time").alias("poll_time"))
             .select("poll_time", F.to_date("poll_time").alias("poll_day")))
    spans = _trip_spans(snapshots).where(F.col("departure") > F.col("last_seen"))
    days = spans.select(
        "num_id", "last_seen", "departure",
        F.explode(F.sequence(F.to_date("last_seen"), F.least(F.to_date("departure"), last_day)))
        .alias("poll_day"))
    # One row per poll: bounded by the calendar days times the polls per day.
    missed = (days.join(F.broadcast(polls), "poll_day")
              .where((F.col("poll_time") > F.col("last_seen"))
                     & (F.col("poll_time") < F.col("departure")))
              .groupBy("num_id", "last_seen", "departure")
              .agg(F.count(F.lit(1)).cast("int").alias("missed_polls")))
    return missed


def epoch_seconds(clock_time: str) -> Column:
    """Seconds since 1970, with fractions, of a time without zone read as UTC."""
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(clock_time)) / 1_000_000


def vanished_trip_fates(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Why trips left the search results before departure.

    ``deleted`` when the trip's last settled fetch found it deleted; otherwise
    ``full`` or ``bookable`` by the seats left at its last good fetch after it
    was last listed, and ``unknown`` without such a fetch or number.
    """
    fetched = (classify_attempts(attempts, ["trip_id", "attempt_seq", "web_scrape_time", "ride_body"],
                                 distinct=False)
               .where(F.col("status").isin(*SETTLED))
               .select(num_id_before_dash("trip_id").alias("num_id"), "attempt_seq", "web_scrape_time", "status",
                       get_path(parse_json("ride_body"), "$.seats.remaining", "int").alias("seats")))
    later = (F.col("status") == "ok") & (F.col("web_scrape_time") > epoch_seconds("last_seen"))
    trips = (vanished_trips(snapshots).join(fetched, "num_id", "left")
             .groupBy("num_id", "last_seen", "departure")
             .agg(F.max_by("status", "attempt_seq").alias("last_status"),
                  F.max_by("seats", F.when(later, F.col("attempt_seq"))).alias("seats")))
    deleted = F.coalesce(F.col("last_status") == "deleted", F.lit(False))
    fate = (F.when(deleted, "deleted").when(F.col("seats") <= 0, "full")
            .when(F.col("seats") > 0, "bookable").otherwise("unknown"))
    return trips.select("num_id", "last_seen", "departure", fate.alias("fate"),
                        F.when(~deleted, F.col("seats")).alias("seats_remaining"))


def attempt_latency(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per day, the hours from a trip's first listing to its settled detail fetch.

    ``settled`` counts every settled trip of the day; ``measured`` those with a
    fetch time whose trip number was ever listed.
    """
    first = (snapshots.where(F.col("trip_id").isNotNull() & F.col("num_id").isNotNull())
             .groupBy("num_id").agg(F.min("api_scrape_time").alias("first_seen")))
    settled = settled_attempts(attempts).select(
        "scrape_date", "web_scrape_time", num_id_before_dash("trip_id").alias("num_id"))
    hours = (F.col("web_scrape_time") - epoch_seconds("first_seen")) / 3600
    return (settled.join(first, "num_id", "left").withColumn("hours", hours)
            .groupBy("scrape_date")
            .agg(F.count(F.lit(1)).alias("settled"), F.count("hours").alias("measured"),
                 F.avg("hours").alias("avg_hours"), F.median("hours").alias("median_hours"),
                 F.max("hours").alias("max_hours")))


def multi_route_trips(snapshots: DataFrame) -> DataFrame:
    """Trips listed under several route suffixes, with one canonical id.

    The canonical id is the suffix seen on most rows (ties: smallest id).
    """
    rows = (trip_rows(snapshots).select("seq", "num_id", "dest_dept", "trip_id").distinct()
            .withColumn("base_id", strip_query_suffix("trip_id")))
    per_id = rows.groupBy("num_id", "base_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("dest_dept").alias("dests"))
    per_trip = per_id.groupBy("num_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_routes"),
        F.min_by("base_id", F.struct(-F.col("n"), F.col("base_id"))).alias("canonical_trip_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dests")))).alias("dest_depts"))
    return per_trip.where(F.col("n_routes") >= 2)


def price_quantiles_by_route(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per route.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a busy route never gathers its prices in one
    place; ``accuracy`` 10000 bounds the rank error to n / 10000.
    """
    latest = latest_trip_versions(snapshots).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (latest.groupBy("origin_dept", "dest_dept")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("origin_dept", "dest_dept", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def distinct_trips_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trips per day (relative error ``rsd``)."""
    return (trip_rows(snapshots).groupBy("scrape_date")
            .agg(F.approx_count_distinct("num_id", rsd).cast("double").alias("approx_trips"),
                 F.count(F.lit(1)).alias("exact_rows")))


def departure_hour_profile(snapshots: DataFrame) -> DataFrame:
    """Same-day departures per origin and hour of day, with the mean price."""
    latest = latest_trip_versions(snapshots)
    dep = parse_local_datetime("start_date_time")
    same_day = latest.where(F.to_date(dep) == F.col("scrape_date"))
    return (same_day.groupBy("origin_dept", F.hour(dep).alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("price").alias("avg_price")))


def new_listings_per_poll(snapshots: DataFrame) -> DataFrame:
    """Per route and poll: trips listed, newly listed that day, and gone since the last poll.

    Each trip on a route and day is reduced to the set of polls that listed
    it (at most the day's polls).  From that set every listing poll gets
    one ``listed`` mark (and ``new`` on the trip's first poll), and every
    poll that follows a listing poll without listing the trip gets one
    ``gone`` mark; a single aggregation then counts the marks per route and
    poll.  No window or self-join is needed.
    """
    route = ["scrape_date", "origin_dept", "dest_dept"]
    per_trip = (trip_rows(snapshots).groupBy(*route, "num_id")
                .agg(F.array_sort(F.collect_set("day_counter")).alias("polls")))
    first = F.array_min("polls")
    listed = F.transform("polls", lambda c: F.struct(
        c.alias("day_counter"), F.lit(1).alias("listed"),
        (c == first).cast("int").alias("new"), F.lit(0).alias("gone")))
    gone = F.transform(
        F.filter("polls", lambda c: ~F.array_contains(F.col("polls"), c + 1)),
        lambda c: F.struct((c + 1).alias("day_counter"), F.lit(0).alias("listed"),
                           F.lit(0).alias("new"), F.lit(1).alias("gone")))
    marks = per_trip.select(*route, F.inline(F.concat(listed, gone)))
    counts = marks.groupBy("scrape_date", "day_counter", "origin_dept", "dest_dept").agg(
        F.sum("listed").alias("n_listed"), F.sum("new").alias("n_new"),
        F.sum("gone").alias("n_gone"))
    return (counts.where(F.col("n_listed") > 0)
            .select("scrape_date", "day_counter", "origin_dept", "dest_dept",
                    *[F.col(c).cast("bigint") for c in ("n_listed", "n_new", "n_gone")]))


def route_price_trend(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route and day: trips on offer and the spread of their latest price.

    Uses the latest version of each trip that day (as in the latest-version
    table) with a price, so a trip listed in several polls counts once.
    ``p10``, ``p50`` and ``p90`` are approximate percentiles from a bounded
    summary merged across tasks (rank error at most n / ``accuracy``).
    """
    latest = latest_trip_versions(snapshots).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (latest.groupBy("scrape_date", "origin_dept", "dest_dept")
            .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("price").alias("avg_price"),
                 q.alias("q"))
            .select("scrape_date", "origin_dept", "dest_dept", "n_trips", "avg_price",
                    F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


# ---------------------------------------------------------------- entry points

def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def run_trip_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`trip_price_history`."""
    return trip_price_history(_snapshots(spark, data_dir))


def run_trip_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`trip_price_changes`."""
    return trip_price_changes(trip_price_history(_snapshots(spark, data_dir)))


def run_route_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`route_supply_daily`."""
    return route_supply_daily(_snapshots(spark, data_dir))


def run_top_routes_by_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`top_routes_by_supply`."""
    return top_routes_by_supply(route_supply_daily(_snapshots(spark, data_dir)))


def run_trip_visibility_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`trip_visibility_span`."""
    return trip_visibility_span(_snapshots(spark, data_dir))


def run_vanished_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`vanished_trips`."""
    return vanished_trips(_snapshots(spark, data_dir))


def run_vanished_trip_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`vanished_trip_fates`."""
    return vanished_trip_fates(read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "attempts"))


def run_attempt_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`attempt_latency`."""
    return attempt_latency(read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "attempts"))


def run_multi_route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`multi_route_trips`."""
    return multi_route_trips(_snapshots(spark, data_dir))


def run_price_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`price_quantiles_by_route`."""
    return price_quantiles_by_route(_snapshots(spark, data_dir))


def run_route_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`route_price_trend`."""
    return route_price_trend(_snapshots(spark, data_dir))


def run_distinct_trips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`distinct_trips_approx`."""
    return distinct_trips_approx(_snapshots(spark, data_dir))


def run_departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`departure_hour_profile`."""
    return departure_hour_profile(_snapshots(spark, data_dir))


def run_new_listings_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`new_listings_per_poll`."""
    return new_listings_per_poll(_snapshots(spark, data_dir))


# ---------------------------------------------------------------- result SQL

_LOCAL_TS = (r"TRY_CAST(regexp_replace({c}, '([0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]*)?)?)"
             r"\s*(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '\1') AS TIMESTAMP)")

TRIP_PRICE_HISTORY_SQL = r"""
WITH p AS (SELECT num_id, scrape_date, day_counter, price FROM (
             SELECT *, row_number() OVER (PARTITION BY num_id, scrape_date, day_counter
                                          ORDER BY seq DESC) AS rn
             FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL
               AND price IS NOT NULL) WHERE rn = 1)
SELECT *, coalesce(prev_price IS NOT NULL AND prev_price <> price, false) AS changed
FROM (SELECT num_id, scrape_date, day_counter, price,
             lag(price) OVER (PARTITION BY num_id ORDER BY scrape_date, day_counter) AS prev_price
      FROM p)
"""

TRIP_PRICE_CHANGES_SQL = r"""
SELECT num_id, CAST(count(*) AS INT) AS polls,
       arg_min(price, (scrape_date, day_counter)) AS first_price,
       arg_max(price, (scrape_date, day_counter)) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) FILTER (WHERE changed) AS INT) AS n_changes
FROM (""" + TRIP_PRICE_HISTORY_SQL + r""") GROUP BY num_id
"""

ROUTE_SUPPLY_DAILY_SQL = r"""
SELECT scrape_date, origin_dept, dest_dept, count(DISTINCT num_id) AS n_trips,
       count(DISTINCT seq) AS n_rows, min(price) AS min_price, max(price) AS max_price
FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL
GROUP BY scrape_date, origin_dept, dest_dept
"""

TOP_ROUTES_BY_SUPPLY_SQL = r"""
SELECT scrape_date, CAST(rank AS INT) AS rank, origin_dept, dest_dept, n_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY scrape_date
                               ORDER BY n_trips DESC, origin_dept, dest_dept) AS rank
  FROM (""" + ROUTE_SUPPLY_DAILY_SQL + r""")) WHERE rank <= 10
"""

TRIP_VISIBILITY_SPAN_SQL = r"""
WITH t AS (SELECT * FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL),
s AS (SELECT num_id, min(api_scrape_time) AS first_seen, max(api_scrape_time) AS last_seen,
             CAST(count(DISTINCT (scrape_date, day_counter)) AS INT) AS polls_seen,
             arg_max_null(start_date_time, (scrape_date, day_counter, seq)) AS start_date_time
      FROM t GROUP BY num_id)
SELECT num_id, first_seen, last_seen, polls_seen, departure,
       date_diff('microsecond', first_seen, departure) / CAST(3600000000 AS DOUBLE) AS lead_hours
FROM (SELECT *, """ + _LOCAL_TS.format(c="start_date_time") + r""" AS departure FROM s)
"""

VANISHED_TRIPS_SQL = r"""
WITH polls AS (SELECT scrape_date, day_counter, min(api_scrape_time) AS poll_time
               FROM snapshots GROUP BY 1, 2),
s AS (SELECT num_id, last_seen, departure FROM (""" + TRIP_VISIBILITY_SPAN_SQL + r"""))
SELECT s.num_id, s.last_seen, s.departure, CAST(count(*) AS INT) AS missed_polls
FROM s JOIN polls p ON p.poll_time > s.last_seen AND p.poll_time < s.departure
GROUP BY s.num_id, s.last_seen, s.departure
"""

MULTI_ROUTE_TRIPS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, num_id, dest_dept,
                  split_part(trip_id, '&', 1) AS base_id
           FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL),
b AS (SELECT num_id, base_id, count(*) AS n FROM r GROUP BY 1, 2),
c AS (SELECT num_id, CAST(count(*) AS INT) AS n_routes,
             arg_min(base_id, (-n, base_id)) AS canonical_trip_id FROM b GROUP BY 1),
d AS (SELECT num_id, list_sort(list(DISTINCT dest_dept)) AS dest_depts FROM r GROUP BY 1)
SELECT c.num_id, n_routes, canonical_trip_id, dest_depts
FROM c JOIN d USING (num_id) WHERE n_routes >= 2
"""

DEPARTURE_HOUR_PROFILE_SQL = r"""
WITH l AS (SELECT *, """ + _LOCAL_TS.format(c="start_date_time") + r""" AS dep FROM (
             SELECT *, row_number() OVER (PARTITION BY scrape_date, num_id
                                          ORDER BY day_counter DESC, seq DESC) AS rn
             FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) WHERE rn = 1)
SELECT origin_dept, CAST(hour(dep) AS INT) AS dep_hour, count(*) AS n_trips,
       avg(price) AS avg_price
FROM l WHERE CAST(dep AS DATE) = scrape_date GROUP BY 1, 2
"""

NEW_LISTINGS_PER_POLL_SQL = r"""
WITH p AS (SELECT DISTINCT scrape_date, day_counter, origin_dept, dest_dept, num_id
           FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL),
f AS (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, origin_dept, dest_dept, num_id)
                AS first_counter FROM p),
listed AS (SELECT scrape_date, day_counter, origin_dept, dest_dept, count(*) AS n_listed,
                  count(*) FILTER (WHERE day_counter = first_counter) AS n_new
           FROM f GROUP BY 1, 2, 3, 4),
gone AS (SELECT a.scrape_date, a.day_counter + 1 AS day_counter, a.origin_dept, a.dest_dept,
                count(*) AS n_gone
         FROM p a WHERE NOT EXISTS (
           SELECT 1 FROM p b WHERE b.scrape_date = a.scrape_date AND b.origin_dept = a.origin_dept
             AND b.dest_dept = a.dest_dept AND b.num_id = a.num_id
             AND b.day_counter = a.day_counter + 1)
         GROUP BY 1, 2, 3, 4)
SELECT l.scrape_date, l.day_counter, l.origin_dept, l.dest_dept, n_listed, n_new,
       coalesce(n_gone, 0) AS n_gone
FROM listed l LEFT JOIN gone g USING (scrape_date, day_counter, origin_dept, dest_dept)
"""

ATTEMPT_LATENCY_SQL = r"""
WITH f AS (SELECT num_id, min(api_scrape_time) AS first_seen FROM snapshots
           WHERE trip_id IS NOT NULL AND num_id IS NOT NULL GROUP BY num_id),
s AS (SELECT scrape_date, trip_id, arg_max_null(web_scrape_time, attempt_seq) AS web_scrape_time
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") WHERE status IN ('ok', 'deleted') GROUP BY 1, 2),
h AS (SELECT s.scrape_date, (web_scrape_time - epoch_us(first_seen) / 1000000.0) / 3600 AS hours
      FROM s LEFT JOIN f ON f.num_id = TRY_CAST(regexp_extract(split_part(trip_id, '-', 1),
                                                               '[0-9]+$') AS BIGINT))
SELECT scrape_date, count(*) AS settled, count(hours) AS measured, avg(hours) AS avg_hours,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM h GROUP BY scrape_date
"""

VANISHED_TRIP_FATES_SQL = r"""
WITH v AS (""" + VANISHED_TRIPS_SQL + r"""),
a AS (SELECT *, TRY_CAST(regexp_extract(split_part(trip_id, '-', 1), '[0-9]+$') AS BIGINT) AS num_id
      FROM (""" + CLASSIFIED_ATTEMPTS_SQL + r""") WHERE status IN ('ok', 'deleted')),
j AS (SELECT v.num_id, last_seen, departure, arg_max(status, attempt_seq) AS last_status,
             arg_max_null(CASE WHEN json_valid(ride_body)
                               THEN TRY_CAST(json_extract(ride_body, '$.seats.remaining') AS INT) END,
                          attempt_seq) FILTER (WHERE status = 'ok'
                            AND web_scrape_time > epoch_us(last_seen) / 1000000.0) AS seats
      FROM v LEFT JOIN a ON a.num_id = v.num_id GROUP BY 1, 2, 3)
SELECT num_id, last_seen, departure,
       CASE WHEN last_status = 'deleted' THEN 'deleted' WHEN seats <= 0 THEN 'full'
            WHEN seats > 0 THEN 'bookable' ELSE 'unknown' END AS fate,
       CASE WHEN last_status IS DISTINCT FROM 'deleted' THEN seats END AS seats_remaining
FROM j
"""
