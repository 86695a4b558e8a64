"""Search polls: place list, request plan, landed pages, flat snapshots.

Five times a day the collector asks the search API for trips from ten
origin cities to every department.  Each request follows a cursor chain of
pages; a try that fails stops at the bad page and is usually retried
(``try_no`` 2).  Pages are landed raw (``search_pages``); these jobs
classify them, assemble each request in page order and flatten the trips
into the poll snapshot, then report coverage and what must be retried.

Bodies are parsed once with ``try_parse_json`` and read with
``try_variant_get`` (see :mod:`ridesnap.functions.jsonbody`).  Trips are
exploded page by page, so no row ever holds all trips of a request.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.functions.ids import extract_num_id, extract_trip_id
from ridesnap.functions.jsonbody import get_path, has_value, is_json_object, parse_json
from ridesnap.functions.text import ascii_fold, coord_key
from ridesnap.functions.times import local_date
from ridesnap.operators.dedup import latest_per_key
from ridesnap.operators.filters import filter_numeric_dept, filter_origin_cities
from ridesnap.operators.joins import attach_origin, route_pairs
from ridesnap.session import run_folder
from ridesnap.sources.tables import read_table, stored_run, write_run

# The ten origin cities that are polled, as written after ASCII folding.
ORIGIN_CITIES = ("Paris", "Marseille", "Lyon", "Toulouse", "Nice", "Rennes", "Lille",
                 "Bordeaux", "Strasbourg", "Limoges")

# ------------------------------------------------------------------- places

def places_clean(places: DataFrame, below: int = 100) -> DataFrame:
    """Departments with a numeric code under ``below``, folded names, coordinate key.

    The code must read as a whole as an integer ('01' gives 1; '2A', '2B'
    and three-digit overseas codes drop out).
    """
    return (filter_numeric_dept(places, below)
            .select("dept_num", "dept_name", ascii_fold("commune").alias("commune"),
                    coord_key("lat", "lon").alias("coord")))


def _route_pairs(places: DataFrame, cities: Sequence[str]) -> DataFrame:
    clean = places_clean(places).select("dept_num", "commune", "coord")
    origins = filter_origin_cities(clean, cities)
    return route_pairs(origins, clean, key="dept_num")


def planned_routes(places: DataFrame, cities: Sequence[str] = ORIGIN_CITIES) -> DataFrame:
    """The (origin_dept, dest_dept) pairs every poll should search."""
    return _route_pairs(places, cities).select(
        F.col("origin_dept_num").alias("origin_dept"), F.col("dest_dept_num").alias("dest_dept"))


def search_request_plan(places: DataFrame, day: dt.date | str,
                        cities: Sequence[str] = ORIGIN_CITIES, currency: str = "EUR") -> DataFrame:
    """One search request per route: each origin city to every other department."""
    return build_search_requests(_route_pairs(places, cities), day, currency)


def build_search_requests(pairs: DataFrame, day: dt.date | str,
                          currency: str = "EUR") -> DataFrame:
    """One request row per route pair: both coordinates, the date and the currency."""
    return pairs.select(
        F.col("origin_dept_num").alias("origin_dept"),
        F.col("origin_commune"), F.col("origin_coord").alias("from_coordinate"),
        F.col("dest_dept_num").alias("dest_dept"), F.col("dest_commune"),
        F.col("dest_coord").alias("to_coordinate"),
        F.lit(day).cast("date").alias("start_local_date"), F.lit(currency).alias("currency"))


# -------------------------------------------------------------------- pages

ENVELOPE = ["request_id", "scrape_date", "run_ts", "origin_dept", "dest_dept", "try_no"]


# Trip fields of the poll snapshot: JSON path and type.
TRIP_FIELDS = {
    "link": ("$.link", "string"),
    "start_date_time": ("$.waypoints[0].date_time", "string"),
    "end_date_time": ("$.waypoints[1].date_time", "string"),
    "price": ("$.price", "double"),
}


def parse_search_pages(search_pages: DataFrame,
                       trip_fields: Mapping[str, tuple[str, str]] = TRIP_FIELDS) -> DataFrame:
    """Every landed page parsed once: ``outcome``, ``n_trips``, ``has_next``, ``trips``.

    ``ok``: a JSON object whose ``trips`` is an array (empty counts);
    ``api_error``: valid JSON without a trips array (quota errors);
    ``decode_error``: not JSON at all (HTML error pages).  The body is
    dropped after parsing; ``trips`` keeps only ``trip_fields``, by default
    those that the snapshot needs.  Copies of a landed page are identical, so they stay identical
    after parsing and are removed by the consumers on these compact rows.
    """
    v = F.col("_v")
    raw_trips = F.when(is_json_object("body", v), get_path(v, "$.trips", "array<variant>"))
    outcome = (F.when(v.isNull(), "decode_error")
               .when(raw_trips.isNull(), "api_error").otherwise("ok"))
    parsed = (search_pages.withColumn("_v", parse_json("body"))
              .withColumn("_t", raw_trips)
              .withColumn("outcome", outcome))
    ok = F.col("outcome") == "ok"
    return (parsed
            .withColumn("n_trips", F.when(ok, F.size("_t")))
            .withColumn("has_next", F.when(ok, has_value(v, "$.next_cursor")))
            .withColumn("trips", F.transform("_t", lambda t: F.struct(
                *[get_path(t, *at).alias(name) for name, at in trip_fields.items()])))
            .drop("_v", "_t", "body"))


OUTCOME_COLUMNS = ["request_id", "page_no", "scrape_date", "run_ts", "origin_dept", "dest_dept",
                   "try_no", "fetched_at", "outcome", "n_trips", "has_next"]


def search_page_outcomes(search_pages: DataFrame) -> DataFrame:
    """Every distinct landed page with its outcome."""
    return parse_search_pages(search_pages).select(*OUTCOME_COLUMNS).distinct()


def assembled_requests(search_pages: DataFrame, links: bool = False) -> DataFrame:
    """One row per request: envelope, ``ok`` (every page ok), ``n_pages``,
    ``finished_at`` and ``pages`` (distinct parsed pages sorted by page_no).

    A page carries its outcome, fetch time and number of trips, and with
    ``links`` the trip links too.  ``collect_set`` drops landed copies and
    pre-aggregates in every map task; bodies never cross the shuffle.
    """
    parsed = parse_search_pages(search_pages)
    fields = [F.col("page_no"), F.col("outcome"), F.col("fetched_at"), F.col("n_trips")]
    if links:
        fields.append(F.transform("trips", lambda t: t["link"]).alias("links"))
    page = F.struct(*fields)
    grouped = parsed.groupBy("request_id").agg(
        *[F.any_value(c).alias(c) for c in ENVELOPE[1:]],
        F.array_sort(F.collect_set(page)).alias("pages"))
    return grouped.select(
        *ENVELOPE,
        F.forall("pages", lambda p: p["outcome"] == "ok").alias("ok"),
        F.size("pages").cast("int").alias("n_pages"),
        F.array_max(F.transform("pages", lambda p: p["fetched_at"])).alias("finished_at"),
        "pages")


def search_request_results(search_pages: DataFrame) -> DataFrame:
    """Each request's trip links in page order, and whether every page was ok."""
    req = assembled_requests(search_pages, links=True)
    links = F.flatten(F.transform("pages", lambda p: p["links"]))
    trip_links = F.when(F.col("ok"), links)
    return req.select(*ENVELOPE, F.when(F.col("ok"), "ok").otherwise("failed").alias("outcome"),
                      "n_pages", F.when(F.col("ok"), F.size(links)).alias("n_trips"),
                      trip_links.alias("trip_links"), "finished_at")


def request_outcomes(search_pages: DataFrame) -> DataFrame:
    """Each request's envelope and ``outcome`` (ok when every page is ok), without trips."""
    req = assembled_requests(search_pages)
    return req.select(*ENVELOPE, F.when(F.col("ok"), "ok").otherwise("failed").alias("outcome"))


def poll_run_counters(search_pages: DataFrame) -> DataFrame:
    """Number each day's polls from 0 in order of their start time."""
    polls = search_pages.groupBy("scrape_date", "run_ts").agg(
        F.count_distinct("request_id").alias("n_requests"))
    order = Window.partitionBy("scrape_date").orderBy("run_ts")
    return polls.select("scrape_date", "run_ts",
                        (F.rank().over(order) - 1).cast("int").alias("day_counter"),
                        "n_requests")


def request_pages(search_pages: DataFrame,
                  trip_fields: Mapping[str, tuple[str, str]] = TRIP_FIELDS) -> DataFrame:
    """Every page once, with what its whole request says.

    ``ok`` (every page of the request is ok), ``finished_at``, ``total`` and
    ``earlier`` (trips on all and on earlier pages) and ``first`` (the request's first page).
    Bodies are parsed once; a page keeps its own trips, so that no row holds
    all trips of a request.
    """
    request = Window.partitionBy("request_id")
    pages = request.orderBy("page_no")
    copy = F.coalesce(F.lag("page_no").over(pages) == F.col("page_no"), F.lit(False))
    return (parse_search_pages(search_pages, trip_fields).withColumn("_copy", copy).where(~F.col("_copy"))
            .withColumn("ok", F.min(F.col("outcome") == "ok").over(request))
            .withColumn("finished_at", F.max("fetched_at").over(request))
            .withColumn("total", F.coalesce(F.sum("n_trips").over(request), F.lit(0)))
            .withColumn("earlier", F.coalesce(F.sum("n_trips").over(
                pages.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("first", F.row_number().over(pages) == 1).drop("_copy"))


def _snapshot_rows(places: DataFrame, search_pages: DataFrame) -> DataFrame:
    listed = F.col("ok") & (F.col("n_trips") > 0)
    # A request without trips, or a failed one, keeps one row.
    nothing = F.col("first") & (~F.col("ok") | (F.col("total") == 0))
    rows = (request_pages(search_pages).where(listed | nothing)
            .select(*ENVELOPE, "finished_at", "earlier", F.posexplode_outer(F.when(listed, F.col("trips"))).alias("i", "t"))
            .select(*ENVELOPE, "finished_at", (F.col("earlier") + F.col("i")).alias("pos"), "t.*"))
    return describe_rows(places, poll_run_counters(search_pages), rows)


def describe_rows(places: DataFrame, counters: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed trips with the poll's number, the origin's name and place, and the trip's ids."""
    clean = places_clean(places).select(F.col("dept_num").alias("origin_dept"), "commune", "coord")
    trip_id = extract_trip_id("link")
    # Both lookups are small dimension tables: one row per poll, and the
    # place list (about a hundred departments); they are broadcast so the
    # trip rows are never shuffled for them.
    with_counter = rows.join(F.broadcast(counters.select("scrape_date", "run_ts", "day_counter")),
                             ["scrape_date", "run_ts"], "left")
    return (attach_origin(F.broadcast(clean), with_counter)
            .select("request_id", F.col("pos").cast("int").alias("pos"), "scrape_date", "run_ts",
                    "day_counter", "origin_dept", "commune", "coord", "dest_dept", "try_no",
                    F.col("finished_at").alias("api_scrape_time"), "link", trip_id.alias("trip_id"),
                    extract_num_id(trip_id).alias("num_id"), "start_date_time", "end_date_time", "price"))


SNAPSHOT_COLUMNS = ["request_id", "pos", "scrape_date", "day_counter", "origin_dept", "commune",
                    "coord", "dest_dept", "try_no", "api_scrape_time", "link", "trip_id",
                    "num_id", "start_date_time", "end_date_time", "price"]


def search_snapshot(places: DataFrame, search_pages: DataFrame,
                    day: dt.date | str | None = None) -> DataFrame:
    """The flat poll snapshot: one row per request and listed trip.

    A failed request, or an ok request without trips, keeps one row with
    NULL ``pos`` and trip fields, so failure stays visible.  ``day``
    restricts the job to one landed day.
    """
    if day is not None:
        search_pages = search_pages.where(F.col("scrape_date") == F.lit(day).cast("date"))
    return _snapshot_rows(places, search_pages).select(*SNAPSHOT_COLUMNS)


def write_snapshot(snapshot: DataFrame, path: str, run_id: str) -> None:
    """Store one run's snapshot by ``scrape_date``; see :func:`ridesnap.sources.tables.write_run`."""
    write_run(snapshot, path, run_id, by=["scrape_date"])


def search_worklist(places: DataFrame, search_pages: DataFrame) -> DataFrame:
    """From landed pages straight to the daily worklist of trips departing that day."""
    rows = _snapshot_rows(places, search_pages).where(
        F.col("trip_id").isNotNull() & F.col("num_id").isNotNull())
    latest = latest_per_key(rows, ["scrape_date", "num_id"],
                            ["day_counter", "api_scrape_time", "request_id", "pos"],
                            payload=["trip_id", "day_counter", "price", "start_date_time"],
                            extra={"iter_found": F.min("day_counter")})
    return (latest.where(local_date("start_date_time") == F.col("scrape_date"))
            .select("scrape_date", "num_id", "trip_id", "day_counter", "iter_found", "price"))


def search_route_supply(places: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Distinct trips, polls and price range per route and day, from landed pages."""
    rows = _snapshot_rows(places, search_pages).where(F.col("num_id").isNotNull())
    return rows.groupBy("scrape_date", "origin_dept", "dest_dept").agg(
        F.count_distinct("num_id").alias("n_trips"),
        F.count_distinct("run_ts").alias("n_polls"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


# --------------------------------------------------------------- monitoring

def search_retry_routes(places: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per poll, the planned routes with no successful request yet.

    Polls (one row per poll) and the route plan (ten origins times the
    departments, a size fixed by the place list) are both small dimension
    tables; their product is the set of requests each poll should make, so
    the plan is broadcast to it.  Per-route request outcomes are then
    joined on the route and poll.
    """
    polls = search_pages.select("scrape_date", "run_ts").distinct()
    plan = planned_routes(places)
    results = request_outcomes(search_pages)
    failed = F.col("outcome") == "failed"
    per_route = results.groupBy("scrape_date", "run_ts", "origin_dept", "dest_dept").agg(
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(failed).alias("n_failed"),
        F.max(F.when(failed, F.col("try_no"))).alias("last_try"))
    expected = polls.crossJoin(F.broadcast(plan))
    key = ["scrape_date", "run_ts", "origin_dept", "dest_dept"]
    return (expected.join(per_route, key, "left")
            .where(F.coalesce("n_ok", F.lit(0)) == 0)
            .select(*key, F.coalesce("n_failed", F.lit(0)).alias("n_failed"), "last_try"))


def search_retry_progress(search_pages: DataFrame) -> DataFrame:
    """Per poll and try number: requests made, succeeded and failed."""
    results = request_outcomes(search_pages)
    return results.groupBy("scrape_date", "run_ts", "try_no").agg(
        F.count(F.lit(1)).alias("tried"),
        F.count_if(F.col("outcome") == "ok").alias("finished"),
        F.count_if(F.col("outcome") == "failed").alias("failed"))


def poll_coverage(search_pages: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per poll: routes asked, answered and only failed, pages, trips, late pages."""
    req = assembled_requests(search_pages)
    cutoff = F.col("run_ts") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    per_request = req.select(
        "scrape_date", "run_ts", "origin_dept", "dest_dept", "ok", "n_pages",
        F.when(F.col("ok"), F.aggregate(F.transform("pages", lambda p: p["n_trips"]),
                                        F.lit(0).cast("bigint"), lambda a, x: a + x))
        .otherwise(0).alias("n"),
        F.size(F.filter("pages", lambda p: p["fetched_at"] > cutoff)).alias("late"))
    per_route = per_request.groupBy("scrape_date", "run_ts", "origin_dept", "dest_dept").agg(
        F.max("ok").alias("route_ok"), F.sum("n").alias("trips"),
        F.sum("n_pages").alias("pages"), F.sum("late").alias("late_pages"))
    return (per_route.groupBy("scrape_date", "run_ts").agg(
        F.count(F.lit(1)).alias("routes"), F.count_if("route_ok").alias("routes_ok"),
        F.sum("pages").cast("bigint").alias("pages"), F.sum("trips").cast("bigint").alias("trips"),
        F.sum("late_pages").cast("bigint").alias("late_pages"))
        .select("scrape_date", "run_ts", "routes", "routes_ok",
                (F.col("routes") - F.col("routes_ok")).alias("routes_failed"),
                "pages", "trips", "late_pages"))


def poll_fetch_span(search_pages: DataFrame) -> DataFrame:
    """Per poll: how long its pages took to land after the poll started.

    ``first_fetched_at`` and ``last_fetched_at`` bound the landing of the
    poll's distinct pages; ``span_minutes`` is the time between them and
    ``avg_lag_minutes``/``max_lag_minutes`` the mean and largest delay
    from the poll start to a page's fetch.  A growing span means the
    collector no longer finishes a poll before the next one starts.
    """
    pages = search_pages.select("request_id", "page_no", "scrape_date", "run_ts",
                                "fetched_at").distinct()
    lag = F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("fetched_at"))
    # The mean is an exact integer sum of microseconds divided once, so it
    # does not depend on how rows are split over tasks.
    return (pages.groupBy("scrape_date", "run_ts")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 (F.sum(lag) / F.count(F.lit(1)) / 60_000_000.0).alias("avg_lag_minutes"),
                 (F.max(lag) / 60_000_000.0).alias("max_lag_minutes"))
            .withColumn("span_minutes", F.timestamp_diff(
                "MICROSECOND", F.col("first_fetched_at"), F.col("last_fetched_at")) / 60_000_000.0)
            .select("scrape_date", "run_ts", "pages", "first_fetched_at", "last_fetched_at",
                    "span_minutes", "avg_lag_minutes", "max_lag_minutes"))


# ------------------------------------------------------------- response log

LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
LOG_SCHEMA = ("request_id BIGINT, page_no INT, try_no INT, origin_dept INT, dest_dept INT, "
              "fetched_at TIMESTAMP_NTZ, body STRING, scrape_date DATE")


def write_response_log(search_pages: DataFrame, path: str) -> None:
    """Append raw pages, failures included, as JSON Lines partitioned by day.

    Each line holds the request key, so the log can be joined back to its
    request; bodies are written unchanged.
    """
    (search_pages.select("request_id", "page_no", "try_no", "origin_dept", "dest_dept",
                         "fetched_at", "body", "scrape_date")
     .write.mode("append").option("timestampNTZFormat", LOG_TIME_FORMAT)
     .partitionBy("scrape_date").json(path))


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the response log back with its declared schema."""
    log = (spark.read.schema(LOG_SCHEMA).option("timestampNTZFormat", LOG_TIME_FORMAT)
           .json(path))
    return log.select("scrape_date", "request_id", "page_no", "try_no", "origin_dept",
                      "dest_dept", "fetched_at", "body",
                      F.length("body").alias("body_length"))


# ------------------------------------------------------------ older payload

# Trip columns read from pages in the older payload shape: JSON path and type.
LEGACY_FIELDS = {
    "url": ("$.links._front", "string"),
    "from_lat": ("$.departure_place.latitude", "double"),
    "from_lon": ("$.departure_place.longitude", "double"),
    "to_lat": ("$.arrival_place.latitude", "double"),
    "to_lon": ("$.arrival_place.longitude", "double"),
    "car_comfort": ("$.car.comfort_nb_star", "int"),
    "car_maker": ("$.car.make", "string"),
    "dep_date": ("$.departure_date", "string"),
    "distance": ("$.distance.value", "double"),
    "duration": ("$.duration.value", "double"),
    "price": ("$.price_with_commission.value", "double"),
    "seats": ("$.seats", "int"),
}


def legacy_trip_rows(legacy_pages: DataFrame) -> DataFrame:
    """One flat row per trip of the pages in the older payload shape.

    ``page_id`` and ``pos`` say where the trip stood.  A trip without a car
    has NULL car fields; pages that hold no trips give no rows, and a page
    that landed twice counts once.
    """
    trips = legacy_pages.select("page_id", F.posexplode(
        get_path(parse_json("body"), "$.trips", "array<variant>")).alias("pos", "t"))
    return trips.select("page_id", "pos", *[get_path(F.col("t"), *at).alias(name)
                                            for name, at in LEGACY_FIELDS.items()]).distinct()


# ---------------------------------------------------------------- entry points

def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def run_places_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`places_clean`."""
    return places_clean(_places(spark, data_dir))


def run_search_request_plan(spark: SparkSession, data_dir: str,
                            day: dt.date | str | None = None) -> DataFrame:
    """The plan for ``day``; by default the latest landed search day."""
    if day is None:
        day = _pages(spark, data_dir).agg(F.max("scrape_date")).first()[0]
    return search_request_plan(_places(spark, data_dir), day)


def run_search_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_page_outcomes`."""
    return search_page_outcomes(_pages(spark, data_dir))


def run_search_request_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_request_results`."""
    return search_request_results(_pages(spark, data_dir))


def run_poll_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`poll_run_counters`."""
    return poll_run_counters(_pages(spark, data_dir))


def run_search_snapshot(spark: SparkSession, data_dir: str,
                        day: dt.date | str | None = None) -> DataFrame:
    """Store the snapshot of one landed day, or of every landed day when ``day`` is None, and read it back."""
    return stored_run(search_snapshot(_places(spark, data_dir), _pages(spark, data_dir), day=day),
                      run_folder(spark, "search_snapshot"))


def run_search_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_worklist`."""
    return search_worklist(_places(spark, data_dir), _pages(spark, data_dir))


def run_search_route_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_route_supply`."""
    return search_route_supply(_places(spark, data_dir), _pages(spark, data_dir))


def run_search_retry_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_retry_routes`."""
    return search_retry_routes(_places(spark, data_dir), _pages(spark, data_dir))


def run_search_retry_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`search_retry_progress`."""
    return search_retry_progress(_pages(spark, data_dir))


def run_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`poll_coverage`."""
    return poll_coverage(_pages(spark, data_dir))


def run_poll_fetch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`poll_fetch_span`."""
    return poll_fetch_span(_pages(spark, data_dir))


def run_legacy_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`legacy_trip_rows`."""
    return legacy_trip_rows(read_table(spark, data_dir, "legacy_pages"))


def run_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed pages to a fresh log folder and read the log back."""
    path = run_folder(spark, "response_log")
    write_response_log(_pages(spark, data_dir), path)
    return read_response_log(spark, path)




# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables that state what the jobs return.

PLACES_CLEAN_SQL = r"""
SELECT TRY_CAST(dept_code AS INTEGER) AS dept_num, dept_name,
       regexp_replace(strip_accents(commune), '[^\x01-\x7F]', '', 'g') AS commune,
       CAST(round_even(lat, 4) AS VARCHAR) || ',' || CAST(round_even(lon, 4) AS VARCHAR) AS coord
FROM places WHERE TRY_CAST(dept_code AS INTEGER) < 100
"""

SEARCH_REQUEST_PLAN_SQL = r"""
WITH p AS (""" + PLACES_CLEAN_SQL + r""")
SELECT o.dept_num AS origin_dept, o.commune AS origin_commune, o.coord AS from_coordinate,
       d.dept_num AS dest_dept, d.commune AS dest_commune, d.coord AS to_coordinate,
       (SELECT max(scrape_date) FROM search_pages) AS start_local_date, 'EUR' AS currency
FROM p o JOIN p d ON o.dept_num <> d.dept_num
WHERE o.commune IN ('Paris', 'Marseille', 'Lyon', 'Toulouse', 'Nice', 'Rennes', 'Lille',
                    'Bordeaux', 'Strasbourg', 'Limoges')
"""

CLASSIFIED_PAGES_SQL = r"""
SELECT *,
  CASE WHEN NOT json_valid(body) THEN 'decode_error'
       WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.trips') = 'ARRAY' THEN 'ok'
       ELSE 'api_error' END AS outcome
FROM (SELECT DISTINCT ON (request_id, page_no) * FROM search_pages)
"""

SEARCH_PAGE_OUTCOMES_SQL = r"""
SELECT request_id, page_no, scrape_date, run_ts, origin_dept, dest_dept, try_no, fetched_at,
       outcome,
       CASE WHEN outcome = 'ok' THEN CAST(json_array_length(body, '$.trips') AS INT) END AS n_trips,
       CASE WHEN outcome = 'ok' THEN coalesce(json_type(body, '$.next_cursor'), 'NULL') <> 'NULL'
       END AS has_next
FROM (""" + CLASSIFIED_PAGES_SQL + ")"

TYPED_PAGES_SQL = r"""
SELECT *, CASE WHEN outcome = 'ok' THEN from_json(json_extract(body, '$.trips'),
            '[{"link":"VARCHAR","waypoints":[{"date_time":"VARCHAR"}],"price":"DOUBLE"}]') END
          AS ts
FROM (""" + CLASSIFIED_PAGES_SQL + ")"

SEARCH_REQUEST_RESULTS_SQL = r"""
SELECT request_id, any_value(scrape_date) AS scrape_date, any_value(run_ts) AS run_ts,
       any_value(origin_dept) AS origin_dept, any_value(dest_dept) AS dest_dept,
       any_value(try_no) AS try_no,
       CASE WHEN bool_and(outcome = 'ok') THEN 'ok' ELSE 'failed' END AS outcome,
       CAST(count(*) AS INT) AS n_pages,
       CASE WHEN bool_and(outcome = 'ok') THEN CAST(len(coalesce(flatten(
         list(list_transform(ts, lambda t: t.link) ORDER BY page_no)), [])) AS INT) END AS n_trips,
       CASE WHEN bool_and(outcome = 'ok') THEN coalesce(flatten(
         list(list_transform(ts, lambda t: t.link) ORDER BY page_no)), []) END AS trip_links,
       max(fetched_at) AS finished_at
FROM (""" + TYPED_PAGES_SQL + ") GROUP BY request_id"

POLL_RUN_COUNTERS_SQL = r"""
SELECT scrape_date, run_ts,
       CAST(rank() OVER (PARTITION BY scrape_date ORDER BY run_ts) - 1 AS INT) AS day_counter,
       n_requests
FROM (SELECT scrape_date, run_ts, count(DISTINCT request_id) AS n_requests
      FROM search_pages GROUP BY 1, 2)
"""

SEARCH_ROWS_SQL = r"""
WITH r AS (SELECT request_id, any_value(scrape_date) AS scrape_date, any_value(run_ts) AS run_ts,
                  any_value(origin_dept) AS origin_dept, any_value(dest_dept) AS dest_dept,
                  any_value(try_no) AS try_no, max(fetched_at) AS finished_at,
                  CASE WHEN bool_and(outcome = 'ok')
                       THEN coalesce(flatten(list(ts ORDER BY page_no)), []) END AS trips
           FROM (""" + TYPED_PAGES_SQL + r""") GROUP BY request_id),
e AS (SELECT request_id, scrape_date, run_ts, origin_dept, dest_dept, try_no, finished_at,
             unnest(trips) AS tr, CAST(generate_subscripts(trips, 1) - 1 AS INT) AS pos
      FROM r WHERE len(trips) > 0
      UNION ALL
      SELECT request_id, scrape_date, run_ts, origin_dept, dest_dept, try_no, finished_at,
             NULL, NULL FROM r WHERE trips IS NULL OR len(trips) = 0),
c AS (""" + POLL_RUN_COUNTERS_SQL + r"""),
pl AS (""" + PLACES_CLEAN_SQL + r"""),
x AS (SELECT e.*, nullif(regexp_extract(tr.link, 'id=(.*)', 1, 's'), '') AS trip_id FROM e)
SELECT x.request_id, x.pos, x.scrape_date, x.run_ts, c.day_counter, x.origin_dept, pl.commune,
       pl.coord, x.dest_dept, x.try_no, x.finished_at AS api_scrape_time, tr.link AS link,
       x.trip_id, TRY_CAST(nullif(regexp_extract(x.trip_id, '([0-9]+)', 1), '') AS BIGINT) AS num_id,
       tr.waypoints[1].date_time AS start_date_time, tr.waypoints[2].date_time AS end_date_time,
       tr.price AS price
FROM x LEFT JOIN c USING (scrape_date, run_ts) LEFT JOIN pl ON pl.dept_num = x.origin_dept
"""

SEARCH_SNAPSHOT_SQL = (
    "SELECT request_id, pos, scrape_date, day_counter, origin_dept, commune, coord, dest_dept, "
    "try_no, api_scrape_time, link, trip_id, num_id, start_date_time, end_date_time, price FROM ("
    + SEARCH_ROWS_SQL + ")")

SEARCH_WORKLIST_SQL = r"""
SELECT scrape_date, num_id, trip_id, day_counter, iter_found, price FROM (
  SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found,
         row_number() OVER (PARTITION BY scrape_date, num_id ORDER BY day_counter DESC,
                            api_scrape_time DESC, request_id DESC, pos DESC) AS rn
  FROM (""" + SEARCH_ROWS_SQL + r""") WHERE trip_id IS NOT NULL AND num_id IS NOT NULL)
WHERE rn = 1 AND CAST(TRY_CAST(regexp_replace(start_date_time,
        '([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)\s*(Z|[+-][0-9]{2}:?[0-9]{2})$', '\1')
        AS TIMESTAMP) AS DATE) = scrape_date
"""

SEARCH_ROUTE_SUPPLY_SQL = r"""
SELECT scrape_date, origin_dept, dest_dept, count(DISTINCT num_id) AS n_trips,
       count(DISTINCT run_ts) AS n_polls, min(price) AS min_price, max(price) AS max_price
FROM (""" + SEARCH_ROWS_SQL + r""") WHERE num_id IS NOT NULL
GROUP BY scrape_date, origin_dept, dest_dept
"""

SEARCH_RETRY_ROUTES_SQL = r"""
WITH polls AS (SELECT DISTINCT scrape_date, run_ts FROM search_pages),
plan AS (SELECT origin_dept, dest_dept FROM (""" + SEARCH_REQUEST_PLAN_SQL + r""")),
res AS (""" + SEARCH_REQUEST_RESULTS_SQL + r"""),
pr AS (SELECT scrape_date, run_ts, origin_dept, dest_dept,
              count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
              count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
              max(try_no) FILTER (WHERE outcome = 'failed') AS last_try
       FROM res GROUP BY 1, 2, 3, 4)
SELECT polls.scrape_date, polls.run_ts, plan.origin_dept, plan.dest_dept,
       coalesce(pr.n_failed, 0) AS n_failed, pr.last_try
FROM polls CROSS JOIN plan
LEFT JOIN pr ON pr.scrape_date = polls.scrape_date AND pr.run_ts = polls.run_ts
            AND pr.origin_dept = plan.origin_dept AND pr.dest_dept = plan.dest_dept
WHERE coalesce(pr.n_ok, 0) = 0
"""

SEARCH_RETRY_PROGRESS_SQL = r"""
SELECT scrape_date, run_ts, try_no, count(*) AS tried,
       count(*) FILTER (WHERE outcome = 'ok') AS finished,
       count(*) FILTER (WHERE outcome = 'failed') AS failed
FROM (""" + SEARCH_REQUEST_RESULTS_SQL + ") GROUP BY 1, 2, 3"

POLL_COVERAGE_SQL = r"""
WITH res AS (""" + SEARCH_REQUEST_RESULTS_SQL + r"""),
rt AS (SELECT scrape_date, run_ts, origin_dept, dest_dept, bool_or(outcome = 'ok') AS route_ok,
              sum(CASE WHEN outcome = 'ok' THEN n_trips ELSE 0 END) AS trips
       FROM res GROUP BY 1, 2, 3, 4),
r AS (SELECT scrape_date, run_ts, count(*) AS routes, count(*) FILTER (WHERE route_ok) AS routes_ok,
             CAST(sum(trips) AS BIGINT) AS trips FROM rt GROUP BY 1, 2),
pg AS (SELECT scrape_date, run_ts, count(*) AS pages,
              count(*) FILTER (WHERE fetched_at > run_ts + INTERVAL 1 HOUR) AS late_pages
       FROM (SELECT DISTINCT ON (request_id, page_no) * FROM search_pages) GROUP BY 1, 2)
SELECT r.scrape_date, r.run_ts, routes, routes_ok, routes - routes_ok AS routes_failed, pages,
       trips, late_pages
FROM r JOIN pg USING (scrape_date, run_ts)
"""

RESPONSE_LOG_SQL = r"""
SELECT scrape_date, request_id, page_no, try_no, origin_dept, dest_dept, fetched_at, body,
       CAST(length(body) AS INT) AS body_length
FROM search_pages
"""


POLL_FETCH_SPAN_SQL = r"""
SELECT scrape_date, run_ts, count(*) AS pages, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       date_diff('microsecond', min(fetched_at), max(fetched_at)) / CAST(60000000 AS DOUBLE)
         AS span_minutes,
       sum(date_diff('microsecond', run_ts, fetched_at)) / count(*) / CAST(60000000 AS DOUBLE)
         AS avg_lag_minutes,
       max(date_diff('microsecond', run_ts, fetched_at)) / CAST(60000000 AS DOUBLE)
         AS max_lag_minutes
FROM (SELECT DISTINCT request_id, page_no, scrape_date, run_ts, fetched_at FROM search_pages)
GROUP BY scrape_date, run_ts
"""
