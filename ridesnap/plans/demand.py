"""Demand seen in search polls: seats sold between polls, and what prices do then.

Each poll tells how many seats a listed trip has left.  The states of one trip
on one route, poll after poll, form a series; a fall in seats between two
states is a sale, a rise is a cancelled booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.functions.ids import extract_num_id, extract_trip_id
from ridesnap.operators.dedup import latest_per_key
from ridesnap.plans.search import SEARCH_REQUEST_RESULTS_SQL, request_pages
from ridesnap.sources.tables import read_table

SERIES = ["origin_dept", "dest_dept", "num_id"]
POLL = ["scrape_date", "run_ts"]
SEAT_FIELDS = {"link": ("$.link", "string"), "seats_left": ("$.seats_left", "int"), "price": ("$.price", "double")}


def seat_states(search_pages: DataFrame) -> DataFrame:
    """Seats left and price of every trip, per route and poll, with those of the poll before.

    Only successful requests count.  Where a poll lists a trip several times
    on one route, the last listing (by request, page and place) holds.  The
    columns ``prev_seats`` and ``prev_price`` are NULL in a series' first state,
    and ``first`` marks that state.
    """
    trips = (request_pages(search_pages, SEAT_FIELDS).where("ok")
             .select("request_id", "page_no", *POLL, "origin_dept", "dest_dept", F.posexplode("trips").alias("pos", "t"))
             .select("*", "t.*").withColumn("num_id", extract_num_id(extract_trip_id("link"))))
    states = latest_per_key(trips.where(F.col("num_id").isNotNull() & F.col("seats_left").isNotNull()),
                            [*SERIES, *POLL], ["request_id", "page_no", "pos"], payload=["seats_left", "price"])
    # A series has one row per poll that lists the trip, so it stays small.
    order = Window.partitionBy(*SERIES).orderBy(*POLL)
    return (states.withColumn("prev_seats", F.lag("seats_left").over(order))
            .withColumn("prev_price", F.lag("price").over(order))
            .withColumn("first", F.col("prev_seats").isNull()))


def seat_sales_by_route(search_pages: DataFrame) -> DataFrame:
    """Per route and day: trips on offer, seats sold and given back, and what the sold seats cost.

    A change counts on the day of the later poll, at that poll's price.
    """
    sold = F.greatest(F.col("prev_seats") - F.col("seats_left"), F.lit(0))
    returned = F.greatest(F.col("seats_left") - F.col("prev_seats"), F.lit(0))
    changes = seat_states(search_pages).select(
        "scrape_date", *SERIES, F.when(~F.col("first"), sold).alias("sold"),
        F.when(~F.col("first"), returned).alias("returned"), "price")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return changes.groupBy("scrape_date", "origin_dept", "dest_dept").agg(
        F.count_distinct("num_id").alias("n_trips"), total(F.col("sold")).alias("seats_sold"),
        total(F.col("returned")).alias("seats_returned"),
        total(F.col("sold") * F.col("price")).cast("double").alias("sales"))


def price_after_booking(search_pages: DataFrame) -> DataFrame:
    """Per origin, how often prices change before, at and after a trip's first booking.

    A step is two consecutive states of a series; the booking step is the first
    in which seats fall.  ``share_changed`` is the share of steps with changed
    prices among those where both prices are known.
    """
    fall = F.col("seats_left") < F.col("prev_seats")
    before = Window.partitionBy(*SERIES).orderBy(*POLL).rowsBetween(Window.unboundedPreceding, -1)
    phase = (F.when(F.coalesce(F.max(fall).over(before), F.lit(False)), "after")
             .when(fall, "booking").otherwise("before"))
    known = F.col("price").isNotNull() & F.col("prev_price").isNotNull()
    per_series = (seat_states(search_pages).withColumn("phase", phase).where(~F.col("first"))
                  .groupBy(*SERIES, "phase")
                  .agg(F.count(F.lit(1)).alias("steps"), F.count_if(known).alias("known"),
                       F.count_if(known & (F.col("price") != F.col("prev_price"))).alias("changes")))
    return (per_series.groupBy("origin_dept", "phase")
            .agg(F.count(F.lit(1)).alias("n_series"), F.sum("steps").alias("n_steps"),
                 F.sum("changes").alias("n_changes"), F.sum("known").alias("known"))
            .select("origin_dept", "phase", "n_series", "n_steps", "n_changes",
                    F.when(F.col("known") > 0, F.col("n_changes") / F.col("known")).alias("share_changed")))


# ---------------------------------------------------------------- entry points

def run_seat_sales_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`seat_sales_by_route`."""
    return seat_sales_by_route(read_table(spark, data_dir, "search_pages"))


def run_price_after_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`price_after_booking`."""
    return price_after_booking(read_table(spark, data_dir, "search_pages"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables that state what the jobs return.

SEAT_STEPS_SQL = r"""
WITH ok AS (SELECT request_id FROM (""" + SEARCH_REQUEST_RESULTS_SQL + r""") WHERE outcome = 'ok'),
pages AS (SELECT DISTINCT ON (request_id, page_no) * FROM search_pages
          WHERE request_id IN (SELECT request_id FROM ok)),
lists AS (SELECT * EXCLUDE (body), from_json(json_extract(body, '$.trips'),
                 '[{"link":"VARCHAR","seats_left":"INT","price":"DOUBLE"}]') AS ts FROM pages),
trips AS (SELECT * EXCLUDE (ts), unnest(ts) AS t, generate_subscripts(ts, 1) AS pos FROM lists),
listed AS (SELECT *, t.seats_left AS seats, t.price AS price, TRY_CAST(nullif(regexp_extract(
                  regexp_extract(t.link, 'id=(.*)', 1, 's'), '([0-9]+)', 1), '') AS BIGINT) AS num_id FROM trips),
states AS (SELECT * FROM listed WHERE num_id IS NOT NULL AND seats IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY num_id, origin_dept, dest_dept, scrape_date, run_ts
                                      ORDER BY request_id DESC, page_no DESC, pos DESC) = 1)
SELECT scrape_date, run_ts, origin_dept, dest_dept, num_id, price,
       lag(price) OVER series AS prev_price, lag(seats) OVER series - seats AS fall,
       row_number() OVER series AS state
FROM states WINDOW series AS (PARTITION BY num_id, origin_dept, dest_dept ORDER BY scrape_date, run_ts)
"""

SEAT_SALES_BY_ROUTE_SQL = r"""
SELECT scrape_date, origin_dept, dest_dept, count(DISTINCT num_id) AS n_trips,
       coalesce(sum(fall) FILTER (WHERE fall > 0), 0) AS seats_sold,
       coalesce(-sum(fall) FILTER (WHERE fall < 0), 0) AS seats_returned,
       coalesce(sum(fall * price) FILTER (WHERE fall > 0), 0) AS sales
FROM (""" + SEAT_STEPS_SQL + ") GROUP BY ALL"

PRICE_AFTER_BOOKING_SQL = r"""
WITH steps AS (""" + SEAT_STEPS_SQL + r"""),
booked AS (SELECT num_id, origin_dept, dest_dept, min(state) AS booking FROM steps WHERE fall > 0 GROUP BY ALL)
SELECT s.origin_dept, CASE WHEN state = booking THEN 'booking' WHEN state > booking THEN 'after'
       ELSE 'before' END AS phase,
       count(DISTINCT (s.num_id, s.dest_dept)) AS n_series, count(*) AS n_steps,
       count(*) FILTER (WHERE price <> prev_price) AS n_changes,
       count(*) FILTER (WHERE price <> prev_price) / nullif(count(price + prev_price), 0) AS share_changed
FROM steps s LEFT JOIN booked b USING (num_id, origin_dept, dest_dept)
WHERE fall IS NOT NULL GROUP BY ALL
"""
