"""Search results as the search client holds them: one row per poll and origin.

A row has the origin's requests as an array of records, each with its trips,
and a trip keeps all of its fields.  The table is for readers that want whole
results; the flat poll snapshot can be made from it at any time, reading only
the fields that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.functions.nested import (
    default_missing_nested, explode_route_results, explode_trips, trip_endpoints,
)
from ridesnap.plans.search import (
    SEARCH_SNAPSHOT_SQL, SNAPSHOT_COLUMNS, describe_rows, poll_run_counters, request_pages,
)
from ridesnap.session import run_folder
from ridesnap.sources.tables import read_table

TRIP_RECORD = {
    "link": ("$.link", "string"),
    "waypoints": ("$.waypoints", "array<struct<date_time: string, place: struct<city: string, latitude: double, "
                                 "longitude: double>>>"),
    "price": ("$.price", "double"),
    "currency": ("$.currency", "string"),
    "seats_left": ("$.seats_left", "int"),
    "vehicle": ("$.vehicle", "struct<make: string, model: string>"),
    "distance_in_meters": ("$.distance_in_meters", "bigint"),
    "duration_in_seconds": ("$.duration_in_seconds", "bigint"),
}
# The part of the table that the poll snapshot needs.  Asking for it when reading
# leaves the other leaves of the nested arrays unread.
SNAPSHOT_PART = ("run_ts timestamp_ntz, origin_dept int, results array<struct<dest_dept: int, try_no: int, "
                 "request_id: bigint, finished_at: timestamp_ntz, trips: array<struct<link: string, "
                 "waypoints: array<struct<date_time: string>>, price: double>>>>, scrape_date date")
POLL_ORIGIN = ["scrape_date", "run_ts", "origin_dept"]


def origin_results(search_pages: DataFrame) -> DataFrame:
    """Per poll and origin, ``results``: one record per request with its ``trips``.

    Records are ordered by destination and try.  A failed request has NULL
    trips, a route without trips has none.  An origin has at most one request
    per department and try, so a row stays small.
    """
    request = [*POLL_ORIGIN, "dest_dept", "try_no", "request_id", "ok", "finished_at"]
    pages = F.array_sort(F.collect_list(F.struct("page_no", "trips")))
    requests = request_pages(search_pages, TRIP_RECORD).groupBy(*request).agg(pages.alias("pages"))
    trips = F.when(F.col("ok"), F.flatten("pages.trips")).alias("trips")
    return (requests.withColumn("result", F.struct("dest_dept", "try_no", "request_id", "finished_at", trips))
            .groupBy(*POLL_ORIGIN).agg(F.array_sort(F.collect_list("result")).alias("results")))


def snapshot_of_results(places: DataFrame, results: DataFrame) -> DataFrame:
    """The flat poll snapshot, as :func:`ridesnap.plans.search.search_snapshot` makes it from landed pages."""
    requests = results.select("scrape_date", "run_ts", F.explode("results.request_id").alias("request_id"))
    trips = trip_endpoints(default_missing_nested(explode_trips(explode_route_results(results))))
    return describe_rows(places, poll_run_counters(requests), trips.select(
        *[c for c in trips.columns if c != "trip"], "trip.link", "trip.price")).select(*SNAPSHOT_COLUMNS)


def run_snapshot_of_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed search results by origin and make the poll snapshot from that table."""
    path = run_folder(spark, "origin_results")
    origin_results(read_table(spark, data_dir, "search_pages")).write.partitionBy("scrape_date").parquet(path)
    return snapshot_of_results(read_table(spark, data_dir, "places"), spark.read.schema(SNAPSHOT_PART).parquet(path))


# The same rows as those of the snapshot made from landed pages.
SNAPSHOT_OF_RESULTS_SQL = SEARCH_SNAPSHOT_SQL
