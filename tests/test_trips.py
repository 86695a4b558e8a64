"""Trip analytics against the SQL stating their results, plus checks of the approximate jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridesnap.plans import snapshots as S
from ridesnap.plans import trips as T
from ridesnap.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows

CASES = [
    (T.run_trip_price_history, T.TRIP_PRICE_HISTORY_SQL),
    (T.run_trip_price_changes, T.TRIP_PRICE_CHANGES_SQL),
    (T.run_route_supply_daily, T.ROUTE_SUPPLY_DAILY_SQL),
    (T.run_top_routes_by_supply, T.TOP_ROUTES_BY_SUPPLY_SQL),
    (T.run_trip_visibility_span, T.TRIP_VISIBILITY_SPAN_SQL),
    (T.run_vanished_trips, T.VANISHED_TRIPS_SQL),
    (T.run_vanished_trip_fates, T.VANISHED_TRIP_FATES_SQL),
    (T.run_attempt_latency, T.ATTEMPT_LATENCY_SQL),
    (T.run_multi_route_trips, T.MULTI_ROUTE_TRIPS_SQL),
    (T.run_departure_hour_profile, T.DEPARTURE_HOUR_PROFILE_SQL),
    (T.run_new_listings_per_poll, T.NEW_LISTINGS_PER_POLL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_distinct_trips_within_five_percent(spark, sf_dir, duck):
    got = {r.scrape_date: r for r in T.run_distinct_trips_approx(spark, sf_dir).collect()}
    exact = duck.sql("""SELECT scrape_date, count(DISTINCT num_id) AS d, count(*) AS n
                        FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL
                        GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, d, n in exact:
        assert got[day].exact_rows == n
        assert abs(got[day].approx_trips - d) <= 0.05 * d


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    got = T.run_price_quantiles_by_route(spark, sf_dir).collect()
    prices = (S.latest_trip_versions(S._snapshots(spark, sf_dir))
              .where(F.col("price").isNotNull())
              .groupBy("origin_dept", "dest_dept")
              .agg(F.array_sort(F.collect_list("price")).alias("p")).collect())
    by_route = {(r.origin_dept, r.dest_dept): r.p for r in prices}
    assert len(got) == len(by_route)
    for r in got:
        values = by_route[(r.origin_dept, r.dest_dept)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be one of the prices"
            assert min(abs(k - target) for k in ranks) <= tol


def test_route_price_trend_percentiles(spark, sf_dir):
    got = T.run_route_price_trend(spark, sf_dir).collect()
    prices = (S.latest_trip_versions(S._snapshots(spark, sf_dir))
              .where(F.col("price").isNotNull())
              .groupBy("scrape_date", "origin_dept", "dest_dept")
              .agg(F.array_sort(F.collect_list("price")).alias("p")).collect())
    by_key = {(r.scrape_date, r.origin_dept, r.dest_dept): r.p for r in prices}
    assert len(got) == len(by_key)
    for r in got:
        values = by_key[(r.scrape_date, r.origin_dept, r.dest_dept)]
        assert r.n_trips == len(values)
        assert abs(r.avg_price - sum(values) / len(values)) < 1e-9
        assert r.p10 <= r.p50 <= r.p90 and r.p50 in values
        target = math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, x in enumerate(values) if x == r.p50]
        assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(values))


DAY = dt.date(2024, 3, 1)


def listed(seq, num_id, hour, departure, counter=0):
    """A made-up snapshot row of trip ``num_id`` seen at ``hour``; no trip when it is None."""
    trip_id = None if num_id is None else f"{num_id}-a-b"
    return (seq, DAY, counter, 1, "P", "c", 2, dt.datetime(2024, 3, 1, hour), None, trip_id, num_id,
            departure, None, 10.0)


def fetched(seq, trip_id, hour, status=200, seats=None):
    """A made-up fetch attempt at ``hour`` that found ``seats`` seats left."""
    body = None if seats is None else f'{{"seats": {{"remaining": {seats}}}}}'
    seconds = None if hour is None else int(dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc).timestamp())
    return (seq, DAY, trip_id, 1, True, 200, status, None, body, seconds)


def test_fates_of_vanished_trips(spark):
    late = "2024-03-01T20:00:00"
    snaps = spark.createDataFrame(
        [listed(i, i, 6, late) for i in range(1, 6)] + [listed(6, 6, 6, "9999-12-31T20:00:00")]
        + [listed(9, None, 12, None, counter=1)], SCHEMAS["snapshots"])
    attempts = spark.createDataFrame([
        fetched(1, "1-a-b", 7, seats=0), fetched(2, "2-a-b", 7, seats=3), fetched(3, "2-a-c", 8, seats=2),
        fetched(4, "3-a-b", 7, seats=1), fetched(5, "3-a-b", None, status=404),
        fetched(6, "4-a-b", 5, seats=4), fetched(7, "6-a-b", 9, status=500)], SCHEMAS["attempts"])
    assert {r.num_id: r.missed_polls for r in T.vanished_trips(snaps).collect()} == dict.fromkeys(range(1, 7), 1)
    got = {r.num_id: (r.fate, r.seats_remaining) for r in T.vanished_trip_fates(snaps, attempts).collect()}
    assert got == {1: ("full", 0), 2: ("bookable", 2), 3: ("deleted", None), 4: ("unknown", None),
                   5: ("unknown", None), 6: ("unknown", None)}


def test_latency_counts_only_listed_and_timed_trips(spark):
    snaps = spark.createDataFrame([listed(1, 1, 6, None), listed(2, 1, 4, None), listed(3, 2, 9, None)],
                                  SCHEMAS["snapshots"])
    attempts = spark.createDataFrame([
        fetched(1, "1-a-b", 7), fetched(2, "2-a-b", 8), fetched(3, "3-a-b", 8), fetched(4, "1-x-y", None, 404)],
        SCHEMAS["attempts"])
    assert [tuple(r) for r in T.attempt_latency(snaps, attempts).collect()] == [(DAY, 4, 2, 1.0, 1.0, 3.0)]
