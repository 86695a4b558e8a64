"""Ride-file jobs against the SQL stating their results, plus merge and approximate checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridesnap.plans import people as P
from tests.compare import assert_same_rows

CASES = [
    (P.run_rides_with_file_date, P.RIDES_WITH_FILE_DATE_SQL),
    (P.run_rides_upsert, P.RIDES_UPSERT_SQL),
    (P.run_ride_occupancy, P.RIDE_OCCUPANCY_SQL),
    (P.run_driver_profiles, P.DRIVER_PROFILES_SQL),
    (P.run_passenger_manifest, P.PASSENGER_MANIFEST_SQL),
    (P.run_reviewer_profiles, P.REVIEWER_PROFILES_SQL),
    (P.run_passenger_additions, P.PASSENGER_ADDITIONS_SQL),
    (P.run_driver_activity, P.DRIVER_ACTIVITY_SQL),
    (P.run_reviewer_roles, P.REVIEWER_ROLES_SQL),
    (P.run_user_thumbnail_changes, P.USER_THUMBNAIL_CHANGES_SQL),
    (P.run_ride_price_occupancy, P.RIDE_PRICE_OCCUPANCY_SQL),
    (P.run_driver_repeat_routes, P.DRIVER_REPEAT_ROUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_file_date_prefers_first_date_in_path(spark):
    df = spark.createDataFrame(
        [("archive/2024-02-09/2024-02-07_parsed_trip_results_1.pkl",),
         ("2024-02-30_parsed_trip_results.pkl",), ("no_date.pkl",)], "p string")
    got = [r.d for r in df.select(P.file_date_of("p").alias("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-02-09", None, None]


def test_reviewer_reach_within_five_percent(spark, sf_dir, duck):
    got = {r.file_date: r for r in P.run_reviewer_reach_approx(spark, sf_dir).collect()}
    exact = duck.sql("SELECT file_date, count(DISTINCT user_id) FROM ("
                     + P.RATING_SENDERS_SQL + ") WHERE file_date IS NOT NULL GROUP BY 1").fetchall()
    rides = dict(duck.sql("SELECT file_date, count(*) FROM (" + P.TAGGED_RIDES_SQL
                          + ") GROUP BY 1").fetchall())
    assert len(got) == len(exact)
    for day, d in exact:
        assert abs(got[day].approx_reviewers - d) <= 0.05 * d
        assert got[day].rides == rides[day]


def test_merge_is_idempotent_and_order_free(spark, sf_dir, tmp_folder):
    rides = P._rides(spark, sf_dir)
    files = [r.source_file for r in rides.select("source_file").distinct().collect()]
    half = set(files[: len(files) // 2])
    first = rides.where(F.col("source_file").isin(*half))
    second = rides.where(~F.col("source_file").isin(*half))
    table = f"{tmp_folder}/current"
    P.merge_rides(spark, table, second)
    P.merge_rides(spark, table, first)
    out = P.merge_rides(spark, table, first)
    assert out.columns == rides.columns
    merged = P.rides_upsert(out)
    expected = P.rides_upsert(rides)
    assert sorted(merged.collect()) == sorted(expected.collect())


RIDES = ("trip_id string, source_file string, row_no int, comment string, flags array<string>, "
         "driver_id string, driver_display_name string, driver_gender string, "
         "driver_thumbnail string, vehicle_make string, vehicle_model string, seats_total int, "
         "web_scrape_time bigint, "
         "passengers array<struct<id: string, display_name: string, gender: string, "
         "thumbnail: string>>, "
         "ratings array<struct<sender_uuid: string, sender_display_name: string, "
         "sender_profil_picture: string>>")
FILE = "2024-02-05_parsed_trip_results.pkl"


def ride(trip, row, driver="d1", thumb="x", passengers=None, ratings=None, wst=100, file=FILE):
    return (trip, file, row, None, None, driver, "Dee", "F", thumb, None, None, 3, wst,
            passengers, ratings)


def test_driver_with_two_thumbnails(spark):
    df = spark.createDataFrame([ride("1-a-b", 0, thumb="x"), ride("2-a-b", 1, thumb="x"),
                                ride("3-a-b", 2, thumb="y")], RIDES)
    got = sorted((r.driver_thumbnail, r.trip_id) for r in P.driver_profiles(df).collect())
    assert got == [("x", "1-a-b"), ("y", "3-a-b")]


def test_passenger_rows_keep_positions(spark):
    p = ("p1", "Pat", "M", "t")
    df = spark.createDataFrame([ride("1-a-b", 0, passengers=[None, p]),
                                ride("2-a-b", 1, passengers=[p]),
                                ride("3-a-b", 2, passengers=None), ride("4-a-b", 3, passengers=[])],
                               RIDES)
    got = sorted((r.trip_id, r.pos, r.user_id) for r in P.passenger_manifest(df).collect())
    assert got == [("1-a-b", 1, "p1"), ("2-a-b", 0, "p1")]


def test_reviewer_keeps_the_later_name(spark):
    df = spark.createDataFrame([ride("1-a-b", 0, ratings=[("r1", "Old", "a.jpeg"), None]),
                                ride("2-a-b", 1, ratings=[("r1", "New", "b.jpeg"),
                                                          (None, "x", "y")])], RIDES)
    got = [(r.user_id, r.display_name, r.thumbnail, r.row_no) for r in
           P.reviewer_profiles(df).collect()]
    assert got == [("r1", "New", "b.jpeg", 1)]


def test_worklist_prefers_driver_role(spark):
    from ridesnap.plans.assets import asset_worklist

    df = spark.createDataFrame([ride("1-a-b", 0, driver="u1", thumb="drv.jpeg"),
                                ride("2-a-b", 1, driver="d2", thumb="z.jpeg",
                                     ratings=[("u1", "U", "rev.jpeg")])], RIDES)
    none = spark.createDataFrame([], "user_id string")
    got = {r.user_id: (r.role, r.thumbnail) for r in asset_worklist(df, none, none).collect()}
    assert got["u1"] == ("driver", "drv.jpeg")
    stored = spark.createDataFrame([("u1",)], "user_id string")
    again = {r.user_id for r in asset_worklist(df, stored, none).collect()}
    assert again == {"d2"}


def test_pseudonyms(spark, sf_dir):
    import hmac
    from hashlib import sha256

    rides = P._rides(spark, sf_dir)
    shared = P.pseudonymised_rides(rides, "made-up secret").collect()
    letters = str.maketrans("0123456789abcdef", "ghijklmnopqrstuv")

    def key(kind, value):
        inner = hmac.new(sha256(b"made-up secret").digest(), f"{kind}:{value}".encode(), sha256)
        return inner.hexdigest().translate(letters)

    expected = {key("trip", r.trip_id): (
        key("user", r.driver_id), [key("user", p.id) for p in r.passengers or [] if p and p.id is not None],
        [key("user", s.sender_uuid) for s in r.ratings or [] if s and s.sender_uuid is not None])
        for r in P.current_rides(rides).collect()}
    assert {r.ride_key: (r.driver_key, r.passenger_keys, r.reviewer_keys) for r in shared} == expected
    assert len(shared) == len(expected)
