"""Users over time, joining order, erasure, and what goes with prices."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridesnap.plans import details, price_factors, users
from ridesnap.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (users.run_user_history, users.USER_HISTORY_SQL),
    (users.run_joining_order_mix, users.JOINING_ORDER_MIX_SQL),
    (users.run_erase_users, users.ERASE_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_nothing_is_left_of_erased_users(spark, sf_dir):
    rides = read_table(spark, sf_dir, "rides")
    busy = [r.user_id for r in users.appearances(rides).groupBy("user_id").count().orderBy(F.desc("count")).limit(9).collect()]
    gone = spark.createDataFrame([(u,) for u in [*busy, None, busy[0]]], "user_id string")
    left = users.erase_users(rides, gone)
    assert users.appearances(left).where(F.col("user_id").isin(busy)).count() == 0
    assert left.count() == rides.where(~F.col("driver_id").isin(busy)).count()
    assert users.erase_users(left, gone).exceptAll(left).count() == 0
    stored = users.run_erase_users(spark, sf_dir).inputFiles()[0].removeprefix("file://").removeprefix("file:")
    assert os.listdir(os.path.dirname(os.path.dirname(stored))) == ["cleared"]


def test_a_returning_picture_starts_a_new_row(spark, sf_dir):
    ride = read_table(spark, sf_dir, "rides").limit(1).withColumn("passengers", F.lit(None)).withColumn("ratings", F.lit(None))
    days = [("2024-03-01", "a"), ("2024-03-02", "a"), ("2024-03-04", None), ("2024-03-05", None), ("2024-03-07", "a")]
    rides = None
    for day, picture in days:
        one = ride.withColumn("source_file", F.lit(f"{day}_rides.pkl")).withColumn(
            "driver_thumbnail", F.lit(picture).cast("string"))
        rides = one if rides is None else rides.unionByName(one)
    rides = rides.select(*[F.col(f.name).cast(f.dataType) for f in read_table(spark, sf_dir, "rides").schema.fields])
    found = users.user_history(rides).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.thumbnail) for r in found] == [
        ("2024-03-01", "2024-03-04", "a"), ("2024-03-04", "2024-03-07", None), ("2024-03-07", "None", "a")]


STUDY = "origin_dept int, dest_dept int, detail string, price double, driver_gender string, avg_rating double, n_ratings int"


def study_rows(n: int):
    pick = np.random.default_rng(3)
    rows = []
    for _ in range(n):
        route, female, rating, ratings = int(pick.integers(9)), bool(pick.integers(2)), float(pick.uniform(2, 5)), int(pick.integers(90))
        price = 10.0 * route + 1.5 * female - 0.7 * rating + 0.02 * ratings + float(pick.normal())
        rows.append((route % 3, route, "ok", price, "FEMALE" if female else "MALE", rating, ratings))
    return rows


def test_price_factors_equal_a_fit_with_one_column_per_route(spark):
    rows = study_rows(400)
    unused = [(1, 1, "failed", 5.0, "MALE", 4.0, 3), (1, 1, "ok", None, "MALE", 4.0, 3), (1, 1, "ok", 5.0, None, 4.0, 3)]
    found = {r.term: r for r in price_factors.price_factors(spark.createDataFrame(rows + unused, STUDY)).collect()}
    design = np.array([[r[4] == "FEMALE", r[5], r[6], *[r[1] == k for k in range(9)]] for r in rows], float)
    prices = np.array([r[3] for r in rows])
    fit, (residual,), *_ = np.linalg.lstsq(design, prices)
    errors = np.sqrt(residual / (400 - 12) * np.diag(np.linalg.inv(design.T @ design)))
    for i, term in enumerate(price_factors.TERMS):
        assert found[term].coefficient == pytest.approx(fit[i]) and found[term].std_error == pytest.approx(errors[i])
        assert (found[term].n_rows, found[term].n_routes) == (400, 9)
    for few in (rows[:4], [(*r[:4], "MALE", *r[5:]) for r in rows], [(*r[:5], float(r[6]), r[6]) for r in rows], []):
        nothing = price_factors.price_factors(spark.createDataFrame(few, STUDY)).collect()
        assert len(nothing) == 3 and all(r.coefficient is None and r.std_error is None and r.n_rows == len(few) for r in nothing)


def test_price_factors_read_the_study_table(spark, sf_dir):
    study = details.trip_study_table(*[read_table(spark, sf_dir, t) for t in ("snapshots", "attempts", "rating_pages")])
    used = study.where("detail = 'ok' and price is not null and avg_rating is not null and driver_gender in ('MALE', 'FEMALE')")
    assert price_factors.run_price_factors(spark, sf_dir).first()["n_rows"] == used.count() > 0
