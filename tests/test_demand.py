"""Seat sales and price steps against SQL and hand-made polls."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ridesnap.plans import demand as D
from ridesnap.sources.schemas import schema_of
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [(D.run_seat_sales_by_route, D.SEAT_SALES_BY_ROUTE_SQL),
                                     (D.run_price_after_booking, D.PRICE_AFTER_BOOKING_SQL)])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_sales_and_price_steps(spark):
    # Made-up polls of one trip: seats left and price; the fourth poll failed.
    states = [(3, 10.0), (3, 11.0), (1, 11.0), None, (2, None), (0, 12.0)]
    rows = []
    for i, state in enumerate(states):
        at = dt.datetime(2024, 3, 1 + i // 3, 7 + i)
        trip = state and {"link": "https://x.example/trip?id=7-a-b", "seats_left": state[0], "price": state[1]}
        body = json.dumps({"trips": [trip, {"link": None, "seats_left": 1}]}) if state else "<html>"
        rows += [(i, at.date(), at, 6, 75, 1, 1, at, body)] * 2  # every page landed twice
    pages = spark.createDataFrame(rows, schema_of("search_pages"))
    sales = sorted(map(tuple, D.seat_sales_by_route(pages).collect()))
    assert sales == [(dt.date(2024, 3, 1), 6, 75, 1, 2, 0, 22.0), (dt.date(2024, 3, 2), 6, 75, 1, 2, 1, 24.0)]
    steps = {r.phase: tuple(r)[2:] for r in D.price_after_booking(pages).collect()}
    assert steps == {"before": (1, 1, 1, 1.0), "booking": (1, 1, 0, 0.0), "after": (1, 2, 0, None)}
