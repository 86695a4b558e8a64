"""Closed days: the same rows for any batches, and after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridesnap.sources.tables import read_table
from ridesnap.streaming import closed_days as C
from tests.compare import assert_same_rows, rows_of


def test_matches_result_sql(spark, sf_dir, duck):
    found = C.run_closed_day_trips(spark, sf_dir)
    assert_same_rows(found, duck.sql(C.CLOSED_DAY_TRIPS_SQL).df())
    assert found.where("n_late > 0").count() > 0


@pytest.fixture()
def landing(spark, small_dir, tmp_folder):
    """Snapshot files in landing order, as many as asked for."""
    snapshots = read_table(spark, small_dir, "snapshots")
    last = snapshots.agg(F.max("seq")).first()[0]

    def land(parts: int, first: int = 0, until: int | None = None) -> str:
        for i in range(first, parts if until is None else until):
            part = snapshots.where(F.floor(F.col("seq") * parts / (last + 1)) == i)
            part.coalesce(1).write.mode("append").parquet(f"{tmp_folder}/landed")
            os.sync()
        return f"{tmp_folder}/landed"
    return land


def test_any_batches_and_a_stop_give_the_same_rows(spark, small_dir, landing, tmp_folder):
    expected = C.run_closed_day_trips(spark, small_dir).toPandas()
    source = landing(9, until=5)
    first = C.closed_day_trips(spark, source, f"{tmp_folder}/work", max_files_per_trigger=1).drop("n_late").toPandas()
    landing(9, first=5)
    found = C.closed_day_trips(spark, source, f"{tmp_folder}/work", max_files_per_trigger=2)
    assert rows_of(found.toPandas(), found.columns) == rows_of(expected, found.columns)
    # What was published before the stop has not changed.
    once = first[first["trip_id"].notna()]
    assert 0 < len(once) and set(rows_of(once, list(once.columns))) <= set(rows_of(expected, list(once.columns)))
    again = C.closed_day_trips(spark, source, f"{tmp_folder}/work")
    assert rows_of(again.toPandas(), found.columns) == rows_of(expected, found.columns)
