"""The ride table whose fields are found in the data."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ridesnap.plans import ride_fields as R
from ridesnap.sources.schemas import schema_of
from tests.compare import assert_same_rows


def ride(**more):
    """A made-up ride body that holds the required parts."""
    return {"multimodal_id": {"id": "1"}, "driver": {"id": "d"}, "vehicle": {}, "seats": {"total": 3}, **more}


def attempts(spark, *bodies):
    names = schema_of("attempts").names
    rows = [{"attempt_seq": i, "trip_id": f"{i}-a-b", "session_ok": True, "landing_status": 200, "ride_status": 200,
             "ride_body": json.dumps(body)} for i, body in enumerate(bodies)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema_of("attempts"))


def test_matches_result_sql(spark, sf_dir, duck):
    assert_same_rows(R.run_ride_table_all_fields(spark, sf_dir), duck.sql(R.RIDE_TABLE_ALL_FIELDS_SQL).df())


def test_field_added_in_a_later_file(spark, tmp_folder):
    old, new = ride(), ride(electric=True, stops=[{"at": "Lyon"}, 2], driver={"id": "d", "badges": {"n": 2}})
    for i, body in enumerate((old, new)):
        (attempts(spark, body).withColumn("trip_id", F.lit(f"{i}-a-b"))
         .write.mode("append").parquet(f"{tmp_folder}/attempts.parquet"))
    assert "electric" not in R.all_ride_fields(attempts(spark, old)).columns
    found = {tuple(r) for r in R.run_ride_table_all_fields(spark, tmp_folder).collect()}
    assert {r for r in found if r[0] == "1-a-b"} >= {
        ("1-a-b", "electric", "true", None, None), ("1-a-b", "stops", None, None, 2),
        ("1-a-b", "driver.badges.n", None, 2.0, None)}
    assert {r[1] for r in found if r[0] == "0-a-b"} == {"multimodal_id.id", "driver.id", "seats.total"}
    chosen = R.run_ride_table_all_fields(spark, tmp_folder, prefixes=["driver_", "seats_"])
    assert {r["field"] for r in chosen.collect()} == {"driver.id", "driver.badges.n", "seats.total"}


def test_odd_keys_and_mixed_kinds(spark):
    bodies = [ride(a={"b.c": 1, "B.c": "x", "": False}, note="text", deep={"er": {"still": 1.5}}, none=None, empty={}),
              ride(a="text", note=7, deep={"er": None}, **{"back\\slash": [], "it's \"odd\"": 12345678901234567890123}),
              ride(a=[1], note={"now": {"an": "object"}}, A_b_c=3)]
    table = R.all_ride_fields(attempts(spark, *bodies))
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    usual = {"multimodal_id.id", "driver.id", "seats.total"}
    found = {(r.trip_id[0], *tuple(r)[1:]) for r in R.field_values(table).collect() if r.field not in usual}
    assert found == {
        ("0", r"a.b\.c", None, 1.0, None), ("0", r"a.B\.c", "x", None, None), ("0", "a.", "false", None, None),
        ("0", "note", "text", None, None), ("0", "deep.er.still", None, 1.5, None),
        ("1", "a", "text", None, None), ("1", "note", None, 7.0, None), ("1", r"back\\slash", None, None, 0),
        ("1", "it's \"odd\"", None, 12345678901234567890123.0, None),
        ("2", "a", None, None, 1), ("2", "note.now.an", "object", None, None), ("2", "A_b_c", None, 3.0, None)}
