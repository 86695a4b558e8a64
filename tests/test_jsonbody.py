"""Telling one valid JSON value from everything else."""

from pyspark.sql import functions as F

from ridesnap.functions.jsonbody import get_path, is_json_object, parse_json
from ridesnap.functions.times import epoch_seconds, parse_local_datetime


def test_only_one_whole_value_is_valid(spark):
    # Made-up bodies; the flag tells whether the body is a JSON object.
    bodies = {'{"a": 1}': True, ' {"a": [1, {"b": 2}]}\n': True, '{"a": 1} <html>': False,
              '{"a": 1}{"a": 2}': False, '{"a": 1}, {"a": 2}': False, '{"a": 1}] x': False, "": False,
              "[1]": False, "<html>": False, '{"a": 0, "a": 1}': True, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("p", parse_json("body"))
    found = rows.select("body", is_json_object("body", F.col("p")).alias("ok"),
                        get_path(F.col("p"), "$.a", "string").alias("a"), F.col("p").isNotNull().alias("valid"))
    got = {r["body"]: r for r in found.collect()}
    assert {b: r["ok"] for b, r in got.items()} == bodies
    assert got['{"a": 1}']["a"] == "1" and got["[1]"]["valid"] and not got[""]["valid"]


def test_times_need_date_and_clock(spark):
    row = spark.range(1).select(
        parse_local_datetime(F.lit("2024")).alias("year"), parse_local_datetime(F.lit("2024-02-03")).alias("day"),
        parse_local_datetime(F.lit("2024-02-03T04:05:00+01:00")).cast("string").alias("full"),
        epoch_seconds(F.lit("1970-01-01 00:00:02.5").cast("timestamp_ntz")).alias("half")).first()
    assert tuple(row) == (None, None, "2024-02-03 04:05:00", 2)
