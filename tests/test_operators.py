"""Building blocks: filters, orderings, nested helpers, readers and writers."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ridesnap.functions.nested import (
    default_missing_nested, explode_route_results, explode_trips, flatten_rating_pages,
    parse_trip_times, trip_endpoints,
)
from ridesnap.functions.times import run_stamps
from ridesnap.operators.dedup import first_per_key, latest_per_key
from ridesnap.operators.filters import (
    drop_incomplete_rides, filter_departing_on, filter_numeric_dept, filter_origin_cities,
    filter_settled,
)
from ridesnap.operators.joins import pending_origins, route_pairs, skip_blocked_ids
from ridesnap.operators.ordering import shuffle_rows, sort_snapshots
from ridesnap.operators.reshape import (
    drop_and_rename, drop_null_keys, flatten_struct, select_by_prefix, union_by_name,
)
from ridesnap.plans import snapshots as S
from ridesnap.plans.details import attempt_status
from ridesnap.sources import files


def test_numeric_departments(spark):
    df = spark.createDataFrame([("01",), ("75",), ("2A",), ("2D",), ("971",), (None,)],
                               "dept_code string")
    assert [r.dept_num for r in filter_numeric_dept(df).collect()] == [1, 75]


def test_route_pairs_skip_self(spark):
    places = spark.createDataFrame([(i, f"c{i}") for i in range(1, 5)], "dept_num int, commune string")
    origins = filter_origin_cities(places, ["c1", "c2"])
    assert route_pairs(origins, places).count() == 6
    assert route_pairs(origins, places, include_self=True).count() == 8


def test_departing_filter_and_horizon(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "2024-03-01T23:00:00"), (dt.date(2024, 3, 1), "2024-03-02T01:00:00"),
         (dt.date(2024, 3, 1), "None"), (dt.date(2024, 3, 1), None)],
        "scrape_date date, start_date_time string")
    assert filter_departing_on(df).count() == 1
    assert filter_departing_on(df, horizon_days=1).count() == 2
    assert filter_departing_on(df, day="2024-03-02").count() == 1


def test_settled_and_incomplete(spark):
    rows = [("ok", '{"multimodal_id":{},"driver":{},"vehicle":{},"seats":{}}'),
            ("ok", '{"multimodal_id":{},"driver":{},"seats":{}}'),
            ("deleted", '{"multimodal_id":{},"driver":{},"vehicle":{},"seats":{}}'),
            ("failed", None)]
    df = spark.createDataFrame(rows, "status string, ride_body string")
    assert filter_settled(df).count() == 3
    assert drop_incomplete_rides(filter_settled(df)).count() == 1
    assert drop_incomplete_rides(filter_settled(df), required=["driver"]).count() == 2


def test_status_rule_is_a_column(spark):
    df = spark.createDataFrame([(True, 404, 200, None)],
                               "session_ok boolean, landing_status int, ride_status int, error string")
    assert df.select(attempt_status().alias("s")).first().s == "ok"


def test_keep_latest_and_first(spark):
    df = spark.createDataFrame([(1, 0, 5, "a"), (1, 2, 3, "b"), (1, 2, 4, "c"), (2, 1, 1, "d")],
                               "k int, c int, seq int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["c", "seq"]).collect()}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["c", "seq"]).collect()}
    assert latest == {1: "c", 2: "d"} and first == {1: "a", 2: "d"}


def test_sort_nulls_last_and_reproducible_shuffle(spark):
    df = spark.createDataFrame([(None, 1), (2, 0), (1, 3)], "num_id bigint, day_counter int")
    assert [r.num_id for r in sort_snapshots(df).collect()] == [1, 2, None]
    wide = spark.range(1000).select(F.when(F.col("id") > 9, F.col("id") % 300).alias("num_id"),
                                    (F.col("id") % 7).alias("day_counter"))
    ordered = sort_snapshots(wide.repartition(3), partitions=5)
    assert ordered.rdd.getNumPartitions() == 5
    rows = [(r.num_id is None, r.num_id or 0, r.day_counter) for r in ordered.collect()]
    assert rows == sorted(rows)


def test_shuffled_rows_know_their_place(spark):
    rows = spark.range(5000).withColumnRenamed("id", "seq")
    places = {r.seq: r.pos for r in shuffle_rows(rows, "seq", 7).collect()}
    assert sorted(places.values()) == list(range(5000))
    assert places == {r.seq: r.pos for r in shuffle_rows(rows.repartition(5), "seq", 7).collect()}
    other = {r.seq: r.pos for r in shuffle_rows(rows, "seq", 8).collect()}
    # In unrelated orders, places differ by a third of the rows on average.
    for order in (other, {i: i for i in range(5000)}):
        assert 0.3 < sum(abs(places[i] - order[i]) for i in range(5000)) / 5000 ** 2 < 0.37
    assert shuffle_rows(rows.limit(0), "seq").count() == 0


def test_reshape_helpers(spark):
    df = spark.createDataFrame([(1, ("d1", ("x", 3)), "c", None)],
                               "id int, driver struct<id: string, car: struct<make: string, n: int>>,"
                               " comment string, ratings_n int")
    flat = flatten_struct(df, "driver")
    assert flat.columns == ["id", "comment", "ratings_n", "driver_id", "driver_car_make",
                            "driver_car_n"]
    picked = select_by_prefix(flat, ["id", "comment"], ["driver_", "ratings"])
    assert picked.columns == flat.columns
    renamed = drop_and_rename(picked, ["comment"], {"driver_id": "user_id"})
    assert "user_id" in renamed.columns and "comment" not in renamed.columns
    assert drop_null_keys(df, ["ratings_n"]).count() == 0
    u = union_by_name([df.select("id"), df.select("comment")])
    assert u.count() == 2 and u.columns == ["id", "comment"]


def test_blocked_and_pending(spark):
    people = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    assert skip_blocked_ids(people, None).count() == 2
    origins = spark.createDataFrame([(1,), (2,), (3,)], "origin_dept int")
    done = spark.createDataFrame([(2,), (None,)], "origin_dept int")
    assert sorted(r.origin_dept for r in pending_origins(origins, done).collect()) == [1, 3]


TRIP = "struct<link: string, waypoints: array<struct<date_time: string>>, price: double>"


def test_nested_route_results(spark):
    rows = [(75, [(69, "t", [("l1", [("a",), ("b",), ("c",)], 1.0), ("l2", [("d",)], 2.0)]),
                  (13, "t", []), (31, "t", None)]),
            (33, None)]
    df = spark.createDataFrame(rows, f"origin int, results array<struct<destination: int, "
                                     f"time: string, trips: array<{TRIP}>>>")
    routes = explode_route_results(df)
    assert routes.count() == 4
    trips = explode_trips(routes)
    assert trips.count() == 5
    ends = trip_endpoints(default_missing_nested(trips)).orderBy("origin", "destination", "pos")
    got = [(r.destination, r.pos, r.start_date_time, r.end_date_time) for r in ends.collect()]
    assert (69, 0, "a", "b") in got and (69, 1, "d", None) in got
    assert (13, None, None, None) in got and (None, None, None, None) in got


def test_flatten_rating_pages_and_times(spark):
    df = spark.createDataFrame([([["a", "b"], ["c"]],), ([None, ["x"]],), ([],)],
                               "pages array<array<string>>")
    assert [r.f for r in df.select(flatten_rating_pages("pages").alias("f")).collect()] == [
        ["a", "b", "c"], ["x"], []]
    t = spark.createDataFrame([("2024-03-01T10:00:00+01:00", "bad")],
                              "start_date_time string, end_date_time string")
    r = parse_trip_times(t).first()
    assert r.start_date_time_ts == dt.datetime(2024, 3, 1, 10) and r.end_date_time_ts is None
    s = spark.createDataFrame([(dt.datetime(2024, 3, 4, 7, 30, 0, 600000),)], "ts timestamp_ntz")
    stamp = s.select(run_stamps("ts").alias("r")).first().r
    assert (str(stamp.run_date), stamp.run_label, stamp.epoch_seconds) == (
        "2024-03-04", "20240304_07", 1709537401)


def test_places_csv(spark, tmp_folder):
    path = f"{tmp_folder}/places.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("dept_code;dept_name;commune;site_name;lat;lon\n01;Ain;Bourg;Préf;46.2;5.22\n"
                "2A;Corse;Ajaccio;Préf;41.9;8.7\n")
    df = files.scan_places_csv(spark, path)
    assert [(r.dept_code, r.commune) for r in df.collect()] == [("01", "Bourg"), ("2A", "Ajaccio")]


def test_detail_dump_array_format(spark, tmp_folder):
    # A made-up dump in the older one-array layout, with every status form.
    dump = [{"1-a-b": {"ride": {"driver": {"id": "d"}}, "rating": [{"ratings": []}, "No Ratings"],
                       "status": True, "web_scrape_time": 5}},
            {"2-a-b": {"ride": None, "rating": None, "status": False}},
            {"3-a-b": {"ride": None, "rating": None, "status": "Deleted"}},
            {"4-a-b": {"ride": None, "rating": None, "status": None}}]
    with open(f"{tmp_folder}/dump.json", "w") as f:
        json.dump(dump, f)
    rows = files.scan_detail_dump(spark, f"{tmp_folder}/dump.json").orderBy("attempt_seq").collect()
    assert [(r.attempt_seq, r.trip_id, r.status) for r in rows] == [
        (0, "1-a-b", "ok"), (1, "2-a-b", "failed"), (2, "3-a-b", "deleted"), (3, "4-a-b", None)]
    assert json.loads(rows[0].ride) == {"driver": {"id": "d"}}
    assert rows[0].rating[1] == "No Ratings" and json.loads(rows[0].rating[0]) == {"ratings": []}


def test_every_element_of_a_dump_is_read_or_reported(spark, tmp_folder):
    # Made-up dumps: a line break inside the second of three elements, elements of another kind, no JSON at all.
    entry = '{"%d-a-b": {"ride": {"people": [{"id": 1}%s,{"id": 2}]}, "rating": [], "status": true}}'
    dumps = {"mixed": "[" + "\n,".join(entry % (i, "\n" if i == 1 else "") for i in range(3)) + "]\n",
             "trailing": "[\n" + ",\n".join(entry % (i, "") for i in range(3)) + "\n]",
             "other": '[{"0-a-b": {"status": false}}\n,17\n,{"2-a-b": 5}]', "cut": '[{"0-a-b": {"status"', "empty": "[]"}
    for name, text in dumps.items():
        with open(f"{tmp_folder}/{name}.json", "w") as f:
            f.write(text)
    found = {name: [] for name in dumps}
    for r in files.scan_detail_dump(spark, tmp_folder).orderBy("file", "block", "line", "attempt_seq").collect():
        found[r.file.split("/")[-1][:-5]].append((r.trip_id, r.status))
    whole = [(f"{i}-a-b", "ok") for i in range(3)]
    assert found == {"mixed": whole, "trailing": whole, "cut": [(None, "unreadable")], "empty": [],
                     "other": [("0-a-b", "failed"), (None, "unreadable"), (None, "unreadable")]}


def test_detail_dump_is_split_by_line(spark, tmp_folder):
    # Made-up dumps: one element a line, and one with line breaks inside elements.
    dump = [{f"{i}-a-b": {"ride": {"n": i}, "rating": [], "status": True, "web_scrape_time": i}} for i in range(300)]
    with open(f"{tmp_folder}/lines.json", "w") as f:
        f.write("[" + "\n,".join(json.dumps(e) for e in dump) + "]\n")
    with open(f"{tmp_folder}/broken lines.json", "w") as f:
        json.dump(dump, f, indent=1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.scan_detail_dump(spark, tmp_folder).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name in ("/lines.json", "lines.json"):
        own = sorted((r for r in rows if r.file.endswith(name) and (name[0] == "/" or "broken" in r.file)),
                     key=lambda r: (r.block, r.line, r.attempt_seq))
        assert [(r.trip_id, r.status, json.loads(r.ride)["n"]) for r in own] == [(f"{i}-a-b", "ok", i) for i in range(300)]
        assert (len({r.task for r in own}) > 1) == (name[0] == "/")


def test_rides_with_path_dates(spark, tmp_folder):
    df = spark.createDataFrame([("12-a-b", 0)], "trip_id string, row_no int")
    df.write.parquet(f"{tmp_folder}/archive/2024-02-09/2024-02-07_parsed_trip_results")
    out = files.scan_rides_with_file_date(spark, f"{tmp_folder}/archive").first()
    assert str(out.file_date) == "2024-02-09" and out.num_id == 12


def test_snapshot_csv_round_trip(spark, sf_dir, tmp_folder):
    snaps = S._snapshots(spark, sf_dir)
    files.write_snapshots_csv(snaps, f"{tmp_folder}/snap", ["scrape_date"])
    paths = []
    for root, _, names in os.walk(f"{tmp_folder}/snap"):
        paths += [os.path.join(root, n) for n in names if n.endswith(".csv")]
    back = files.read_snapshot_csvs(spark, paths)
    assert back.count() == snaps.count()
    key = ["seq", "trip_id", "price", "start_date_time", "api_scrape_time"]
    assert back.select(*key).exceptAll(snaps.select(*key)).count() == 0


def test_first_seen_and_latest_per_trip(spark, sf_dir):
    snaps = S._snapshots(spark, sf_dir)
    seen = S.first_seen_iteration(snaps)
    assert seen.where(F.col("iter_found") > F.col("day_counter")).count() == 0
    latest = S.latest_per_trip(snaps)
    versions = S.latest_trip_versions(snaps)
    assert latest.count() == versions.count()
    assert latest.select("scrape_date", "num_id", "seq").exceptAll(
        versions.select("scrape_date", "num_id", "seq")).count() == 0


def test_previous_in_key_splits_a_hot_key(spark):
    from ridesnap.operators.sequence import previous_in_key

    rows = [("hot", t, f"v{t}") for t in range(300)] + [("cold", t, f"c{t}") for t in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    out = previous_in_key(df, ["k"], ["t"], ["v"], partitions=7).collect()
    got = {(r.k, r.t): r.prev_v for r in out}
    assert len(got) == 303
    assert got[("hot", 0)] is None and got[("cold", 0)] is None
    assert all(got[("hot", t)] == f"v{t - 1}" for t in range(1, 300))
    assert all(got[("cold", t)] == f"c{t - 1}" for t in range(1, 3))


def test_day_csv_files_found_by_name_and_aligned(spark, tmp_folder):
    folder = f"{tmp_folder}/polls"
    os.makedirs(folder)
    with open(f"{folder}/2024-03-01_snapshot_0.csv", "w") as f:
        f.write("seq,trip_id,price\n1,7-a-b,10.5\n")
    with open(f"{folder}/2024-03-01_snapshot_1.csv", "w") as f:
        f.write("price,trip_id,seq,num_id\n11.5,8-a-b,2,8\n")
    with open(f"{folder}/2024-03-02_snapshot_0.csv", "w") as f:
        f.write("seq,trip_id\n3,9-a-b\n")
    out = files.scan_snapshot_csvs(spark, folder, "2024-03-01")
    assert sorted((r.seq, r.trip_id, r.price, r.num_id) for r in out.collect()) == [
        (1, "7-a-b", 10.5, None), (2, "8-a-b", 11.5, 8)]
    assert files.scan_snapshot_csvs(spark, folder, "2024-03-05").count() == 0
