"""Streaming jobs equal their batch results for any batch split and after a restart."""

from __future__ import annotations

import pytest
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridesnap.plans import details as D
from ridesnap.plans import people as P
from ridesnap.plans import search as Q
from ridesnap.plans import snapshots as S
from ridesnap.sources.tables import read_table
from ridesnap.streaming import jobs as J
from ridesnap.streaming.keyed_table import compact_table, newest_batch, read_keyed_table
from tests.compare import assert_same_rows

CASES = [
    (J.run_incremental_latest, J.INCREMENTAL_LATEST_SQL),
    (J.run_streaming_attempt_status, J.STREAMING_ATTEMPT_STATUS_SQL),
    (J.run_streaming_search_outcomes, J.STREAMING_SEARCH_OUTCOMES_SQL),
    (J.run_rides_stream_upsert, J.RIDES_STREAM_UPSERT_SQL),
    (J.run_streaming_ride_ratings, J.STREAMING_RIDE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def land_in_chunks(df, folder, n, order):
    """Write ``df`` as ``n`` files in ``order`` into ``folder``; return their paths."""
    paths = []
    bucketed = df.withColumn("_b", F.ntile(n).over(Window.orderBy(*order)))
    for b in range(1, n + 1):
        p = f"{folder}/part-{b:03d}"
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_incremental_latest_across_batches_and_restart(spark, small_dir, tmp_folder):
    snaps = read_table(spark, small_dir, "snapshots")
    landing = f"{tmp_folder}/landing"
    land_in_chunks(snaps, f"{tmp_folder}/staged", 4, [F.desc("seq")])
    os.makedirs(landing)
    staged = sorted(os.listdir(f"{tmp_folder}/staged"))
    work = f"{tmp_folder}/work"

    def land(names):
        for name in names:
            for f in os.listdir(f"{tmp_folder}/staged/{name}"):
                if f.endswith(".parquet"):
                    shutil.copy(f"{tmp_folder}/staged/{name}/{f}", f"{landing}/{name}-{f}")

    land(staged[:2])
    J.incremental_latest(spark, landing, work, max_files_per_trigger=1)
    land(staged[2:])
    got = J.incremental_latest(spark, landing, work, max_files_per_trigger=1)
    again = J.incremental_latest(spark, landing, work, max_files_per_trigger=1)
    expected = S.latest_trip_versions(snaps).select(*J.LATEST_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(again.collect()) == sorted(expected.collect())


def test_attempt_status_and_outcomes_in_many_batches(spark, small_dir, tmp_folder):
    att = read_table(spark, small_dir, "attempts")
    land_in_chunks(att, f"{tmp_folder}/att", 3, [F.desc("attempt_seq")])
    got = J.streaming_attempt_status(spark, f"{tmp_folder}/att/*", f"{tmp_folder}/w1",
                                     max_files_per_trigger=1)
    c = D.classify_attempts(att)
    exp = c.groupBy("trip_id").agg(
        F.max("attempt_seq").alias("last_attempt_seq"),
        F.max_by("status", "attempt_seq").alias("status"),
        F.max_by("scrape_date", "attempt_seq").alias("scrape_date"),
        F.count(F.lit(1)).alias("attempts"))
    assert sorted(got.collect()) == sorted(exp.select(*J.STATUS_COLUMNS).collect())
    pages = read_table(spark, small_dir, "search_pages")
    land_in_chunks(pages, f"{tmp_folder}/pages", 3, ["fetched_at", "request_id", "page_no"])
    out = J.streaming_search_outcomes(spark, f"{tmp_folder}/pages/*", f"{tmp_folder}/w2",
                                      max_files_per_trigger=1)
    batch = (Q.search_page_outcomes(pages).groupBy("scrape_date", "run_ts", "outcome")
             .agg(F.count(F.lit(1)).alias("pages")))
    assert sorted(out.collect()) == sorted(batch.collect())


def test_ride_stream_equals_batch_upsert(spark, small_dir, tmp_folder):
    rides = read_table(spark, small_dir, "rides")
    land_in_chunks(rides, f"{tmp_folder}/rides", 3, [F.desc("source_file"), "row_no"])
    got = J.rides_stream_upsert(spark, f"{tmp_folder}/rides/*", f"{tmp_folder}/w",
                                max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(P.rides_upsert(rides).collect())


def test_ride_stream_restart_and_file_seen_twice(spark, small_dir, tmp_folder):
    rides = read_table(spark, small_dir, "rides")
    staged = f"{tmp_folder}/staged"
    land_in_chunks(rides, staged, 3, ["source_file", "row_no"])
    landing = f"{tmp_folder}/landing"
    os.makedirs(landing)
    parts = sorted(os.listdir(staged))
    names = []
    for name in parts:
        for f in os.listdir(f"{staged}/{name}"):
            if f.endswith(".parquet"):
                names.append((f"{staged}/{name}/{f}", f"{landing}/{name}-{f}"))
    work = f"{tmp_folder}/work"
    shutil.copy(*names[0])
    J.rides_stream_upsert(spark, landing, work)
    for src, dst in names[1:]:
        shutil.copy(src, dst)
    J.rides_stream_upsert(spark, landing, work)
    # The first file lands again under another name: its rows change nothing.
    shutil.copy(names[0][0], f"{landing}/again.parquet")
    got = J.rides_stream_upsert(spark, landing, work)
    assert sorted(got.collect()) == sorted(P.rides_upsert(rides).collect())


def test_late_rows_update_their_own_day(spark, tmp_folder):
    schema = ("seq bigint, scrape_date date, day_counter int, origin_dept int, commune string, "
              "coord string, dest_dept int, api_scrape_time timestamp_ntz, link string, "
              "trip_id string, num_id bigint, start_date_time string, end_date_time string, "
              "price double")
    import datetime as dt
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    t = dt.datetime(2024, 3, 1, 6)
    first = [(1, d1, 0, 1, "P", "c", 2, t, None, "7-a-b", 7, "2024-03-01T20:00:00", None, 10.0),
             (2, d2, 0, 1, "P", "c", 2, t, None, "7-a-b", 7, "2024-03-03T20:00:00", None, 30.0)]
    late = [(3, d1, 3, 1, "P", "c", 2, t, None, "7-a-b", 7, "2024-03-01T21:00:00", None, 12.0)]
    landing = f"{tmp_folder}/landing"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/a")
    work = f"{tmp_folder}/work"
    J.incremental_latest(spark, f"{landing}/*", work)
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{landing}/b")
    got = {(r.scrape_date, r.num_id): (r.day_counter, r.iter_found, r.price)
           for r in J.incremental_latest(spark, f"{landing}/*", work).collect()}
    assert got == {(d1, 7): (3, 0, 12.0), (d2, 7): (0, 0, 30.0)}


def test_streams_in_small_batches_equal_batch(spark, small_dir, tmp_folder):
    snaps = read_table(spark, small_dir, "snapshots")
    land_in_chunks(snaps, f"{tmp_folder}/snaps", 2, ["seq"])
    got = J.incremental_latest(spark, f"{tmp_folder}/snaps/*", f"{tmp_folder}/w1",
                               max_files_per_trigger=1)
    expected = S.latest_trip_versions(snaps).select(*J.LATEST_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())
    pages = read_table(spark, small_dir, "search_pages")
    land_in_chunks(pages, f"{tmp_folder}/pages", 2, ["fetched_at", "request_id", "page_no"])
    out = J.streaming_search_outcomes(spark, f"{tmp_folder}/pages/*", f"{tmp_folder}/w2",
                                      max_files_per_trigger=1)
    batch = (Q.search_page_outcomes(pages).groupBy("scrape_date", "run_ts", "outcome")
             .agg(F.count(F.lit(1)).alias("pages")))
    assert sorted(out.collect()) == sorted(batch.collect())


def test_empty_landing_gives_an_empty_table(spark, tmp_folder):
    landing = f"{tmp_folder}/landing"
    os.makedirs(landing)
    got = J.rides_stream_upsert(spark, landing, f"{tmp_folder}/w")
    assert got.count() == 0 and got.columns == J.RIDE_COLUMNS
    out = J.incremental_latest(spark, landing, f"{tmp_folder}/w2")
    assert out.count() == 0 and out.columns == J.LATEST_COLUMNS


def test_compacted_table_reads_the_same(spark, small_dir, tmp_folder):
    rides = read_table(spark, small_dir, "rides")
    schema = J.ride_rows(rides).schema
    land_in_chunks(rides, f"{tmp_folder}/staged", 3, ["source_file", "row_no"])
    landing = f"{tmp_folder}/landing"
    os.makedirs(landing)
    staged = sorted(os.listdir(f"{tmp_folder}/staged"))

    def land(names):
        for name in names:
            for f in os.listdir(f"{tmp_folder}/staged/{name}"):
                if f.endswith(".parquet"):
                    shutil.copy(f"{tmp_folder}/staged/{name}/{f}", f"{landing}/{name}-{f}")

    work = f"{tmp_folder}/work"
    land(staged[:2])
    J.rides_stream_upsert(spark, landing, work, max_files_per_trigger=1)
    upto = compact_table(spark, f"{work}/table", J.merge_rides, schema)
    assert upto is not None
    assert compact_table(spark, f"{work}/table", J.merge_rides, schema) == upto
    land(staged[2:])
    got = J.rides_stream_upsert(spark, landing, work, max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(P.rides_upsert(rides).collect())
    # A snapshot whose writer died has no success marker: it is ignored, then completed.
    newest = newest_batch(spark, f"{work}/table")
    J.ride_rows(rides).limit(3).write.parquet(f"{work}/table_compacted/upto={newest}")
    os.remove(f"{work}/table_compacted/upto={newest}/_SUCCESS")
    for _ in range(2):
        again = read_keyed_table(spark, f"{work}/table", J.merge_rides, schema)
        assert sorted(again.collect()) == sorted(got.collect())
        assert compact_table(spark, f"{work}/table", J.merge_rides, schema) == newest


def test_stream_reads_partitioned_folder(spark, small_dir, tmp_folder):
    snaps = read_table(spark, small_dir, "snapshots")
    snaps.write.partitionBy("scrape_date").parquet(f"{tmp_folder}/snapshots.parquet")
    got = J.run_incremental_latest(spark, tmp_folder).select(*J.LATEST_COLUMNS)
    expected = S.latest_trip_versions(snaps).select(*J.LATEST_COLUMNS)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_streams_keep_no_state_and_count_copies_once(spark, small_dir, tmp_folder):
    attempts = read_table(spark, small_dir, "attempts")
    landing, work = f"{tmp_folder}/landing", f"{tmp_folder}/work"
    once = sorted(J.streaming_attempt_status(
        spark, J.landing_source(spark, small_dir, "attempts"), f"{tmp_folder}/once").collect())
    for _ in range(2):
        attempts.coalesce(1).write.mode("append").parquet(landing)
        got = J.streaming_attempt_status(spark, landing, work)
        assert sorted(got.collect()) == once
    assert not os.path.exists(f"{work}/checkpoint/state")


def test_ratings_match_whichever_lands_first(spark, small_dir, tmp_folder):
    expected = J.run_streaming_ride_ratings(spark, small_dir)
    attempts, pages = (read_table(spark, small_dir, t) for t in ("attempts", "rating_pages"))
    numbers = D.rating_lists(pages).join(D.attempt_outcomes(attempts).where("status = 'ok'"), "attempt_seq")
    assert (expected.where("n_ratings > 0").select("attempt_seq", "n_ratings")
            .exceptAll(numbers.select("attempt_seq", "n_ratings")).count() == 0)
    folders = [f"{tmp_folder}/{t}" for t in ("attempts", "rating_pages")]
    # Pages land before their attempts in the first half and after them in the second.
    for wave in ("attempt_seq % 2 = 0", "attempt_seq % 2 = 1"):
        early = wave.endswith("0")
        attempts.where(wave if not early else "false").repartition(3).write.mode("append").parquet(folders[0])
        pages.where(wave if early else "true").repartition(3).write.mode("append").parquet(folders[1])
        J.streaming_ride_ratings(spark, *folders, f"{tmp_folder}/work", max_files_per_trigger=1)
    attempts.repartition(2).write.mode("append").parquet(folders[0])
    found = J.streaming_ride_ratings(spark, *folders, f"{tmp_folder}/work")
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_missing_rating_pages(spark):
    fetches = spark.createDataFrame([(i, f"{i}-a-b") for i in (1, 2, 3, 4)], "attempt_seq bigint, trip_id string")
    # Made-up pages: one of three failed, none rated, no page at all, a page number beyond the last.
    bodies = [(1, 1, 200, '{"ratings":[{},{}],"pager":{"pages":3}}'), (1, 2, 500, "<html>"),
              (1, 3, 200, '{"ratings":[{}],"pager":{"pages":3}}'), (2, 1, 200, "{}"),
              (4, 1, 503, None), (4, 2, 200, '{"ratings":[{}]}')]
    pages = spark.createDataFrame(bodies, "attempt_seq bigint, page_no int, http_status int, body string")
    found = J.match_ratings(fetches, J.rating_page_rows(pages)).orderBy("attempt_seq").drop("trip_id").collect()
    assert [tuple(r) for r in found] == [(1, 3, 3, [2]), (2, 0, 1, []), (3, 0, 1, [1]), (4, 1, 1, [1])]
