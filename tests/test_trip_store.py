"""The trip store: order over its files, lookups that read few of them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import functions as F

from ridesnap.plans import trip_store as T
from ridesnap.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


def test_matches_result_sql(spark, sf_dir, duck):
    assert_same_rows(T.run_sorted_trip_store(spark, sf_dir), duck.sql(T.SORTED_TRIP_STORE_SQL).df())


def test_lookup_reads_few_files(spark, small_dir, tmp_folder):
    snapshots = read_table(spark, small_dir, "snapshots")
    T.write_trip_store(snapshots.repartition(7), f"{tmp_folder}/store", files=20)
    assert spark.read.parquet(f"{tmp_folder}/store/index").count() >= 15
    for num_id in [r.num_id for r in snapshots.where("num_id is not null").select("num_id").distinct().limit(5).collect()]:
        found = T.trip_history(spark, f"{tmp_folder}/store", num_id)
        assert len(found.inputFiles()) <= 2
        expected = snapshots.where(F.col("num_id") == num_id)
        assert rows_of(found.toPandas(), found.columns) == rows_of(expected.toPandas(), found.columns)
        order = [(r.scrape_date, r.day_counter, r.seq) for r in found.collect()]
        assert order == sorted(order)
    missing = T.trip_history(spark, f"{tmp_folder}/store", -5)
    assert missing.count() == 0 and missing.columns == snapshots.columns


def test_busy_trip_is_cut_over_files(spark, small_dir, tmp_folder):
    one = read_table(spark, small_dir, "snapshots").withColumn("num_id", F.lit(7).cast("bigint"))
    T.write_trip_store(one, f"{tmp_folder}/a b", files=6)
    found = T.trip_history(spark, f"{tmp_folder}/a b", 7)
    assert found.count() == one.count() and len([unquote(f) for f in found.inputFiles()]) >= 5
    assert T.read_trip_store(spark, f"{tmp_folder}/a b").select("pos").distinct().count() == one.count()
