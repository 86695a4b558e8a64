"""All snapshot rows in trip order, so that one trip is found without reading everything.

The store is a folder of files that follow each other in the order of trip
number, day, poll and landing, and an index with one row per file: the trip
numbers it spans, and how many rows stand before it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.operators.ordering import sort_snapshots
from ridesnap.session import run_folder
from ridesnap.sources.schemas import schema_of
from ridesnap.sources.tables import read_table

STORE_ORDER = ["num_id", "scrape_date", "day_counter", "seq"]


def write_trip_store(snapshots: DataFrame, path: str, files: int | None = None) -> None:
    """Write the store to a new folder; rows without a trip number come last.

    A trip that is listed very often is cut over several of the ``files`` (by
    default as many as Spark's shuffle partitions).
    """
    spark = snapshots.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_snapshots(snapshots, STORE_ORDER, partitions=files).write.parquet(f"{path}/rows")
    spans = (spark.read.schema(snapshots.schema).parquet(f"{path}/rows")
             .groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.min("num_id").alias("first_num_id"),
                  F.max("num_id").alias("last_num_id")))
    # Tasks are numbered in the order of their rows, and so are the files of a task.
    order = Window.orderBy(F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("int"), "file")
    (spans.withColumn("first_pos", F.sum("n_rows").over(order) - F.col("n_rows"))
     .coalesce(1).write.parquet(f"{path}/index"))


def read_trip_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows with ``pos``, their place in the store counted from 0."""
    index = spark.read.parquet(f"{path}/index").select("file", "first_pos")
    columns = schema_of("snapshots").names
    rows = spark.read.schema(schema_of("snapshots")).parquet(f"{path}/rows").select(
        *columns, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row per file.
    return rows.join(F.broadcast(index), "file").select((F.col("first_pos") + F.col("row")).alias("pos"), *columns)


def trip_history(spark: SparkSession, path: str, num_id: int) -> DataFrame:
    """All rows of one trip in store order, read from the few files that can hold it."""
    spans = F.lit(num_id).between(F.col("first_num_id"), F.col("last_num_id"))
    files = [unquote(r["file"]) for r in spark.read.parquet(f"{path}/index").where(spans).collect()]
    if not files:
        return spark.createDataFrame([], schema_of("snapshots"))
    rows = spark.read.schema(schema_of("snapshots")).parquet(*files).where(F.col("num_id") == num_id)
    return sort_snapshots(rows, STORE_ORDER)


def run_sorted_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed snapshots in trip order and read the store back."""
    path = run_folder(spark, "trip_store")
    write_trip_store(read_table(spark, data_dir, "snapshots"), path)
    return read_trip_store(spark, path)


# ---------------------------------------------------------------- result SQL

SORTED_TRIP_STORE_SQL = r"""
SELECT row_number() OVER (ORDER BY num_id NULLS LAST, scrape_date, day_counter, seq) - 1 AS pos, *
FROM snapshots
"""
