"""Each day's trips, published once when the day is closed.

A day is closed by the first row of a day at least two days later; rows of
the day that land after that row are late.  Two streams follow each other:

1. ``split_late`` tells late rows from those on time by their landing numbers,
   so the split does not depend on how rows are cut into batches.
2. Rows on time are reduced to the latest version of each trip under a
   watermark of two days.  Spark writes a day when the watermark passes it and
   then forgets the day's state.

Late rows stay in a table of their own and are counted when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.plans.snapshots import CLOSED_AFTER_DAYS, closing_rows
from ridesnap.session import run_folder
from ridesnap.sources.tables import folder_names, read_or_empty
from ridesnap.streaming.jobs import landing_source, read_landing
from ridesnap.streaming.keyed_table import run_to_completion

ROUTED = ("seq bigint, scrape_date date, num_id bigint, trip_id string, day_counter int, start_date_time string, "
          "price double, late boolean")
VERSION = ["trip_id", "day_counter", "start_date_time", "price"]
PUBLISHED = ("scrape_date date, num_id bigint, latest struct<trip_id: string, day_counter: int, "
             "start_date_time: string, price: double>, iter_found int")


def split_late(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Store one batch's rows under ``late=true`` or ``late=false``.

    ``days`` holds the first landing number of every day up to this batch, one
    row per day.  Storing a batch twice does no harm.
    """
    spark = batch.sparkSession
    days = read_or_empty(spark, f"{work_dir}/days/_batch={batch_id - 1}", "scrape_date date, first_seq bigint")
    days = (batch.groupBy("scrape_date").agg(F.min("seq").alias("first_seq")).unionByName(days)
            .groupBy("scrape_date").agg(F.min("first_seq").alias("first_seq")))
    days.coalesce(1).write.mode("append").parquet(f"{work_dir}/days/_batch={batch_id}")
    stored = spark.read.parquet(f"{work_dir}/days/_batch={batch_id}").distinct()
    closing = closing_rows(stored).select("scrape_date", "closed_by")
    late = F.coalesce(F.col("seq") > F.col("closed_by"), F.lit(False))
    (batch.join(F.broadcast(closing), "scrape_date")
     .select("seq", "scrape_date", "num_id", *VERSION, late.alias("late"), F.lit(batch_id).alias("_batch"))
     .write.mode("append").partitionBy("late", "_batch").parquet(f"{work_dir}/rows"))


def publish_closed(spark: SparkSession, work_dir: str) -> None:
    """Write the trips of every day that the rows on time have closed since the last call."""
    rows = spark.readStream.schema(ROUTED).parquet(f"{work_dir}/rows/late=false")
    # Every row moves the watermark, so rows without a trip stay in, as a trip without a number.
    trips = (rows.withColumn("day", F.timestamp_seconds(F.unix_date("scrape_date").cast("bigint") * 86_400))
             .withWatermark("day", f"{CLOSED_AFTER_DAYS} days")
             .withColumn("num_id", F.when(F.col("trip_id").isNotNull(), F.col("num_id"))))
    latest = trips.groupBy("day", "num_id").agg(
        F.max_by(F.struct(*VERSION), F.struct("day_counter", "seq")).alias("latest"),
        F.min("day_counter").alias("iter_found"))
    day = F.date_from_unix_date((F.unix_seconds("day") / 86_400).cast("int"))
    run_to_completion(latest.select(day.alias("scrape_date"), "num_id", "latest", "iter_found")
                      .writeStream.format("parquet").outputMode("append").partitionBy("scrape_date")
                      .option("path", f"{work_dir}/published").option("checkpointLocation", f"{work_dir}/publishing")
                      .trigger(availableNow=True).start())


def closed_day_trips(spark: SparkSession, source: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the closed days up to date with the landed snapshot files, which arrive in landing order.

    One row per day and trip: its latest version and first poll among the rows
    on time (NULL if there are none), and ``n_late``, its late rows.
    """
    run_to_completion(read_landing(spark, "snapshots", source, max_files_per_trigger).writeStream
                      .foreachBatch(lambda batch, batch_id: split_late(batch, batch_id, work_dir))
                      .option("checkpointLocation", f"{work_dir}/splitting").trigger(availableNow=True).start())
    if folder_names(spark, f"{work_dir}/rows/late=false"):
        publish_closed(spark, work_dir)
    key = ["scrape_date", "num_id"]
    published = read_or_empty(spark, f"{work_dir}/published", PUBLISHED).where(F.col("num_id").isNotNull())
    late = (read_or_empty(spark, f"{work_dir}/rows/late=true", ROUTED)
            .where(F.col("trip_id").isNotNull() & F.col("num_id").isNotNull())
            .groupBy(*key).agg(F.count_distinct("seq").alias("n_late")))
    return published.join(late, key, "full").select(
        *key, "latest.trip_id", "latest.day_counter", "iter_found", "latest.start_date_time", "latest.price",
        F.coalesce("n_late", F.lit(0)).alias("n_late"))


def run_closed_day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed snapshots of ``data_dir`` through :func:`closed_day_trips` with a fresh checkpoint."""
    return closed_day_trips(spark, landing_source(spark, data_dir, "snapshots"), run_folder(spark, "closed_day_trips"))


# ---------------------------------------------------------------- result SQL

CLOSED_DAY_TRIPS_SQL = r"""
WITH days AS (SELECT scrape_date, min(seq) AS first_seq FROM snapshots GROUP BY 1),
closed AS (SELECT a.scrape_date, min(b.first_seq) AS closed_by
           FROM days a JOIN days b ON b.scrape_date >= a.scrape_date + 2 GROUP BY 1),
landed AS (SELECT s.*, s.seq > closed_by AS late
           FROM (SELECT DISTINCT * FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) s
           JOIN closed USING (scrape_date)),
trips AS (SELECT scrape_date, num_id, min(day_counter) FILTER (NOT late) AS iter_found,
                 count(*) FILTER (late) AS n_late
          FROM landed GROUP BY 1, 2),
latest AS (SELECT * FROM landed WHERE NOT late
           QUALIFY row_number() OVER (PARTITION BY scrape_date, num_id ORDER BY day_counter DESC, seq DESC) = 1)
SELECT t.scrape_date, t.num_id, l.trip_id, l.day_counter, t.iter_found, l.start_date_time, l.price, t.n_late
FROM trips t LEFT JOIN latest l ON l.scrape_date = t.scrape_date AND l.num_id = t.num_id
"""
