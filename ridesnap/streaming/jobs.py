"""Incremental jobs over landed files.

Each job reads a landing folder as a file stream, reduces every micro-batch
by itself and appends the result to a keyed table (see
:mod:`ridesnap.streaming.keyed_table`).  Run them with an available-now
trigger from a scheduler, or with a processing-time trigger as a service;
the final table equals the batch job over the same files whatever the
arrival order or batch split.

The streams keep no state between batches: rows may land days late and
still belong to their day, and the keyed table alone grows with the keys.

A job is made of two or three small functions: ``*_rows`` turns landed rows
into rows of the keyed table, ``merge_*`` reduces such rows, and a job that
counts does so when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.functions.jsonbody import get_path, is_json_object, parse_json
from ridesnap.operators.dedup import latest_per_key
from ridesnap.plans.details import RATING_TYPE, attempt_status
from ridesnap.plans.people import with_file_date
from ridesnap.plans.search import parse_search_pages
from ridesnap.plans.snapshots import trip_rows
from ridesnap.session import run_folder
from ridesnap.sources.schemas import SCHEMAS
from ridesnap.streaming.keyed_table import Reduction, read_keyed_table, run_to_completion, start_sink


def read_landing(spark: SparkSession, table: str, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_source(spark: SparkSession, data_dir: str, table: str) -> str:
    """What a file stream reads for ``<data_dir>/<table>.parquet``.

    A folder is read as it is, so that its partition columns are found.  File
    streams watch folders only; for a single file, a glob that matches just
    that file acts as the folder (the last letter becomes a one-letter class).
    """
    folder = data_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return f"{folder}/{table}.parquet"
    return f"{folder}/{table[:-1]}[{table[-1]}].parquet"


def _bring_up_to_date(landed: DataFrame, to_rows: Reduction, merge: Reduction, work_dir: str) -> DataFrame:
    """Feed what has landed into the keyed table under ``work_dir`` and read that table."""
    table = f"{work_dir}/table"
    run_to_completion(start_sink(landed, lambda batch: merge(to_rows(batch)), table,
                                 f"{work_dir}/checkpoint"))
    return read_keyed_table(landed.sparkSession, table, merge, to_rows(landed).schema)


# --------------------------------------------------------- latest versions

LATEST_COLUMNS = ["scrape_date", "num_id", "seq", "trip_id", "day_counter", "iter_found",
                  "start_date_time", "price"]


def latest_rows(snapshots: DataFrame) -> DataFrame:
    """Each trip row as the latest and the first sighting it would be on its own."""
    return trip_rows(snapshots).withColumn("iter_found", F.col("day_counter")).select(*LATEST_COLUMNS)


def merge_latest(rows: DataFrame) -> DataFrame:
    """Latest row and first poll per trip and day."""
    return latest_per_key(rows, ["scrape_date", "num_id"], ["day_counter", "seq"],
                          payload=["seq", "trip_id", "day_counter", "start_date_time", "price"],
                          extra={"iter_found": F.min("iter_found")}).select(*LATEST_COLUMNS)


def incremental_latest(spark: SparkSession, source: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the latest-version table up to date with the landed snapshot files."""
    landed = read_landing(spark, "snapshots", source, max_files_per_trigger)
    return _bring_up_to_date(landed, latest_rows, merge_latest, work_dir)


# ------------------------------------------------------------ attempt status

STATUS_COLUMNS = ["trip_id", "last_attempt_seq", "status", "scrape_date", "attempts"]


def status_rows(attempts: DataFrame) -> DataFrame:
    """Attempts with their status, without response bodies."""
    return attempts.select("attempt_seq", "trip_id", "scrape_date", attempt_status().alias("status"))


def streaming_attempt_status(spark: SparkSession, source: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per trip, its latest attempt's status and its number of attempts.

    The keyed table holds one compact row per attempt, so that copies of an
    attempt, in the same or in different batches, count once.
    """
    landed = read_landing(spark, "attempts", source, max_files_per_trigger)
    attempts = _bring_up_to_date(landed, status_rows, DataFrame.distinct, work_dir)
    return (latest_per_key(attempts, ["trip_id"], ["attempt_seq"],
                           payload=["attempt_seq", "status", "scrape_date"],
                           extra={"attempts": F.count(F.lit(1))})
            .withColumnRenamed("attempt_seq", "last_attempt_seq").select(*STATUS_COLUMNS))


# ------------------------------------------------------------ page outcomes

def outcome_rows(pages: DataFrame) -> DataFrame:
    """Pages with their outcome, without bodies."""
    return parse_search_pages(pages).select("request_id", "page_no", "scrape_date", "run_ts", "outcome")


def streaming_search_outcomes(spark: SparkSession, source: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct pages per poll and outcome.

    The keyed table holds one compact row per page; copies count once.
    """
    landed = read_landing(spark, "search_pages", source, max_files_per_trigger)
    pages = _bring_up_to_date(landed, outcome_rows, DataFrame.distinct, work_dir)
    return pages.groupBy("scrape_date", "run_ts", "outcome").agg(F.count(F.lit(1)).alias("pages"))


# ------------------------------------------------------------- ride upserts

RIDE_COLUMNS = ["trip_id", "source_file", "row_no", "file_date", "web_scrape_time", "driver_id",
                "n_passengers"]


def ride_rows(rides: DataFrame) -> DataFrame:
    """Parsed rides with their file date and number of passengers."""
    passengers = F.size(F.filter("passengers", lambda p: p.isNotNull()))
    return (with_file_date(rides).withColumn("n_passengers", F.coalesce(passengers, F.lit(0)))
            .select(*RIDE_COLUMNS))


def merge_rides(rows: DataFrame) -> DataFrame:
    """The newest parse of every trip."""
    return latest_per_key(rows, ["trip_id"], ["web_scrape_time", "file_date", "source_file", "row_no"])


def rides_stream_upsert(spark: SparkSession, source: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the current ride table up to date with the landed ride files."""
    landed = read_landing(spark, "rides", source, max_files_per_trigger)
    return _bring_up_to_date(landed, ride_rows, merge_rides, work_dir)


# ----------------------------------------------------- ride fetches and ratings

def fetch_rows(attempts: DataFrame) -> DataFrame:
    """Attempts that fetched their ride."""
    return (attempts.select("attempt_seq", "trip_id", "scrape_date", attempt_status().alias("status"))
            .where(F.col("status") == "ok").drop("status"))


def rating_page_rows(rating_pages: DataFrame) -> DataFrame:
    """Rating pages without their texts: whether they answered and count, and the number of ratings and pages."""
    body = parse_json("body")
    pages = rating_pages.select(
        "attempt_seq", "page_no", "http_status", is_json_object("body", body).alias("readable"),
        F.size(get_path(body, "$.ratings", RATING_TYPE)).alias("n"), get_path(body, "$.pager.pages", "int").alias("pages"))
    answered = F.coalesce((F.col("http_status") == 200) & F.col("readable"), F.lit(False))
    return pages.select("attempt_seq", "page_no", answered.alias("answered"),
                        F.when(answered, F.col("n")).alias("n_ratings"),
                        F.when(answered & F.col("n").isNotNull(), F.col("pages")).alias("pages"))


def match_ratings(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Every fetched ride with its number of ratings and the rating pages that are still missing.

    The newest page that tells how many pages there are counts; a ride without
    such a page has one.
    """
    per_attempt = pages.groupBy("attempt_seq").agg(
        F.sum("n_ratings").cast("int").alias("n_ratings"),
        F.max_by("pages", F.when(F.col("pages").isNotNull(), F.col("page_no"))).alias("pages"),
        F.collect_set(F.when(F.col("answered"), F.col("page_no"))).alias("answered"))
    expected = F.coalesce("pages", F.lit(1))
    numbers = F.when(expected > 0, F.sequence(F.lit(1), expected)).otherwise(F.array().cast("array<int>"))
    return fetches.join(per_attempt, "attempt_seq", "left").select(
        *fetches.columns, F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), expected.alias("pages_expected"),
        F.array_sort(F.array_except(numbers, F.coalesce("answered", F.array().cast("array<int>")))).alias("missing_pages"))


def streaming_ride_ratings(spark: SparkSession, attempts: str, rating_pages: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Match ride fetches with their rating pages as files of both land, whichever lands first.

    Each stream has a checkpoint and a keyed table of its own, of one compact
    row per attempt or page; they are joined when the result is read, so a page
    may arrive at any time before or after its attempt.
    """
    fetches = _bring_up_to_date(read_landing(spark, "attempts", attempts, max_files_per_trigger),
                                fetch_rows, DataFrame.distinct, f"{work_dir}/attempts")
    pages = _bring_up_to_date(read_landing(spark, "rating_pages", rating_pages, max_files_per_trigger),
                              rating_page_rows, DataFrame.distinct, f"{work_dir}/rating_pages")
    return match_ratings(fetches, pages)


# ---------------------------------------------------------------- entry points

def run_incremental_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed table of ``data_dir`` through :func:`incremental_latest` with a fresh
    checkpoint under the shared folder, and return the final keyed table."""
    return incremental_latest(spark, landing_source(spark, data_dir, "snapshots"),
                              run_folder(spark, "incremental_latest"))


def run_streaming_attempt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed table of ``data_dir`` through :func:`streaming_attempt_status` with a fresh
    checkpoint under the shared folder, and return the final keyed table."""
    return streaming_attempt_status(spark, landing_source(spark, data_dir, "attempts"),
                                    run_folder(spark, "streaming_attempt_status"))


def run_streaming_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed table of ``data_dir`` through :func:`streaming_search_outcomes` with a fresh
    checkpoint under the shared folder, and return the final keyed table."""
    return streaming_search_outcomes(spark, landing_source(spark, data_dir, "search_pages"),
                                     run_folder(spark, "streaming_search_outcomes"))


def run_rides_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed table of ``data_dir`` through :func:`rides_stream_upsert` with a fresh
    checkpoint under the shared folder, and return the final keyed table."""
    return rides_stream_upsert(spark, landing_source(spark, data_dir, "rides"),
                               run_folder(spark, "rides_stream_upsert"))


def run_streaming_ride_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed tables of ``data_dir`` through :func:`streaming_ride_ratings` with fresh
    checkpoints under the shared folder, and return the final matches."""
    return streaming_ride_ratings(spark, landing_source(spark, data_dir, "attempts"),
                                  landing_source(spark, data_dir, "rating_pages"),
                                  run_folder(spark, "streaming_ride_ratings"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables giving the final streamed tables.

INCREMENTAL_LATEST_SQL = r"""
SELECT scrape_date, num_id, seq, trip_id, day_counter, iter_found, start_date_time, price
FROM (SELECT *, min(day_counter) OVER (PARTITION BY scrape_date, num_id) AS iter_found,
             row_number() OVER (PARTITION BY scrape_date, num_id
                                ORDER BY day_counter DESC, seq DESC) AS rn
      FROM snapshots WHERE trip_id IS NOT NULL AND num_id IS NOT NULL) WHERE rn = 1
"""

STREAMING_ATTEMPT_STATUS_SQL = r"""
SELECT trip_id, max(attempt_seq) AS last_attempt_seq, arg_max(status, attempt_seq) AS status,
       arg_max(scrape_date, attempt_seq) AS scrape_date, count(*) AS attempts
FROM (SELECT DISTINCT ON (attempt_seq) *,
             CASE WHEN session_ok = false THEN 'failed'
                  WHEN landing_status IN (403, 502) THEN 'failed'
                  WHEN ride_status = 404 THEN 'deleted'
                  WHEN ride_status IS NULL OR ride_status >= 400 OR error IS NOT NULL THEN 'failed'
                  ELSE 'ok' END AS status
      FROM attempts)
GROUP BY trip_id
"""

STREAMING_SEARCH_OUTCOMES_SQL = r"""
SELECT scrape_date, run_ts, outcome, count(*) AS pages
FROM (SELECT *,
        CASE WHEN NOT json_valid(body) THEN 'decode_error'
             WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.trips') = 'ARRAY' THEN 'ok'
             ELSE 'api_error' END AS outcome
      FROM (SELECT DISTINCT ON (request_id, page_no) * FROM search_pages))
GROUP BY 1, 2, 3
"""

RIDES_STREAM_UPSERT_SQL = r"""
SELECT trip_id, source_file, row_no, file_date, web_scrape_time, driver_id,
       CAST(coalesce(len(list_filter(passengers, lambda p: p IS NOT NULL)), 0) AS INT)
         AS n_passengers
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY web_scrape_time DESC,
                  file_date DESC NULLS LAST, source_file DESC, row_no DESC) AS rn
      FROM (SELECT *, TRY_CAST(nullif(regexp_extract(source_file,
                        '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS file_date
            FROM rides))
WHERE rn = 1
"""

STREAMING_RIDE_RATINGS_SQL = r"""
WITH fetched AS (
  SELECT DISTINCT attempt_seq, trip_id, scrape_date FROM attempts
  WHERE session_ok IS DISTINCT FROM false AND coalesce(landing_status, 0) NOT IN (403, 502)
    AND ride_status < 400 AND error IS NULL),
pages AS (
  SELECT attempt_seq, page_no, coalesce(http_status = 200 AND json_type(body) = 'OBJECT', false) AS answered,
         CASE WHEN http_status = 200 AND json_type(body) = 'OBJECT' AND json_type(body, '$.ratings') = 'ARRAY'
              THEN json_array_length(body, '$.ratings') END AS n,
         CAST(json_extract(body, '$.pager.pages') AS INT) AS pages
  FROM (SELECT DISTINCT attempt_seq, page_no, http_status, CASE WHEN json_valid(body) THEN body END AS body
        FROM rating_pages)),
known AS (
  SELECT attempt_seq, sum(n) AS n_ratings, arg_max(pages, page_no) FILTER (n IS NOT NULL AND pages IS NOT NULL) AS pages,
         list(page_no) FILTER (answered) AS answered
  FROM pages GROUP BY 1)
SELECT attempt_seq, trip_id, scrape_date, CAST(coalesce(n_ratings, 0) AS INT) AS n_ratings,
       coalesce(pages, 1) AS pages_expected,
       list_filter(range(1, coalesce(pages, 1) + 1), lambda p: NOT list_contains(coalesce(answered, []), p)) AS missing_pages
FROM fetched LEFT JOIN known USING (attempt_seq)
"""
