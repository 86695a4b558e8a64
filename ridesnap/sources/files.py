"""Readers and writers for landed files other than the Parquet tables."""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ridesnap.functions.ids import num_id_before_dash
from ridesnap.functions.jsonbody import parse_json
from ridesnap.functions.times import file_date_of
from ridesnap.operators.reshape import union_by_name
from ridesnap.sources.schemas import schema_of
from ridesnap.sources.tables import folder_names

# How text survives CSV files: quotes are doubled, outer spaces are kept, and an
# empty field (NULL) differs from a quoted empty text.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
# Text may hold line breaks; no text equals this stand-in for NULL.
CSV_READ = {**CSV_TEXT, "multiLine": True, "nullValue": "\x00null"}

# Header names in the published prefecture file, by column of the place table.
PUBLISHED_PLACE_COLUMNS = {"dept_code": "DeptNum", "dept_name": "DeptNom", "commune": "Commune",
                           "site_name": "Nom", "lat": "LatDD", "lon": "LonDD"}


def scan_places_csv(spark: SparkSession, path: str, sep: str = ";",
                    columns: Mapping[str, str] | None = None) -> DataFrame:
    """Read the place list from a CSV file with a header; codes stay text.

    ``columns`` maps columns of the place table to header names (by default
    they are the same), for example ``PUBLISHED_PLACE_COLUMNS``.  Their order
    is free and further columns are ignored; a missing one is an error.
    """
    found = spark.read.options(**CSV_READ, sep=sep).csv(path)
    fields = schema_of("places").fields
    names = columns or {f.name: f.name for f in fields}
    missing = sorted(set(names.values()) - set(found.columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return found.select(*[F.col(f"`{names[f.name]}`").try_cast(f.dataType).alias(f.name) for f in fields])


def scan_snapshots_for_day(spark: SparkSession, path: str,
                           day: dt.date | str | None = None) -> DataFrame:
    """Read a snapshot store written partitioned by ``scrape_date``.

    Parquet binds columns by name and ``mergeSchema`` unions the file
    schemas, so files that order their columns differently line up and a
    column missing from a file is NULL for its rows.  A ``day`` filter
    prunes the scan to that day's partition folder.  A store without days has
    no rows.
    """
    if not any(name.startswith("scrape_date=") for name in folder_names(spark, path)):
        return spark.createDataFrame([], schema_of("snapshots"))
    df = spark.read.option("mergeSchema", True).parquet(path)
    if day is not None:
        df = df.where(F.col("scrape_date") == F.lit(day).cast("date"))
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema_of("snapshots").fields])


def scan_snapshots_for_days(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """The rows of all ``days`` (scrape_date) in a snapshot store, such as days found by another job.

    The days are one row per calendar day at most and are broadcast; Spark then
    opens only their partition folders, although it learns the days at run time.
    """
    return scan_snapshots_for_day(spark, path).join(F.broadcast(days.select("scrape_date")), "scrape_date", "left_semi")


def read_snapshot_csvs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read snapshot CSV files whose headers may name columns in any order.

    Spark's CSV reader binds columns by position, so files are read together
    with all others of the same header, and the frames are combined by name.
    A column that a file lacks comes from a ``name=value`` folder above it,
    or is NULL.  ``paths`` is a list of file names, not data.
    """
    if not paths:
        return spark.createDataFrame([], schema_of("snapshots"))
    lines = (spark.read.text(list(paths)).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where(F.col("file_block_start") == 0).withColumn("line", F.monotonically_increasing_id()))
    headers = (lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list("file_path").alias("files")))
    # One row per distinct header, with the names of its files.
    frames = [_read_csv_layout(spark, next(csv.reader([r["header"]])), [unquote(f) for f in r["files"]])
              for r in headers.collect()]
    return union_by_name(frames)


def _read_csv_layout(spark: SparkSession, header: list[str], files: list[str]) -> DataFrame:
    layout = StructType([StructField(name, StringType()) for name in header])
    rows = (spark.read.schema(layout).options(**CSV_READ).csv(files)
            .select("*", F.col("_metadata.file_path").alias("_path")))

    def value(name: str) -> Column:
        return F.col(name) if name in header else F.nullif(
            F.regexp_extract("_path", f"/{name}=([^/]*)/", 1), F.lit(""))

    return rows.select(*[value(f.name).try_cast(f.dataType).alias(f.name)
                         for f in schema_of("snapshots").fields])


def scan_snapshot_csvs(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    """Read all snapshot CSV files below ``folder``, or those of one day.

    A file belongs to a day if its name, or a folder between it and
    ``folder``, holds the date.  Files are listed with the binary-file source
    (paths only, no contents); a day has few files per poll, so the list is
    small.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .option("pathGlobFilter", "*.csv").load(folder).select("path"))
    top = folder.rstrip("/") + "/"
    paths = sorted(r.path for r in listing.collect())
    return read_snapshot_csvs(spark, [p for p in paths if day is None or str(day) in p.split(top)[-1]])


DUMP_ENTRY = ("array<map<string, struct<ride: string, rating: array<string>, status: string, "
              "web_scrape_time: bigint>>>")


def scan_detail_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read detail dumps stored as one JSON array of ``{trip_id: entry}`` objects.

    One row per attempt; ``block``, ``line`` and ``attempt_seq`` (position in
    the line's part of the array) give the order within a ``file``.  The mixed ``status`` (true, false, "Deleted", null)
    becomes ``ok``, ``failed``, ``deleted`` or NULL; ``ride`` and each
    ``rating`` page stay raw JSON text.

    Files whose lines hold whole elements are split over several tasks.  A
    file with a line that does not is read in one piece.  Elements that are no
    such objects, and files that are no JSON array, give a row without a
    trip_id whose status is ``unreadable``.
    """
    place = ["file", "block", "line"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    part = F.concat(F.lit("["), F.regexp_replace("value", r"^\s*[\[,]|[\],]\s*$", ""), F.lit("]"))
    # A break inside an element leaves brackets open on its line.  Only file names are collected.
    broken = [r["file"] for r in lines.where(parse_json(part).isNull()).select("file").distinct().collect()]
    text = lines.select(*place, part.alias("value"))
    if broken:
        text = text.where(~F.col("file").isin(broken)).unionByName(
            spark.read.text([unquote(f) for f in broken], wholetext=True).select(
                F.col("_metadata.file_path").alias("file"), F.lit(0).cast("bigint").alias("block"),
                F.lit(0).cast("bigint").alias("line"), "value"))
    # An empty array is a whole dump; anything else that gives no entries is unreadable.
    entries = (text.where(~F.col("value").rlike(r"^\s*\[\s*\]\s*$"))
               .select(*place, F.posexplode_outer(F.from_json("value", DUMP_ENTRY)).alias("attempt_seq", "entry")))
    rows = entries.select(*place, F.coalesce("attempt_seq", F.lit(0)).cast("bigint").alias("attempt_seq"),
                          F.explode_outer("entry").alias("trip_id", "e"))
    status = F.lower(F.col("e.status"))
    return rows.select(
        *place, "attempt_seq", "trip_id", F.col("e.ride").alias("ride"),
        F.col("e.rating").alias("rating"),
        F.when(F.col("trip_id").isNull() | F.col("e").isNull(), "unreadable")
        .when(status == "true", "ok").when(status == "false", "failed")
        .when(status == "deleted", "deleted").alias("status"),
        F.col("e.web_scrape_time").alias("web_scrape_time"))


def scan_rides_with_file_date(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed ride files (Parquet) tagged with their path's date and trip number.

    Sub-folders (such as dated archive folders) are read too.
    ``source_file`` is taken from the file metadata when the files do not
    carry it.
    """
    df = spark.read.option("recursiveFileLookup", True).parquet(path)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return (df.withColumn("file_date", file_date_of("source_file"))
            .withColumn("num_id", num_id_before_dash("trip_id")))


def scan_asset_inventory(spark: SparkSession, store_dir: str,
                         pattern: str = "*.jpeg") -> DataFrame:
    """List stored images (path, length, modification time) without reading them.

    Only the listing columns are selected, so the binary source never loads
    file contents; it skips zero-length files.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).load(store_dir)
            .select("path", "length",
                    F.col("modificationTime").cast("timestamp_ntz").alias("modification_time")))


def _csv_safe(df: DataFrame) -> DataFrame:
    nested = (StructType, ArrayType, MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def write_snapshots_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table as CSV with a header; nested columns are written as JSON text.

    No row index column is written; an existing folder is an error rather
    than replaced.
    """
    writer = (_csv_safe(df).write.mode("errorifexists").options(**CSV_TEXT)
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_poll_archive(snapshots: DataFrame, path: str) -> None:
    """Store every poll as CSV files in a folder named after its day and number, rows shuffled.

    Read it back with :func:`scan_snapshot_csvs`.  A large poll is split over
    several files.
    """
    poll = ["scrape_date", "day_counter"]
    mixed = (snapshots.hint("rebalance", *[F.col(c) for c in poll])
             .sortWithinPartitions(*poll, F.rand()))
    write_snapshots_csv(mixed, path, partition_by=poll)
