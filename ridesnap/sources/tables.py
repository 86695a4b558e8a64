"""Readers for the landed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridesnap.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows while the path does not exist.

    Every other failure, such as denied access, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def file_system(spark: SparkSession, location: str) -> tuple:
    """The Hadoop file system of a location, and the location as its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _matches(spark: SparkSession, pattern: str) -> list:
    """Hadoop paths that match a glob pattern."""
    store, path = file_system(spark, pattern)
    return [found.getPath() for found in store.globStatus(path) or []]


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """What lies in ``parent``; nothing if it does not exist."""
    return sorted(path.getName() for path in _matches(spark, f"{parent}/*"))


def folder_numbers(spark: SparkSession, parent: str, name: str, finished: bool = False) -> list[int]:
    """The numbers N of the ``<name>=N`` folders in ``parent``.

    With ``finished``, only folders whose write was committed count.
    """
    if finished:
        folders = [marker.getParent() for marker in _matches(spark, f"{parent}/{name}=*/_SUCCESS")]
    else:
        folders = _matches(spark, f"{parent}/{name}=*")
    return sorted(int(folder.getName().split("=")[1]) for folder in folders)


def write_run(rows: DataFrame, path: str, run_id: str, by: Sequence[str] = ()) -> None:
    """Append one run's rows, partitioned by the columns ``by`` and ``run_id``.

    Earlier runs stay as they are.  A ``run_id`` that is already stored is
    refused, because writing it again would double its rows.
    """
    if _matches(rows.sparkSession, "/".join([path.rstrip("/"), *["*" for _ in by], f"run_id={run_id}"])):
        raise FileExistsError(f"run {run_id} is already stored in {path}")
    (rows.withColumn("run_id", F.lit(run_id)).write.mode("append")
     .partitionBy(*by, "run_id").parquet(path))


def stored_run(rows: DataFrame, path: str, run_id: str = "first", by: Sequence[str] = ("scrape_date",)) -> DataFrame:
    """Store one run's rows in the table at ``path`` and read them back from there."""
    write_run(rows, path, run_id, by)
    return read_latest_run(rows.sparkSession, path, by, rows.schema)


def stored_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Where the result of ``write`` lies below ``folder``; it is made only if it is not there yet.

    Every try writes a folder of its own.  One that stopped halfway has no end
    marker and is never read.
    """
    done = sorted(marker.getParent().toString() for marker in _matches(spark, f"{folder}/*/_SUCCESS"))
    if not done:
        done = [f"{folder}/{uuid.uuid4().hex}"]
        write(done[0])
    return done[0]


def read_latest_run(spark: SparkSession, path: str, by: Sequence[str] = (),
                    schema: StructType | None = None) -> DataFrame:
    """The rows of the largest ``run_id``, for each value of the partition columns ``by``.

    ``schema`` (without ``run_id``) is needed where no run may have had any rows.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("run_id", StringType())]))
    stored = reader.parquet(path)
    # One row per stored partition at most.
    latest = stored.groupBy(*by).agg(F.max("run_id").alias("run_id"))
    return stored.join(F.broadcast(latest), [*by, "run_id"], "left_semi").select(
        *(schema.names if schema is not None else [c for c in stored.columns if c != "run_id"]))
