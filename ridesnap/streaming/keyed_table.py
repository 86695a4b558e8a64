"""A keyed table that grows by one small result per batch.

Every batch is reduced by itself and appended under its own folder
``_batch=<id>``; readers reduce the stored results once more with the same
function.  The reduction must not care how rows were grouped or how often a
row is seen (``max_by``, ``min``, ``distinct``), which gives three things:
rows may arrive at any time and in any order, a batch replayed after a
failure changes nothing, and a stream keeps no state between batches.

A long-running table accumulates batch folders.  ``compact_table`` writes
the table as of the newest batch ``B`` to ``<table>_compacted/upto=B``;
readers then take that snapshot plus only the batch folders after ``B``, so
older ones are no longer read and can be archived.  A snapshot counts once
its write has finished; a half-written one is completed by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ridesnap.sources.tables import folder_numbers, read_or_empty

Reduction = Callable[[DataFrame], DataFrame]


def append_batch(reduced: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one batch's reduced rows; storing them twice does no harm."""
    reduced.write.mode("append").parquet(f"{table_dir}/_batch={batch_id}")


def start_sink(landed: DataFrame, reduction: Reduction, table_dir: str, checkpoint_dir: str,
               processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start feeding a stream of landed rows into ``table_dir``.

    Without ``processing_time`` the query takes what has landed and stops.
    """
    writer = (landed.writeStream
              .foreachBatch(lambda batch, batch_id: append_batch(reduction(batch), table_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def read_keyed_table(spark: SparkSession, table_dir: str, reduction: Reduction,
                     schema: StructType) -> DataFrame:
    """The current table; no rows while nothing has been stored yet."""
    stored = StructType([*schema.fields, StructField("_batch", LongType())])
    batches = read_or_empty(spark, table_dir, stored)
    upto = _compacted_upto(spark, table_dir)
    if upto is None:
        return reduction(batches.drop("_batch"))
    snapshot = spark.read.schema(schema).parquet(f"{_compacted_dir(table_dir)}/upto={upto}")
    return reduction(snapshot.unionByName(batches.where(F.col("_batch") > upto).drop("_batch")))


def _compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_compacted"


def _compacted_upto(spark: SparkSession, table_dir: str) -> int | None:
    return max(folder_numbers(spark, _compacted_dir(table_dir), "upto", finished=True), default=None)


def newest_batch(spark: SparkSession, table_dir: str) -> int | None:
    """The highest batch id stored so far."""
    return max(folder_numbers(spark, table_dir, "_batch"), default=None)


def compact_table(spark: SparkSession, table_dir: str, reduction: Reduction,
                  schema: StructType) -> int | None:
    """Write the current table as of the newest batch; return that batch id.

    Run it between triggers, not while a batch is being stored.  Compacting
    twice at the same batch does nothing.
    """
    newest = newest_batch(spark, table_dir)
    if newest is None or newest == _compacted_upto(spark, table_dir):
        return newest
    current = read_keyed_table(spark, table_dir, reduction, schema)
    current.write.mode("append").parquet(f"{_compacted_dir(table_dir)}/upto={newest}")
    return newest


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
