"""Orderings of snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_snapshots(df: DataFrame, keys: Sequence[str] = ("num_id", "day_counter"),
                   partitions: int | None = None) -> DataFrame:
    """Ascending by ``keys`` with NULLs last (Spark's default puts them first).

    A global sort range-partitions the data, so it scales, but only sort
    where the order is the product (a report or an ordered file).
    ``partitions`` fixes the number of partitions and so of written files;
    otherwise their number follows the size of the data.
    """
    order = [F.asc_nulls_last(k) for k in keys]
    if partitions is None:
        return df.orderBy(*order)
    return df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def shuffle_rows(df: DataFrame, key: Sequence[str] | str, seed: str | int = 0) -> DataFrame:
    """``df`` with ``pos``: each row's place in a random order of all rows, counted from 0.

    The order is that of the hashes of ``seed`` and ``key``, so it depends on
    the set of keys alone; ``key`` must identify a row.  Rows are not sorted as
    a whole: hashes are evenly spread, so those with the same first digits are
    ranked by themselves, behind the number of rows with smaller first digits.
    """
    keys = [key] if isinstance(key, str) else list(key)
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]), 256)
    rows = df.withColumn("_digest", digest).withColumn("_part", F.substring("_digest", 1, 4))
    # At most 65,536 rows, whatever the size of the data.
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy("_digest", *keys))
    return (rows.withColumn("_rank", rank).join(F.broadcast(before), "_part")
            .select(*df.columns, (F.col("_before") + F.col("_rank") - 1).alias("pos")))
