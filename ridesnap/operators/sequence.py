"""The previous row of every key, without one task per key.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one
task, so a key holding a large share of the rows overloads that task.
Here the rows are range-partitioned by (key, order): Spark samples the
sort keys and cuts a hot key into several contiguous pieces.  ``lag``
then runs inside each (piece, key) group, and the first row of a piece
takes the last row of the key's previous piece, found on a small table
with one row per piece and key.  The partition numbers are fixed once by
checkpointing the range-partitioned rows to the shared checkpoint folder,
so a recomputed stage cannot cut the pieces differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridesnap.session import checkpoint_root


def previous_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    carry: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``prev_<c>`` for each ``carry`` column: its value on the
    previous row of the same ``keys`` by ``order`` (NULL on a key's first row).

    ``order`` must be a total order within a key.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order, carry = list(keys), list(order), list(carry)
    ranged = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_piece", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_piece", *keys).orderBy(*order)
    rows = ranged.withColumn("_rn", F.row_number().over(within))
    for c in carry:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(within))
    last = ranged.groupBy("_piece", *keys).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_piece")
    boundary = (last.withColumn("_before", F.lag("_last").over(before))
                .where(F.col("_before").isNotNull()).select("_piece", *keys, "_before"))
    fixed = rows.join(boundary, ["_piece", *keys], "left")
    for c in carry:
        fixed = fixed.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_before")[c])
                                 .otherwise(F.col(f"prev_{c}")))
    return fixed.drop("_piece", "_rn", "_before")
