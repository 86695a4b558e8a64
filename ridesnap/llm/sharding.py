"""Sharding by extendible hashing.

A document's shard is the shortest prefix of its hash whose bucket fits the
byte limit.  The directory starts with one bucket; only buckets over the limit
split on a further bit, so small buckets stay whole and a growing corpus
changes few shards.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, stored, unused

SHARD_BYTES = 64 << 20


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - bits)


def build_directory(keyed: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Directory of ``keyed`` (hash, n_bytes), and its number of bits.

    One row per used hash prefix of that many bits: cell, shard (the bits of
    the bucket that the cell belongs to), depth, shard_bytes, shard_rows.
    """
    total = keyed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = ceil(log2(max(1, total / max_bytes))) + 3
    while True:
        cells = stored(keyed.groupBy(_prefix(F.col("hash"), bits).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"),
            F.min("hash").alias("low"), F.max("hash").alias("high")), "shard-cells")
        # More bits help as long as an oversized cell holds two hashes.
        if bits >= 63 or cells.filter((F.col("bytes") > max_bytes)
                                      & (F.col("low") < F.col("high"))).isEmpty():
            break
        bits = min(63, bits + 3)
    paths = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
             .withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)")))
    fitting = (paths.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"),
        F.min("low").alias("low"), F.max("high").alias("high"))
        .filter((F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high"))
                | (F.col("depth") == bits)).drop("low", "high"))
    # A bucket that fits has only fitting buckets below it: the shallowest is the shard.
    leaves = (paths.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"])
              .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_rows"))
                                   .alias("leaf")))
    bit_text = F.lpad(F.bin("leaf.prefix"), bits, "0")
    shard = F.when(F.col("leaf.depth") == 0, "").otherwise(F.expr(
        "right(bits, leaf.depth)"))
    directory = leaves.withColumn("bits", bit_text).select(
        "cell", shard.alias("shard"), "leaf.depth", "leaf.shard_bytes", "leaf.shard_rows")
    return directory, bits


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with shard, depth, shard_bytes and shard_rows.

    Sizes are UTF-8 bytes of the text; null texts have none.  Rows are told
    apart by doc_id and text: repeated rows stay together, and a single
    document (with its copies) over the limit is a shard of its own.  Columns
    of ``docs`` named like a result column are replaced.
    """
    key = F.xxhash64("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keyed = stored(docs.select(key.alias("hash"), n_bytes.alias("n_bytes")), "shard-keys")
    directory, bits = build_directory(keyed, max_bytes)
    added = ["shard", "depth", "shard_bytes", "shard_rows"]
    own = docs.drop(*added)
    cell = unused("_cell", docs)
    found = own.withColumn(cell, _prefix(key, bits)).join(directory.withColumnRenamed("cell", cell), cell)
    return found.select(*own.columns, *added)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``, which must not exist."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def run_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every landed document."""
    docs = read_table(spark, data_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    keyed = stored(docs.select("doc_id", key.alias("hash"), n_bytes.alias("n_bytes")), "shard-keys")
    directory, bits = build_directory(keyed, SHARD_BYTES)
    return (keyed.withColumn("cell", _prefix(F.col("hash"), bits)).join(directory, "cell")
            .select("doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_rows"))
