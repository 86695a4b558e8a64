"""Exact duplicates: texts that are the same once white space is deleted.

Copies are combined in three steps so that no task ever gathers a large
group: each map task first reduces its own copies (Spark's partial
aggregate), the survivors merge by digest and salt, and the few winners per
salt merge by digest.  Every step groups by the full content next to the
digest, so two texts with the same digest are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import BLANKS, read_table, stored


def sha256(content: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(content, 256)


def exact_duplicates(docs: DataFrame, salts: int = 16,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the copy that stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  Of equal texts
    the one with the most code points before normalising stays, then the one
    with the smallest doc_id.  A null text counts as empty, and all empty
    texts are copies of each other.  Rows that repeat a doc_id with an equal
    text are each reported and share their ``kept`` flag; a null doc_id sorts
    before all others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.translate(text, BLANKS, "")
    rows = docs.select("doc_id", F.char_length(text).alias("n_chars"),
                       content.alias("content"), digest(content).alias("digest"))
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "salt", "content")
              .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"),
                   F.count(F.lit(1)).alias("n")))
    merged = (salted.groupBy("digest", "content")
              .agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
              .select("digest", "content", F.col("best.doc_id").alias("keep_id"), "group_size"))
    groups = stored(merged.drop("content"), "exact-dedup")
    if groups.count() == groups.select("digest").distinct().count():
        found = rows.drop("content").join(groups, "digest")
    else:
        # Different texts share a digest: only the content tells them apart.
        found = rows.join(merged, ["digest", "content"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every landed document."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
