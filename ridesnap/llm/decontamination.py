"""Benchmark decontamination: find test passages inside training documents.

The benchmark's word windows are normalised into a hash set that is broadcast
to every task.  Each document's windows are looked up by hash while the text
is scanned, and every hit is verified word by word before it counts.  The
caller then removes either the hit spans or whole documents.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import bound, read_table, stored, unused

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW = 13


def words(text: Column) -> Column:
    """Normalised words of a text; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"{LETTERS}+"), F.lit(0))


def _windows(sequence: Column, length: int) -> Column:
    """Hash of the window that starts at each word; null where fewer words follow."""
    return bound(sequence, lambda w: F.transform(w, lambda _, i: F.when(
        i <= F.size(w) - length, F.xxhash64(F.slice(w, i + 1, length)))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``benchmark`` (item_id, text): key, length, words, items.

    An item shorter than ``window`` is one window; an item without words has
    none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    items = items.withColumn("length", F.least(F.lit(window), F.size("w")))
    starts = items.select("item", "w", "length",
                          F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("i"))
    return (starts.select("item", "length", F.slice("w", F.col("i"), F.col("length")).alias("ngram"))
            .groupBy("length", "ngram").agg(F.collect_set("item").alias("items"))
            .withColumn("key", F.xxhash64("ngram")))


def _text_key(text: Column) -> Column:
    """Hash that tells texts with the same doc_id, or without one, apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       max_broadcast: int = 200_000) -> DataFrame:
    """Hits of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text), one row per doc_id and text.

    Columns: doc_id, text_key (hash of the text), n_words, n_hit (words inside any verified window), items
    (ids of the items found, as sorted strings), spans (start and end of the
    hit windows, in words), contaminated (hit words are at least 5 % of all).

    At most ``max_broadcast`` benchmark windows are broadcast at once; a
    larger benchmark is searched in as many passes as it needs.  Null and
    empty texts have no words and no hits.  An item without an id still hits
    but is not listed.  Repeated rows give one result row.
    """
    grams = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [r[0] for r in grams.select("length").distinct().orderBy("length").collect()]
    passes = max(1, -(-grams.count() // max_broadcast))
    keys = F.concat(*[_windows(F.col("w"), n) for n in lengths or [window]])
    # Position p of the joined key lists is word p % n_words of list p / n_words.
    sizes = F.array(*[F.lit(n) for n in lengths or [window]])
    scanned = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    scanned = scanned.select("doc_id", "text_key", "w", F.size("w").alias("n_words"),
                             F.posexplode_outer(keys).alias("p", "key"))

    def hits(part: int) -> DataFrame:
        own = grams.filter(F.pmod("key", F.lit(passes)) == part).withColumnRenamed("key", "gram_key")
        start = F.col("p") % F.col("n_words")
        same = ((F.col("key") == F.col("gram_key"))
                & (F.slice("w", start + 1, F.col("length")) == F.col("ngram")))
        # The first position stays without a hit, so that every document is counted.
        return (scanned.join(F.broadcast(own), same, "left")
                .filter(F.col("length").isNotNull() | (F.coalesce("p", F.lit(0)) == 0))
                .select("doc_id", "text_key", "n_words", "items",
                        F.when(F.col("length").isNotNull(),
                               F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
                        .alias("span")))

    found = reduce(DataFrame.unionByName, [hits(k) for k in range(passes)])
    merged = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"])))
                              .alias("n")),
        lambda a: a["n"])
    result = merged.withColumn("n_hit", covered)
    return result.withColumn("contaminated", (F.col("n_hit") > 0)
                             & (20 * F.col("n_hit") >= F.col("n_words")))


def _same(docs: DataFrame, found: DataFrame) -> Column:
    """Whether a row of ``docs`` is the text that a row of ``found`` (hit_id, hit_key) judges."""
    return docs["doc_id"].eqNullSafe(found["hit_id"]) & (_text_key(docs["text"]) == found["hit_key"])


def remove_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``found`` marks as contaminated."""
    bad = found.filter("contaminated").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    return docs.join(bad, _same(docs, bad), "left_anti")


def remove_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every hit word cut out of the text, punctuation after it included.

    Texts without hits stay as they are.
    """
    spans = unused("spans", docs)
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("hit_id"),
                                           F.col("text_key").alias("hit_key"), F.col("spans").alias(spans))
    gap = LETTERS.replace("[^", "[")
    pieces = F.regexp_extract_all("text", F.lit(f"{LETTERS}+{gap}*"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(
        spans, lambda s: (s["start"] <= i) & (i < s["end"])))
    cut = F.concat(F.regexp_extract("text", f"^{gap}*", 0), F.array_join(kept, ""))
    joined = docs.join(hit, _same(docs, hit), "left")
    return joined.select(*[F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut).alias("text")
                           if c == "text" else docs[c] for c in docs.columns])


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every landed document, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
