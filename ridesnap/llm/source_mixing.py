"""Mix sources to target weights.

Every source is cut into blocks of about equal word counts by the hash of its
documents, and its target says how many blocks the mix draws, repeats
included.  A splitting tree deals those blocks to output shards: at every
node a multivariate hypergeometric draw says how many blocks of each source go
to the left half, exactly as if all blocks had been shuffled and cut in two.
Each shard then reads its own run of blocks and shuffles them locally, so no
step ever sorts or counts the whole corpus in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.llm.shared import BLANK_WORD, read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)


def share_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words to take per source: all words shared by weight, at most ``most`` times its size.

    What a source cannot take is shared among the others by their weights.
    """
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        rest -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def shard_quotas(shard: int, shards: int, blocks: list[int], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source for one output shard.

    Walks from the root of the splitting tree to the shard.  A node's draw
    depends only on its range of shards, so all walks agree.
    """
    low, high, left_of = 0, shards, np.zeros(len(blocks), np.int64)
    here = np.array(blocks, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        n = int(here.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            here, n, method="marginals")
        if shard < middle:
            high, here = middle, left
        else:
            low, left_of, here = middle, left_of + left, here - left
    return left_of, here


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0,
             block_words: int = 50_000, shard_words: int = 1_000_000,
             seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How to mix ``docs`` (doc_id, source, text): sizes, sources and draws.

    * sizes: doc_id, source, size, hash per document.
    * sources: number, source_size, target, blocks and rounds (how often the
      whole source is taken) of each source, one small row per source.
    * draws: the shards that each block (number, block) goes to, by round, and
      for a block that the last round takes in part, the hashes of ``only``
      those documents that it takes.

    Sources take ``weights`` in code point order, repeating, null last.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(BLANK_WORD)), F.lit(0))
        .cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("hash")), "mix-sizes")
    spark = docs.sparkSession
    # One number per source comes to the driver.
    found = sorted(((r["source"], r["size"]) for r in
                    sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    totals = [size for _, size in found]
    targets = share_targets(totals, [weights[i % len(weights)] for i in range(len(found))], most)
    blocks = [max(1, ceil(size / block_words)) for size in totals]
    rounds = [min(int(t // s), int(most)) if s else 0 for t, s in zip(targets, totals, strict=True)]
    rest = [t - r * s for t, r, s in zip(targets, rounds, totals, strict=True)]
    sources = spark.createDataFrame(
        [(i, name, size, target, n, r, left) for i, ((name, size), target, n, r, left)
         in enumerate(zip(found, targets, blocks, rounds, rest, strict=True))],
        "number int, source string, source_size long, target double, blocks long, rounds int, rest double")

    # The last round of each source ends inside one of its blocks.
    filled = (with_block(sizes, sources).groupBy("number", "block", "rest")
              .agg(F.sum("size").alias("size"))
              .withColumn("end", F.sum("size").over(Window.partitionBy("number").orderBy("block"))))
    last = (filled.filter("end > rest").groupBy("number")
            .agg(F.min(F.struct("block", (F.col("rest") - F.col("end") + F.col("size")).alias("left")))
                 .alias("last")).select("number", "last.*"))
    ends = {r["number"]: r for r in last.collect()}
    last = spark.createDataFrame([(i, r["block"], r["left"]) for i, r in ends.items()],
                                 "number int, block long, left double")
    partly = (with_block(sizes.filter("size > 0"), sources).join(F.broadcast(last), ["number", "block"])
              .groupBy("number", "block", "left", "hash").agg(F.sum("size").alias("size"))
              .groupBy("number", "block").applyInPandas(fill_up, "number int, block long, only array<long>"))

    drawn = [r * n + (ends[i]["block"] + 1 if i in ends else 0)
             for i, (r, n) in enumerate(zip(rounds, blocks, strict=True))]
    shards = max(1, ceil(sum(targets) / shard_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_quotas(int(shard), shards, drawn, seed)
                yield pd.DataFrame({"number": np.arange(len(n)), "first": first, "n": n,
                                    "shard": shard}).query("n > 0")

    runs = spark.range(shards).mapInPandas(deal, "number int, first long, n long, shard long")
    draws = (runs.select("number", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
             .join(F.broadcast(sources.select("number", "blocks")), "number")
             .groupBy("number", F.expr("draw % blocks").alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct(F.expr("draw div blocks").alias("round"), "shard")))
                  .alias("draws"))
             .join(partly, ["number", "block"], "left"))
    return sizes, sources, draws


def fill_up(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block, in hash order, that together come closest below ``left`` words.

    Documents that no longer fit are passed over.  A block has a bounded
    number of words, so it also has a bounded number of such documents.
    """
    left, chosen = block["left"].iloc[0], []
    for key, size in sorted(zip(block["hash"], block["size"], strict=True)):
        if size <= left:
            left -= size
            chosen.append(key)
    return pd.DataFrame({"number": block["number"].iloc[:1], "block": block["block"].iloc[:1],
                         "only": [chosen]})


def with_block(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (source, hash, ...) with the columns of their source and their block."""
    own = F.broadcast(sources.withColumnRenamed("source", "_source"))
    return (rows.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("block", F.pmod("hash", "blocks")))


def with_draws(rows: DataFrame, sources: DataFrame, draws: DataFrame) -> DataFrame:
    """``rows`` (source, hash, ...) with ``draws``, a round and shard for each time they are taken."""
    placed = with_block(rows, sources).join(draws, ["number", "block"], "left")
    whole = F.col("only").isNull() | F.array_contains("only", F.col("hash"))
    taken = F.filter("draws", lambda d: (d["round"] < F.col("rounds")) | whole)
    return placed.withColumn("draws", F.coalesce(taken, F.array()))


def mix_sources(docs: DataFrame, **settings: object) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, source, text, ...), some left out, some repeated.

    Rows come shard by shard in shuffled order.  ``settings`` are those of
    ``plan_mix``.  Null and empty texts have size 0 and are drawn like others;
    repeated rows are drawn together; an empty table stays empty.
    """
    _, sources, draws = plan_mix(docs, **settings)
    seed = settings.get("seed", 7)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source",
                       F.xxhash64(F.lit(seed), "doc_id").alias("hash"))
    taken = (with_draws(rows, sources, draws).select("row", "hash", F.explode("draws").alias("draw"))
             .repartition("draw.shard")
             .sortWithinPartitions("draw.shard", F.xxhash64("hash", "draw.round")))
    return taken.select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every landed document the mix takes."""
    sizes, sources, draws = plan_mix(read_table(spark, data_dir, "documents"))
    return with_draws(sizes, sources, draws).select(
        "doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"))
