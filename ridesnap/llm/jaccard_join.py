"""Near duplicates by the Jaccard similarity of their word shingles.

A size-aware join: small sets are matched by enumerating their subsets of the
size that two similar sets must share; large sets, which have too many
subsets, are matched by inverted lists.  The threshold fixes the boundary: it
is the size up to which similar sets differ by at most one item on each side,
so that leaving out one item at a time is enough.  A list holds the sets whose minima under the
same few random orders agree, that is, the sets that share one random subset.

Sets that share a list are gathered into clusters, and within a cluster each
set is compared exactly with the inverted index of the others.  Large clusters
are compared in blocks.  Equal sets are joined beforehand and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.components import connected_components
from ridesnap.llm.shared import read_table, stored, unused
from ridesnap.llm.word_hashing import mixed, shingles

ROWS = 5
# Chance to share no list, for two large sets exactly at the threshold.
MISS = 1e-8


def list_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the lists that a set belongs to.

    Any two different sets with a similarity of ``percent`` share a key: for
    small sets always, for large ones but for a chance of ``MISS``.
    """
    similar = percent / 100
    n, keys = len(items), [items.sum(dtype=np.uint64, keepdims=True)]
    # Up to this size similar sets differ by at most one item on each side.
    small = ceil(2 / (1 - similar)) - 1
    if n <= small + 1:
        keys.append(keys[0] - items)
    if n >= int(small * similar):
        bands = ceil(log(MISS) / log(1 - similar ** ROWS))
        factors = np.random.default_rng(percent).integers(0, 1 << 31, (2, bands * ROWS, 1), np.uint32)
        short = (items >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(bands * ROWS, 0xFFFFFFFF, np.uint32)
        for at in range(0, n, 1024):
            hashed = short[at:at + 1024] * (2 * factors[0] + np.uint32(1)) + factors[1]
            np.minimum(lowest, hashed.min(axis=1), out=lowest)
        band = np.arange(1, bands + 1, dtype=np.uint64)
        for part in lowest.reshape(bands, ROWS).T:
            band = mixed(band + part)
        keys.append(band)
    return mixed(np.concatenate(keys)).view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` similarity would.

    Each set in turn counts its overlap with all later ones in one scan;
    sets that are already connected need no further link.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        other = group[i + 1:] != group[i]
        if not other.any():
            continue
        mark = np.zeros(len(values), np.int64)
        mark[numbers[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(mark[numbers[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        near = other & (100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared))
        for j in np.flatnonzero(near) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def near_duplicates(docs: DataFrame, percent: int = 80, length: int = 5,
                    block: int = 256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents are linked when the sets of their ``length``-word shingles have
    a Jaccard similarity of at least ``percent`` in a hundred; component_id is
    the smallest doc_id that links lead to, the document itself included.
    Letters A to Z count as small.  A text with fewer words is one shingle;
    null and empty texts, and texts without words, are linked with nothing.
    Rows without a doc_id are left out.
    Clusters are compared in blocks of about ``block`` documents.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                items = shingles(text, length)
                rows.append((doc_id, len(items), int(items.sum(dtype=np.uint64).astype(np.int64)),
                             list_keys(items, percent) if len(items) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_key", "keys"])

    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(texts.mapInPandas(
        describe, "doc_id long, n long, set_key long, keys array<long>"), "shingle-sets")
    # Equal sets are one node, named after their smallest doc_id.
    nodes = stored(rows.filter("n > 0").groupBy("set_key", "n").agg(F.min("doc_id").alias("node")),
                   "shingle-nodes")
    lists = (rows.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode("keys").alias("key")))
    shared = stored(lists.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .filter("first < last").drop("last"), "shared-lists")
    clusters = connected_components(lists.join(shared, "key").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")))

    # Every pair of blocks of a cluster is one comparison.
    sized = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    placed = (clusters.join(sized, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select(F.col("node").alias("doc_id"), F.xxhash64(
                  "component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, ids, sets = None, [], []

        def links() -> pd.DataFrame:
            found = linked(sets, percent) if len(sets) > 1 else []
            return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

        for batch in batches:
            for key, doc_id, text in zip(batch["task"], batch["doc_id"], batch["text"], strict=True):
                if key != task:
                    yield links()
                    task, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingles(text, length))
        yield links()

    # Clustered documents grow with the corpus, so their list is never broadcast.
    compared = (texts.join(placed.hint("merge"), "doc_id").repartition("task").sortWithinPartitions("task")
                .select("task", "doc_id", "text").mapInPandas(compare, "a long, b long"))
    found = connected_components(compared)
    named = nodes.join(found, "node", "left").select(
        "set_key", "n", F.coalesce("component", "node").alias("component_id"))
    empty = rows.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"),
                                        F.col("doc_id").alias("component_id"))
    return (rows.join(named, ["set_key", "n"])
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(empty))


def keep_one(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id.

    Rows with the same doc_id and text are one document.  Rows without a
    doc_id are compared like all others and stay if no document of their
    group has one.
    """
    # Ids may be missing or repeated, so documents are compared under a key of their own.
    name = unused("_key", docs)
    keyed = docs.withColumn(name, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.coalesce("text", F.lit(""))))
    groups = near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"), **settings)
    ids = keyed.select(F.col(name).alias("doc_id"), F.col("doc_id").alias("id")).distinct()
    best = (groups.join(ids, "doc_id").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
            .select(F.col("first.doc_id").alias(name)))
    return keyed.dropDuplicates([name]).join(best, name, "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of landed documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85, length=4)
