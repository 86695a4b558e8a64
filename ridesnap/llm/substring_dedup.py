"""Remove passages that an earlier document already has.

Every word position starts a suffix; two suffixes that agree on their first
``window`` words meet in one node of the corpus' suffix tree at that depth.
The tree is never built in one place.  Suffixes are partitioned by a short run
of words that each window picks from its own content, so equal windows always
fall into the same partition, and only partitions with several documents go
on.  There, neighbouring suffixes form one branch while their whole surrounding
is the same; only branches that differ are compared suffix by suffix.  Nodes
are found by hash aggregation, which reduces a passage that a third of all
documents share before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, stored
from ridesnap.llm.word_hashing import mixed, run_hashes, word_hashes

# Words in the run that names a suffix's partition.
PICK = 8


def branches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows that pick the same run of words, as one branch each.

    Returns the hash of the picked run, the hash of all words that the branch
    covers, its first window and its number of windows.
    """
    runs = run_hashes(words, PICK)
    picked = np.concatenate([
        sliding_window_view(runs[at:at + 65_536 + window - PICK], window - PICK + 1).argmin(axis=1) + at
        for at in range(0, len(words) - window + 1, 65_536)])
    picked += np.arange(len(picked)) % 65_536
    first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
    n = np.diff(np.r_[first, len(picked)])
    # All windows of a branch hold its run, so the first and the last overlap and cover it.
    whole = run_hashes(words, window)
    content = mixed(whole[first] + mixed(whole[first + n - 1] + n.astype(np.uint64)))
    return runs[picked[first]], content, first, n


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Spans of words (start, end) per doc_id that also occur in a document with a smaller doc_id.

    Every window of ``window`` words whose sequence starts in such a document
    lies in a span, and every span consists of such windows.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(text)
                if len(words) >= window:
                    run, content, first, n = branches(words, window)
                    parts.append(pd.DataFrame({"doc_id": doc_id, "run": run.view(np.int64),
                                               "content": content.view(np.int64), "first": first, "n": n}))
            if parts:
                yield pd.concat(parts)

    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInPandas(
        describe, "doc_id long, run long, content long, first int, n int"), "suffix-branches")
    # Stored, so that the join has a shuffle of its own, which can be split at a common passage.
    several = stored(found.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                     .filter("low < high").select("run"), "suffix-runs")
    shared = stored(found.join(several, "run"), "suffix-shared")
    nodes = stored(shared.groupBy("run", "content").agg(F.min("doc_id").alias("owner")), "suffix-nodes")
    owned = shared.join(nodes, ["run", "content"])
    whole = owned.filter("doc_id > owner").select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n") + (window - 1)).alias("end"))

    # Branches with one run of words but different surroundings may still share some windows.
    split = stored(nodes.groupBy("run").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("run"),
                   "suffix-splits")
    compared = (owned.filter("doc_id = owner").join(split, "run").groupBy("doc_id")
                .agg(F.collect_list("first").alias("first"), F.collect_list("n").alias("n")))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, first, n in zip(*(batch[c] for c in ("doc_id", "text", "first", "n")), strict=True):
                at = np.concatenate([np.arange(a, a + k) for a, k in zip(first, n, strict=True)])
                hashes = run_hashes(word_hashes(text), window)
                at = np.unique(at[at < len(hashes)])
                yield pd.DataFrame({"doc_id": doc_id, "start": at, "node": hashes[at].view(np.int64)})

    single = stored(texts.join(compared, "doc_id").mapInPandas(
        suffixes, "doc_id long, start int, node long"), "suffixes")
    least = stored(single.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .filter("low < high").drop("high"), "suffix-least")
    partly = single.join(least, "node").filter("doc_id > low").select(
        "doc_id", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without the words that ``repeated_spans`` covers.

    Columns: doc_id, text (kept words joined by one space), n_words,
    n_removed.  Null texts and texts without words become empty.  A doc_id
    names one text: repeated rows get equal results and never count as an
    earlier copy of each other.  Rows without a doc_id are left whole.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(
        F.collect_list("start").alias("start"), F.collect_list("end").alias("end"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, start, end in zip(batch["text"], batch["start"], batch["end"], strict=True):
                # Bytes split at the same six blanks that separate words here.
                words = (text or "").encode("utf-8", "surrogatepass").split()
                n, kept = len(words), words
                if start is not None:
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, np.minimum(start, n), 1)
                    np.add.at(change, np.minimum(end, n), -1)
                    keep = np.cumsum(change)[:n] == 0
                    kept = [w for w, k in zip(words, keep, strict=True) if k]
                rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), n, n - len(kept)))
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])], axis=1)

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left").select(
        F.col("doc_id").cast("string").alias("id"), "text", "start", "end")
    return joined.mapInPandas(cut, "id string, text string, n_words long, n_removed long").select(
        F.col("id").cast("long").alias("doc_id"), "text", "n_words", "n_removed")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every landed document once repeated passages are gone."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
