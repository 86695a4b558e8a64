"""Language identification with a multinomial naive Bayes model.

Texts are cut into overlapping character n-grams, hashed into a fixed number
of buckets.  Training counts buckets per language; the matrix of their log
probabilities is small, whatever the corpus, and is broadcast.  Scoring
gathers matrix rows for whole batches of texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, unused

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
BLOCK = 1 << 19
LETTER = re.compile(r"[^\W\d_]")
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of all texts: buckets (one row per n-gram size), piece starts, piece texts, plain places.

    Texts are lower-cased, padded with spaces and cut into pieces that overlap
    by one n-gram, so memory stays bounded whatever the length of a text.
    Places where an n-gram would reach into the next piece hold ``BUCKETS``.
    A place is plain if n-grams of all sizes start there and have no digit.
    """
    keep, pieces, owners, held = max(SIZES) - 1, [], [], 0

    def hashed():
        joined = "".join(pieces)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        ends = np.cumsum([len(p) for p in pieces])
        starts = ends - [len(p) for p in pieces]
        left = np.repeat(ends, ends - starts) - np.arange(len(codes))
        rows, mixed = [], np.zeros(len(codes), np.uint64)
        for n in SIZES:
            mixed[:len(codes) - n + 1] = (mixed[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * MIX
            mixed ^= mixed >> np.uint64(29)
            rows.append(np.where(left >= n, (mixed * MIX) >> np.uint64(48), BUCKETS).astype(np.int32))
        plain, digit = left >= max(SIZES), (codes >= ord("0")) & (codes <= ord("9"))
        for n in SIZES:
            plain[:len(codes) - n + 1] &= ~digit[n - 1:]
        return np.stack(rows), starts, np.array(owners), plain

    for owner, text in enumerate(texts):
        text = f" {text.lower()} "
        for at in range(0, max(1, len(text) - keep), BLOCK):
            piece = text[at:at + BLOCK + keep]
            pieces.append(piece)
            owners.append(owner)
            held += len(piece)
            if held >= BLOCK:
                yield hashed()
                pieces, owners, held = [], [], 0
    if pieces:
        yield hashed()


def sampled(share: float) -> Column:
    """Picks about ``share`` of all rows by the hash of doc_id and text, however small the share."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) <= min(int(share * 2 ** 63), 2 ** 63 - 1)


def train(labelled: DataFrame, max_texts: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities (bucket by language) from ``labelled`` (doc_id, text, lang).

    About ``max_texts`` rows, chosen by hash, are enough to fit the model;
    smaller tables are used whole.  Rows without text or language are left
    out.  Without any other row the model has no language.
    """
    usable = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = max_texts / max(1, usable.count())
    sample = usable.filter(sampled(share))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums = np.zeros(BUCKETS + 1, np.int64)
                for grams, *_ in gram_blocks(texts):
                    sums += np.bincount(grams.ravel(), minlength=BUCKETS + 1)
                used = np.flatnonzero(sums[:BUCKETS])
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": sums[used]})

    # At most one row per language and bucket comes back.
    table = (sample.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(table["lang"].unique())
    if not langs and not usable.isEmpty():
        raise RuntimeError("no labelled text was sampled; raise max_texts")
    counts = np.ones((BUCKETS, len(langs)))
    counts[table["bucket"], table["lang"].map({x: i for i, x in enumerate(langs)})] += table["n"]
    logs = np.log(counts / counts.sum(axis=0)) if langs else counts
    return langs, np.vstack([logs, np.zeros(len(langs))]).astype(np.float32)


def least_fit(logs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Lowest mean log probability per n-gram to expect of texts in each language (text by language).

    The training texts give the mean and the deviation of an n-gram's log
    probability.  Noisy texts stay within 1.1 deviations of the mean, whatever
    their length; a text with few ``places`` strays further by chance.
    """
    logs = logs[:BUCKETS].astype(np.float64)
    # Without what smoothing adds, these are the frequencies in the training texts.
    share = np.exp(logs) - np.exp(logs.min(axis=0))
    share /= share.sum(axis=0)
    mean = (share * logs).sum(axis=0)
    deviation = np.sqrt((share * (logs - mean) ** 2).sum(axis=0))
    return mean - deviation * (1.1 + 2 / np.sqrt(np.maximum(places, 1)))[:, None]


def identify(docs: DataFrame, langs: list[str], logs: np.ndarray) -> DataFrame:
    """``docs`` with lang_pred, score, fit and least_fit.

    ``score`` is the probability of that language if the text is in one of the
    model's languages.  Whether it is in any shows in ``fit``, the mean log
    probability of its n-grams in that language: below ``least_fit`` the text
    is foreign or no language at all.  N-grams near digits are left out of it,
    as numbers and keys occur in texts of every language; a text without
    others has no fit (minus infinity).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if the model has no language; they have no fit either.  Only
    the text is looked at.  Columns of ``docs`` named like a result column are
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, logs))
    results = ["lang_pred", "score", "fit", "least_fit"]

    @F.pandas_udf("lang_pred string, score double, fit double, least_fit double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, weights = model.value
        for texts in batches:
            (sums, fits), places = np.zeros((2, len(texts), len(names))), np.zeros(len(texts), np.int64)
            for grams, starts, owners, plain in gram_blocks(texts):
                each = weights[grams[0]]
                for row in grams[1:]:
                    each += weights[row]
                np.add.at(sums, owners, np.add.reduceat(each, starts, axis=0, dtype=np.float64))
                each[~plain] = 0
                np.add.at(fits, owners, np.add.reduceat(each, starts, axis=0, dtype=np.float64))
                np.add.at(places, owners, np.add.reduceat(plain, starts, dtype=np.int64))
            known = np.array([bool(names) and bool(LETTER.search(t)) for t in texts], bool)
            best = sums.argmax(axis=1) if names else np.zeros(len(texts), int)
            score = 1 / np.exp(sums - sums.max(axis=1, initial=-np.inf, keepdims=True)).sum(axis=1) \
                if names else np.zeros(len(texts))
            fit, least = np.full((2, len(texts)), -np.inf)
            if names:
                row, seen = np.arange(len(texts)), known & (places > 0)
                fit[seen] = fits[row, best][seen] / (len(SIZES) * places[seen])
                least = least_fit(weights, places)[row, best]
            yield pd.DataFrame({"lang_pred": np.where(known, np.array([*names, "und"], object)[best], "und"),
                                "score": np.where(known, score, 0.0), "fit": fit, "least_fit": least})

    lang = unused("_lang", docs)
    found = docs.withColumn(lang, predict(F.coalesce("text", F.lit(""))))
    return found.select(*[docs[c] for c in docs.columns if c not in results],
                        *[f"{lang}.{c}" for c in results])


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every landed document; a fifth of them is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    langs, logs = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), langs, logs).drop(
        "text", "fit", "least_fit")
