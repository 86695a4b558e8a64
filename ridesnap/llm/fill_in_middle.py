"""Fill-in-the-middle training texts.

A text is cut at two places between its units (words of the letters A to Z,
and single other characters), and its three parts are put in another order
behind control strings, so that a model learns to write what stands between
two given parts.

One match of a repeated group finds all units of a text: the group keeps the
end of every repetition, which gives their number and any place to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, unused

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")
# The library holds a few million repetitions; longer texts are matched in parts that end between units.
PART = 1 << 20
BETWEEN = regex.compile(r"(?<![A-Za-z])|(?![A-Za-z])")


def unit_ends(text: str, part: int = PART) -> np.ndarray:
    """The places where the units of a text end, in code points."""
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = BETWEEN.search(text, at + part).start() if at + part < len(text) else len(text)
        found.append(np.array(UNITS.fullmatch(text, at, end).ends(1), np.int64))
        at = end
    return np.concatenate(found)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units of the text.  The cuts and the form depend on
    ``seed`` and doc_id alone.  ``form`` is ``psm`` (prefix, suffix, middle) or,
    for ``suffix_first_percent`` of the cut texts, ``spm`` (suffix, prefix,
    middle).  It is ``plain`` for ``plain_percent`` of all texts, for empty ones
    and for those that hold a control string; their output is the text itself
    and they have no lengths.

    A null text is empty.  Rows without a doc_id share one pair of random
    numbers, repeated rows get equal results, and columns of ``docs`` named
    like a result column are replaced.
    """
    @F.pandas_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        # The number of units of each text, and the lengths up to the smaller and the larger cut.
        for texts, ones, others in batches:
            rows = []
            for content, one, other in zip(texts, ones, others, strict=True):
                ends = np.r_[0, unit_ends(content)]
                rows.append((len(ends) - 1, *sorted((ends[one % len(ends)], ends[other % len(ends)]))))
            yield pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")

    results = ["n", "form", "prefix_chars", "middle_chars", "output"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text, cut = F.coalesce("text", F.lit("")), unused("_cut", docs)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    n, first, second = (F.col(f"{cut}.{c}") for c in ("n", "first", "second"))
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (F.when(form == "plain", text)
              .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return docs.withColumn(cut, cuts(text, draws[0], draws[1])).select(
        *[docs[c] for c in docs.columns if c not in results], n.alias("n"), form.alias("form"),
        F.when(form != "plain", first).alias("prefix_chars"),
        F.when(form != "plain", second - first).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    def between(left: str, right: str | None = None) -> Column:
        after = F.split_part(output, F.lit(left), F.lit(2))
        return after if right is None else F.split_part(after, F.lit(right), F.lit(1))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE), between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX))))


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of the training text made from every landed document."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
