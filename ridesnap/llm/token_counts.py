"""Token counts of whole texts and of their prefixes.

A byte-pair encoding can be built from left to right: for every prefix of a
word exactly one vocabulary token can come last, and the count of the prefix
is the count of what stands before that token plus one.  That table gives a
word's count at every prefix.  Words are encoded independently, so running
sums over the words of a text give exact counts at every prefix of the text,
and questions about truncation or budgets need no second encoding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table

LONGEST_KEPT = 64
# How a byte-level encoding splits text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounts(dict):
    """Token count of each word, worked out when first asked for.

    At most ``keep`` words of up to ``LONGEST_KEPT`` characters are remembered,
    so memory is bounded whatever the texts hold.
    """

    def __init__(self, vocabulary_json: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary_json)
        layout = json.loads(vocabulary_json)
        splits = layout.get("pre_tokenizer") or {}
        if (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex", True),
                layout.get("normalizer")) != ("ByteLevel", False, True, None):
            raise ValueError("only byte-level encodings that split texts the usual way can be counted")
        added = layout["added_tokens"]
        self.model = tokenizer.model
        self.tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.tokens))
        self.letters = byte_letters()
        self.keep = keep
        self.neighbours: dict[tuple[str, str], bool] = {}
        # Special strings inside a text are one token each.
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
            or r"(?!)")
        self.words = regex.compile(WORDS)

    def _fit(self, left: str, right: str) -> bool:
        """Whether the encoding keeps two tokens apart when they meet."""
        if len(self.neighbours) >= self.keep:
            self.neighbours.clear()
        found = [t.value for t in self.model.tokenize(left + right)]
        self.neighbours[left, right] = fits = found == [left, right]
        return fits

    def prefixes(self, word: str) -> list[int]:
        """Token count of every prefix of a word, by bytes, the empty one first."""
        text = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        counts, last, tokens, known = [0], [""], self.tokens, self.neighbours
        for end in range(1, len(text) + 1):
            # Only one token can come last; most are short, so short ones are tried first.
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = text[start:end]
                if token in tokens and (not start or known.get(pair := (last[start], token))
                                        or pair not in known and self._fit(*pair)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def __missing__(self, word: str) -> int:
        count = self.prefixes(word)[-1]
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.keep:
                self.clear()
            self[word] = count
        return count

    def fitting(self, word: str, tokens: int) -> int:
        """Length of the longest prefix of a word that has at most ``tokens`` tokens."""
        # A prefix must split off like the whole word: white space and endings such as 're do not.
        if tokens < 1 or word.isspace() or self.words.fullmatch(word)[0].startswith("'"):
            return 0
        counts = self.prefixes(word)
        ends = np.cumsum([0, *(len(c.encode("utf-8", "replace")) for c in word)])
        fits = [i for i, end in enumerate(ends) if counts[end] <= tokens and word[:i].strip()]
        return max(fits, default=0)

    def split(self, text: str) -> list[tuple[bool, str]]:
        """Parts of a text in order: special strings (True) and what lies between."""
        parts, at = [], 0
        for hit in self.special.finditer(text):
            parts += [(False, text[at:hit.start()]), (True, hit[0])]
            at = hit.end()
        return [*parts, (False, text[at:])]

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word ends, in code points, and the token count of the prefix up to each."""
        ends, counts = [0], [0]
        for special, part in self.split(text):
            words = [part] if special else self.words.findall(part)
            ends += map(len, words)
            counts += [1] if special else map(self.__getitem__, words)
        return np.cumsum(ends), np.cumsum(counts)


def tokens_before(counts: WordCounts, text: str, table: tuple[np.ndarray, np.ndarray],
                  length: int) -> int:
    """Token count of ``text[:length]``, from the text's table.

    White space joins what follows it, so the words after the last letter or
    sign before the cut are split again; all others come from the table.
    """
    ends, sums = table
    at = int(np.searchsorted(ends, length, "right")) - 1
    while at and text[ends[at] - 1].isspace():
        at -= 1
    return int(sums[at]) + int(counts.table(text[ends[at]:length])[1][-1])


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Token counts of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a byte-level encoding in the JSON form of
    the tokenizers library; the file is read once and sent to the tasks.
    Columns: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``
    tokens), fit_chars (length of the longest prefix that has at most
    ``limit`` tokens; it does not end inside white space or an ending such as
    're).  Null and empty texts have no tokens;
    repeated rows each get the same result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, fit_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordCounts(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ends, sums = words.table(text)
                last = np.searchsorted(sums, limit, "right") - 1
                fit = ends[last]
                if fit < len(text):
                    fit += words.fitting(text[fit:ends[last + 1]], limit - sums[last])
                rows.append((sums[-1], fit))
            yield pd.DataFrame(rows, columns=["n_tokens", "fit_chars"], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          count(text).alias("c"))
    return counted.select("doc_id", "n_bytes", "c.n_tokens",
                          (F.col("c.n_tokens") > limit).alias("over_limit"), "c.fit_chars")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every landed document under the vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
