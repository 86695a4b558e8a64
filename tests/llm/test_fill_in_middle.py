"""Fill-in-the-middle texts against a plain version that walks through every text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from ridesnap.llm.fill_in_middle import fill_in_middle, restored, unit_ends

SCHEMA = "doc_id long, text string, form string, n int"
# Made-up texts: words, other scripts, control strings, blanks, nothing.
TEXTS = ["one two  three, four", "naïve Öl 42\n\n", "日本語 text 🚲🚲", "x", "   ", "", None, "holds <P> here", "a<", "<", "<P", "S>",
         "ab" * 40_000, "a b" * 30_000]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, one), (one, two), (two, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own", 7) for i in range(20 * len(TEXTS))]
    rows += [(None, "no id", "own", 7), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    assert found.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "back"]
    expected = Counter((doc_id, text, *plain_version(doc_id, text), text or "") for doc_id, text, *_ in rows)
    assert Counter(map(tuple, found.collect())) == expected
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_long_texts_are_matched_in_parts():
    for text in ("abc de  f" * 50, "a" * 100, "é " * 40, "abc"):
        ends = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        for part in (1, 2, 3, 7, 1000):
            assert unit_ends(text, part).tolist() == ends
    assert len(unit_ends("é " * 3_000_000)) == 6_000_000
