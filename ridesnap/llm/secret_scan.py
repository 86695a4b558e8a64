"""Credentials in documents, judged by who else holds the same value.

A scan finds candidate values by their form.  The values' hashes are then
counted over the whole corpus: a value that several owners hold, or that
stands in many texts of one owner, is a copied example; one that only a few
texts of a single owner hold is likely to be live.  The counting covers every
candidate and also decides which loosely formed tokens are reported at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, stored

# kind, pattern, group that holds the value, least length of the value.
# Kinds are listed in the order in which spans with one start are reported.
PATTERNS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Tokens without a telling name or prefix: long runs with digits, capitals
# and small letters.  They are reported only if they are not copied examples.
LOOSE = ("owned", r"[A-Za-z0-9_-]{20,}", 0, 20)
ALL_THREE = r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
# What tells an assigned secret from a word such as "changeme".
DIGITS_AND_LETTERS = r"(?=.*[0-9])(?=.*[A-Za-z])"


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern: kind, gap before the match, length, value, long enough."""
    def match(whole: Column, gap: Column) -> Column:
        value = F.regexp_extract(whole, pattern, group)
        return F.struct(F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"),
                        F.char_length(whole).alias("length"), F.sha2(value, 256).alias("value"),
                        (F.char_length(value) >= least).alias("counts"),
                        value.rlike(ALL_THREE if kind == len(PATTERNS) else DIGITS_AND_LETTERS).alias("mixed"))
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       F.split(text, pattern, -1), match)
    return F.filter(found, lambda m: m["length"].isNotNull())


def candidates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): the matches of every pattern in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Most texts have no match and skip the scans that build arrays.
    arrays = [F.when(text.rlike(pattern), _matches(text, k, pattern, group, least))
              for k, (_, pattern, group, least) in enumerate([*PATTERNS, LOOSE])]
    return docs.select("doc_id", F.col("source").alias("owner"), F.xxhash64(text).alias("text_key"),
                       *[a.alias(f"m{k}") for k, a in enumerate(arrays)])


def ownership(spans: DataFrame) -> DataFrame:
    """Per candidate value: in how many different texts and with how many owners it occurs.

    Copying a text does not share the secret in it, so exact copies are one
    document with one owner.  If one owner holds every text with the value,
    that is its only owner; otherwise each text counts for the first of its
    owners.

    Texts are counted per value and owner first, so a value that a third
    of all documents hold reaches the last step as one row per owner.
    """
    # Structs, as a set of plain values would leave out the null owner.
    texts = (spans.groupBy("value", "text_key")
             .agg(F.sort_array(F.collect_set(F.struct("owner"))).alias("owners")))
    return (texts.select("value", F.posexplode("owners").alias("i", "owner"))
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("held"), F.count_if(F.col("i") == 0).alias("n"))
            .groupBy("value").agg(F.sum("n").alias("n_documents"), F.max("held").alias("most"),
                                  F.count_if(F.col("n") > 0).alias("n_first"))
            .select("value", "n_documents", F.when(F.col("most") == F.col("n_documents"), F.lit(1).cast("long"))
                    .otherwise(F.col("n_first")).alias("n_owners")))


def scan_secrets(docs: DataFrame, max_owners: int = 1, max_texts: int = 10) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text, source).

    Columns: doc_id, found (array of kind number, kind, start, end, live,
    n_documents, n_owners, ordered by start and kind).  Offsets are code
    points, the end is exclusive.  ``live`` tells a value that stands in at most
    ``max_texts`` different texts of at most ``max_owners`` sources and, if it
    was found by its assignment, mixes digits with letters; copied examples
    are reported but not live.  Exact copies of a text count as one
    document of one source.  Null and empty texts have no
    secrets, a null source is an owner of its own, and repeated rows each
    get the same result.
    """
    kinds = [*(p[0] for p in PATTERNS), LOOSE[0]]
    rows = stored(candidates(docs), "secret-scan")
    key = ["doc_id", "text_key"]
    matches = None
    for k in range(len(kinds)):
        part = rows.select(*key, "owner", F.posexplode(f"m{k}").alias("i", "m"))
        matches = part if matches is None else matches.unionByName(part)
    # Repeated rows give the same matches, which must count once in the sum.
    matches = matches.select(*key, "owner", "i", "m.*").distinct()
    before = Window.partitionBy(*key, "owner", "kind").orderBy("i")
    spans = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
             .filter("counts")
             .withColumn("start", F.col("end") - F.col("length")))
    rare = (F.col("n_owners") <= max_owners) & (F.col("n_documents") <= max_texts)
    judged = spans.join(ownership(spans), "value").filter((F.col("kind") < len(PATTERNS)) | (F.col("mixed") & rare))
    names = F.array(*[F.lit(x) for x in kinds])
    live = rare & (F.col("mixed") | (F.col("kind") > 0))
    found = (judged.groupBy(*key, "owner").agg(F.sort_array(F.collect_list(F.struct(
        "start", F.col("kind").alias("kind_no"), F.get(names, F.col("kind")).alias("kind"), "end",
        live.alias("live"), "n_documents", "n_owners"))).alias("found")))
    a, b = rows.select(*key, "owner").alias("a"), found.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*key, "owner")]
    return a.join(b, same, "left").select("a.doc_id", F.coalesce("b.found", F.array()).alias("found"))


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every landed document.

    ``base_sha256`` covers the spans of the strict patterns only; ``spans``
    also lists tokens reported because they are no copied examples.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    spans = F.col("found")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind_no"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind_no"] < len(PATTERNS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{p[0]}") for k, p in enumerate(PATTERNS)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))
