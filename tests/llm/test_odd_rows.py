"""Every operator and pipeline stage with missing ids, repeated rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridesnap.llm import decontamination, exact_dedup, jaccard_join, language_id, sharding, substring_dedup

BIG = (1 << 60) + 1  # no floating-point number holds this id
INNER = ["_lang", "lang_pred", "score", "row", "hash", "number", "block", "draws", "_cell", "cell", "shard",
         "depth", "spans", "hit_id", "component_id", "_copy", "kept"]


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: two without an id, one repeated, one without a source or language.
    rows = [(None, None, None, None), (None, "a text without any id", "en", "a"), (1, "one plain text", "en", "a"),
            (2, "un texte court", "fr", "b"), (BIG, "words of a text", None, None), (BIG, "words of a text", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *[F.lit("own").alias(c) for c in INNER]).cache()


def ids(found):
    return sorted(r["doc_id"] or 0 for r in found.select("doc_id").collect())


def test_operators(spark, odd):
    all_ids = [0, 0, 1, 2, BIG, BIG]
    items = spark.createDataFrame([("i", "plain text")], "item_id string, text string")
    hits = decontamination.find_contamination(odd, items)
    assert ids(exact_dedup.exact_duplicates(odd)) == all_ids
    assert ids(jaccard_join.near_duplicates(odd)) == all_ids[2:]
    assert ids(jaccard_join.keep_one(odd)) == all_ids[:-1]
    assert ids(substring_dedup.remove_repeats(odd)) == all_ids
    assert ids(decontamination.remove_contaminated(odd, hits)) == [0, 0, 2, BIG, BIG]
    cut = decontamination.remove_spans(odd, hits)
    assert cut.columns == odd.columns and cut.filter("doc_id = 1").first()["text"] == "one "
    found = language_id.identify(odd, *language_id.train(odd))
    assert ids(found) == all_ids and found.filter("lang_pred = 'own'").count() == 0
    sharded = sharding.assign_shards(odd, max_bytes=20)
    assert ids(sharded) == all_ids and sharded.filter("shard = 'own' or cell <> 'own'").count() == 0


def test_rows_without_ids_are_judged_one_by_one(spark):
    rows = [(None, "one plain text"), (None, "quite another story"), (None, None), (7, "plain text"), (7, "other words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("i", "plain text")], "item_id string, text string")
    hits = decontamination.find_contamination(table, items)
    left = decontamination.remove_contaminated(table, hits).collect()
    assert {tuple(r) for r in left} == {rows[1], rows[2], rows[4]}
    cut = decontamination.remove_spans(table, hits).collect()
    assert {tuple(r) for r in cut} == {(None, "one "), rows[1], rows[2], (7, ""), rows[4]}


def test_one_of_each_group_stays(spark):
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(None, story), (None, story), (5, f"{story} end"), (3, story), (3, story), (None, "a b c"), (None, "a b c"),
            (None, "A B C"), (9, "something else")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].lower()) for r in jaccard_join.keep_one(table).collect()]
    assert sorted(kept, key=str) == sorted([(3, story), (None, "a b c"), (9, "something else")], key=str)


def test_pipeline_stages(spark, odd, sf_dir):
    stages = dict(corpus_pipeline.STAGES)
    # What each stage leaves of the odd rows: only null texts have no language, and only repeated rows are copies.
    expected = {"language_id": [0, 1, 2, BIG, BIG], "near_duplicates": [0, 0, 1, 2, BIG],
                "decontamination": [0, 0, 1, 2, BIG, BIG], "sharding": [0, 0, 1, 2, BIG, BIG]}
    for name, stage in stages.items():
        kept = stage(spark, odd, sf_dir)
        if name in expected:
            assert ids(kept) == expected[name], name
        else:
            assert set(ids(kept)) <= {0, 1, 2, BIG} and kept.count() > 0
        nothing = stage(spark, odd.limit(0), sf_dir)
        assert nothing.count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == nothing.columns == odd.columns


def test_whole_pipeline(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    left = corpus_pipeline.run(spark, sf_dir)
    n, texts, n_shards = left.agg(F.count("*"), F.count_distinct("doc_id"), F.count("shard")).first()
    assert n_shards == n and 0.5 * docs.count() < texts <= n
    # No two documents that are left have the same text.
    assert left.join(docs, "doc_id").select("doc_id", docs["text"]).distinct().groupBy("text").count().filter(
        "count > 1").count() == 0
