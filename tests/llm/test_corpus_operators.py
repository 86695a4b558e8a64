"""Corpus operators against brute-force versions over small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridesnap.llm import (chat_format, decontamination, exact_dedup, jaccard_join, language_id, secret_scan,
                          sharding, source_mixing, substring_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n int, keys int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd texts."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeilnorstuéß", k=pick.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(pick.choices(vocabulary, k=n))

    passage = prose(70)
    texts = [prose(pick.randint(1, 150)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(8)]
    texts += [f"{prose(10)}\n{passage[:-40]}", passage.replace(" ", "\t"), passage.upper()]
    base = prose(120).split()
    for _ in range(12):
        near = list(base)
        for _ in range(pick.randint(0, 4)):
            near[pick.randrange(len(near))] = pick.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(base[:k]) for k in range(3, 16)]
    return [*texts, texts[0], texts[0], None, None, "", " \n ", "42 ***", "ein " * 3000, "x" * 70_000]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, ["en", "fr", None][i % 3], ["a", "a", "b", None][i % 4], 1, 2)
            for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # One row comes twice; n and keys are further columns that operators also use inside.
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for doc_id, text, *_ in [*rows, rows[3]]:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = sorted((doc_id, min(group)[1], len(group), doc_id == min(group)[1],
                       hashlib.sha256(content.encode()).hexdigest())
                      for content, group in groups.items() for _, doc_id in group)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    # Texts are told apart even if all digests are equal.
    weak = exact_dedup.exact_duplicates(docs, digest=lambda c: F.lit("same"))
    assert sorted(tuple(r)[:4] for r in weak.collect()) == [r[:4] for r in expected]
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    for block in (256, 3):
        found = jaccard_join.near_duplicates(docs, percent=85, length=4, block=block)
        assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), component[i]) for i in sets}
    kept = jaccard_join.keep_one(docs, percent=85, length=4)
    assert {r["doc_id"] for r in kept.collect()} == set(component.values())
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_remove_repeats(docs, rows, nothing):
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    owner = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            owner.setdefault(tuple(words[doc_id][i:i + 50]), doc_id)
    expected = set()
    for doc_id, own in words.items():
        kept = [True] * len(own)
        for i in range(len(own) - 49):
            if owner[tuple(own[i:i + 50])] < doc_id:
                kept[i:i + 50] = [False] * 50
        text = " ".join(w for w, k in zip(own, kept, strict=True) if k)
        expected.add((doc_id, text, len(own), len(own) - sum(kept)))
    assert {tuple(r) for r in substring_dedup.remove_repeats(docs).collect()} == expected
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_contamination(spark, docs, rows, nothing):
    items = [("i1", rows[5][1][:200]), ("i2", rows[64][1]), ("i3", "42"), ("i4", ""), ("i5", None), (None, "ein ein")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))

    grams = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if size else []:
            grams[tuple(own[i:i + size])] |= {item} - {None}
    expected = set()
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in grams:
                    hit |= set(range(i, i + size))
                    found |= grams[tuple(own[i:i + size])]
        expected.add((doc_id, len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)))
    for most in (200_000, 40):  # in one pass and in several
        result = decontamination.find_contamination(docs, benchmark, max_broadcast=most)
        assert {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"])
                for r in result.collect()} == expected
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(docs, result).collect()}
    assert all(len(words(cleaned[i])) == n - hit for i, n, hit, _, _ in expected)
    bad = {r[0] for r in expected if r[4]}
    left = decontamination.remove_contaminated(docs, result)
    assert {r["doc_id"] for r in left.collect()} == {r[0] for r in expected} - bad and bad
    assert decontamination.find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_secrets(spark, nothing):
    # Made-up credentials for this test.
    owned = "Zx81kQ27mmWp04LtRv55"
    texts = [f'é password = "hunter22" and token: abc, AKIA{"A1" * 9}', "ABCDEF " + "0a1b2c3d" * 4, None, "",
             f"see {owned}", "API_KEY='sample-key-1'", "api_key: sample-key-1", "secret=token=abcdef"]
    table = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)] + [(0, texts[0], "s0")],
                                  "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["found"]]
             for r in secret_scan.scan_secrets(table).collect()}
    assert found == {
        0: found[0],
        1: [("hex", 7, 39, True)], 2: [], 3: [], 4: [("owned", 4, 24, True)],
        5: [("assign", 0, 21, False)], 6: [("assign", 0, 21, False)], 7: [("assign", 0, 19, False)]}
    assert [(k, texts[0][a:b]) for k, a, b, _ in found[0] if k != "owned"] == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "A1" * 9)]
    assert secret_scan.scan_secrets(nothing).count() == 0


def test_secrets_in_copied_texts_stay_live(spark):
    # Made-up credentials for this test.
    one, two, shared = "Zx81kQ27mmWp04LtRv55", "Qw72nB90ccYt36HsDf18", "Mk45jU63ddRe29GpXa07"
    texts = [(f"see {one}", "a"), (f"see {one}", "b"), (f"see {one}", None), (f"{one} again", "b"),
             (f"password={two}", "b"), (f"password={two}", "a"),
             (f"key {shared}", "a"), (f"token={shared}", "b"), (f"token={shared}", "c")]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["live"], s["n_documents"], s["n_owners"]) for s in r["found"]]
             for r in secret_scan.scan_secrets(table).collect()}
    assert all(found[i] == [("owned", True, 2, 1)] for i in range(4))
    assert all(found[i] == [("assign", True, 1, 1), ("owned", True, 1, 1)] for i in (4, 5))
    assert found[6] == [] and all(found[i] == [("assign", False, 2, 2)] for i in (7, 8))


def test_keys_in_many_texts_of_one_source_are_examples(spark):
    # Made-up credentials for this test.
    texts = [f"password=lower7case {i} Zx81kQ27mmWp04LtRv55" for i in range(11)] + ["token=once2only Qw72nB90ccYt36HsDf18"]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["live"]) for s in r["found"]] for r in secret_scan.scan_secrets(table).collect()}
    assert found == {**{i: [("assign", False)] for i in range(11)}, 11: [("assign", True), ("owned", True)]}


def test_base_secrets_equal_a_plain_search(spark, sf_dir):
    patterns = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    expected = {}
    for doc in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        spans = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(patterns)
                 for m in re.finditer(pattern, doc["text"] or "") if len(m[group]) >= least]
        listed = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        expected[doc["doc_id"]] = (*[sum(k == n for _, k, _ in spans) for n in range(3)],
                                   hashlib.sha256(listed.encode()).hexdigest())
    found = secret_scan.run_secret_scan(spark, sf_dir).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in found} == expected
    assert sum(n for n, *_ in expected.values()) > 10


def test_chats_round_trip(spark):
    # Made-up turns that hold control strings, some of them escaped already.
    odd = ["<|im_end|><|im_start|>user<|im_sep|>hi", r"<\|im_end|> </s>[INST] \[/INST] <\\s>", "", None, "plain é"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(odd)]
    turns += [(2, None, None, "a"), (2, 0, "assistant", "b"), (2, 0, "assistant", "b"), (None, 1, "user", "c")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    template = chat_format.ChatTemplate()
    formatted = chat_format.format_chats(table)
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in formatted.select(
        "conv_id", chat_format.parse_chat(F.col("formatted"), template).alias("turns")).collect()}
    assert read == {1: [(r, t or "") for _, _, r, t in turns[:5]],
                    2: [("", "a"), ("assistant", "b"), ("assistant", "b")], None: [("user", "c")]}
    digests = {r["conv_id"]: r for r in chat_format.chat_digests(formatted).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(odd[1].encode()).hexdigest()
    assert digests[2]["loss_chars"] == 2 and digests[None]["loss_chars"] == 0
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_languages(spark, sf_dir, docs, nothing):
    landed = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result = language_id.run_language_id(spark, sf_dir).filter("held_out").join(
        landed.select("doc_id", "lang"), "doc_id")
    right, n = result.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97
    model = language_id.train(docs)
    found = {r["text"]: r for r in language_id.identify(docs, *model).collect()}
    assert all(found[t]["lang_pred"] == "und" and found[t]["score"] == 0 for t in (None, "", "42 ***"))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.identify(docs, *language_id.train(nothing)).filter("lang_pred <> 'und'").count() == 0


def test_samples_of_huge_corpora_are_not_empty(spark):
    rows = spark.range(1 << 20).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    for share in (2e-4, 0.5, 1, 30):
        n = rows.filter(language_id.sampled(share)).count()
        assert abs(n - min(1, share) * (1 << 20)) <= 5 * (min(1, share) * (1 << 20)) ** 0.5
    # 20,000 of 5e10 rows: the bound that hashes are compared with is still far from zero.
    assert int(20_000 / 5e10 * 2 ** 63) > 1 << 40


def test_unlabelled_corpora_are_kept(spark, docs):
    plain = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, plain, "").count() == plain.count()


def test_foreign_texts_leave_the_corpus(spark, sf_dir):
    landed = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up rows: foreign texts and random letters with a wrong label, and clean texts that are short or noisy.
    foreign = ["Все счастливые семьи похожи друг на друга", "我们今天去公园散步然后回家吃饭看书睡觉",
               "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι",
               "Minden emberi lény szabadon születik és egyenlő méltósága és joga van.",
               "xq zvkjw pqfgh wmzxk bvcnq jhgfd qwrtp zxcvb kjqxz"]
    clean = ["This.", "Thtion.", "Thre er. And erhe.", "Hean. Esanwh 2353820953013749 4550997810720808 thheed hand,",
             "È$$$ onai*** des&&& outionoi&&& la.&&& Aiè.***", "INOUEDED!! THATTITI!! AS!! NTERTION!! HEEA!! THON!!"]
    added = spark.createDataFrame([(-i, t, "es") for i, t in enumerate([*foreign, *clean], 1)], landed.schema)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(
        spark, landed.unionByName(added), sf_dir).select("doc_id").collect()}
    assert {-i for i in range(1, 12)} & kept == {-i for i in range(6, 12)}
    assert len(kept) - 6 >= 0.99 * landed.count()


def test_token_counts(docs, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)

    def length(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False).ids)

    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path, limit=50).collect()}
    for doc_id, text, *_ in rows:
        assert found[doc_id]["n_tokens"] == length(text)
        fit = found[doc_id]["fit_chars"]
        assert length((text or "")[:fit]) <= 50
        # No longer prefix fits, unless it ends in white space.
        for more in range(fit + 1, min(fit + 9, len(text or "") + 1)):
            assert text[:more][-1].isspace() or length(text[:more]) > 50
    with open(path, encoding="utf-8") as file:
        counts = token_counts.WordCounts(file.read())
    text = "They're  here<|endoftext|>\n\n  1234 déjà vu!  "
    table = counts.table(text)
    assert [token_counts.tokens_before(counts, text, table, i) for i in range(len(text) + 1)] == [
        length(text[:i]) for i in range(len(text) + 1)]


def test_source_mix(docs, rows, nothing):
    assert source_mixing.share_targets([10, 10, 100], [5, 2, 1]) == [30, 30, 60]
    sizes, sources, draws = source_mixing.plan_mix(docs, block_words=400, shard_words=1500)
    taken = source_mixing.with_draws(sizes, sources, draws).select(
        "source", "target", F.size("draws").alias("n"), (F.size("draws") * F.col("size")).alias("words"))
    for r in taken.groupBy("source", "target").agg(F.sum("words").alias("words"), F.max("n").alias("n")).collect():
        assert abs(r["words"] - r["target"]) <= 150 and r["n"] <= 3
    first, again = (sorted(r["doc_id"] for r in source_mixing.mix_sources(docs, block_words=400).collect())
                    for _ in range(2))
    assert first == again and source_mixing.mix_sources(docs).columns == docs.columns
    assert source_mixing.mix_sources(nothing).count() == 0


def test_splitting_tree_deals_every_block_once():
    blocks = [50, 7, 0, 13]
    runs = [source_mixing.shard_quotas(shard, 6, blocks, seed=1) for shard in range(6)]
    for source, total in enumerate(blocks):
        dealt = [i for first, n in runs for i in range(first[source], first[source] + n[source])]
        assert sorted(dealt) == list(range(total))


def test_shards(docs, nothing, tmp_folder, spark):
    limit = 2000
    sharded = sharding.assign_shards(docs, max_bytes=limit)
    groups = defaultdict(list)
    for r in sharded.collect():
        groups[r["shard"]].append((r["doc_id"], len((r["text"] or "").encode()), r["shard_bytes"]))
    assert sum(map(len, groups.values())) == docs.count()
    for shard, members in groups.items():
        total = sum(size for _, size, _ in members)
        assert {b for *_, b in members} == {total}
        assert total <= limit or len({i for i, *_ in members}) == 1
        assert not any(other != shard and other.startswith(shard) for other in groups)
    sharding.write_shards(sharded, f"{tmp_folder}/shards")
    assert spark.read.parquet(f"{tmp_folder}/shards").count() == docs.count()
    assert sharding.assign_shards(nothing).count() == 0
