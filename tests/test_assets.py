"""Thumbnail jobs against the SQL stating their results, plus a full offline download round."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from ridesnap.plans import assets as A
from ridesnap.sources.files import scan_asset_inventory
from tests.compare import assert_same_rows

CASES = [
    (A.run_asset_inventory, A.ASSET_INVENTORY_SQL),
    (A.run_asset_worklist, A.ASSET_WORKLIST_SQL),
    (A.run_asset_worklist_after_fetch, A.ASSET_WORKLIST_AFTER_FETCH_SQL),
    (A.run_stored_assets, A.STORED_ASSETS_SQL),
    (A.run_picture_coding_order, A.PICTURE_CODING_ORDER_SQL),
    (A.run_blocklist_update, A.BLOCKLIST_UPDATE_SQL),
    (A.run_asset_fetch_outcomes, A.ASSET_FETCH_OUTCOMES_SQL),
    (A.run_thumbnail_coverage, A.THUMBNAIL_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_unknown_role_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        A.run_asset_worklist(spark, "/nonexistent-folder", roles=["drivers", "cars"])
    with pytest.raises(ValueError):
        A.check_roles([])


def test_null_blocklist_entry_blocks_nobody(spark):
    people = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    blocked = spark.createDataFrame([("u1",), (None,)], "user_id string")
    from ridesnap.operators.joins import skip_ids
    assert [r.user_id for r in skip_ids(people, blocked).collect()] == ["u2"]


def offline_fetcher(url: str):
    """Answers made up for the test: a status chosen by the URL text, fake image bytes."""
    if "boom" in url:
        raise ConnectionError("made-up failure")
    if url.endswith("403"):
        return 403, None, None
    if url.endswith("404"):
        return 404, None, None
    return 200, b"\xff\xd8fake-jpeg-bytes", None


def test_download_round_then_nothing_settled_is_fetched_again(spark, tmp_folder):
    worklist = spark.createDataFrame(
        [("a", "https://img.example/a"), ("b", "https://img.example/403"),
         ("b", "https://img.example/b-403"), ("c", "https://img.example/404"),
         ("d", "https://img.example/boom")], "user_id string, thumbnail string")
    out = A.fetch_assets(worklist, offline_fetcher, partitions=3)
    path = f"{tmp_folder}/fetches"
    out.write.parquet(path)
    fetched = spark.read.schema(A.FETCH_SCHEMA).parquet(path)
    assert fetched.count() == 5
    states = {r.user_id: (r.state, r.last_error) for r in A.asset_fetch_outcomes(fetched).collect()}
    assert states["a"][0] == "stored" and states["b"][0] == "blocked"
    assert states["c"][0] == "pending" and states["d"] == ("pending", "ConnectionError")
    stored = A.stored_assets(fetched).collect()
    assert [(r.user_id, r.n_bytes) for r in stored] == [("a", len(b"\xff\xd8fake-jpeg-bytes"))]
    A.write_assets(A.stored_assets(fetched), f"{tmp_folder}/assets", "r1")
    newer = fetched.where("user_id = 'a'").withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "content", F.lit(b"\xff\xd8newer"))
    A.write_assets(A.stored_assets(newer), f"{tmp_folder}/assets", "r2")
    images = A.read_assets(spark, f"{tmp_folder}/assets").collect()
    assert [(r.user_id, bytes(r.content)) for r in images] == [("a", b"\xff\xd8newer")]
    empty = spark.createDataFrame([], "user_id string")
    update = A.blocklist_update(empty, fetched).collect()
    assert [(r.user_id, r.is_new) for r in update] == [("b", True)]
    A.append_new_blocked(spark, f"{tmp_folder}/blocklist", A.blocklist_update(empty, fetched))
    block = spark.read.parquet(f"{tmp_folder}/blocklist")
    again = A.blocklist_update(block, fetched).collect()
    assert [(r.user_id, r.is_new) for r in again] == [("b", False)]


def test_store_listing_skips_contents(spark, tmp_folder):
    import os
    os.makedirs(f"{tmp_folder}/store/old")
    for name, data in [("u1.jpeg", b"x"), ("u2.jpeg.part", b"x"), ("u3.png", b"x"),
                       ("u4.jpeg", b""), ("old/u1.jpeg", b"yy")]:
        with open(f"{tmp_folder}/store/{name}", "wb") as f:
            f.write(data)
    listing = scan_asset_inventory(spark, f"{tmp_folder}/store")
    inv = {r.user_id: (r.n_files, r.total_bytes) for r in A.asset_inventory(listing).collect()}
    assert inv == {"u1": (2, 3)}


def test_data_urls():
    # Made-up data: URLs, good and malformed.
    good = {"data:image/jpeg;base64,AQID": b"\1\2\3", "DATA:,a%20b": b"a b", "data:text/plain;charset=utf-8,": b""}
    fetch = A.http_fetcher()
    assert {url: fetch(url) for url in good} == {url: (200, content, None) for url, content in good.items()}
    for url in ("data:image/jpeg;base64", "data:;base64,AQI", "data:,%zz", "no address", "", "file:///etc/hosts"):
        assert fetch(url)[:2] == (None, None) and fetch(url)[2]


def test_thumbnail_rounds(spark, tmp_folder):
    from ridesnap.sources.schemas import schema_of

    # Made-up drivers; two of them share a picture.
    urls = {"a": "https://img.example/a", "b": "https://img.example/a", "c": "https://img.example/403",
            "d": "https://img.example/boom", "held": "https://img.example/h"}
    rides = spark.createDataFrame(
        [{"trip_id": f"{i}-a-b", "source_file": "2024-03-01.csv", "row_no": i, "driver_id": user,
          "driver_thumbnail": url} for i, (user, url) in enumerate(urls.items())], schema_of("rides"))
    held = spark.createDataFrame([("held",)], "user_id string")
    calls = spark.sparkContext.accumulator(0)

    def counted(url):
        calls.add(1)
        return offline_fetcher(url)

    def round_of(run_id):
        found = A.thumbnail_round(rides, held, held.limit(0), tmp_folder, run_id, counted)
        return {r.user_id: (r.state, r.n_bytes) for r in found.collect()}

    assert round_of("1") == {"a": ("stored", 17), "b": ("stored", 17), "c": ("blocked", None), "d": ("pending", None)}
    assert calls.value == 3
    assert round_of("2") == {"d": ("pending", None)} and calls.value == 4
    assert {r.user_id for r in A.read_assets(spark, f"{tmp_folder}/images").collect()} == {"a", "b"}
    assert [r.user_id for r in spark.read.parquet(f"{tmp_folder}/blocklist").collect()] == ["c"]
