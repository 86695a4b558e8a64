"""Thumbnail store: what is stored, what is still to download, outcomes.

The worklist is built from the driver, passenger and reviewer tables,
minus users whose image is stored or whose download was refused (the
blocklist).  Downloads run as an Arrow-batched ``mapInPandas`` stage whose
output is written once; the stored-image table and the blocklist update
are then derived from that written outcome table, so a retried task or a
second action never fetches again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.operators.dedup import latest_per_key
from ridesnap.operators.joins import skip_ids
from ridesnap.operators.ordering import shuffle_rows
from ridesnap.plans.people import (
    DRIVER_PROFILES_SQL, PASSENGER_MANIFEST_SQL, REVIEWER_PROFILES_SQL, TAGGED_RIDES_SQL,
    role_candidates, with_file_date,
)
from ridesnap.session import run_folder
from ridesnap.sources.schemas import schema_of
from ridesnap.sources.tables import read_or_empty, read_table, table_path, write_run

ROLES = ("drivers", "passengers", "ratings")
FETCH_SCHEMA = ("user_id STRING, thumbnail STRING, http_status INT, content BINARY, "
                "error STRING, fetched_at TIMESTAMP_NTZ")


def check_roles(roles: Sequence[str] | None) -> tuple[str, ...]:
    """Validate role names before any data is read."""
    chosen = tuple(ROLES if roles is None else roles)
    if not chosen:
        raise ValueError("roles must name at least one of drivers, passengers, ratings")
    unknown = [r for r in chosen if r not in ROLES]
    if unknown:
        raise ValueError(f"unknown roles {unknown}; expected a subset of {list(ROLES)}")
    return chosen


def asset_inventory(asset_files: DataFrame) -> DataFrame:
    """Users whose thumbnail is stored: non-empty files named ``<user_id>.jpeg``."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    counted = asset_files.where(name.endswith(".jpeg") & (F.col("length") > 0))
    return (counted.withColumn("user_id", F.regexp_replace(name, r"\.jpeg$", ""))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes"),
                 F.max("modification_time").alias("last_modified")))


def asset_worklist(rides: DataFrame, stored_users: DataFrame, blocked_users: DataFrame,
                   roles: Sequence[str] | None = None) -> DataFrame:
    """Thumbnails still to download, one row per user.

    Candidates without a thumbnail, stored users and blocked users are
    dropped (anti joins, so a NULL blocklist entry blocks nobody).  Each
    user then keeps the candidate with the latest ``file_date``, then driver
    before passenger before reviewer, then the largest
    ``(source_file, row_no, pos)``.
    """
    chosen = check_roles(roles)
    cand = role_candidates(rides, chosen).where(F.col("thumbnail").isNotNull())
    # Stored and blocked users lose all their candidates, so the best
    # candidate per user can be picked first: the anti joins then see one
    # row per user, and a busy user never skews them.
    best = latest_per_key(cand, ["user_id"],
                          ["file_date", "role_rank", "source_file", "row_no", "pos"],
                          payload=["thumbnail", "role", "file_date"])
    return skip_ids(skip_ids(best, stored_users), blocked_users)


def write_asset_worklist(worklist: DataFrame, path: str, run_id: str) -> None:
    """Store the worklist for the download step under its ``run_id``."""
    write_run(worklist, path, run_id)


def thumbnail_coverage(rides: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Per file date and role, the share of users seen whose picture is stored.

    Users are drivers, passengers (non-null ids) and rating senders of the
    parsed rides of that date; a user counts as stored when the store
    listing holds their image.  Distinct (date, role, user) rows are formed
    first and joined to the stored ids once.
    """
    tagged = with_file_date(rides).where(F.col("file_date").isNotNull())
    drivers = tagged.select("file_date", F.lit("driver").alias("role"),
                            F.col("driver_id").alias("user_id"))
    passengers = tagged.select("file_date", F.lit("passenger").alias("role"),
                               F.explode("passengers").alias("p")).select(
        "file_date", "role", F.col("p.id").alias("user_id"))
    reviewers = tagged.select("file_date", F.lit("reviewer").alias("role"),
                              F.explode("ratings").alias("r")).select(
        "file_date", "role", F.col("r.sender_uuid").alias("user_id"))
    seen = (drivers.unionByName(passengers).unionByName(reviewers)
            .where(F.col("user_id").isNotNull()).distinct())
    stored = stored_users.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("stored", F.lit(True))
    marked = seen.join(stored, "user_id", "left")
    return (marked.groupBy("file_date", "role")
            .agg(F.count(F.lit(1)).alias("n_users"), F.count("stored").alias("n_stored"))
            .withColumn("stored_share", F.col("n_stored") / F.col("n_users")))


def stored_from_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("http_status") == 200).select("user_id")


def blocked_from_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("http_status") == 403).select("user_id")


def stored_assets(fetches: DataFrame) -> DataFrame:
    """Per user, the bytes of the latest successful download.

    Ties on ``fetched_at`` go to the longer content, then the larger bytes.
    """
    ok = fetches.where(F.col("http_status") == 200)
    # One struct is both order and payload, so the bytes are shuffled once.
    best = ok.groupBy("user_id").agg(F.max(F.struct(
        "fetched_at", F.length("content").alias("n_bytes"), "content", "thumbnail")).alias("r"))
    return best.select("user_id", "r.thumbnail", "r.fetched_at", "r.n_bytes", "r.content")


def picture_coding_order(fetches: DataFrame, seed: str | int = 0) -> DataFrame:
    """The stored pictures in a random order for coding by hand.

    ``pos`` depends on the seed and the set of users alone, so several people
    can code the same sequence and stop anywhere with a fair sample.
    """
    pictures = stored_assets(fetches).select("user_id", "thumbnail", "n_bytes")
    return shuffle_rows(pictures, "user_id", seed).select("user_id", "pos", "thumbnail", "n_bytes")


def write_assets(assets: DataFrame, path: str, run_id: str) -> None:
    """Append one run's images as the ``run_id`` version of the image table.

    ``assets`` must come from the written fetch outcomes (see
    :func:`fetch_assets`), never from a fresh download.  Earlier versions
    are kept on disk; :func:`read_assets` returns each user's latest image,
    so a newer image replaces the older one for readers.
    """
    write_run(assets, path, run_id)


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """The image table: per user, the latest successful download over all versions."""
    versions = spark.read.parquet(path).drop("run_id")
    best = latest_per_key(versions, ["user_id"], ["fetched_at", "n_bytes", "content"],
                          payload=["thumbnail", "fetched_at", "n_bytes", "content"])
    return best.select("user_id", "thumbnail", "fetched_at", "n_bytes", "content")


def blocklist_update(blocklist: DataFrame, fetches: DataFrame) -> DataFrame:
    """The blocklist after a download round, with the users added by it."""
    old = blocklist.select("user_id", F.lit(True).alias("listed"))
    refused = blocked_from_fetches(fetches).select("user_id", F.lit(False).alias("listed"))
    both = old.unionByName(refused).where(F.col("user_id").isNotNull())
    return both.groupBy("user_id").agg((~F.max("listed")).alias("is_new"))


def append_new_blocked(spark: SparkSession, path: str, update: DataFrame) -> None:
    """Persist a blocklist update by appending only the new ids.

    Appending creates the list when it does not exist yet.  Run it from one
    job so two writers never race on the same list.
    """
    update.where("is_new").select("user_id").write.mode("append").parquet(path)


def asset_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Each user's state after downloads, with the last status and error."""
    last = latest_per_key(fetches, ["user_id"], ["fetched_at", "http_status"],
                          payload=["http_status", "error"],
                          extra={"fetches": F.count(F.lit(1)),
                                 "_ok": F.max(F.col("http_status") == 200),
                                 "_refused": F.max(F.col("http_status") == 403)})
    state = (F.when(F.coalesce("_ok", F.lit(False)), "stored")
             .when(F.coalesce("_refused", F.lit(False)), "blocked").otherwise("pending"))
    return last.select("user_id", state.alias("state"), "fetches",
                       F.col("http_status").alias("last_status"),
                       F.col("error").alias("last_error"))


# ---------------------------------------------------------------- downloads

Fetcher = Callable[[str], tuple[int | None, bytes | None, str | None]]


# A data: URL: media type, parameters, ";base64" if the data is in that form, data.
DATA_URL = re.compile(r"""data:(?:[^\s/;,]+/[^\s/;,]+)?(?:;[^\s=;,]+=(?:"[^"]*"|[^\s;,"]*))*(;base64)?,(\S*)""", re.I)


def data_url_bytes(url: str) -> bytes:
    """The bytes that a data: URL carries; a malformed one is a ValueError."""
    match = DATA_URL.fullmatch(url)
    if not match or re.search("%(?![0-9A-Fa-f]{2})", match[2]):
        raise ValueError("malformed data URL")
    data = unquote_to_bytes(match[2])
    return base64.b64decode(data, validate=True) if match[1] else data


def http_fetcher(timeout: float = 10.0) -> Fetcher:
    """A fetcher for http, https and data URLs; returns (status, bytes on 200, error name)."""
    import urllib.error
    import urllib.request

    def fetch(url: str):
        try:
            scheme = url.partition(":")[0].lower()
            if scheme == "data":
                return 200, data_url_bytes(url), None
            if scheme not in ("http", "https"):
                return None, None, "ValueError"
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                body = resp.read()
                return resp.status, body if resp.status == 200 else None, None
        except urllib.error.HTTPError as exc:
            return exc.code, None, None
        except Exception as exc:
            return None, None, type(exc).__name__
    return fetch


def _fetch_batches(fetcher: Fetcher, concurrency: int
                   ) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    from concurrent.futures import ThreadPoolExecutor

    def one(url: str):
        try:
            status, body, error = fetcher(url)
        except Exception as exc:
            status, body, error = None, None, type(exc).__name__
        return status, body, error, pd.Timestamp.now()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            # A few downloads at a time, so that a task never holds a whole batch of images.
            for batch in (rows[i:i + 4 * concurrency] for rows in batches
                          for i in range(0, len(rows), 4 * concurrency)):
                results = list(pool.map(one, batch["thumbnail"]))
                out = [(user, url, *res) for user, url, res in
                       zip(batch["user_id"], batch["thumbnail"], results)]
                yield pd.DataFrame(out, columns=["user_id", "thumbnail", "http_status",
                                                 "content", "error", "fetched_at"]).astype(
                    {"http_status": "Int32"})
    return run


def fetch_assets(worklist: DataFrame, fetcher: Fetcher, partitions: int | None = None,
                 concurrency: int = 8) -> DataFrame:
    """Download each worklist thumbnail, one outcome row per input row.

    The worklist is spread over ``partitions`` tasks; each task keeps up to
    ``concurrency`` downloads in flight (the work waits on the network, not
    the CPU) and returns outcomes in input order.  An exception becomes an
    outcome with its name in ``error``, so one bad row never fails the
    job.  Write the result before deriving anything from it, since
    recomputing it fetches again.
    """
    rows = worklist.select("user_id", "thumbnail")
    if partitions:
        rows = rows.repartition(partitions)
    return rows.mapInPandas(_fetch_batches(fetcher, max(1, concurrency)), FETCH_SCHEMA)


def thumbnail_round(rides: DataFrame, inventory: DataFrame, blocklist: DataFrame, store: str, run_id: str,
                    fetcher: Fetcher) -> DataFrame:
    """Find users without a picture, download theirs, store the images and block refused users.

    ``inventory`` and ``blocklist`` (user_id) add to what earlier rounds left in
    ``store``, where this round appends its images and newly refused users.
    Returns one row per user on the worklist: state is stored, blocked or
    pending, and content holds the image bytes if stored.  Each distinct picture is
    fetched once; everything else reads the written outcomes.
    """
    spark = rides.sparkSession
    images = read_or_empty(spark, f"{store}/images", "user_id STRING, n_bytes INT")
    refused = read_or_empty(spark, f"{store}/blocklist", "user_id STRING")
    blocked = blocklist.select("user_id").unionByName(refused)
    held = inventory.select("user_id").unionByName(images.where("n_bytes > 0").select("user_id"))
    found = asset_worklist(rides, held, blocked)
    write_asset_worklist(found, f"{store}/worklist", run_id)
    # A round without users to fetch leaves no folder behind.
    worklist = read_or_empty(spark, f"{store}/worklist/run_id={run_id}", found.schema)

    pictures = worklist.groupBy("thumbnail").agg(F.min("user_id").alias("user_id"))
    write_run(fetch_assets(pictures, fetcher, partitions=spark.sparkContext.defaultParallelism),
              f"{store}/fetches", run_id)
    fetched = read_or_empty(spark, f"{store}/fetches/run_id={run_id}", FETCH_SCHEMA).drop("user_id")
    outcomes = worklist.join(fetched, "thumbnail")
    write_assets(stored_assets(outcomes), f"{store}/images", run_id)
    append_new_blocked(spark, f"{store}/blocklist", blocklist_update(blocked, outcomes))

    status = F.col("http_status")
    content = F.when(status == 200, F.col("content"))
    return outcomes.select(
        "user_id", "thumbnail", "role", "file_date",
        F.when(status == 200, "stored").when(status == 403, "blocked").otherwise("pending").alias("state"),
        F.length(content).alias("n_bytes"), content.alias("content"))


# ---------------------------------------------------------------- entry points

def _blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist table; a missing list counts as empty."""
    return read_or_empty(spark, table_path(data_dir, "blocklist"), schema_of("blocklist"))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_inventory(read_table(spark, data_dir, "asset_files")).select("user_id")


def run_asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`asset_inventory`."""
    return asset_inventory(read_table(spark, data_dir, "asset_files"))


def run_thumbnail_round(spark: SparkSession, data_dir: str, store: str | None = None,
                        run_id: str = "first", fetcher: Fetcher | None = None) -> DataFrame:
    """A thumbnail round for the landed rides with inline pictures; ``store`` is a new folder by default."""
    return thumbnail_round(read_table(spark, data_dir, "inline_rides"), _inventory(spark, data_dir),
                           _blocklist(spark, data_dir), store or run_folder(spark, "thumbnails"), run_id,
                           fetcher or http_fetcher())


def run_asset_worklist(spark: SparkSession, data_dir: str,
                       roles: Sequence[str] | None = None) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`asset_worklist`."""
    chosen = check_roles(roles)
    return asset_worklist(read_table(spark, data_dir, "rides"), _inventory(spark, data_dir),
                          _blocklist(spark, data_dir), chosen)


def run_asset_worklist_after_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`asset_worklist_after_fetch`."""
    fetches = read_table(spark, data_dir, "thumb_fetches")
    stored = _inventory(spark, data_dir).unionByName(stored_from_fetches(fetches))
    blocked = _blocklist(spark, data_dir).unionByName(blocked_from_fetches(fetches))
    return asset_worklist(read_table(spark, data_dir, "rides"), stored, blocked)


def run_thumbnail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`thumbnail_coverage`."""
    return thumbnail_coverage(read_table(spark, data_dir, "rides"), _inventory(spark, data_dir))


def run_stored_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`stored_assets`."""
    return stored_assets(read_table(spark, data_dir, "thumb_fetches"))


def run_picture_coding_order(spark: SparkSession, data_dir: str, seed: str | int = 0) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`picture_coding_order`."""
    return picture_coding_order(read_table(spark, data_dir, "thumb_fetches"), seed)


def run_blocklist_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`blocklist_update`."""
    return blocklist_update(_blocklist(spark, data_dir),
                            read_table(spark, data_dir, "thumb_fetches"))


def run_asset_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`asset_fetch_outcomes`."""
    return asset_fetch_outcomes(read_table(spark, data_dir, "thumb_fetches"))


def run_fetch_assets(spark: SparkSession, data_dir: str, fetcher: Fetcher | None = None,
                     timeout: float = 10.0) -> DataFrame:
    """Fetch the current worklist once, write the outcomes, return them."""
    worklist = run_asset_worklist(spark, data_dir)
    outcomes = fetch_assets(worklist, fetcher or http_fetcher(timeout),
                            partitions=spark.sparkContext.defaultParallelism)
    path = run_folder(spark, "thumb_fetches")
    outcomes.write.parquet(path)
    return spark.read.schema(FETCH_SCHEMA).parquet(path)



# ---------------------------------------------------------------- result SQL
# DuckDB statements over the landed tables that state what the jobs return.

ASSET_INVENTORY_SQL = r"""
SELECT regexp_replace(name, '\.jpeg$', '') AS user_id, count(*) AS n_files,
       sum(length) AS total_bytes, max(modification_time) AS last_modified
FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM asset_files)
WHERE suffix(name, '.jpeg') AND length > 0
GROUP BY 1
"""

ASSET_CANDIDATES_SQL = (
    "SELECT driver_id AS user_id, driver_thumbnail AS thumbnail, file_date, source_file, row_no, "
    "0 AS pos, 'driver' AS role, 3 AS role_rank FROM (" + DRIVER_PROFILES_SQL + ") "
    "UNION ALL SELECT user_id, thumbnail, file_date, source_file, row_no, pos, 'passenger', 2 "
    "FROM (" + PASSENGER_MANIFEST_SQL + ") "
    "UNION ALL SELECT user_id, thumbnail, file_date, source_file, row_no, pos, 'reviewer', 1 "
    "FROM (" + REVIEWER_PROFILES_SQL + ")")

_PICK_SQL = r"""
SELECT user_id, thumbnail, role, file_date FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_date DESC NULLS LAST,
             role_rank DESC, source_file DESC, row_no DESC, pos DESC) AS rn
  FROM c) WHERE rn = 1
"""

ASSET_WORKLIST_SQL = (
    "WITH cand AS (" + ASSET_CANDIDATES_SQL + "), stored AS (" + ASSET_INVENTORY_SQL + "), "
    "c AS (SELECT * FROM cand WHERE thumbnail IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = cand.user_id) "
    "AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.user_id = cand.user_id)) " + _PICK_SQL)

ASSET_WORKLIST_AFTER_FETCH_SQL = (
    "WITH cand AS (" + ASSET_CANDIDATES_SQL + "), "
    "stored AS (SELECT user_id FROM (" + ASSET_INVENTORY_SQL + ") "
    "UNION ALL SELECT user_id FROM thumb_fetches WHERE http_status = 200), "
    "blocked AS (SELECT user_id FROM blocklist "
    "UNION ALL SELECT user_id FROM thumb_fetches WHERE http_status = 403), "
    "c AS (SELECT * FROM cand WHERE thumbnail IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = cand.user_id) "
    "AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.user_id = cand.user_id)) " + _PICK_SQL)

STORED_ASSETS_SQL = r"""
SELECT user_id, thumbnail, fetched_at, CAST(octet_length(content) AS INT) AS n_bytes, content
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC,
                                   octet_length(content) DESC, content DESC) AS rn
      FROM thumb_fetches WHERE http_status = 200) WHERE rn = 1
"""

# With seed 0.
PICTURE_CODING_ORDER_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY sha256('0:' || user_id)) - 1 AS pos, thumbnail, n_bytes
FROM ({STORED_ASSETS_SQL})
"""

BLOCKLIST_UPDATE_SQL = r"""
SELECT user_id, bool_and(NOT listed) AS is_new
FROM (SELECT user_id, true AS listed FROM blocklist
      UNION ALL SELECT user_id, false FROM thumb_fetches WHERE http_status = 403)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

ASSET_FETCH_OUTCOMES_SQL = r"""
SELECT user_id,
       CASE WHEN bool_or(http_status = 200) THEN 'stored'
            WHEN bool_or(http_status = 403) THEN 'blocked' ELSE 'pending' END AS state,
       count(*) AS fetches,
       arg_max_null(http_status, (fetched_at, coalesce(http_status, -2147483648)))
         AS last_status,
       arg_max_null(error, (fetched_at, coalesce(http_status, -2147483648))) AS last_error
FROM thumb_fetches GROUP BY user_id
"""

THUMBNAIL_COVERAGE_SQL = r"""
WITH t AS (SELECT * FROM (""" + TAGGED_RIDES_SQL + r""") WHERE file_date IS NOT NULL),
seen AS (SELECT DISTINCT file_date, role, user_id FROM (
           SELECT file_date, 'driver' AS role, driver_id AS user_id FROM t
           UNION ALL SELECT file_date, 'passenger', p.id FROM (
             SELECT file_date, unnest(passengers) AS p FROM t)
           UNION ALL SELECT file_date, 'reviewer', r.sender_uuid FROM (
             SELECT file_date, unnest(ratings) AS r FROM t))
         WHERE user_id IS NOT NULL),
stored AS (SELECT DISTINCT user_id FROM (""" + ASSET_INVENTORY_SQL + r"""))
SELECT file_date, role, count(*) AS n_users, count(stored.user_id) AS n_stored,
       count(stored.user_id) / count(*) AS stored_share
FROM seen LEFT JOIN stored USING (user_id)
GROUP BY file_date, role
"""
