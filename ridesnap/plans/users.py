"""Users over time and across roles, who rides with whom, and the erasure of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridesnap.operators.dedup import latest_per_key
from ridesnap.plans.people import CURRENT_RIDES_SQL, TAGGED_RIDES_SQL, current_rides, with_file_date
from ridesnap.session import run_folder
from ridesnap.sources.tables import file_system, read_table

STATE = ["display_name", "thumbnail"]


def appearances(rides: DataFrame) -> DataFrame:
    """Every user of every dated ride, as driver, passenger or reviewer, with the name and picture shown."""
    def users(column: str, role: int, user: str, name: str, picture: str):
        return F.transform(F.coalesce(column, F.array()), lambda p, i: F.struct(
            F.lit(role).alias("role"), i.alias("place"), p[user].alias("user_id"), p[name].alias("display_name"),
            p[picture].alias("thumbnail")))

    driver = F.array(F.struct(F.lit(2).alias("role"), F.lit(0).alias("place"), F.col("driver_id").alias("user_id"),
                              F.col("driver_display_name").alias("display_name"),
                              F.col("driver_thumbnail").alias("thumbnail")))
    everyone = F.concat(driver, users("passengers", 1, "id", "display_name", "thumbnail"),
                        users("ratings", 0, "sender_uuid", "sender_display_name", "sender_profil_picture"))
    return (with_file_date(rides).where(F.col("file_date").isNotNull())
            .select("file_date", "web_scrape_time", "source_file", "row_no", F.inline(everyone))
            .where(F.col("user_id").isNotNull()))


def user_history(rides: DataFrame) -> DataFrame:
    """The name and picture of every user, and from when to when they were shown.

    A day's state is that of the latest parse; within a ride the driver counts
    more than a passenger and a passenger more than a reviewer.  A row begins
    where the state differs from that of the user's day before.
    """
    daily = latest_per_key(appearances(rides), ["user_id", "file_date"],
                           ["web_scrape_time", "source_file", "row_no", "role", "place"], payload=STATE)
    # One row per user and day, so even the busiest user has few.
    days = Window.partitionBy("user_id").orderBy("file_date")
    state = F.struct(*STATE)
    changes = daily.withColumn("same", state.eqNullSafe(F.lag(state).over(days))).where(~F.col("same"))
    return changes.select("user_id", F.col("file_date").alias("valid_from"),
                          F.lead("file_date").over(days).alias("valid_to"), *STATE)


def joining_order_mix(rides: DataFrame) -> DataFrame:
    """Who joins whom: new passengers by the driver's gender and the passengers booked before them."""
    def aboard(gender: str):
        earlier = F.slice("booked", F.lit(1), F.col("pos"))
        return F.size(F.filter(earlier, lambda p: p["gender"] == gender))

    joined = (current_rides(rides).select("driver_gender", F.array_compact("passengers").alias("booked"))
              .select("driver_gender", "booked", F.posexplode("booked").alias("pos", "p"))
              .select("driver_gender", aboard("FEMALE").alias("women_aboard"), aboard("MALE").alias("men_aboard"),
                      F.col("p.gender").alias("gender")))
    women, men = (F.count_if(F.col("gender") == g) for g in ("FEMALE", "MALE"))
    return (joined.groupBy("driver_gender", "women_aboard", "men_aboard")
            .agg(F.count(F.lit(1)).alias("n_joined"), women.alias("n_women"), men.alias("n_men"))
            .withColumn("share_women", F.try_divide("n_women", F.col("n_women") + F.col("n_men"))))


def erase_users(rides: DataFrame, users: DataFrame) -> DataFrame:
    """``rides`` without the given ``users`` (user_id).

    Rides that they drove go; from all others they are taken out of passengers
    and ratings, whose other elements stay as they are.  Only ids are shuffled
    to find the rides concerned, so the list of users may be long.
    """
    key = ["source_file", "row_no"]
    everyone = F.array_distinct(F.concat(
        F.array("driver_id"), F.coalesce("passengers.id", F.array().cast("array<string>")),
        F.coalesce("ratings.sender_uuid", F.array().cast("array<string>"))))
    wanted = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    concerned = (rides.select(*key, F.explode(everyone).alias("user_id")).join(wanted, "user_id", "left_semi")
                 .groupBy(*key).agg(F.collect_set("user_id").alias("_gone")))
    gone = F.coalesce("_gone", F.array().cast("array<string>"))

    def cleared(column: str, user: str):
        return F.filter(column, lambda p: p[user].isNull() | ~F.array_contains(gone, p[user])).alias(column)

    changed = {"passengers": cleared("passengers", "id"), "ratings": cleared("ratings", "sender_uuid")}
    return (rides.join(concerned, key, "left").where(~F.array_contains(gone, F.col("driver_id")))
            .select(*[changed.get(c, F.col(c)) for c in rides.columns]))


# ---------------------------------------------------------------- entry points

def run_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`user_history`."""
    return user_history(read_table(spark, data_dir, "rides"))


def run_joining_order_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tables in ``data_dir`` and run :func:`joining_order_mix`."""
    return joining_order_mix(read_table(spark, data_dir, "rides"))


def run_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed rides, erase the users of the blocklist from the stored table, and return it.

    The cleared table is complete before the first one is removed, so a stop
    in between loses no ride.  Copies made by others, such as the landed files,
    are theirs to remove.
    """
    path = run_folder(spark, "erase_users")
    rides = read_table(spark, data_dir, "rides")
    rides.write.parquet(f"{path}/stored")
    stored = spark.read.schema(rides.schema).parquet(f"{path}/stored")
    erase_users(stored, read_table(spark, data_dir, "blocklist")).write.parquet(f"{path}/cleared")
    store, before = file_system(spark, f"{path}/stored")
    store.delete(before, True)
    return spark.read.schema(rides.schema).parquet(f"{path}/cleared")


# ---------------------------------------------------------------- result SQL

USER_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({TAGGED_RIDES_SQL}) WHERE file_date IS NOT NULL),
seen AS (
  SELECT file_date, web_scrape_time, source_file, row_no, 2 AS role, 0 AS place, driver_id AS user_id,
         driver_display_name AS display_name, driver_thumbnail AS thumbnail FROM r
  UNION ALL
  SELECT file_date, web_scrape_time, source_file, row_no, 1, i, passengers[i].id, passengers[i].display_name,
         passengers[i].thumbnail FROM (SELECT *, unnest(range(1, len(passengers) + 1)) AS i FROM r)
  UNION ALL
  SELECT file_date, web_scrape_time, source_file, row_no, 0, i, ratings[i].sender_uuid, ratings[i].sender_display_name,
         ratings[i].sender_profil_picture FROM (SELECT *, unnest(range(1, len(ratings) + 1)) AS i FROM r)),
daily AS (
  SELECT * FROM seen WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, file_date ORDER BY web_scrape_time DESC, source_file DESC,
                             row_no DESC, role DESC, place DESC) = 1),
changes AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY user_id ORDER BY file_date)
  QUALIFY lag(file_date) OVER w IS NULL OR display_name IS DISTINCT FROM lag(display_name) OVER w
          OR thumbnail IS DISTINCT FROM lag(thumbnail) OVER w)
SELECT user_id, file_date AS valid_from, lead(file_date) OVER (PARTITION BY user_id ORDER BY file_date) AS valid_to,
       display_name, thumbnail
FROM changes
"""

JOINING_ORDER_MIX_SQL = f"""
WITH booked AS (SELECT driver_gender, list_filter(passengers, lambda p: p IS NOT NULL) AS b FROM ({CURRENT_RIDES_SQL})),
joined AS (
  SELECT driver_gender, b[i].gender AS gender, CAST(len(list_filter(b[1:i - 1], lambda p: p.gender = 'FEMALE')) AS INT) AS women_aboard,
         CAST(len(list_filter(b[1:i - 1], lambda p: p.gender = 'MALE')) AS INT) AS men_aboard
  FROM (SELECT *, unnest(range(1, len(b) + 1)) AS i FROM booked))
SELECT driver_gender, women_aboard, men_aboard, count(*) AS n_joined, count(*) FILTER (gender = 'FEMALE') AS n_women,
       count(*) FILTER (gender = 'MALE') AS n_men,
       count(*) FILTER (gender = 'FEMALE') / nullif(count(*) FILTER (gender IN ('FEMALE', 'MALE')), 0) AS share_women
FROM joined GROUP BY 1, 2, 3
"""

ERASE_USERS_SQL = r"""
WITH gone AS (SELECT list(user_id) AS ids FROM blocklist WHERE user_id IS NOT NULL)
SELECT trip_id, source_file, row_no, comment, flags, driver_id, driver_display_name, driver_gender, driver_thumbnail,
       vehicle_make, vehicle_model, seats_total, web_scrape_time,
       list_filter(passengers, lambda p: NOT coalesce(list_contains(coalesce(ids, []), p.id), false)) AS passengers,
       list_filter(ratings, lambda p: NOT coalesce(list_contains(coalesce(ids, []), p.sender_uuid), false)) AS ratings
FROM rides, gone WHERE NOT list_contains(coalesce(ids, []), driver_id)
"""
