"""The ride table with every field that the ride bodies bring.

The other ride tables read a fixed list of fields, so a field that the site
adds later is lost.  Here the fields come from the bodies themselves: they
are collected level by level with their types, and the table's projection is
made from that list.  Its size is that of the site's vocabulary, not of the
data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.functions.jsonbody import get_path
from ridesnap.operators.reshape import select_by_prefix
from ridesnap.plans.details import chosen_attempts
from ridesnap.session import checkpoint_root, run_folder
from ridesnap.sources.tables import read_table

# Types that all values of a field may share; other fields stay VARIANT.
PLAIN_TYPES = re.compile(r"STRING|BOOLEAN|BIGINT|DOUBLE|DECIMAL\(\d+,\s?\d+\)")


@dataclass(frozen=True)
class Field:
    """Where a value stands in a JSON document, and its type."""

    keys: tuple[str, ...]
    type: str

    @property
    def name(self) -> str:
        """The keys joined by dots; a dot or backslash within a key has a backslash before it."""
        return ".".join(re.sub(r"([.\\])", r"\\\1", key) for key in self.keys)


def members(value: Column) -> Column:
    """The members of a JSON object by key; NULL for any other value."""
    return get_path(value, "$", "map<string, variant>")


def find_fields(documents: DataFrame, column: str) -> list[Field]:
    """Every field in the JSON objects of VARIANT ``column``, objects within objects taken apart.

    One pass per level of nesting; a pass returns one row per field.
    """
    found: list[Field] = []
    level = documents.select(F.array().cast("array<string>").alias("keys"), F.col(column).alias("value"))
    while True:
        level = (level.select("keys", F.explode(members(F.col("value"))).alias("key", "value"))
                 .select(F.array_append("keys", F.col("key")).alias("keys"), "value",
                         members(F.col("value")).isNotNull().alias("object")))
        rows = level.groupBy("keys").agg(
            F.schema_of_variant_agg(F.when(~F.col("object"), F.col("value"))).alias("type"),
            F.count_if(~F.col("object")).alias("plain"), F.count_if("object").alias("objects")).collect()
        found += [Field(tuple(r["keys"]), r["type"] if PLAIN_TYPES.fullmatch(r["type"]) else "VARIANT")
                  for r in rows if r["plain"]]
        if not any(r["objects"] for r in rows):
            return sorted(found, key=lambda f: f.keys)
        level = level.where("object").select("keys", "value")


def column_names(fields: Sequence[Field], taken: Sequence[str] = ()) -> list[str]:
    """A column name for every field, such as ``driver_display_name``, with a number where needed.

    Columns of a table may not differ in case only, but keys may.
    """
    used, names = {t.lower() for t in taken}, []
    for field in fields:
        name = stem = re.sub(r"\W", "_", "_".join(field.keys)) or "_"
        number = 2
        while name.lower() in used:
            name, number = f"{stem}_{number}", number + 1
        used.add(name.lower())
        names.append(name)
    return names


def spread_fields(documents: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """``documents`` with one column per field in place of ``column``.

    The exact name of a column's field is kept in the column's metadata.
    """
    others = [c for c in documents.columns if c != column]

    def value(field: Field) -> Column:
        at = F.col(column)
        for key in field.keys:
            at = F.element_at(members(at), F.lit(key))
        return F.when(members(at).isNull(), at) if field.type == "VARIANT" else get_path(at, "$", field.type)

    return documents.select(*others, *[value(f).alias(name, metadata={"field": f.name})
                                       for f, name in zip(fields, column_names(fields, others), strict=True)])


def all_ride_fields(attempts: DataFrame) -> DataFrame:
    """One row per ride (the rides of :func:`ridesnap.plans.details.ride_details`), one column per field."""
    checkpoint_root(attempts.sparkSession)
    # Every level of nesting reads the parsed bodies again.
    rides = (chosen_attempts(attempts, ["body"]).where(F.col("reason").isNull())
             .select("trip_id", "body").checkpoint())
    return spread_fields(rides, "body", find_fields(rides, "body"))


def field_values(rides: DataFrame, key: str = "trip_id") -> DataFrame:
    """The table of :func:`all_ride_fields` in long form: one row per ride and field with a value.

    ``text`` holds strings and true or false, ``number`` numbers and
    ``n_items`` the length of arrays.
    """
    fields = [f for f in rides.schema.fields if "field" in f.metadata]
    none = F.array().cast("array<struct<field: string, value: variant>>")
    values = F.array(*[F.struct(F.lit(f.metadata["field"]).alias("field"), F.col(f.name).cast("variant").alias("value"))
                       for f in fields]) if fields else none
    kind = F.schema_of_variant("value")
    value, items = F.col("value"), F.size(get_path(F.col("value"), "$", "array<variant>"))
    return (rides.select(key, F.inline(values)).where(value.isNotNull() & ~F.is_variant_null(value))
            .select(key, "field", F.when(kind.isin("STRING", "BOOLEAN"), get_path(value, "$", "string")).alias("text"),
                    F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), get_path(value, "$", "double")).alias("number"),
                    F.when(kind.startswith("ARRAY"), items).alias("n_items")))


def run_ride_table_all_fields(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """Store the ride table with all fields and return its values in long form.

    ``prefixes`` restricts the table to columns that start with one of them.
    """
    path = run_folder(spark, "ride_table_all_fields")
    rides = all_ride_fields(read_table(spark, data_dir, "attempts"))
    select_by_prefix(rides, ["trip_id"], prefixes).write.parquet(path)
    return field_values(spark.read.parquet(path))


# ---------------------------------------------------------------- result SQL

RIDE_TABLE_ALL_FIELDS_SQL = r"""
WITH settled AS (
  SELECT trip_id, attempt_seq, ride_body,
         CASE WHEN session_ok = false OR landing_status IN (403, 502) THEN 'failed'
              WHEN ride_status = 404 THEN 'deleted'
              WHEN ride_status IS NULL OR ride_status >= 400 OR error IS NOT NULL THEN 'failed'
              ELSE 'ok' END AS status
  FROM attempts),
chosen AS (
  SELECT trip_id, arg_max(status, attempt_seq) AS status, arg_max(ride_body, attempt_seq) AS body
  FROM settled WHERE status <> 'failed' GROUP BY trip_id),
rides AS (
  SELECT trip_id, body FROM chosen
  WHERE status = 'ok' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.multimodal_id') <> 'NULL' AND json_type(body, '$.driver') <> 'NULL'
    AND json_type(body, '$.vehicle') <> 'NULL' AND json_type(body, '$.seats') <> 'NULL'),
top AS (
  SELECT trip_id, k AS field, json_extract(body, '$."' || k || '"') AS v
  FROM (SELECT trip_id, body, unnest(json_keys(body)) AS k FROM rides)),
inner_fields AS (
  SELECT trip_id, field || '.' || k AS field, json_extract(v, '$."' || k || '"') AS v
  FROM (SELECT trip_id, field, v, unnest(json_keys(v)) AS k FROM top WHERE json_type(v) = 'OBJECT')),
leaves AS (SELECT * FROM top WHERE json_type(v) <> 'OBJECT' UNION ALL SELECT * FROM inner_fields)
SELECT trip_id, field,
       CASE WHEN json_type(v) IN ('VARCHAR', 'BOOLEAN') THEN v ->> '$' END AS text,
       CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE) END AS number,
       CASE WHEN json_type(v) = 'ARRAY' THEN CAST(json_array_length(v) AS INT) END AS n_items
FROM leaves WHERE json_type(v) <> 'NULL'
"""
