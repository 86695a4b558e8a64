"""Classifying and reading raw JSON response bodies.

Bodies arrive as text: good JSON, JSON error objects, HTML error pages or
NULL.  ``try_parse_json`` turns text into a VARIANT (NULL when the text is
not JSON), and ``try_variant_get`` reads one path with a target type (NULL
when the path is absent or holds another type), so a body is parsed once
and every field check stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Follows the body inside the array that parse_json reads.
_END = "end of body"


def parse_json(body: Column | str) -> Column:
    """The body as a VARIANT; NULL when it is NULL or not one valid JSON value.

    The parser stops after the first value and ignores what follows, so the
    body is read as the first of two array elements: text after the value, or
    a second value, then breaks the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f', "{_END}"]')))
    # The lambda variable lets the parsed array be used three times but built once.
    return F.element_at(F.transform(F.array(wrapped), lambda w: F.when(
        (F.try_variant_get(w, "$[1]", "string") == _END)
        & F.try_variant_get(w, "$[2]", "variant").isNull(),
        F.try_variant_get(w, "$[0]", "variant"))), 1)


def is_json_object(body: Column | str, parsed: Column) -> Column:
    """True when ``body`` is valid JSON whose top level is an object."""
    return F.coalesce(parsed.isNotNull() & _col(body).rlike(r"^\s*\{"), F.lit(False))


def with_object(df: DataFrame, body: str, name: str = "_v") -> DataFrame:
    """``df`` with ``name``: the JSON object in column ``body`` as a VARIANT; NULL if it holds anything else.

    A VARIANT column was parsed when it was stored and is taken as it is.
    """
    if isinstance(df.schema[body].dataType, VariantType):
        return df.withColumn(name, F.col(body))
    return df.withColumn(name, parse_json(body)).withColumn(name, F.when(is_json_object(body, F.col(name)), F.col(name)))


def get_path(parsed: Column, path: str, type_ddl: str) -> Column:
    """The value at JSON ``path`` cast to ``type_ddl``; NULL when absent or of another type."""
    return F.try_variant_get(parsed, path, type_ddl)


def has_value(parsed: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON ``null``."""
    value = F.try_variant_get(parsed, path, "variant")
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))
