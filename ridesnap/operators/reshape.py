"""Schema-driven projections: flatten, prefix selection, renames, unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_struct(df: DataFrame, column: str, prefix: str | None = None,
                   sep: str = "_") -> DataFrame:
    """Replace struct ``column`` by one column per leaf field, recursively.

    Nested names are joined with ``sep`` under ``prefix`` (default: the
    column name), so ``driver.id`` becomes ``driver_id``.  Arrays stay whole.
    The projection is generated from the schema, so wider inputs flow
    through unchanged.
    """
    prefix = column if prefix is None else prefix

    def leaves(dtype: StructType, path: list[str]):
        for field in dtype.fields:
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                yield from leaves(field.dataType, here)
            else:
                yield here

    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        return df
    cols = []
    for path in leaves(dtype, []):
        expr = F.col(column)
        for name in path:
            expr = expr.getField(name)
        name = sep.join(([prefix] if prefix else []) + path)
        cols.append(expr.alias(name))
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, *cols)


def select_by_prefix(df: DataFrame, keep: Sequence[str], prefixes: Sequence[str]) -> DataFrame:
    """Keep the named columns plus every column starting with one of ``prefixes``."""
    chosen = [c for c in df.columns if c in keep or any(c.startswith(p) for p in prefixes)]
    return df.select(*chosen)


def drop_and_rename(df: DataFrame, drop: Iterable[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop helper columns and rename others."""
    out = df.drop(*list(drop))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any of ``cols``.

    Do this before grouping or windowing on those keys, or every NULL key
    lands in one partition.
    """
    return df.dropna(subset=list(cols))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns absent from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
