"""Keep one row per key, chosen by a total order.

Both helpers are aggregations (``max_by``/``min_by`` over a struct), not
windows: Spark computes a partial aggregate in every map task before the
shuffle, so a hot key that holds a large share of the rows reaches the
reducer as one row per map task instead of all of its rows.  The ordering
columns must form a total order within a key (add a sequence column as the
last tie-break) so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
          payload: Sequence[str] | None, extra: dict[str, Column] | None,
          largest: bool) -> DataFrame:
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    chosen = F.struct(*[F.col(c) for c in payload])
    agg = F.max_by(chosen, ordering) if largest else F.min_by(chosen, ordering)
    extra = extra or {}
    out = df.groupBy(*keys).agg(agg.alias("_row"),
                                *[c.alias(n) for n, c in extra.items()])
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in payload],
                      *[F.col(n) for n in extra])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   payload: Sequence[str] | None = None,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``payload`` names the columns kept from that row (default: all others);
    ``extra`` maps new column names to aggregates computed over the whole
    group in the same pass (for example ``{"iter_found": F.min("day_counter")}``).
    """
    return _pick(df, keys, order, payload, extra, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  payload: Sequence[str] | None = None,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    return _pick(df, keys, order, payload, extra, largest=False)
