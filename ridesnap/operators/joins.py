"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_pairs(origins: DataFrame, places: DataFrame, key: str = "dept_num",
                include_self: bool = False) -> DataFrame:
    """Pair every origin with every place (except itself unless ``include_self``).

    ``origins`` is a short fixed list of cities and ``places`` the list of
    departments, so the output is bounded by their product (about 10 x 100
    rows); it is the route plan itself.  Columns come out prefixed
    ``origin_`` and ``dest_``.
    """
    o = origins.select(*[F.col(c).alias(f"origin_{c}") for c in origins.columns])
    d = places.select(*[F.col(c).alias(f"dest_{c}") for c in places.columns])
    if include_self:
        return o.crossJoin(d)
    return o.join(d, F.col(f"origin_{key}") != F.col(f"dest_{key}"))


def skip_ids(df: DataFrame, ids: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among the non-null ``ids``.

    A left anti join, not ``NOT IN``: a NULL in the list blocks nobody,
    where ``NOT IN`` would return nothing.  The id set grows without bound,
    so no broadcast is forced; adaptive execution broadcasts it only when
    its measured size is small.
    """
    clean = ids.select(key).where(F.col(key).isNotNull())
    return df.join(clean, on=key, how="left_anti")


def skip_stored_assets(people: DataFrame, inventory: DataFrame, key: str = "user_id") -> DataFrame:
    """People whose image is not in the store inventory."""
    return skip_ids(people, inventory, key)


def skip_blocked_ids(people: DataFrame, blocklist: DataFrame | None,
                     key: str = "user_id") -> DataFrame:
    """People not on the blocklist; a missing list (None) counts as empty."""
    if blocklist is None:
        return people
    return skip_ids(people, blocklist, key)


def attach_origin(origins: DataFrame, results: DataFrame, key: str = "origin_dept") -> DataFrame:
    """Left equi-join of origin attributes onto search results by department."""
    return results.join(origins, on=key, how="left")


def pending_origins(origins: DataFrame, completed: DataFrame,
                    key: str = "origin_dept") -> DataFrame:
    """Origins with no finished result yet (a left anti join on the department)."""
    return origins.join(completed.select(key).where(F.col(key).isNotNull()), on=key,
                        how="left_anti")
