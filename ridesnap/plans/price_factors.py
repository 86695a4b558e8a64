"""How a driver's gender and ratings go with the price asked, comparing trips on the same route only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.plans.details import trip_study_table
from ridesnap.sources.tables import read_table

TERMS = ["female", "avg_rating", "n_ratings"]


def price_factors(study: DataFrame) -> DataFrame:
    """Least squares of the price on ``TERMS`` and one constant per route, from the trip study table.

    Constants per route are the same as comparing each trip with its route's
    mean, so the sums of products within routes are all that is needed: one
    row per route is reduced to a single row, and only that row is collected.
    Coefficients and errors are NULL if the data do not determine all three.
    """
    used = (study.where((F.col("detail") == "ok") & F.col("price").isNotNull() & F.col("avg_rating").isNotNull()
                        & F.col("driver_gender").isin("MALE", "FEMALE"))
            .select("origin_dept", "dest_dept", (F.col("driver_gender") == "FEMALE").cast("double").alias("female"),
                    "avg_rating", F.col("n_ratings").cast("double").alias("n_ratings"), "price"))
    values = [*TERMS, "price"]
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    routes = used.groupBy("origin_dept", "dest_dept").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(values[i], values[j]).alias(f"c{i}{j}") for i, j in pairs])
    row = routes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("routes"),
                     *[F.sum(F.col(f"c{i}{j}") * F.col("n")).alias(f"c{i}{j}") for i, j in pairs]).first()
    free = row["n"] - row["routes"] - len(TERMS)
    found = [(None, None)] * len(TERMS)
    if free >= 1:
        products = np.zeros((4, 4))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"c{i}{j}"]
        found = _solve(products, free) or found
    rows = [(term, *values, row["n"], row["routes"]) for term, values in zip(TERMS, found, strict=True)]
    return study.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, n_rows bigint, n_routes bigint")


def _solve(products: np.ndarray, free: int) -> list[tuple[float, float]] | None:
    """Coefficient and standard error per term, from the sums of products of terms and price."""
    size = np.sqrt(np.diag(products)[:-1])
    if not size.all():
        return None
    # Terms of equal size show whether one follows from the others.
    scaled = products[:-1, :-1] / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < 1e-9:
        return None
    inverse = np.linalg.inv(scaled) / np.outer(size, size)
    coefficients = inverse @ products[:-1, -1]
    residual = max(0.0, products[-1, -1] - coefficients @ products[:-1, -1]) / free
    return [(float(c), float(e)) for c, e in zip(coefficients, np.sqrt(residual * np.diag(inverse)), strict=True)]


def run_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip study table from the landed tables and run :func:`price_factors` on it."""
    return price_factors(trip_study_table(*[read_table(spark, data_dir, t) for t in
                                            ("snapshots", "attempts", "rating_pages")]))
