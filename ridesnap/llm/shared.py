"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.session import run_folder

# The characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a
    lost executor costs no recomputation and several readers share one run.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name`` with as many underscores behind it as make it new among the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that names an outer expression computes it again for every
    array element; binding it as a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
