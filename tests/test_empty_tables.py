"""Every job runs on empty landed tables and returns an empty or tiny result."""

from __future__ import annotations

import pytest

from ridesnap.__main__ import find_job, job_names
from ridesnap.sources.schemas import SCHEMAS, schema_of
from ridesnap.sources.tables import table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in SCHEMAS:
        spark.createDataFrame([], schema_of(name)).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", [n for n in job_names() if n != "fetch_assets"])
def test_job_on_empty_tables(spark, empty_dir, name):
    df = find_job(name)(spark, empty_dir)
    rows = df.count()
    # A fit always has one row per term.
    assert rows == (3 if name == "price_factors" else 0), f"{name} gave {rows} rows on empty input"
