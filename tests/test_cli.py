"""The command-line runner finds jobs by name and stores their result."""

from __future__ import annotations

import pytest

from ridesnap.__main__ import job_names, main
from ridesnap.plans import snapshots


def test_lists_jobs():
    names = job_names()
    assert "daily_worklist" in names and "search_snapshot" in names and len(names) > 60


def test_runs_a_job(spark, sf_dir, tmp_folder):
    out = main(["daily_worklist", sf_dir, f"{tmp_folder}/worklist"])
    assert spark.read.parquet(out).count() == snapshots.run_daily_worklist(spark, sf_dir).count()


def test_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/x", "/y"])
