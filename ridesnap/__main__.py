"""Run one job from the command line and store its result as Parquet.

    python -m ridesnap JOB DATA_DIR OUTPUT [--master local[*]]
    python -m ridesnap list

``JOB`` is the name of a ``run_<JOB>`` entry point in one of the job
modules; ``DATA_DIR`` holds the landed ``<table>.parquet`` tables.  The
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

MODULES = ["ridesnap.plans.snapshots", "ridesnap.plans.trips", "ridesnap.plans.search",
           "ridesnap.plans.demand", "ridesnap.plans.details", "ridesnap.plans.ride_fields", "ridesnap.plans.people",
           "ridesnap.plans.assets", "ridesnap.plans.trip_store", "ridesnap.plans.origin_results", "ridesnap.plans.daily_run", "ridesnap.plans.users",
           "ridesnap.plans.price_factors",
           "ridesnap.streaming.jobs", "ridesnap.streaming.closed_days"]


def find_job(name: str) -> Callable:
    """The ``run_<name>`` entry point of a job module."""
    for module_name in MODULES:
        job = getattr(importlib.import_module(module_name), f"run_{name}", None)
        if job is not None and job.__module__ == module_name:
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[str]:
    names = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        names += [n[4:] for n in dir(module) if n.startswith("run_")
                  and getattr(getattr(module, n), "__module__", None) == module_name]
    return sorted(set(names))


def main(argv: Sequence[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m ridesnap", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. daily_worklist; 'list' prints all names")
    parser.add_argument("data_dir", nargs="?", help="folder of landed <table>.parquet tables")
    parser.add_argument("output", nargs="?", help="Parquet folder to create for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        text = "\n".join(job_names())
        print(text)
        return text
    if not args.data_dir or not args.output:
        parser.error("data_dir and output are required")
    job = find_job(args.job)
    from ridesnap.session import build_session

    spark = build_session(f"ridesnap-{args.job}", master=args.master)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return args.output


if __name__ == "__main__":
    main()
