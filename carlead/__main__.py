"""Run one job from the command line: ``python -m carlead JOB DATA_DIR [--output PATH] [--show N]``.

The job's result is written as Parquet to ``--output`` (a new folder), or its
first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from carlead.jobs import analytics, builds, features, listings, modeling, outcomes, reviews, sellers, storage, streams
from carlead.session import build_session

MODULES = (listings, outcomes, sellers, builds, features, analytics, reviews, storage, streams, modeling)


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="carlead", description="Run one listing or lead job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; the cluster's default otherwise")
    args = parser.parse_args(argv)
    spark = build_session(f"carlead-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
