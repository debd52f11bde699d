"""Run one job from the command line.

    python -m aqualake JOB DATA_DIR [--show N] [--out PATH] [--master URL]

JOB is the name of a function in ``aqualake.jobs`` (``kpi_compliance_by_year``,
``file_star_run``, ``api_fetch_audit``, ...); ``python -m aqualake --list``
prints them. The result is shown, or written as Parquet to PATH (an existing
folder is an error).
"""

from __future__ import annotations

import argparse
import inspect

from aqualake.jobs import analytics_jobs, api_jobs, file_jobs, io_jobs, stream_jobs
from aqualake.session import build_session

JOB_MODULES = (file_jobs, analytics_jobs, api_jobs, io_jobs, stream_jobs)


def available_jobs() -> dict:
    """Every public ``job(spark, data_dir)`` function of the job modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m aqualake", description="Run one drinking-water analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master, app_name=f"aqualake-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
