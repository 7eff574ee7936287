"""Run one job from the command line.

    python -m spotgrid market_signal --tables /data/energy
    python -m spotgrid daily_price_production --tables /data/energy --out /data/reports/daily --as-of 2024-06-30

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from spotgrid.plans import dashboard, hourly, market, messages, producer, reports
from spotgrid.session import build_session
from spotgrid.streaming import jobs as streaming


def available_jobs() -> dict:
    """Job name (the function name without ``_job``) to job function."""
    jobs = {}
    for module in (market, reports, producer, messages, hourly, dashboard, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="spotgrid", description="Run one spotgrid job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--as-of", help="report date YYYY-MM-DD for jobs that take one")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
