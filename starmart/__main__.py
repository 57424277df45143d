"""Command line: run one job over a folder of raw source tables.

    python -m starmart --list
    python -m starmart top_sales_months --source /data/retail --show 10
    python -m starmart revenue_by_store --source /data/retail --output /data/reports/revenue_by_store

``--output`` writes the job's result as a new Parquet table and refuses to
overwrite an existing one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--source", help="folder holding the raw source tables as Parquet")
    parser.add_argument("--output", help="write the result here as a new Parquet table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)

    catalogue = available_jobs()
    if args.list or not args.job:
        for name in sorted(catalogue):
            print(f"{name:40s} {(catalogue[name].__doc__ or '').strip().partition(chr(10))[0]}")
        return 0
    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}")
    if not args.source:
        parser.error("--source is required")

    from starmart.session import build_session
    from starmart.sources.sinks import write_new_table

    spark = build_session(f"starmart-{args.job}", master=args.master)
    result = catalogue[args.job](spark, args.source)
    if args.output:
        rows = write_new_table(result, args.output)
        print(f"wrote {rows} rows to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
