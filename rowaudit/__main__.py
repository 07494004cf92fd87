"""Run one named job over a folder of sales tables.

    python -m rowaudit JOB FOLDER [--master URL] [--output PATH] [--rows N]

With ``--output`` the result is written there as Parquet; otherwise the
first rows are printed. ``--explain`` prints the physical plan instead (jobs
that write still perform their writes first). ``python -m rowaudit --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rowaudit import catalog
from rowaudit.session import build_session


def jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and name not in NEEDS_DATABASE
    }


# Jobs that need a database URL as well as a folder; call them from Python.
NEEDS_DATABASE = {"jdbc_roundtrip"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rowaudit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit or local")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--explain", action="store_true", help="print the physical plan of the result instead of running it"
    )
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"give a job from --list and a folder (got {args.job!r})")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
