"""Run a named job over a folder of input tables.

    python -m clickstar JOB FOLDER [--out PATH] [--master local[8]]

Without ``--out`` the result is printed; with it, written as Parquet to PATH. ``python -m
clickstar --list`` names every job.
"""

from __future__ import annotations

import argparse

from clickstar.jobs import JOBS
from clickstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickstar", description="Run a clickstar job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
