"""Run one job from the command line.

    python -m ledgerlens user_period_returns /data/tables --show 20
    python -m ledgerlens value_accounts /data/tables --out /data/reports/valuations

Jobs are the names in ``ledgerlens.plans.registry.JOBS``; ``--list`` prints them.  With
``--out`` the result is written as Parquet to a new folder; otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.plans.registry import JOBS


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description="Run one ledgerlens job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None, help="Spark master when no session is running, e.g. local[*]")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.location:
        parser.error("give a job name (see --list) and a location")
    if spark is None:
        from ledgerlens.session import build_session

        spark = build_session(args.master or "local[*]", f"ledgerlens-{args.job}")
    result = JOBS[args.job](spark, args.location)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
