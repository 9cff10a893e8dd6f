"""Run one job over a folder of landed tables.

    python -m statcube JOB FOLDER [--master local[8]] [--show 20]
    python -m statcube --list
"""

from __future__ import annotations

import argparse
import sys

from statcube.plans.catalog import JOBS
from statcube.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statcube", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a job from --list and a folder")
    spark = build_session(f"statcube-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.folder)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
