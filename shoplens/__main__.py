"""Command line: run one job over a folder of raw tables and print or save its result.

    python -m shoplens list
    python -m shoplens run revenue_by_month /data/shop [--out /data/reports/revenue_by_month]
"""

from __future__ import annotations

import argparse

from shoplens.plans.catalog import JOBS
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("path", help="folder holding one Parquet file or folder per raw table")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", help="used only when the cluster names no spark.checkpoint.dir")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = JOBS[args.job](spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
