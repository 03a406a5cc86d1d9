"""Command line: run a feed job and show or save its result, or write a feed's outputs.

    python -m tidemark list
    python -m tidemark show cab_top_destination --data /data/feeds [--rows 20]
    python -m tidemark save click_daily_site_summary --data /data/feeds --out /data/out/summary
    python -m tidemark write clicks --data /data/feeds --out /data/out/clicks

Without a command, the sliding sums of ticks are computed, printed and written:

    python -m tidemark --data /data/feeds --out /data/out/ticks
"""

from __future__ import annotations

import argparse

from tidemark.catalog import JOB_SETS, QUERIES
from tidemark.plans.ticks import run_tick_sliding
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command")
    sub.add_parser("list", help="list the jobs")
    for name, text in (("show", "print a job's first rows"), ("save", "save a job's result as Parquet")):
        p = sub.add_parser(name, help=text)
        p.add_argument("job", choices=sorted(QUERIES))
        p.add_argument("--data", required=True, help="folder holding <feed>.parquet tables")
        p.add_argument("--out", help="output folder (save)")
        p.add_argument("--rows", type=int, default=20)
    w = sub.add_parser("write", help="write every output of a feed's jobs")
    w.add_argument("feed", choices=sorted(JOB_SETS))
    w.add_argument("--data", required=True)
    w.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    # Used without a command only; commands have their own, which keep what they are given.
    parser.add_argument("--data", dest="default_data", help="folder holding tick_lines.parquet")
    parser.add_argument("--out", dest="default_out", help="output folder")
    args = parser.parse_args(argv)
    if not args.command and not (args.default_data and args.default_out):
        parser.error("give a command, or --data and --out for the sliding sums of ticks")

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    if not args.command:
        run_tick_sliding(spark, args.default_data, args.default_out)
    elif args.command == "show":
        QUERIES[args.job](spark, args.data).show(args.rows, truncate=False)
    elif args.command == "save":
        if not args.out:
            parser.error("save needs --out")
        QUERIES[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        JOB_SETS[args.feed](spark, args.data, args.out)


if __name__ == "__main__":
    main()
