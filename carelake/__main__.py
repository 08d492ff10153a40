"""Command line: ``python -m carelake list`` or ``python -m carelake run JOB ROOT [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from importlib import import_module

from .plans.jobs import JOBS
from .session import build_session

_DOC_SOURCES = ("operators.reports", "operators.findings", "operators.integrity", "operators.audit",
                "operators.care", "operators.sketches", "operators.identity", "operators.risk",
                "sources.synthetic")


def _summary(name: str) -> str:
    """First docstring line of the job, or of the operator of the same name."""
    docs = [JOBS[name].__doc__]
    for mod in _DOC_SOURCES:
        fn = getattr(import_module(f"{__package__}.{mod}"), name, None)
        if fn is not None:
            docs.append(fn.__doc__)
    for doc in docs:
        if doc and doc.strip():
            return doc.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over a table folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N result rows")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:36s} {_summary(name)}")
        return 0
    spark = build_session(f"carelake-{args.job}", master=args.master)
    spark.sparkContext.setLogLevel("ERROR")
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
