"""Command line: run one job over a tables folder.

    python -m sieve list
    python -m sieve run risk_model_report /data/tables --show 20
    python -m sieve run text_multilabel_scores /data/tables --out /data/out/scores

``--out`` writes the job's result as Parquet to a folder that must not exist.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sieve.plans import census, feed, live, risk, text

PLAN_MODULES = (risk, census, text, feed, live)


def jobs() -> dict[str, object]:
    """Public job functions of the plan modules: (spark, tables_dir) -> DataFrame."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sieve")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m sieve list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"sieve-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
