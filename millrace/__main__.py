"""Command line: list the jobs, or run one over a folder of raw extracts.

    python -m millrace list
    python -m millrace run fct_orders /data/raw --out /data/gold/fct_orders
    python -m millrace run medallion_run /data/raw --show 20

A job reads the raw Parquet extracts in the source folder. With ``--out`` its result is written
as Parquet there (replacing what was there); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (analytics, change_feed, customers, defects, exports, layers, models, monitoring, quality, recommendations,
                            refunds, star_schema, steps, table_tests)
from millrace.session import configure
from millrace.streaming import runs as streaming

MODULES = (layers, quality, analytics, models, defects, exports, steps, customers, monitoring, recommendations, refunds, change_feed,
           star_schema, table_tests, streaming)


def jobs() -> dict:
    """Every public ``(spark, source_dir)`` job of the library, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in (DataFrame, "DataFrame")
            if not name.startswith("_") and list(sig.parameters)[:2] == ["spark", "source_dir"] and returns_frame:
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--large-scale", action="store_true", help="apply the large-input partition sizing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:42s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m millrace list`")
    spark = configure(SparkSession.builder.appName(f"millrace {args.job}").getOrCreate(), large_scale=args.large_scale)
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
