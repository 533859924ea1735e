"""Command line: run one review job over a tables folder.

    python -m veracity list
    python -m veracity segment_summary /data/reviews --show 20
    python -m veracity fake_review_detection /data/reviews --output /data/out/fake

Jobs are the public functions of the batch plan modules that take a Spark
session and a tables folder. Streaming jobs take a folder of landed line files
and are run from Python (``veracity.streaming.jobs``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from veracity.plans import (exploration, landing, model_selection, modelling, preparation, recommendations,
                            reporting, text_features)
from veracity.session import build_session

PLAN_MODULES = [preparation, exploration, text_features, reporting, landing, modelling, model_selection,
                recommendations]


def available_jobs() -> dict:
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty
                                     for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_have_defaults:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m veracity", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    spark = build_session(f"veracity-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
