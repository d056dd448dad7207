"""Run one job from the command line and write or show its result.

    python -m vitalspark.cli JOB TABLES_DIR [--out FOLDER] [--format parquet|csv|json] [--show N]

JOB is a job name of `vitalspark.plans` (see `python -m vitalspark.cli --list`).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from vitalspark.plans import evaluation, features, files, messages, records, scoring, streams, training

MODULES = [evaluation, features, files, messages, records, scoring, streams, training]


def jobs() -> dict:
    """Every public job function: taking (spark, tables_dir) first and returning a DataFrame."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            if signature.return_annotation not in ("DataFrame", DataFrame):
                continue
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "tables_dir")
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one vitalspark job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"vitalspark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
