"""Command-line runner: ``python -m tripwise <job> <input_folder> [options]``.

Runs one job from :mod:`tripwise.plans.jobs` on a folder of input tables and
either shows the first rows of its result or writes the result as Parquet.
``python -m tripwise --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys

from tripwise.config import JobConfig
from tripwise.plans import jobs


def available() -> dict:
    """Every job: a public function of ``(spark, root, ...)`` defined in the jobs module."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def parse_settings(pairs: list[str]) -> JobConfig:
    """A JobConfig with ``name=value`` overrides; values take the type of the field's default.

    Tuples are given comma-separated (``zone_exclude=Harlem,Inwood``); the donor
    weights as ``period:weight`` pairs (``donor_weights=2023-12:0.3,2024-12:0.7``).
    """
    defaults = JobConfig()
    fields = {f.name for f in dataclasses.fields(JobConfig)}
    changes = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in fields:
            raise ValueError(f"unknown setting: {pair}")
        current = getattr(defaults, name)
        if name == "donor_weights":
            value = tuple((p, float(w)) for p, w in (item.split(":") for item in text.split(",") if item))
        elif isinstance(current, tuple):
            kind = type(current[0]) if current else str
            value = tuple(kind(item) for item in text.split(",") if item)
        else:
            value = type(current)(text)
        changes[name] = value
    return dataclasses.replace(defaults, **changes)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", metavar="PATH", help="write the result as Parquet to PATH instead of printing")
    parser.add_argument("--output-dir", metavar="PATH", help="where jobs store their tables (tripwise.output.dir)")
    parser.add_argument("--set", metavar="NAME=VALUE", action="append", default=[],
                        help="override a JobConfig field, e.g. --set before_year=2023 (repeatable)")
    args = parser.parse_args(argv)

    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.input:
        parser.error(f"unknown job or missing input folder: {args.job}")

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"tripwise-{args.job}")
    if args.output_dir:
        builder = builder.config("tripwise.output.dir", args.output_dir)
    spark = builder.getOrCreate()
    job = table[args.job]
    if "cfg" in inspect.signature(job).parameters:
        result = job(spark, args.input, cfg=parse_settings(args.set))
    elif args.set:
        parser.error(f"{args.job} takes no settings")
    else:
        result = job(spark, args.input)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
