"""Run one job from the command line.

    python -m moodline sentiment_per_minute --tables /data/tables --show 20
    python -m moodline load_scored_points --tables /data/tables --out /store/points
    python -m moodline run_loader --tables /data/tables --out /store/loaded

Query jobs print their first rows (``--show``) or write their whole result as
Parquet (``--out``); ``run_*`` jobs write the stage outputs under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import os

from moodline.plans import dashboard, extractor, jobs, loader, processor, rawlog, store
from moodline.session import local_session

MODULES = (extractor, processor, loader, dashboard, rawlog, store)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    for name in ("run_extractor", "run_processor", "run_loader"):
        found[name] = getattr(jobs, name)
    return found


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="moodline", description="Run one moodline job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="folder to write the result or the stage outputs to")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.master:
        inside = args.master[len("local[") : -1] if args.master.startswith("local[") else ""
        cores = os.cpu_count() or 8 if inside in ("", "*") else int(inside)
        spark = local_session(cores=cores)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"moodline-{args.job}").getOrCreate()
    fn = table[args.job]
    if args.job.startswith("run_"):
        if not args.out:
            parser.error(f"{args.job} needs --out")
        fn(spark, args.tables, args.out)
        return
    result = fn(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
