"""Run one job from the command line.

    spark-submit cadenza/cli.py top_songs /data/music
    spark-submit cadenza/cli.py build_star_schema /data/music --warehouse /warehouse/star
    python -m cadenza.cli daily_activity /data/music --output /reports/daily --show 0

The job reads its input tables from ``source_dir`` (``<table>.parquet`` each).  The result is
shown (``--show`` rows, default 20) and, with ``--output``, written as parquet.
"""

from __future__ import annotations

import argparse
import inspect

from cadenza.plans import activity, audience, flows, listening, loading, matching, models, quality, recaps, reports, warehouse
from cadenza.session import build_session


def _jobs() -> dict:
    jobs = {}
    for module in (reports, warehouse, loading, quality, activity, audience, flows, listening, matching, models, recaps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="cadenza", description="Run one cadenza job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--warehouse", help="folder for the tables a job stores")
    parser.add_argument("--output", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {}
    if args.warehouse and "warehouse_dir" in inspect.signature(fn).parameters:
        kwargs["warehouse_dir"] = args.warehouse
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
