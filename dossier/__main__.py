"""Run one job from the command line and write its result as Parquet.

    python -m dossier JOB ROOT [--out PATH] [--show N] [--set KEY=VALUE ...]
    spark-submit --py-files dossier.zip dossier/__main__.py JOB ROOT --out PATH

JOB is any job of `dossier.jobs` that needs only the folder of stored tables (its other
parameters have defaults); ROOT is that folder. Without --out the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from dossier import jobs
from dossier.session import build_session


def runnable_jobs() -> dict[str, object]:
    """Public jobs callable as job(spark, root): every further parameter has a default."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
            found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="dossier", description="Run one dossier job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    args = parser.parse_args(argv)
    session = spark or build_session(app=f"dossier-{args.job}", extra_conf=dict(s.split("=", 1) for s in args.set))
    result = available[args.job](session, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
