"""Run one job from the command line and show or save its result.

    python -m docsentinel reports.fraud_rate_by_ethnicity /data/fraud
    python -m docsentinel evaluation.roc_auc /data/fraud --out /shared/auc --format parquet
    python -m docsentinel streaming.jobs.hourly_intake_counts /data/fraud

The job is named by its module under ``docsentinel.plans`` (or a full module
path such as ``streaming.jobs``) and function; it is called with the session
and the data folder.
"""

from __future__ import annotations

import argparse
import importlib
import logging


def resolve(name: str):
    module, _, func = name.rpartition(".")
    for prefix in ("docsentinel.plans.", "docsentinel."):
        try:
            return getattr(importlib.import_module(prefix + module), func)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m docsentinel", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, e.g. reports.fraud_rate_by_ethnicity")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[8] (default: the one spark-submit or the environment sets)")
    parser.add_argument("--out", default=None, help="write the result here instead of showing it")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    for noisy in ("py4j", "pyspark"):
        logging.getLogger(noisy).setLevel(logging.WARNING)

    from docsentinel.session import build_session
    from docsentinel.sources import csv_io

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("docsentinel").getOrCreate()
    result = resolve(args.job)(spark, args.folder)
    if args.out is None:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        csv_io.write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
