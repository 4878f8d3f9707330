"""Command line: run the monthly publish, the gate, or any analysis.

    python -m evmart queries
    python -m evmart run NAME TABLES_FOLDER [--out URI] [--format parquet|csv] [--show N]
    python -m evmart publish TABLES_FOLDER OUTPUT_URI TARGET_TABLE MONTH [--target-location URI]
    python -m evmart gate PUBLISHED_URI

Under ``spark-submit`` the session comes from the submit settings; ship the
package as a zip and pass this file as the application::

    spark-submit --py-files evmart.zip evmart/__main__.py publish ...
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from evmart.operators.checks import GateFailed
from evmart.plans import jobs, queries
from evmart.plans.publish import LOAD_MONTH, publish_month
from evmart.sources.tables import read_raw_tables
from evmart.sources.warehouse import create_target_like


def analyses() -> dict:
    """Every public ``fn(spark, folder)`` entry point of :mod:`evmart.plans.queries`."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="evmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("queries", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis over the four tables in a folder")
    run.add_argument("name")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    pub = sub.add_parser("publish", help="transform, gate and load one month; safe to rerun")
    pub.add_argument("folder")
    pub.add_argument("output")
    pub.add_argument("table")
    pub.add_argument("month")
    pub.add_argument("--target-location", help="create the target table here when it does not exist")
    gate = sub.add_parser("gate", help="check a published table; exit 1 when it fails")
    gate.add_argument("published")
    args = parser.parse_args(argv)

    if args.command == "queries":
        for name, fn in sorted(analyses().items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = SparkSession.builder.appName(f"evmart-{args.command}").getOrCreate()
    if args.command == "run":
        fn = analyses().get(args.name)
        if fn is None:
            parser.error(f"unknown analysis {args.name!r}; see 'python -m evmart queries'")
        result = fn(spark, args.folder)
        if args.out:
            writer = result.write.mode("overwrite")
            writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "publish":
        tables = read_raw_tables(spark, args.folder)
        if args.target_location and not spark.catalog.tableExists(args.table):
            create_target_like(spark, args.table, jobs.city_table(tables).limit(0), args.target_location, LOAD_MONTH)
        loaded = publish_month(spark, tables, args.output, args.table, args.month)
        loaded.orderBy("state").show(loaded.count(), truncate=False)
    elif args.command == "gate":
        try:
            jobs.quality_gate_job(spark, args.published).show(truncate=False)
        except GateFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
