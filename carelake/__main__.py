"""Command line: run a refresh, a load, the gold views or one report with spark-submit or python -m.

    python -m carelake refresh --warehouse s3://b/wh --deliveries s3://b/in --delivery delivery_000_001
    python -m carelake report report_costs --tables s3://b/bronze_parquet --out s3://b/out/costs
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from carelake.jobs import loads
from carelake.jobs.storage import Warehouse
from carelake.jobs.views import publish_gold_views
from carelake.plans import conditions, costs, demographics, gold, quality, timelines
from carelake.sources.files import list_delivery_files, read_delivery_files

REPORT_MODULES = (gold, costs, conditions, demographics, quality, timelines)


def _report(name: str):
    for module in REPORT_MODULES:
        run = getattr(module, f"run_{name}", None)
        if run is not None:
            return run
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "load-bronze"):
        p = sub.add_parser(command)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--prefix", default="carelake")
        p.add_argument("--deliveries", required=True, help="folder holding <delivery>/<table>.csv")
        p.add_argument("--delivery", required=True)
    for command in ("load-silver", "publish-views"):
        p = sub.add_parser(command)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--prefix", default="carelake")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True, help="folder of bronze <table>.parquet files")
    p.add_argument("--out", required=True, help="Parquet folder to write (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"carelake-{args.command}").getOrCreate()
    if args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
    wh.create()
    try:
        if args.command in ("refresh", "load-bronze"):
            load = loads.refresh if args.command == "refresh" else loads.load_bronze
            result = load(wh, read_delivery_files(spark, args.deliveries, delivery=args.delivery), args.delivery,
                          files=list_delivery_files(spark, args.deliveries, args.delivery))
        elif args.command == "load-silver":
            result = loads.load_silver(wh)
        else:
            result = publish_gold_views(wh, args.as_of)
    except loads.LoadFailed as exc:
        exc.report.show(truncate=False)
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
