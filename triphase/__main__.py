"""Command line: run a report, a scheduled load, a backfill or the incremental stream.

    spark-submit -m triphase report fleet_daily_rollup /data/tables /data/out/fleet
    spark-submit -m triphase silver-report daily_device_summary silver.readings /data/out/daily
    spark-submit -m triphase load s3a://lake/bronze silver.readings s3a://lake/silver --as-of 2024-03-10T12:30:00Z
    spark-submit -m triphase backfill s3a://lake/bronze silver.readings s3a://lake/silver --as-of ...
    spark-submit -m triphase stream-load s3a://lake/bronze silver.readings s3a://lake/silver s3a://lake/ck

The session zone is pinned to UTC. Reports are written as Parquet
into a new folder; one that exists is left as it is, and the command fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging

from pyspark.sql import SparkSession

from triphase import jobs
from triphase.plans import load
from triphase.plans.silver_reports import SILVER_REPORTS
from triphase.sources.silver import read_silver
from triphase.streaming.incremental import stream_bronze_to_silver


def reports() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == jobs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="triphase", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of tables and write it as Parquet")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("tables_dir")
    rep.add_argument("out")
    rep.add_argument("--as-of", default=None, help="run time of reports that have one, ISO-8601 (default: now, UTC)")
    srep = sub.add_parser("silver-report", help="run one report over the Silver table and write it as Parquet")
    srep.add_argument("name", choices=sorted(SILVER_REPORTS))
    srep.add_argument("table")
    srep.add_argument("out")
    srep.add_argument("--as-of", default=None, help="run time, ISO-8601 (default: now, UTC)")
    for name in ("load", "backfill"):
        p = sub.add_parser(name, help=f"{name} raw readings into Silver")
        p.add_argument("bronze_root")
        p.add_argument("table")
        p.add_argument("location")
        p.add_argument("--as-of", default=None, help="run time, ISO-8601 (default: now, UTC)")
        p.add_argument("--quarantine", default=None, help="folder for the rows the load drops")
        if name == "load":
            p.add_argument("--lookback-hours", type=int, default=6)
        else:
            p.add_argument("--from-hour", default=None)
            p.add_argument("--to-hour", default=None)
    st = sub.add_parser("stream-load", help="load new raw files into Silver as a stream")
    st.add_argument("bronze_root")
    st.add_argument("table")
    st.add_argument("location")
    st.add_argument("checkpoint")
    st.add_argument("--once", action="store_true", help="stop when caught up")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = (SparkSession.builder.appName(f"triphase-{args.command}")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    as_of = getattr(args, "as_of", None) or dt.datetime.now(dt.timezone.utc)
    if args.command == "report":
        report = reports()[args.name]
        clock = {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
        report(spark, args.tables_dir, **clock).write.parquet(args.out)
    elif args.command == "silver-report":
        SILVER_REPORTS[args.name](read_silver(spark, args.table), as_of).write.parquet(args.out)
    elif args.command == "load":
        load.bronze_to_silver(spark, args.bronze_root, args.table, args.location, as_of, args.lookback_hours,
                              args.quarantine)
    elif args.command == "backfill":
        load.silver_backfill(spark, args.bronze_root, args.table, args.location, as_of,
                             args.from_hour, args.to_hour, args.quarantine)
    else:
        stream_bronze_to_silver(spark, args.bronze_root, args.table, args.location, args.checkpoint,
                                available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
