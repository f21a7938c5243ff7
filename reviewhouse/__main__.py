"""Command line for the daily jobs, for use with spark-submit.

    spark-submit --py-files reviewhouse.zip -m reviewhouse daily-refresh \\
        --source /data/landing --staging /data/staging --raw-db raw --dwh-db dwh

Each command prints the written outputs with their row counts and exits non-zero on failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from reviewhouse.plans import pipeline
from reviewhouse.plans.warehouse import DEFAULT_RAW_DB, DEFAULT_WAREHOUSE_DB
from reviewhouse.sources.files import read_landing


def _instant(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewhouse", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-refresh", "stage-sources", "build-warehouse"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--source", required=True, help="folder with the landing Parquet tables")
        cmd.add_argument("--as-of", help="audit instant (ISO 8601); defaults to now")
        if name != "build-warehouse":
            cmd.add_argument("--staging", required=True, help="folder for the staged datasets")
        if name != "stage-sources":
            cmd.add_argument("--raw-db", default=DEFAULT_RAW_DB)
            cmd.add_argument("--dwh-db", default=DEFAULT_WAREHOUSE_DB)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewhouse {args.command}").getOrCreate()
    as_of = _instant(args.as_of)
    if args.command == "daily-refresh":
        report = pipeline.daily_refresh(spark, args.source, args.staging, args.raw_db, args.dwh_db, as_of)
    elif args.command == "stage-sources":
        report = pipeline.stage_sources(
            spark, read_landing(spark, args.source, "movie_review"),
            read_landing(spark, args.source, "log_reviews", spread=True),
            read_landing(spark, args.source, "user_purchase"), args.staging, as_of)
    else:
        report = pipeline.build_warehouse_job(spark, args.source, args.raw_db, args.dwh_db, as_of)
    for row in report.collect():
        print(f"{row[0]}\t{row[1]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
