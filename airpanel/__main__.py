"""Command line: run the batch jobs or show any question's result.

    python -m airpanel publish --tables DIR --out DIR      # readings -> daily, monthly, annual
    python -m airpanel publish-uploads --tables DIR --out DIR
    python -m airpanel show top_cities --tables DIR [--rows 20]

Under ``spark-submit`` the session comes from the submit settings; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from airpanel.plans import etl, jobs
from airpanel.sources.tables import read_feed_lines, read_readings


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.appName("airpanel").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m airpanel")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("publish", "publish-uploads"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding the stored tables")
        p.add_argument("--out", required=True, help="shared folder for the published table versions")
    show = sub.add_parser("show")
    show.add_argument("job", help="name of a function in airpanel.plans.jobs")
    show.add_argument("--tables", required=True)
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = _session()
    if args.command == "publish":
        _, report = etl.publish_readings(spark, read_readings(spark, args.tables), args.out)
        print(report)
    elif args.command == "publish-uploads":
        _, report = etl.publish_feed(spark, read_feed_lines(spark, args.tables), args.out)
        print(report)
    else:
        fn = getattr(jobs, args.job, None)
        if fn is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        fn(spark, args.tables).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
