"""Command line: list the named jobs, or run one over a folder of extracts.

    python -m strata list
    python -m strata run warehouse_refresh /data/extracts
    python -m strata run report_customers /data/extracts --out /data/reports/customers --format parquet
    python -m strata run key_influencers /data/extracts --show 20

Under ``spark-submit`` the master and the cluster's settings are kept (``--master`` only applies when
given). ``--out`` writes the whole result and refuses an existing path; ``--show`` prints the first rows. ``--as-of`` sets the
date for ages and recency, and then cleaned rows are stamped with the time of the run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from strata import jobs
from strata.plans.model import free_copies
from strata.session import build_session


def _date(text: str) -> dt.date:
    return dt.date.today() if text == "today" else dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description="Warehouse loads, reports and attrition analysis.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the names of the jobs")
    run = sub.add_parser("run", help="run one job over a folder of extracts")
    run.add_argument("job", help="job name, see 'list'")
    run.add_argument("source_dir", help="folder holding the extracts (name.parquet or name.csv)")
    run.add_argument("--out", help="write the result to this path (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--as-of", type=_date, help="date for ages and recency: an ISO date or 'today' (default 2024-01-01)")
    run.add_argument("--master", default=None, help="Spark master (default: the one spark-submit gives)")
    args = parser.parse_args(argv)

    registry = jobs.registry()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m strata list'")
    spark = build_session(args.master, f"strata-{args.job}", shuffle_partitions=None)
    if args.as_of:
        spark.conf.set("strata.asOf", args.as_of.isoformat())
        spark.conf.set("strata.loadedAt", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat())
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else writer.format(args.format).save(args.out))
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    free_copies(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
