"""Command-line entry point, for ``spark-submit riskscreen/__main__.py`` or ``python -m riskscreen``.

Examples::

    spark-submit --py-files riskscreen.zip riskscreen/__main__.py screening-job --tables /data/screening --out /data/runs/2026-06-30
    python -m riskscreen query run_screening --tables /data/screening --out /data/screened
    python -m riskscreen screen-file clients.csv --limit 20000 --min-age 21 --analyst Ann --out /data/runs/clients
    python -m riskscreen list
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from riskscreen.plans import catalog, jobs
from riskscreen.plans.inputs import Inputs
from riskscreen.policy import DEFAULT_POLICY, Policy, RunInfo
from riskscreen.sources.watchlist import default_entries, read_watchlist_json, watchlist_entries

JOBS = ("screening-job", "batch-decisions-job", "audit-review-job", "risk-review-job")


def query_names() -> list[str]:
    """Names of the catalog queries (functions of a session and a tables folder)."""
    return sorted(
        name
        for name, fn in vars(catalog).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == catalog.__name__
    )


def run_job(spark: SparkSession, job: str, tables: str, out: str, resume: bool = False) -> None:
    inputs = Inputs(spark, tables)
    if job == "screening-job":
        jobs.screening_job(spark, inputs.check_lines, inputs.uploads, inputs.entries, out, resume=resume)
    elif job == "batch-decisions-job":
        jobs.batch_decisions_job(inputs.lines, out)
    elif job == "audit-review-job":
        jobs.audit_review_job(spark, inputs.attempts, out)
    elif job == "risk-review-job":
        jobs.risk_review_job(inputs.screened, out).write.mode("overwrite").parquet(f"{out}/explanations")


def screen_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen one client CSV file with the thresholds, analyst and watchlist given on the command line."""
    entries = watchlist_entries(read_watchlist_json(spark, args.watchlist)) if args.watchlist else default_entries(spark)
    run = RunInfo(dt.datetime.now().replace(microsecond=0), args.analyst, args.file.rstrip("/").split("/")[-1])
    screened = jobs.screen_client_file(spark, args.file, entries, args.out, run, Policy(args.limit, args.min_age), audit_log_path=args.audit_log)
    for row in spark.read.parquet(f"{args.out}/rejected_files").orderBy("check_no").select("message").toLocalIterator():
        print(f"Rejected: {row['message']}")
    print(f"Clients screened: {screened.count()}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskscreen", description="Anti-money-laundering screening on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for job in JOBS:
        p = sub.add_parser(job, help=f"run the {job.replace('-', ' ')}")
        p.add_argument("--tables", required=True, help="folder of the stored Parquet tables")
        p.add_argument("--out", required=True, help="output folder (shared storage)")
        if job == "screening-job":
            p.add_argument("--resume", action="store_true", help="reuse steps a stopped run of the same inputs completed")
    f = sub.add_parser("screen-file", help="screen one client CSV file end to end")
    f.add_argument("file", help="the CSV file")
    f.add_argument("--out", required=True, help="output folder (shared storage)")
    f.add_argument("--limit", type=int, default=DEFAULT_POLICY.tx_limit, help="transaction limit in pounds")
    f.add_argument("--min-age", type=int, default=DEFAULT_POLICY.min_age)
    f.add_argument("--analyst", help="name for the audit record")
    f.add_argument("--watchlist", help="JSON watchlist document; the built-in list without it")
    f.add_argument("--audit-log", help="stored audit log to add the run to; one below --out without it")
    q = sub.add_parser("query", help="run one query and write its rows as Parquet")
    q.add_argument("name", choices=query_names())
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = SparkSession.builder.appName(f"riskscreen {args.command}").getOrCreate()
    if args.command == "query":
        getattr(catalog, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "screen-file":
        screen_file(spark, args)
    else:
        run_job(spark, args.command, args.tables, args.out, getattr(args, "resume", False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
