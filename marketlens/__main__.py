"""Command line: run a report or job over a folder of marketplace tables.

    python -m marketlens list
    python -m marketlens report monthly_revenue /data/marketplace [--out /data/out/monthly_revenue] [--show 20]
    python -m marketlens run late_delivery_alert /data/marketplace
    python -m marketlens run late_rate_stream_monitor /data/marketplace --target /data/monitors/late_rate
    python -m marketlens load-csv /data/tables customers=/in/customers.csv shop_orders=/in/orders.csv

``report`` runs a read-only report and either shows it or writes it as Parquet; ``run``
starts a job with side effects (load, KPI refresh, daily alert, streaming monitors), which
keeps its tables or state in ``--target`` if given; ``load-csv`` adds CSV extracts to the tables
of a folder, all or nothing. The
session comes from ``spark-submit`` or the local defaults; jobs that keep state need
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.plans import ingest, reports, runs, streams
from marketlens.session import build_session


def _jobs(module) -> dict:
    """Public functions of ``module`` that take ``(spark, folder)`` and perhaps a ``target``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) in (["spark", "folder"], ["spark", "folder", "target"])
    }


REPORTS = _jobs(reports)
RUNS = {**_jobs(runs), **_jobs(streams)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description="Marketplace analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    rep = sub.add_parser("report", help="run a read-only report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("folder", help="folder with one <table>.parquet per table")
    rep.add_argument("--out", help="write the result here as Parquet instead of showing it")
    rep.add_argument("--show", type=int, default=20, help="rows to show")
    job = sub.add_parser("run", help="run a job with side effects")
    job.add_argument("name", choices=sorted(RUNS))
    job.add_argument("folder")
    job.add_argument("--target", help="folder for the job's tables or state; running it again there continues")
    csv = sub.add_parser("load-csv", help="add CSV extracts to stored tables, all or nothing")
    csv.add_argument("target", help="folder of the stored tables")
    csv.add_argument("files", nargs="+", metavar="TABLE=PATH", help="a table's name and its CSV file, folder or glob")
    args = parser.parse_args(argv)

    if args.command == "list":
        for kind, table in (("report", REPORTS), ("run", RUNS)):
            for name, fn in sorted(table.items()):
                print(f"{kind:6} {name:36} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "run" and args.target and "target" not in inspect.signature(RUNS[args.name]).parameters:
        parser.error(f"{args.name} takes no --target")
    if args.command == "load-csv" and not all("=" in f for f in args.files):
        parser.error("name each file as TABLE=PATH")
    spark = build_session("marketlens")
    if args.command == "report":
        result = REPORTS[args.name](spark, args.folder)
        if args.out:
            result.write.mode("error").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "load-csv":
        ingest.load_csv_manifest(spark, dict(f.split("=", 1) for f in args.files), args.target).show(truncate=False)
    else:
        chosen = {"target": args.target} if args.target else {}
        RUNS[args.name](spark, args.folder, **chosen).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
