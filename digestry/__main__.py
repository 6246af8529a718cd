"""Command line: run the digest jobs against a folder of input tables.

    python -m digestry preview   --tables DIR
    python -m digestry digest    --tables DIR --out DIR --run-id ID [--mode preview]
    python -m digestry demo      --tables DIR --out DIR --run-id ID --tester ADDR [--tester ADDR ...]
    python -m digestry live      --tables DIR --out DIR --run-id ID --sender NAME --confirm "SEND LIVE"
    python -m digestry refresh   --tables DIR --out DIR --run-id ID
    python -m digestry workbooks --tables DIR --out DIR --run-id ID [--mode preview]
    python -m digestry folder    --books DIR --out DIR --run-id ID [--mode preview] [--tables DIR]
    python -m digestry resend    --tables DIR --out DIR --run-id ID --sender NAME --confirm "SEND LIVE"
    python -m digestry diagnose  --tables DIR --out DIR
    python -m digestry bootstrap --tables DIR --out DIR
    python -m digestry upsert    --tables DIR --out DIR [--form DIR]
    python -m digestry mapping   --tables DIR --out DIR [--form DIR]
    python -m digestry decode    --books DIR --out DIR
    python -m digestry query     --tables DIR --name QUERY [--limit N]

Use spark-submit to run on a cluster (set spark.checkpoint.dir to shared storage), or
pass --master local[N] to run on one machine.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("digestry").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _queries():
    from .plans import analytics, digest, dispatch, folder, lines, mapping, resend, resolution, tracking, workbooks
    from .streaming import jobs as streams

    found = {}
    for module in (analytics, digest, dispatch, folder, lines, mapping, resend, resolution, tracking, workbooks, streams):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if callable(fn) and code and code.co_varnames[:2] == ("spark", "base_dir") and not name.startswith("_"):
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="digestry", description="Request digest jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("preview", "digest", "demo", "live", "refresh", "workbooks", "folder", "resend", "diagnose", "bootstrap",
                 "upsert", "mapping", "decode", "query"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder with the input parquet tables")
        p.add_argument("--out", help="output folder (outbox, reports, mapping versions)")
        p.add_argument("--run-id")
        p.add_argument("--mode", default="preview")
        p.add_argument("--tester", action="append", default=[])
        p.add_argument("--sender", default="Request Desk")
        p.add_argument("--confirm")
        p.add_argument("--books", help="folder of .xlsx workbooks")
        p.add_argument("--form", help="parquet table of a filled-in form of unmapped users")
        p.add_argument("--name", help="query name")
        p.add_argument("--limit", type=int, default=20)
        p.add_argument("--master", help="Spark master for runs outside spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = _session(args.master)

    from .plans import digest, folder, mapping, resend, workbooks
    from .sources.tables import Tables

    form = spark.read.parquet(args.form) if args.form else None
    if args.command == "preview":
        result = digest.run_preview(spark, args.tables, args.limit)
    elif args.command == "digest":
        result = digest.run_request_digest(spark, args.tables, args.out, args.run_id, args.mode)
    elif args.command == "demo":
        result = digest.run_demo(spark, args.tables, args.out, args.run_id, args.tester)
    elif args.command == "live":
        result = digest.run_live_dispatch(spark, args.tables, args.out, args.run_id, args.sender, args.confirm)
    elif args.command == "refresh":
        result = digest.run_changed_refresh(spark, args.tables, args.out, args.run_id)
    elif args.command == "workbooks":
        result = workbooks.run_workbook_digest(spark, args.tables, args.out, args.run_id, args.mode)
    elif args.command == "diagnose":
        result = workbooks.run_workbook_diagnosis(spark, args.tables, args.out)
    elif args.command == "bootstrap":
        result = digest.run_mapping_bootstrap(spark, args.tables, args.out)
    elif args.command in ("upsert", "mapping"):
        result = mapping.run_mapping_refresh(spark, args.tables, args.out, form, use_directory=args.command == "mapping")
    elif args.command == "folder":
        directory = Tables(spark, args.tables).directory_entries if args.tables else None
        result = folder.run_folder_digest(spark, args.books, args.out, args.run_id, args.mode, directory)
    elif args.command == "resend":
        result = resend.run_resend(spark, args.tables, args.out, args.run_id, args.sender, args.confirm)
    elif args.command == "decode":
        from .sources.xlsx import land_workbooks

        sheets, cells = land_workbooks(spark, args.books, args.out)
        result = {"sheets": sheets.count(), "cells": cells.count()}
    else:
        queries = _queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; known: {', '.join(sorted(queries))}")
        queries[args.name](spark, args.tables).show(args.limit, truncate=60)
        result = None
    if result is not None:
        print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
