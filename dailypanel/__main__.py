"""Command line: run a load job, or write one query's result.

    spark-submit -m dailypanel load regional --tables DIR --out DIR
    python -m dailypanel query case_change --tables DIR --out DIR/case_change [--format parquet|json|csv]
    python -m dailypanel list

On a cluster the session comes from spark-submit; locally ``--master`` starts one.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from dailypanel import catalog


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dailypanel")
    parser.add_argument("--master", default=None, help="start a local session, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run a load job")
    load.add_argument("job", choices=sorted(catalog.LOAD_JOBS))
    load.add_argument("--tables", required=True)
    load.add_argument("--out", required=True)
    query = sub.add_parser("query", help="write one query's result")
    query.add_argument("name", choices=sorted(catalog.queries()))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    sub.add_parser("list", help="list the jobs and queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print(json.dumps({"load": sorted(catalog.LOAD_JOBS), "query": sorted(catalog.queries())}, indent=1))
        return
    if args.master:
        from dailypanel.session import build_session
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
    if args.command == "load":
        print(json.dumps(catalog.LOAD_JOBS[args.job](spark, args.tables, args.out)))
    else:
        df = catalog.queries()[args.name](spark, args.tables)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
